"""Geospatial fraud detection and loan portfolio analytics on Apache Spark."""

from loanatlas.session import build_session
from loanatlas.sources.namespace import Namespace
from loanatlas.sources.tables import LendingTables

__all__ = ["LendingTables", "Namespace", "build_session"]
