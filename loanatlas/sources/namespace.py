"""A catalog namespace whose datasets stay readable while they are overwritten.

Each dataset is a view over immutable backing tables. A job writes a new table and then repoints the
view with a single ALTER VIEW, so readers see either the old or the new version, and a job that
fails before the swap has no visible effect. The previous version is retained for in-flight queries.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CODEC = "zstd"

_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+)*", re.ASCII)
_BACKING_TABLE = re.compile(r"(\w+)__v[0-9a-f]{12}\b", re.ASCII)
_VERSION_PROPERTY = "loanatlas.version"


@dataclass(frozen=True)
class Version:
    """Metadata for a dataset version, identified by its newest `table` and stored as a property of it.

    `months` maps each backing table to its months. `changes` names the signed change log relative
    to the `previous` version, and `cause` labels the feed that produced it. A published view also
    records the versions of its `sources`, and its `query` if it is defined in SQL.
    """

    table: str
    months: Mapping[str, list[int]] = field(default_factory=dict)
    previous: str | None = None
    changes: str | None = None
    cause: str | None = None
    sources: Mapping[str, str | None] = field(default_factory=dict)
    query: str | None = None

    @property
    def tables(self) -> set[str | None]:
        """All backing tables that this version depends on."""
        return {self.table, self.changes, *self.months}


@dataclass(frozen=True)
class Namespace:
    """The schema `name`, optionally prefixed with its catalog.

    Its files are stored in a subdirectory of `parent_folder`, which defaults to Spark's warehouse.
    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    name: str
    parent_folder: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        _validate_identifier(self.name)

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        statement = f"CREATE SCHEMA IF NOT EXISTS {self.name}"
        if self.parent_folder:
            statement += " LOCATION " + _to_sql_literal(
                f"{self.parent_folder}/{self.name}.db"
            )
        self.spark.sql(statement)

    def drop(self) -> None:
        """Drop the namespace and all its views and tables, if it exists."""
        self.spark.sql(f"DROP SCHEMA IF EXISTS {self.name} CASCADE")

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view."""
        _validate_identifier(name)
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.qualified(name))

    def names(self) -> set[str]:
        """Return the names of all tables and views, excluding backing tables."""
        return {
            name for name in self._listed("*") if not _BACKING_TABLE.fullmatch(name)
        }

    def can_read(self, name: str) -> bool:
        """Return whether `name` and all its dependencies resolve."""
        try:
            self.read(name)
        except AnalysisException:
            return False
        return True

    def details(self, name: str) -> dict:
        """Return the catalog metadata of a table or view, or an empty dict if it does not exist."""
        qualified_name = self.qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {qualified_name} AS JSON").collect()[0][
                0
            ]
        )

    def version(self, name: str) -> Version | None:
        """Return the current version of `name`, or None if it is not a versioned dataset."""
        table_match = _BACKING_TABLE.search(self.details(name).get("view_text", ""))
        if not table_match or table_match[1] != name.lower():
            return None
        properties = self.details(table_match[0]).get("table_properties")
        return properties and Version(**json.loads(properties[_VERSION_PROPERTY]))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        description: str = "",
        order_by: str = "",
        **version_fields,
    ) -> None:
        """Overwrite `name` with `df`, which may read from it. Pass `version_fields` to `Version`."""
        table = self.write(name, df.write)
        query = f"SELECT * FROM {self.qualified(table)}" + (
            order_by and f" ORDER BY {order_by}"
        )
        self.switch(name, Version(table, **version_fields), {name: query}, description)

    def write(self, name: str, writer: DataFrameWriter) -> str:
        """Write a new backing table and return its name. Readers see it only after `switch`."""
        table = f"{name.lower()}__v{uuid.uuid4().hex[:12]}"
        writer.format("parquet").option("compression", CODEC).saveAsTable(
            self.qualified(table)
        )
        return table

    def switch(
        self,
        name: str,
        version: Version,
        queries: Mapping[str, str],
        description: str = "",
    ) -> None:
        """Make `version` current by defining the views in `queries`, where `name` must come last."""
        previous_version = self.version(name)
        self.record(version)
        for view, query in queries.items():
            self.define_view(view, query, description)
        self._drop_backing(
            name,
            keep=version.tables
            | (previous_version.tables if previous_version else set()),
        )

    def record(self, version: Version) -> None:
        """Store `version` in the properties of its backing table."""
        property_sql = f"{_to_sql_literal(_VERSION_PROPERTY)} = {_to_sql_literal(json.dumps(asdict(version)))}"
        self.spark.sql(
            f"ALTER TABLE {self.qualified(version.table)} SET TBLPROPERTIES ({property_sql})"
        )

    def define_view(
        self,
        view: str,
        query: str,
        description: str = "",
        column_comments: Mapping[str, str] | None = None,
    ) -> None:
        """Create or update `view` from the SQL `query`. An empty `description` keeps the current one.

        `column_comments` must cover every column, in order. Spark can set them only when creating
        a view, so such a view may be briefly unavailable when its definition actually changes.
        """
        qualified_name, metadata = self.qualified(view), self.details(view)
        comment = _to_sql_literal(description or metadata.get("comment", ""))
        if column_comments and "view_text" in metadata:
            existing_comments = {
                column["name"]: column.get("comment") for column in metadata["columns"]
            }
            if (metadata["view_text"], existing_comments) != (query, column_comments):
                metadata = {}
        if "view_text" not in metadata:
            if metadata:
                self.spark.sql(f"DROP TABLE {qualified_name}")
            column_defs = ", ".join(
                f"`{c}` COMMENT {_to_sql_literal(text)}"
                for c, text in (column_comments or {}).items()
            )
            column_clause = column_defs and f"({column_defs})"
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} {column_clause} COMMENT {comment} AS {query}"
            )
            return
        if description and description != metadata.get("comment"):
            self.spark.sql(
                f"ALTER VIEW {qualified_name} SET TBLPROPERTIES ('comment' = {comment})"
            )
        if query != metadata["view_text"]:
            self.spark.sql(f"ALTER VIEW {qualified_name} AS {query}")

    def remove(self, name: str) -> None:
        """Drop a table or view, if it exists, along with its backing tables."""
        if metadata := self.details(name):
            object_type = "VIEW" if "view_text" in metadata else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.qualified(name)}")
        self._drop_backing(name, keep=set())

    def _drop_backing(self, name: str, keep: set[str | None]) -> None:
        for table in self._listed(f"{name}__v*") - keep:
            if (table_match := _BACKING_TABLE.fullmatch(table)) and table_match[
                1
            ] == name.lower():
                self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _listed(self, pattern: str) -> set[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {self.name} LIKE {_to_sql_literal(pattern)}"
        ).collect()
        return {row.tableName for row in table_rows if not row.isTemporary}


def _validate_identifier(name: str) -> None:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"Names may hold only letters, digits and underscores, got {name!r}"
        )


def _to_sql_literal(value: str) -> str:
    """Quote `value` as a SQL string literal, since DDL statements cannot be parameterized."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
