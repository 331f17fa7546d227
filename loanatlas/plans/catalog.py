"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanatlas.plans import (
    devices,
    grid,
    hotspots,
    loans,
    metrics,
    models,
    places,
    reports,
    signals,
    streams,
    warehouse,
)

Plan = Callable[..., DataFrame]

_FRAUD_MODULES = (signals, grid, places, hotspots, devices, models)
_LENDING_MODULES = (metrics, reports, loans, streams, warehouse)


def all_plans() -> dict[str, Plan]:
    """Return the public `(spark, source)` functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (*_FRAUD_MODULES, *_LENDING_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }
