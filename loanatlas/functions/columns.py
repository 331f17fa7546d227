"""Helpers for aliasing, documenting and aggregating columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**expressions: str | Column) -> list[Column]:
    """Alias each SQL string or Column with its keyword name, for use in `select` or `agg`."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def prefix_columns(prefix: str, columns: Iterable[str]) -> list[Column]:
    """Alias `columns` with a prefix to disambiguate one side of a self-join."""
    return alias_columns(**{f"{prefix}{column}": f"`{column}`" for column in columns})


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Set comment metadata on the matching columns. Tables and their views preserve it."""
    for column in comments.keys() & df.columns:
        df = df.withMetadata(column, {"comment": comments[column]})
    return df


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column under its original name, for merging partial aggregates."""
    return alias_columns(**{column: f"sum(`{column}`)" for column in columns})
