"""Row-level change sets with a `sign` column: -1 for a delete and +1 for an insert.

A sign-weighted sum over a change set equals the change in that sum over the full table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGN = "sign"


def with_sign(df: DataFrame, sign: int = 1) -> DataFrame:
    """Convert `df` to a change set by adding a constant `sign` column."""
    return df.withColumn(SIGN, F.lit(sign).cast("long"))


def compute_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the change set from `old_df` to `new_df`, omitting unchanged rows."""
    signed_df = with_sign(old_df, -1).unionByName(with_sign(new_df))
    return (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum(SIGN).alias(SIGN))
        .filter(f"{SIGN} != 0")
    )


def apply_changes(df: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply a change set to `df`. The `key` must be unique but may contain nulls."""
    deletes_df = changes.filter(f"{SIGN} < 0").selectExpr(
        *(f"{name} AS gone_{name}" for name in key)
    )
    join_condition = F.expr(" AND ".join(f"{name} <=> gone_{name}" for name in key))
    inserts_df = changes.filter(f"{SIGN} > 0").drop(SIGN)
    return df.join(deletes_df, join_condition, "left_anti").unionByName(inserts_df)
