"""Join helpers for skewed data, where one key holds a large share of the rows.

Typical hot keys are default fingerprints, walk-in accounts and pooled loans. A plain join to a
materialized table does not need these helpers, because adaptive query execution (AQE) splits its
skewed partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.scratch import write_through

LOOKUP_ROWS_PER_SHARD = 20_000
PAIRING_ROWS_PER_SHARD = 500
ROWS_PER_TASK = 250_000


def lookup(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to an aggregate on `key` in a way that lets AQE split skewed partitions.

    Spark would otherwise reuse the aggregate's partitioning and leave a hot key in one task. Adding
    the key's hash to the join keys forces a shuffle on both sides, and sorts faster than strings.
    """
    key_hash = F.xxhash64(*key).alias("key_hash")
    joined = rows.select("*", key_hash).join(
        summary.select("*", key_hash), ["key_hash", *key], how
    )
    return joined.drop("key_hash")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on file sizes. Does not run a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partition_count(rows: int) -> int:
    """Return the number of partitions needed for each one to fit in a task's memory."""
    return max(math.ceil(rows / ROWS_PER_TASK), 1)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return `partition_count(rows)`, but at least the default parallelism, to use every core."""
    return max(partition_count(rows), spark.sparkContext.defaultParallelism)


def hot_keys(key_sizes: DataFrame, size: str, rows_per_shard: int) -> DataFrame:
    """Return the keys whose `size` exceeds `rows_per_shard`, with the number of `shards` needed.

    The result is materialized, so Spark knows its actual size and broadcasts it only if it is small.
    """
    skewed_keys = key_sizes.filter(f"{size} > {rows_per_shard}")
    return write_through(
        skewed_keys.select(
            "*", *alias_columns(shards=f"ceil({size} / {rows_per_shard})")
        )
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    skewed_keys: DataFrame,
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, sharding the `rows` of each skewed key by a hash of `salt`.

    The key's rows in `other` are replicated to every shard, so the result matches a plain join.
    """
    shard_counts = skewed_keys.select(*key, "shards")
    salted = lookup(rows, shard_counts, key, "left").selectExpr(
        "* EXCEPT (shards)", f"pmod(xxhash64({salt}), coalesce(shards, 1)) AS shard"
    )
    replicated = lookup(other, shard_counts, key, "left").selectExpr(
        "* EXCEPT (shards)", "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
    )
    return salted.join(replicated, [*key, "shard"], how).drop("shard")
