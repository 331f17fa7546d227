"""Spark session tuning that scales the task count with input size to keep tasks small.

Session configs are used because an explicit `repartition` count would prevent adaptive query
execution from splitting a skewed key. They do not affect results, and existing values that are
already stricter are preserved.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from loanatlas.operators.skew import estimated_bytes
from loanatlas.sources.namespace import Namespace

# On-disk sizes. Rows take about ten times as much space during a sort or aggregation.
BYTES_PER_PARTITION = 8 << 20
BYTES_PER_TASK = 32 << 20

_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SKEWED_BYTES = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_SCANNED_BYTES = "spark.sql.files.maxPartitionBytes"
# Spark estimates exabytes when a DataFrame's size is unknown.
_UNKNOWN_BYTES = 1 << 50

_lock = Lock()
# Per session: the number of active contexts and the original config values to restore.
_active_overrides: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}


def tune_for_tables(
    namespace: Namespace, table_names: Iterable[str], *extra_dfs: DataFrame
) -> AbstractContextManager[None]:
    """Temporarily tune Spark to join, sort or rewrite the named tables and `extra_dfs`.

    Tables that do not exist are ignored.
    """
    size = _sum_known_bytes(
        [*map(namespace.read, filter(namespace.can_read, table_names)), *extra_dfs]
    )
    limits = dict.fromkeys((_SCANNED_BYTES, _SKEWED_BYTES), BYTES_PER_TASK)
    return _override_size_settings(namespace.spark, size, limits)


def tune_for_aggregation(
    rows: DataFrame, num_groupings: int
) -> AbstractContextManager[None]:
    """Temporarily tune Spark to aggregate `rows` over `num_groupings` grouping sets.

    Scan partitions stay large to make partial aggregation more effective. Partial sums compress
    well in a shuffle and expand afterwards, so partitions are coalesced less than usual.
    """
    size = _sum_known_bytes([rows]) * num_groupings
    return _override_size_settings(
        rows.sparkSession, size, {_MERGED_BYTES: BYTES_PER_TASK // 2}
    )


@contextmanager
def _override_size_settings(
    spark: SparkSession, size: int, limits: Mapping[str, int]
) -> Iterator[None]:
    """Temporarily override partition sizing configs for an input of `size` bytes.

    Contexts may overlap, including across threads. The last one to exit restores the configs.
    """
    if size <= BYTES_PER_TASK:
        yield
        return
    with _lock:
        overrides = {
            name: limit
            for name, limit in limits.items()
            if limit < _get_conf_bytes(spark, name)
        }
        current_partitions = spark.conf.get(_PARTITIONS, None) or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        overrides[_PARTITIONS] = max(
            math.ceil(size / BYTES_PER_PARTITION), int(current_partitions)
        )
        ref_count, saved_conf = _active_overrides.get(spark, (0, {}))
        _active_overrides[spark] = (
            ref_count + 1,
            {name: spark.conf.get(name, None) for name in overrides} | saved_conf,
        )
        _apply_conf(spark, overrides)
    try:
        yield
    finally:
        with _lock:
            ref_count, saved_conf = _active_overrides.pop(spark)
            if ref_count > 1:
                _active_overrides[spark] = ref_count - 1, saved_conf
            else:
                _apply_conf(spark, saved_conf)


def _sum_known_bytes(dfs: Iterable[DataFrame]) -> int:
    return sum(size for size in map(estimated_bytes, dfs) if size < _UNKNOWN_BYTES)


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    number, unit = re.search(
        r"(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _apply_conf(spark: SparkSession, values: Mapping[str, int | str | None]) -> None:
    for name, value in values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, str(value))
