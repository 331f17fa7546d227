"""Order-dependent calculations that avoid sorting all rows of a skewed key in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanatlas.functions.clock import SECONDS_PER_HOUR, time_slot
from loanatlas.functions.columns import alias_columns
from loanatlas.operators.skew import estimated_bytes, hot_keys, lookup
from loanatlas.scratch import checkpoint, write_through

SUBMISSION_ORDER = ("event_ts", "application_id")
ROWS_PER_RUN = 500_000

_RUNS_PER_HOUR = 1 << 24
_SAMPLED_PER_RUN = 100
# Approximate on-disk row size, used to skip sampling for inputs too small to benefit from it.
_BYTES_PER_ROW = 32


def with_run(rows: DataFrame, key: str, order: Sequence[str]) -> tuple[DataFrame, str]:
    """Add a run ID that increases with `order` and splits each key's rows into bounded runs.

    Returns the DataFrame and the run column's name. An existing run column is reused, because
    recomputing it would make Spark lose track of any partitioning by it.

    `order` must start with a timestamp, and a run normally covers one hour. If sampling estimates
    more than `ROWS_PER_RUN` rows for a key in an hour, that hour is range-partitioned by `order`,
    so even a bulk upload within one second is distributed. Tied rows share a run.
    """
    run_col = _run_column(order)
    if run_col in rows.columns:
        return rows, run_col
    hourly = rows.withColumn(
        run_col, time_slot(order[0], SECONDS_PER_HOUR) * _RUNS_PER_HOUR
    )
    if _is_small(rows):
        return hourly, run_col
    skewed_groups = _find_skewed_groups(hourly, [key, run_col], order)
    if not (num_ranges := skewed_groups.agg(F.sum("shards")).first()[0]):
        return hourly, run_col
    # Materialize the result, because Spark resamples the range boundaries each time it plans them.
    partitioned = lookup(
        hourly, skewed_groups, [key, run_col], "left_semi"
    ).repartitionByRange(num_ranges, key, *order)
    skewed_rows = write_through(
        partitioned.withColumn(run_col, F.col(run_col) + F.spark_partition_id())
    )
    other_rows = lookup(hourly, skewed_groups, [key, run_col], "left_anti")
    return other_rows.unionByName(skewed_rows).select(*hourly.columns), run_col


def split_histories(
    applications: DataFrame, key: str
) -> tuple[DataFrame | None, DataFrame]:
    """Split applications by `key` into short histories that fit in one run, and all the rest.

    The split is based on a sample, which affects only the query plan. Returns
    `(None, applications)` if the input is small or already has a run column.
    """
    if _run_column(SUBMISSION_ORDER) in applications.columns or _is_small(applications):
        return None, applications
    skewed_keys = _find_skewed_groups(applications, [key], SUBMISSION_ORDER).select(key)
    if skewed_keys.isEmpty():
        return applications, applications.limit(0)
    # Safe to broadcast: there is at most one skewed key per `ROWS_PER_RUN` rows.
    short, long = (
        applications.join(F.broadcast(skewed_keys), key, how)
        for how in ("anti", "semi")
    )
    return short.select(*applications.columns), long.select(*applications.columns)


def with_previous(
    applications: DataFrame, key: str, columns: Sequence[str], in_runs: bool = True
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding application with the same `key`.

    For short histories (see `split_histories`), pass `in_runs=False` to save a shuffle.
    """
    if not in_runs:
        window = Window.partitionBy(key).orderBy(*SUBMISSION_ORDER)
        return applications.withColumn(
            "previous", F.lag(F.struct(*columns)).over(window)
        )
    return _with_adjacent(
        applications, key, columns, SUBMISSION_ORDER, "previous", step=-1
    )


def with_next(
    rows: DataFrame, key: str, columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a `next` struct with the following row's `columns`. `order` must start with a timestamp."""
    return _with_adjacent(rows, key, columns, order, "next", step=1)


def _with_adjacent(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str],
    output_col: str,
    step: int,
) -> DataFrame:
    """Add the lag or lead of `columns` as a struct, sorting each run of a key separately.

    A second window groups only the first and last rows of the runs to fill in values across run
    boundaries, so a skewed key is distributed over as many tasks as it has runs.
    """
    runs, run_col = with_run(rows, key, order)
    adjacent = F.lead(F.struct(*columns), step)
    within_run = _partitioned_by(key, run_col).orderBy(*order)
    across_runs = _partitioned_by(key, "inside_run").orderBy(*order)
    opposite = F.lead(order[0], -step).over(within_run)
    return (
        runs.withColumns({output_col: adjacent.over(within_run), "opposite": opposite})
        .withColumn(
            "inside_run",
            F.expr(f"IF({output_col} IS NULL OR opposite IS NULL, NULL, {run_col})"),
        )
        .withColumn(output_col, F.coalesce(output_col, adjacent.over(across_runs)))
        .drop(run_col, "opposite", "inside_run")
    )


def running_totals(
    events: DataFrame,
    key: Sequence[str],
    block: str,
    order: Sequence[str | Column],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace `sums` with running totals and `maxima` with running maxima, per `key` in `order`.

    `block` splits a key's rows into runs and must be non-decreasing in `order`. Each run is
    aggregated separately, starting from an opening balance. A key whose `block` is null is not
    split. `events` is read twice.
    """
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    prior_blocks = (
        Window.partitionBy(*key)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balances = (
        events.filter(f"{block} IS NOT NULL")
        .groupBy(*key, block)
        .agg(*alias_columns(**aggregates))
        .withColumns({name: agg.over(prior_blocks) for name, agg in aggregates.items()})
        .withColumn("is_opening", F.lit(True))
    )
    running_window = (
        _partitioned_by(*key, block)
        .orderBy(F.desc_nulls_last("is_opening"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.unionByName(opening_balances, allowMissingColumns=True)
        .withColumns(
            {name: agg.over(running_window) for name, agg in aggregates.items()}
        )
        .filter("is_opening IS NULL")
        .drop("is_opening")
    )


def flag_leading(
    rows: DataFrame,
    order: Sequence[str | Column],
    limit_fn: Callable[[int], int],
    flag_col: str,
) -> DataFrame:
    """Add `flag_col`, which is true for exactly the first `limit_fn(row_count)` rows in `order`.

    The rows are range-partitioned, and only one count per partition is collected.
    """
    ordered = checkpoint(
        rows.orderBy(*order).select(
            "*",
            *alias_columns(
                part=F.spark_partition_id(), serial=F.monotonically_increasing_id()
            ),
        )
    )
    partitions = (
        ordered.groupBy("part")
        .agg(*alias_columns(first="min(serial)", rows="count(*)"))
        .collect()
    )
    remaining = limit_fn(sum(partition.rows for partition in partitions))
    cutoff = 0
    for partition in sorted(partitions):
        if remaining > 0:
            cutoff = partition.first + min(remaining, partition.rows)
            remaining -= partition.rows
    return ordered.select(*rows.columns, (F.col("serial") < cutoff).alias(flag_col))


def _run_column(order: Sequence[str]) -> str:
    return f"run_of_{order[0]}"


def _is_small(rows: DataFrame) -> bool:
    return estimated_bytes(rows) < ROWS_PER_RUN * _BYTES_PER_ROW


def _find_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Use a sample to find groups larger than `ROWS_PER_RUN`. `group_cols` starts with the key."""
    sample_interval = max(ROWS_PER_RUN // _SAMPLED_PER_RUN, 1)
    sample = rows.filter(
        F.col(group_cols[0]).isNotNull() & (F.xxhash64(*order) % sample_interval == 0)
    )
    sizes = sample.groupBy(*group_cols).agg(
        *alias_columns(size=f"count(*) * {sample_interval}")
    )
    return hot_keys(sizes, "size", ROWS_PER_RUN)


def _partitioned_by(*columns: str) -> WindowSpec:
    # IDs share long prefixes, so putting their hash first makes the window's sort much cheaper.
    return Window.partitionBy(F.xxhash64(*columns), *columns)
