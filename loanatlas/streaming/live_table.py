"""Shared logic for streaming jobs: starting, resuming, and scoping reads to a micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint
from loanatlas.sources import files
from loanatlas.sources.tables import LendingTables, stream_table
from loanatlas.streaming.batch_table import BatchTable

NUM_HASH_SLOTS = 1 << 14


def with_hash_slot(rows: DataFrame, *key_cols: str) -> DataFrame:
    """Add `slot`, a hash bucket of `key_cols`. Sorting files by it lets key lookups skip data."""
    return rows.withColumn("slot", F.pmod(F.hash(*key_cols), F.lit(NUM_HASH_SLOTS)))


class BatchScope:
    """Filters tables to the days, hash slots and keys affected by one micro-batch.

    The first batch has no prior data and is often a large backfill, so it is not filtered.
    """

    def __init__(self, rows: DataFrame, batch: int):
        self.rows = rows
        self.is_first = batch == 0

    @cached_property
    def touched_days(self) -> list[date]:
        """The distinct `day` values in the batch."""
        return [row.day for row in self.rows.select("day").distinct().collect()]

    def days(
        self, df: DataFrame, day_col: str, before: int = 0, after: int = 0
    ) -> DataFrame:
        """Filter to the batch's days, widened by `before` and `after` days, with data skipping."""
        if self.is_first:
            return df
        offsets = [timedelta(n) for n in range(-before, after + 1)]
        days = {
            batch_day + offset for batch_day in self.touched_days for offset in offsets
        }
        return _filter_by_values(df, day_col, [f"DATE '{day}'" for day in sorted(days)])

    def slots(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `slot` occurs in the batch, with data skipping."""
        if self.is_first:
            return df
        slots = sorted(
            row.slot for row in self.rows.select("slot").distinct().collect()
        )
        return _filter_by_values(df, "slot", [str(slot) for slot in slots])

    def keys(self, df: DataFrame, join_key: str) -> DataFrame:
        """Filter to rows whose `join_key` occurs in the batch, using a semi join."""
        if self.is_first:
            return df
        return lookup(
            df, self.rows.select(join_key).distinct(), [join_key], "left_semi"
        )


@dataclass
class LiveTable(ABC):
    """A table in `folder`, updated incrementally from files arriving in the `source` folder.

    Restarting with the same `folder` resumes from the last checkpoint. The folder must be on
    storage shared by all executors.
    """

    SCHEMA: ClassVar[str]
    KEY: ClassVar[Sequence[str]] = ()
    ORDER: ClassVar[Sequence[str]] = ()
    OUTPUT_MODE: ClassVar[str] = "append"

    spark: SparkSession
    source: str
    folder: str
    files_per_batch: int | None = None

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the table's input stream."""

    @abstractmethod
    def apply(self, rows: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the table. Must be idempotent."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream with one of Spark's triggers, such as `processingTime="1 minute"`."""
        writer = (
            self.arrivals()
            .writeStream.outputMode(self.OUTPUT_MODE)
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch."""
        return self.table.read()

    @property
    def table(self) -> BatchTable:
        schema = StructType.fromDDL(self.SCHEMA)
        return BatchTable(
            self.spark, f"{self.folder}/table", schema, self.KEY, self.ORDER
        )

    @property
    def inputs(self) -> LendingTables:
        """The source tables as static DataFrames, reloaded for every batch."""
        return LendingTables.in_folder(self.spark, self.source)

    def stream(self, table_name: str) -> DataFrame:
        return stream_table(self.spark, self.source, table_name, self.files_per_batch)

    def log(self, name: str, template_df: DataFrame, sort_col: str) -> BatchTable:
        """Return an append-only working table with `template_df`'s schema, sorted by `sort_col`."""
        return BatchTable(
            self.spark, f"{self.folder}/{name}", template_df.schema, order=[sort_col]
        )

    def referenced(
        self,
        rows: DataFrame,
        batch: int,
        table_name: str,
        join_key: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Return `join_key` and `extra_cols` for the static table rows the batch references.

        The first batch reads the whole table. After that, these columns are snapshotted once,
        sorted by slot, and refreshed only when the table's files change. Each batch then reads
        only the slots of its keys.
        """
        static_df = self.inputs.read(table_name).select(join_key, *extra_cols)
        if batch == 0:
            return static_df
        fingerprint = files.get_content_fingerprint(
            self.spark, f"{self.source}/{table_name}.parquet"
        )
        slotted_df = with_hash_slot(static_df, join_key).repartitionByRange("slot")
        snapshot_df = self.log(f"{table_name}_{fingerprint}", slotted_df, "slot").write(
            0, slotted_df
        )
        scope = BatchScope(
            checkpoint(with_hash_slot(rows.select(join_key).distinct(), join_key)),
            batch,
        )
        return scope.keys(scope.slots(snapshot_df), join_key).drop("slot")

    def admit(
        self, rows: DataFrame, batch: int, id_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Append the deduplicated batch to the history; return the new rows and updated history."""
        history = self.log("history", rows, "day")
        new_df = deduplicate_batch(rows, batch, id_col, history)
        return history.write(batch, new_df), history.read(batch + 1)


def deduplicate_batch(
    rows: DataFrame, batch: int, id_col: str, history: BatchTable
) -> DataFrame:
    """Return distinct rows not stored by an earlier batch. Assumes duplicates share a `day`."""
    if batch == 0:
        return rows.distinct()
    existing_df = BatchScope(rows, batch).days(history.read(before=batch), "day")
    return rows.distinct().join(existing_df, id_col, "left_anti")


def _filter_by_values(
    df: DataFrame, expr: str, sorted_literals: list[str]
) -> DataFrame:
    """Apply an IN filter, plus a range predicate that pushes down even if `expr` is computed."""
    if not sorted_literals:
        return df.limit(0)
    range_predicate = (
        f"{expr} >= {sorted_literals[0]} AND {expr} <= {sorted_literals[-1]}"
    )
    return df.filter(f"{range_predicate} AND {expr} IN ({', '.join(sorted_literals)})")
