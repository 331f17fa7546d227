"""A Parquet table with exactly-once micro-batch writes."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanatlas.sources import files

BATCHES_PER_COMPACTION = 16

# Batches per segment at each compaction level, from the largest down to one.
_COMPACTION_SPANS = [BATCHES_PER_COMPACTION**level for level in reversed(range(7))]


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table where each batch writes only its changes to a new segment directory.

    Without a `key`, the table is append-only. With one, the latest upsert or delete per key wins.
    Segments are immutable and visible only once committed, so readers never see a partial batch and
    replaying a batch is idempotent. Files are sorted by `order`, so filters on those columns skip
    most Parquet pages.

    Batch IDs start at 0 and have no gaps. Every 16 batches are compacted into one segment, every 16
    of those into another, and so on. Segments superseded by compaction are never listed again.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    order: Sequence[str] = ()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ID `before`."""
        segment_paths, next_batch_id = [], 0
        for span in _COMPACTION_SPANS:
            committed_paths = self._finished(next_batch_id, span)
            while next_batch_id in committed_paths and (
                before is None or next_batch_id + span <= before
            ):
                segment_paths.append(committed_paths[next_batch_id])
                next_batch_id += span
        return self._current(self._merged(segment_paths))

    def write(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write `df` as a batch and read it back. Keys in `replacing` but not `df` are deleted."""
        changes_df = df.select(*self.schema.names).withColumn("withdrawn", F.lit(False))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key).withColumn(
                "withdrawn", F.lit(True)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        segment_path = self._store(
            batch_id, 1, changes_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        for span in reversed(_COMPACTION_SPANS[:-1]):
            if (batch_id + 1) % span == 0:
                paths_to_compact = self._finished(
                    batch_id + 1 - span, span // BATCHES_PER_COMPACTION
                )
                self._store(
                    batch_id + 1 - span,
                    span,
                    self._merged(list(paths_to_compact.values())),
                )
        return self._current(self._merged([segment_path]))

    def _store(self, first_batch_id: int, span: int, changes_df: DataFrame) -> str:
        if committed_path := self._finished(first_batch_id, span).get(first_batch_id):
            return committed_path
        path = f"{self._group(first_batch_id, span)}/from_{first_batch_id}_{uuid.uuid4().hex[:12]}"
        sorted_df = (
            changes_df.sortWithinPartitions(*self.order) if self.order else changes_df
        )
        sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return path

    def _group(self, first_batch_id: int, span: int) -> str:
        """Return the parent directory of the `span`-batch segments that are compacted together."""
        return f"{self.folder}/span_{span}_group_{first_batch_id // span // BATCHES_PER_COMPACTION}"

    def _finished(self, first_batch_id: int, span: int) -> dict[int, str]:
        """Return a group's committed segment paths, keyed by first batch ID in ascending order."""
        group_dir = self._group(first_batch_id, span)
        names = files.finished_folders(self.spark, group_dir)
        return dict(
            sorted((int(name.split("_")[1]), f"{group_dir}/{name}") for name in names)
        )

    def _merged(self, segment_paths: list[str]) -> DataFrame:
        """Return the latest change per key. The much larger base segment is only anti-joined."""
        storage_schema = (
            StructType(list(self.schema))
            .add("withdrawn", "boolean")
            .add("batch", "long")
        )
        read_parquet = self.spark.read.schema(storage_schema).parquet
        if not self.key or len(segment_paths) < 2:
            return read_parquet(*segment_paths)
        recency_window = Window.partitionBy(*self.key).orderBy(
            F.desc("batch"), "withdrawn"
        )
        base_df = read_parquet(segment_paths[0])
        delta_df = read_parquet(*segment_paths[1:])
        latest_df = delta_df.withColumn(
            "age", F.row_number().over(recency_window)
        ).filter("age = 1")
        join_condition = [base_df[name].eqNullSafe(delta_df[name]) for name in self.key]
        return base_df.join(delta_df, join_condition, "left_anti").union(
            latest_df.drop("age")
        )

    def _current(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("NOT withdrawn").drop("withdrawn", "batch")
