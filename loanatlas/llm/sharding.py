"""Shuffle a corpus uniformly at random into shards of exact sizes.

Rows are hash-partitioned into sources, and each shard's slots are split into targets so that no task
handles a whole shard. The row counts from each source to each target are sampled from the
distribution they would have under a uniform permutation. Sources permute their rows and route them
by those counts; targets permute the rows they receive. Each source samples its own row of the count
matrix, so the full matrix is never materialized.

See Gustedt, "Efficient sampling of random permutations", Journal of Discrete Algorithms, 2008.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.llm.frames import (
    repartition_round_robin,
    row_hash,
    get_shuffle_partitions,
    unique_column_name,
)
from loanatlas.llm.ragged import lengths_to_offsets


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row. No rows are dropped, and duplicates get separate slots.
    With fewer rows than shards, the last shards are empty. The order depends on the rows, the seed
    and the session's shuffle partition count, but not on the input partitioning, so retries are
    deterministic. `df` is read twice and must produce the same rows both times. Empty input returns
    no rows.
    """
    if num_shards < 1 or seed < 0:
        raise ValueError("Give at least one shard, and a seed that is not negative.")
    num_sources = get_shuffle_partitions(df)
    group_col, order_col, target_col = (
        unique_column_name(df, name) for name in ("block", "order", "target")
    )
    source = F.pmod(row_hash(df, seed, "source"), F.lit(num_sources))
    source_df = df.withColumn(group_col, source.cast("int"))
    source_sizes = np.zeros(num_sources, np.int64)
    for source_id, size in source_df.groupBy(group_col).count().collect():
        source_sizes[source_id] = size
    # Use several targets per partition, since the target count may not be a multiple of the partition count.
    targets_per_shard = math.ceil(8 * num_sources / num_shards)
    shard_sizes = _even_split_sizes(source_sizes.sum(), num_shards)
    target_sizes = np.array(
        [_even_split_sizes(size, targets_per_shard) for size in shard_sizes]
    )
    matrix = CommunicationMatrix(source_sizes, target_sizes, seed)

    @F.arrow_udf("number int, start long")
    def assign_targets(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return matrix.targets(batches)

    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(order_col)) - 1
    routed_df = (
        repartition_round_robin(source_df, group_col)
        .withColumn(order_col, row_hash(df, seed, "before"))
        .withColumn(order_col, rank)
        .withColumn(target_col, assign_targets(group_col, order_col))
        .withColumns(
            {
                order_col: F.xxhash64(F.lit(seed), group_col, order_col),
                group_col: F.col(target_col).number,
            }
        )
    )
    shard = F.expr(f"int({group_col} div {targets_per_shard})")
    slot = F.col(target_col).start + rank
    sharded_df = repartition_round_robin(routed_df, group_col).withColumns(
        {"shard": shard, "slot": slot}
    )
    return sharded_df.drop(group_col, order_col, target_col)


def write_shards(
    sharded_df: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write one Parquet file per `shard` and `file_number` to a new `folder`, sorted by slot."""
    partition_cols = ["shard", "file_number"]
    numbered_df = sharded_df.withColumn(
        "file_number", F.expr(f"slot div {rows_per_file:d}")
    )
    sorted_df = numbered_df.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "slot"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(folder)


@dataclass(frozen=True)
class CommunicationMatrix:
    """Random source-to-target row counts with fixed totals per source and per (shard, target)."""

    source_sizes: np.ndarray
    target_sizes: np.ndarray
    seed: int

    def row(self, source: int) -> np.ndarray:
        """Return the number of rows that `source` sends to each target.

        Repeatedly bisects the source range, sampling how its combined counts split between the two
        halves. Each sample is seeded by its range, so all tasks derive the same matrix.
        """
        low = 0
        high = len(self.source_sizes)
        quota = self.target_sizes.ravel()
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_quota = sample_hypergeometric(
                rng, quota, self.source_sizes[low:middle].sum()
            )
            if source < middle:
                high, quota = middle, lower_quota
            else:
                low, quota = middle, quota - lower_quota
        return quota

    def targets(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Map each row's source and rank within it to a target id and that target's first slot."""
        first_slots = (np.cumsum(self.target_sizes, axis=1) - self.target_sizes).ravel()
        bounds_cache = {}
        for batch in batches:
            sources, ranks = (column.to_numpy() for column in batch)
            bounds_cache = {
                s: bounds_cache[s] if s in bounds_cache else np.cumsum(self.row(s))
                for s in np.unique(sources)
            }
            targets = np.zeros(len(sources), np.int32)
            for source, upper_bounds in bounds_cache.items():
                source_mask = sources == source
                targets[source_mask] = np.searchsorted(
                    upper_bounds, ranks[source_mask], side="right"
                )
            yield pa.StructArray.from_arrays(
                [targets, first_slots[targets]], ["number", "start"]
            )


def sample_hypergeometric(
    rng: np.random.Generator, sizes: np.ndarray, num_draws: int
) -> np.ndarray:
    """Sample `num_draws` items without replacement and return the count per category.

    NumPy's sampler is limited to a billion items. Bernoulli sampling gives a uniform sample of
    nearly the right size; randomly adding or removing a few items keeps it uniform.
    """
    counts = rng.binomial(sizes, num_draws / max(sizes.sum(), 1))
    shortfall = num_draws - counts.sum()
    pool_offsets = lengths_to_offsets(sizes - counts if shortfall > 0 else counts)
    sampled_indices = rng.choice(pool_offsets[-1], abs(shortfall), replace=False)
    categories = np.searchsorted(pool_offsets, sampled_indices, side="right") - 1
    return counts + np.sign(shortfall) * np.bincount(categories, minlength=len(sizes))


def _even_split_sizes(count: int, num_splits: int) -> np.ndarray:
    return count // num_splits + (np.arange(num_splits) < count % num_splits)
