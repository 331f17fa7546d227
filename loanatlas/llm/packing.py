"""Pack tokenized documents into training sequences with almost no padding.

Only a histogram of chunk lengths is collected to the driver. The `configurations` module uses it to
plan how many sequences to build for each combination of lengths. Chunks are then ranked within each
length, and the n-th chunk is assigned to the plan's n-th slot for that length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.llm.configurations import Configuration, plan_sequences
from loanatlas.llm.frames import row_hash, get_shuffle_partitions, unique_column_name
from loanatlas.llm.tokens import token_chunks
from loanatlas.scratch import write_through

_PLACEMENT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "copies",
    "offset",
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per token chunk, with `doc_id`, `piece`, `start`, `length` and `ids`.

    `ids` uses the same encoding as `token_ids`. Each document ends with `end_id`, so null or empty
    text produces a single one-token chunk. Only documents longer than `capacity` are split, and
    only their first chunk can be shorter than that. Each row is split independently in linear time,
    even if its ID is null or duplicated. An empty DataFrame returns no rows, and other columns are
    ignored.
    """
    return documents.select(
        "doc_id", F.inline(token_chunks(tokenizer_file, end_id, capacity))
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    Every row is preserved, and duplicate rows get separate slots. Raises ValueError if a `length`
    is null or not between 1 and `capacity`. Sequences with adjacent IDs share a configuration, so
    shuffle them before training. An empty DataFrame returns no rows.
    """
    salt, bucket_col, rank_col, placement_col = (
        unique_column_name(chunks, n) for n in ("salt", "share", "rank", "place")
    )
    # Lengths can be heavily skewed, so salt each length and rank within the salt buckets.
    num_buckets = F.lit(get_shuffle_partitions(chunks))
    salted = write_through(chunks).withColumn(
        salt, F.pmod(row_hash(chunks, "share"), num_buckets)
    )
    bucket_counts = write_through(salted.groupBy("length", salt).count())
    placements = _build_placements(
        plan_sequences(_length_histogram(bucket_counts, capacity))
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt)
    ) - F.col("count")
    local_rank = F.row_number().over(
        Window.partitionBy("length", salt).orderBy(row_hash(chunks))
    )
    offsets = bucket_counts.select(
        F.struct("length", salt, rank_offset.alias("before")).alias(bucket_col)
    )
    bucket = F.col(bucket_col)
    joined = salted.join(
        offsets, (F.col("length") == bucket.length) & (F.col(salt) == bucket[salt])
    )
    # Safe to broadcast: the plan has a few rows per distinct length, regardless of corpus size.
    plan = chunks.sparkSession.createDataFrame(placements).select(
        F.struct("*").alias(placement_col)
    )
    placement = F.col(placement_col)
    index = F.col(rank_col) - F.col(placement_col).first_rank
    join_condition = (
        (F.col("length") == placement.length)
        & (index >= 0)
        & (F.col(rank_col) < placement.end_rank)
    )
    position_columns = {
        "sequence_id": placement.first_sequence
        + F.call_function("div", index, placement.copies),
        "offset": placement.offset + index % placement.copies * placement.length,
    }
    return (
        joined.withColumn(rank_col, bucket.before + local_rank - 1)
        .join(F.broadcast(plan), join_condition)
        .withColumns(position_columns)
        .drop(salt, bucket_col, rank_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its `ids`, and its chunks' `doc_ids` and `offsets` in order."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .withColumns({"ids": ids, "doc_ids": F.col("pieces.doc_id")})
        .withColumn("offsets", F.col("pieces.offset"))
        .drop("pieces")
    )


def _length_histogram(bucket_counts: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        bucket_counts.groupBy(length_bin).agg(F.sum("count")).collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )
    return histogram


def _build_placements(plan: Counter[Configuration]) -> pa.Table:
    """Assign a rank range to each (configuration, length), with `copies` chunks per sequence."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * copies
            rows.append(
                (length, first_rank, next_rank[length], first_sequence, copies, offset)
            )
            offset += length * copies
        first_sequence += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_FIELDS)).T
    return pa.table(dict(zip(_PLACEMENT_FIELDS, columns)))
