"""Tests that sequence packing preserves all tokens, respects capacity and is near-optimal."""

import math
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanatlas.llm import plans
from loanatlas.llm.configurations import Knapsack, plan_sequences, solve_relaxation
from loanatlas.llm.packing import assemble_sequences, tokenize_and_split, pack
from loanatlas.llm.tokens import count_tokens
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows


def split_into_chunks(token_ids, capacity):
    ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    return [
        (n, max(end - capacity, 0), token_ids[:end][-capacity:])
        for n, end in enumerate(ends)
    ]


def assert_gapless(rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def min_sequence_count(lengths, capacity, remaining_capacities=()):
    if not lengths:
        return len(remaining_capacities)
    length, *rest = lengths
    next_states = {tuple(sorted((*remaining_capacities, capacity - length)))}
    for n, remaining in enumerate(remaining_capacities):
        if remaining >= length:
            next_states.add(
                tuple(
                    sorted(
                        (
                            *remaining_capacities[:n],
                            remaining - length,
                            *remaining_capacities[n + 1 :],
                        )
                    )
                )
            )
    return min(min_sequence_count(rest, capacity, state) for state in next_states)


def test_knapsack_matches_reference_recurrence():
    rng = np.random.default_rng(0)
    for size in range(1, 120):
        weights = rng.random(size) * np.arange(size) * (rng.random(size) < 0.3)
        best_values, knapsack = [0.0], Knapsack(weights)
        for capacity in range(1, size):
            best_values.append(
                max(
                    weights[n] + best_values[capacity - n]
                    for n in range(1, capacity + 1)
                )
            )
        selected_lengths = knapsack.fill(size - 1)
        assert np.allclose(knapsack.values, best_values)
        assert sum(selected_lengths) < size and weights[
            selected_lengths
        ].sum() == pytest.approx(best_values[-1])


def test_small_plans_are_between_dual_bound_and_optimum_plus_one():
    rng = np.random.default_rng(1)
    for capacity in (1, 2, *range(9, 40)):
        lengths = rng.integers(1, capacity + 1, 8).tolist()
        histogram = np.bincount(lengths, minlength=capacity + 1)
        optimum = min_sequence_count(lengths, capacity)
        assert solve_relaxation(histogram).bound - 1e-9 <= optimum
        assert optimum <= plan_sequences(histogram).total() <= optimum + 1


def test_plan_finds_perfect_packing_that_best_fit_misses():
    # On this input, best-fit packing uses 11 sequences for every 9 in the optimal plan.
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**9
    assert plan_sequences(histogram) == {
        (51, 26, 23): 6 * 10**9,
        (27, 27, 23, 23): 3 * 10**9,
    }


@pytest.mark.parametrize("scale", [1, 10**6])
def test_plan_without_short_chunks_matches_histogram_and_is_near_optimal(scale):
    lengths = np.random.default_rng(2).normal(85, 18, 50_000).astype(int).clip(1, 256)
    histogram = np.bincount(lengths, minlength=257) * scale
    plan = plan_sequences(histogram)
    planned_histogram = sum(
        count * np.bincount(pattern, minlength=257) for pattern, count in plan.items()
    )
    assert np.array_equal(planned_histogram, histogram) and max(map(sum, plan)) <= 256
    assert plan.total() <= 1.002 * scale * lengths.sum() / 256


def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_file, library_ids
):
    rows = [
        *make_edge_case_documents(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    packed_df = pack(
        tokenize_and_split(make_corpus_df(spark, rows), tokenizer_file, 64, end_id=2),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    packed_rows, actual = packed_df.collect(), []
    assert_gapless(packed_rows, 64)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        token_ids = np.frombuffer(sequence.ids, "<u4")[row.offset :][
            : row.length
        ].tolist()
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
        actual.append((row.doc_id, row.piece, row.start, token_ids))
    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in split_into_chunks([*library_ids(text), 2], 64)
    ]
    assert_same_rows(actual, expected)


def test_long_text_chunking_time_is_comparable_to_token_counting(spark, tokenizer_file):
    def time_column_sum(df, column):
        start_time = time.perf_counter()
        return df.groupBy().sum(column).first()[0], time.perf_counter() - start_time

    corpus_df = make_corpus_df(spark, [(1, "made up " * 1_000_000)])
    num_tokens, count_seconds = time_column_sum(
        count_tokens(corpus_df, tokenizer_file), "n_tokens"
    )
    total_length, split_seconds = time_column_sum(
        tokenize_and_split(corpus_df, tokenizer_file, 32, end_id=2), "length"
    )
    assert total_length == num_tokens + 1 and split_seconds < 3 * count_seconds + 5


def test_handles_skewed_lengths_and_preserves_extra_columns(spark):
    chunks_df = make_corpus_df(spark, [(n, None) for n in range(900)])
    packed_df = pack(
        chunks_df.selectExpr("*", "int(IF(doc_id < 600, 3, 4)) AS length"), 10
    )
    assert assert_gapless(packed_df.collect(), 10) == 300
    assert_preserves_extra_columns(packed_df)


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack(spark.sql(f"SELECT {length} AS length"), 10)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        pack(
            plans.training_pieces(make_corpus_df(spark, []), tokenizer_file), 8
        ).collect()
        == []
    )


def test_sample_manifest_is_complete_and_near_optimal(
    spark, small_sample, sample_documents, library_ids
):
    rows = plans.packing_manifest(spark, small_sample).collect()
    expected = Counter(
        (
            doc_id,
            chunk_index,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc_id, text in sample_documents
        for chunk_index, start, token_ids in split_into_chunks(
            [*library_ids(text), 2], 1024
        )
    )
    assert Counter(row[:5] for row in rows) == expected
    lower_bound = solve_relaxation(
        np.bincount([row.length for row in rows], minlength=1025)
    ).bound
    assert assert_gapless(rows, 1024) <= math.ceil(lower_bound) + 1
