"""Test that shard sizes are exact and the shuffle is uniform and reproducible."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from loanatlas.llm import plans
from loanatlas.llm.sharding import (
    CommunicationMatrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, collect_by_key


def assert_exact_slots(rows, num_shards):
    expected = [(n % num_shards, n // num_shards) for n in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    sizes = (3, 0, 5, 2)
    trials = 6000
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, np.array(sizes), 4)) for _ in range(trials)
    )
    for counts, observed in frequencies.items():
        expected = trials * math.prod(map(math.comb, sizes, counts)) / math.comb(10, 4)
        assert sum(counts) == 4 and abs(observed - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_matrix_rows_have_exact_marginals(scale):
    sources = np.array([7, 0, 30, 1, 12]) * scale
    targets = np.array([[13, 12], [25, 0]]) * scale
    matrix = np.array(
        [CommunicationMatrix(sources, targets, 3).row(n) for n in range(5)]
    )
    assert matrix.min() >= 0 and np.array_equal(matrix.sum(axis=1), sources)
    assert np.array_equal(matrix.sum(axis=0), targets.ravel())


def test_shuffle_is_uncorrelated_with_input_order_and_determined_by_seed(spark):
    def get_assignments(num_partitions, seed):
        df = spark.range(6001, numPartitions=num_partitions)
        return collect_by_key(shuffle_into_shards(df, 3, seed), "shard", "slot")

    baseline = get_assignments(2, seed=1)
    shards, slots = np.array([baseline[n] for n in range(6001)]).T
    assert baseline == get_assignments(5, seed=1) != get_assignments(2, seed=2)
    assert np.bincount(shards).tolist() == [2001, 2000, 2000]
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(1 / 3, abs=0.03)
    assert abs(np.corrcoef(slots, np.arange(6001))[0, 1]) < 0.05
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.05


@pytest.mark.parametrize("shards", [1, 5, 100])
def test_edge_case_documents_get_unique_slots(spark, shards):
    documents_df = make_corpus_df(spark, make_edge_case_documents()).selectExpr(
        "*", "1 AS slot"
    )
    sharded_df = shuffle_into_shards(documents_df, shards)
    rows = sharded_df.collect()
    assert_exact_slots(rows, shards)
    assert_same_rows([row[:2] for row in rows], make_edge_case_documents())
    assert_preserves_extra_columns(sharded_df)


def test_empty_table(spark):
    assert shuffle_into_shards(make_corpus_df(spark, []), 8).collect() == []


def test_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(50), 2), str(tmp_path / "out"), rows_per_file=10
    )
    [file] = tmp_path.glob("out/shard=1/file_number=2/*.parquet")
    assert pq.ParquetFile(file).read()["slot"].to_pylist() == [20, 21, 22, 23, 24]


def test_shard_manifest_on_sample(spark, small_sample, sample_documents):
    rows = plans.shard_manifest(spark, small_sample).collect()
    assert_exact_slots(rows, 8)
    encoded = [(doc_id, text.encode()) for doc_id, text in sample_documents]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_same_rows([row[:4] for row in rows], expected)
