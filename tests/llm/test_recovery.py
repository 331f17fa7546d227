"""Tests that operators that reference rows by position recover from lost shuffle output."""

import pytest

from loanatlas.llm.packing import pack
from loanatlas.llm.repeats import remove_repeated_passages
from loanatlas.llm.sharding import shuffle_into_shards
from loanatlas.llm.substrings import remove_repeated_substrings
from tests.llm.support import make_corpus_df, generate_text
from tests.support import assert_same_rows, settings

OPERATORS = {
    "repeats": lambda df: remove_repeated_passages(df, block_bytes=4000),
    "substrings": lambda df: remove_repeated_substrings(df, 12, route_stretches=20),
    "sharding": lambda df: shuffle_into_shards(df, 3),
    "packing": lambda df: pack(
        df.selectExpr("doc_id", "length(text) % 7 + 1 AS length"), 16
    ),
}


def drop_half_of_map_outputs(jvm_context, shuffle_ids):
    """Unregister half of each shuffle's map outputs to simulate executor loss."""
    tracker = jvm_context.env().mapOutputTracker()
    block_manager = jvm_context.env().blockManager()
    registered_ids = list(filter(tracker.containsShuffle, shuffle_ids))
    initial_output_count = sum(map(tracker.getNumAvailableOutputs, registered_ids))
    for shuffle_id in registered_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, block_manager.shuffleServerId()
            )
    assert (
        sum(map(tracker.getNumAvailableOutputs, registered_ids)) < initial_output_count
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_recomputing_lost_map_outputs(spark, name):
    rows = [
        (n % 250, f"{generate_text(n % 7, 15)} {generate_text(n % 50, 10)}")
        for n in range(300)
    ]
    jvm_context = spark.sparkContext._jsc.sc()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = OPERATORS[name](
            make_corpus_df(spark, rows).select("doc_id", "text")
        )
        first_shuffle_id = jvm_context.newShuffleId()
        baseline_rows = result_df.collect()
        drop_half_of_map_outputs(
            jvm_context, range(first_shuffle_id, jvm_context.newShuffleId())
        )
        assert_same_rows(result_df.collect(), baseline_rows)
    assert len(baseline_rows) == len(rows)
