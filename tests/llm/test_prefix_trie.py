"""Tests the prefix trie and its queue against in-memory references, using synthetic turns."""

import heapq
import random

import pytest

from loanatlas.llm import prefix_trie as trie_module
from loanatlas.llm.prefix_trie import TrieLimits, build_prefix_trie, trie_report
from loanatlas.llm.spilling import SpillingQueue
from tests.llm.conversations import (
    group_sorted_turns,
    make_edge_case_turns,
    reference_trie_report,
    sha256,
    make_turns_df,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("memory_bytes", [1, 3000])
def test_queue_spills_preserves_order_and_cleans_up_files(tmp_path, memory_bytes):
    rng, reference_heap = random.Random(1), []
    with SpillingQueue(f"file:{tmp_path}", memory_bytes) as queue:
        for step in range(3000):
            if step < 1500 and (not reference_heap or rng.random() < 0.7):
                entry = (rng.randrange(200), rng.choice("ab"))
                queue.push(entry)
                heapq.heappush(reference_heap, entry)
            elif reference_heap:
                assert queue.peek() == queue.pop() == heapq.heappop(reference_heap)
        assert not queue and queue.spills > 10
    assert not list(tmp_path.iterdir())


def test_trie_matches_hand_computed_example(spark):
    rows = [
        *[(conv_id, 0, "user", "Hi") for conv_id in (2, 3, 10, 11)],
        *[(conv_id, 1, "assistant", "Héllo") for conv_id in (2, 10)],
        (3, 5, "assistant", "Yes?"),
        (4, 0, "system", "Hi"),
    ]
    conv_ids_df = spark.createDataFrame([(1,), (2,)], "conv_id long")
    expected = [
        (1, 0, None, 6, 2, 3, 12, sha256("1")),
        (2, 1, 1, 4, 2, 2, 12, sha256("11")),
        (2, 2, 2, 2, 0, 1, 6, sha256("2,10")),
        (3, 2, 2, 1, 0, 1, 0, sha256("3")),
        (4, 1, 1, 1, 0, 1, 0, sha256("4")),
    ]
    trie = build_prefix_trie(make_turns_df(spark, rows), conv_ids_df)
    assert_same_rows(trie_report(trie).collect(), expected)


def test_trie_matches_reference_with_small_shard_block_and_queue_limits(
    spark, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (conv_id, turn, "user", rng.choice(["yes", "yes", "yes", "no", "perhaps"]))
        for conv_id in range(150)
        for turn in range(rng.randint(1, 9))
    ]
    rows += [
        (conv_id, turn, "user", "copy")
        for conv_id in range(200, 290)
        for turn in range(3)
    ]
    rows += [
        (conv_id, turn, "user", "on")
        for conv_id in (300, 340)
        for turn in range(conv_id)
    ]
    rows += make_edge_case_turns()
    captured_dfs = []
    original_fn = trie_module._with_subtree_totals
    monkeypatch.setattr(
        trie_module,
        "_with_subtree_totals",
        lambda *args: captured_dfs.append(args[0]) or original_fn(*args),
    )
    limits = TrieLimits(
        shard_conversations=4, shard_levels=6, block_rows=25, queue_bytes=500
    )
    report_df = trie_report(
        build_prefix_trie(make_turns_df(spark, rows), limits=limits)
    )
    assert_same_rows(
        report_df.collect(), reference_trie_report(group_sorted_turns(rows))
    )
    assert captured_dfs[0].groupBy("shard").count().filter("count > 4 * 6").isEmpty()


def test_no_single_task_traverses_all_shard_roots(spark, monkeypatch):
    rows = [(n, 0, "user", f"opening {n // 4}") for n in range(400)]
    rows += [(n, 1, "assistant", f"answer {n % 3}") for n in range(400)]
    rows += [(None, turn, "user", "endless") for turn in range(500)]
    captured_dfs = []
    original_fn = trie_module._time_forward

    def spy_time_forward(nodes_df, *args, **kwargs):
        captured_dfs.append(nodes_df)
        return original_fn(nodes_df, *args, **kwargs)

    monkeypatch.setattr(trie_module, "_time_forward", spy_time_forward)
    limits = TrieLimits(shard_conversations=4, shard_levels=8)
    report_df = trie_report(
        build_prefix_trie(make_turns_df(spark, rows), limits=limits)
    )
    assert_same_rows(
        report_df.collect(), reference_trie_report(group_sorted_turns(rows))
    )
    for nodes_df in captured_dfs:
        assert nodes_df.groupBy("shard").count().filter("count > 4 * 8").isEmpty()


def test_empty_conversations_yield_only_root_and_empty_input_yields_no_rows(spark):
    empty_df = make_turns_df(spark, [])
    assert trie_report(build_prefix_trie(empty_df)).collect() == []
    root_only_df = trie_report(
        build_prefix_trie(empty_df, spark.range(9, 11).toDF("conv_id"))
    )
    assert root_only_df.collect() == [(9, 0, None, 2, 0, 1, 0, sha256("9,10"))]
