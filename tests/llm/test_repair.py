"""Tests conversation repair against an exhaustive role-sequence search, using synthetic turns."""

import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm.chat import format_conversations
from loanatlas.llm.repair import repair_conversations, repair_report, repaired_turns
from loanatlas.llm.viterbi import EditCosts, ViterbiDecoder
from tests.llm.conversations import (
    find_min_cost_repair,
    group_sorted_turns,
    make_edge_case_turns,
    reference_repair_report,
    make_turns_df,
)
from tests.llm.support import get_query_plan
from tests.support import assert_same_rows

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", ""]
FAULTS = [None, None, None, "truncated", "blank", "duplicate"]


def run_repair_audit(rows, costs=EditCosts()):
    decoder = ViterbiDecoder(costs)
    return "".join(decoder.push(role, fault) for role, fault in rows) + decoder.finish()


@pytest.mark.parametrize(
    "initials, audit",
    [
        ("", ""),
        ("s", "D"),
        ("u", "KI"),
        ("a", "IK"),
        ("uu", "KR"),
        ("uua", "KIKK"),
        ("sa", "KIK"),
    ],
)
def test_edits_match_hand_computed_examples(initials, audit):
    assert run_repair_audit([(initial, None) for initial in initials]) == audit


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.tuples(st.sampled_from(ROLES), st.sampled_from(FAULTS)), max_size=14),
    st.just((2, 3, 2, 1))
    | st.tuples(*(st.integers(min_cost, 5) for min_cost in (0, 0, 1, 0))),
)
def test_edits_have_minimum_cost_with_ties_broken_in_ascii_order(rows, costs):
    expected = find_min_cost_repair(
        [(role, "", fault) for role, fault in rows], *costs
    )[1]
    assert run_repair_audit(rows, EditCosts(*costs)) == expected


def test_decoder_emits_edits_incrementally():
    decoder = ViterbiDecoder(EditCosts())
    num_emitted = 0
    for position in range(2000):
        num_emitted += len(decoder.push(("user", "assistant")[position % 2], None))
        assert position - num_emitted < 8


def test_long_unresolved_tie_uses_little_memory_and_is_broken_by_earliest_edit():
    decoder = ViterbiDecoder(EditCosts())
    num_rows = 20_001
    tracemalloc.start()
    emitted_edits = "".join(
        filter(None, (decoder.push("user", None) for _ in range(num_rows)))
    )
    allocated_bytes = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert len(emitted_edits) < 3 and allocated_bytes < 20 * num_rows
    assert emitted_edits + decoder.finish() == "KI" + "KR" * (num_rows // 2)


def test_report_matches_reference_on_random_and_edge_case_conversations(spark):
    rng = random.Random(3)
    texts = [
        *(f"Sentence {n}{suffix}" for n in range(9) for suffix in (".", "? ", "!", "")),
        " ",
        None,
    ]
    rows = [
        (conv_id, rng.choice([None, *range(25)]), rng.choice(ROLES), rng.choice(texts))
        for conv_id in range(200)
        for _ in range(rng.randint(0, 12))
    ]
    rows += make_edge_case_turns()
    report_df = repair_report(
        make_turns_df(spark, rows), spark.range(200).toDF("conv_id")
    )
    assert_same_rows(
        report_df.collect(),
        reference_repair_report(group_sorted_turns(rows, range(200))),
    )
    assert repair_report(make_turns_df(spark, [])).collect() == []


def test_repaired_turns_are_valid_when_pending_rows_spill(spark, capsys):
    rows = [(1, turn, "user", f"Question {turn}?") for turn in range(301)]
    rows += [
        (2, 0, "system", "Be brief."),
        (2, 1, "assistant", "Yes"),
        (2, 2, "user", " "),
    ]
    edits_df = repair_conversations(make_turns_df(spark, rows), queue_bytes=2000)
    assert get_query_plan(edits_df, capsys).count("hashpartitioning") == 1
    repaired = group_sorted_turns(repaired_turns(edits_df).collect())
    assert repaired[2] == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Yes"),
    ]
    assert [text for *_, text in repaired[1]] == [
        "Question 0?",
        "",
        *(r[3] for r in rows[1:301]),
    ]
    assert all(
        row.valid for row in format_conversations(repaired_turns(edits_df)).collect()
    )
