"""Tests for chat templating, loss masking, turn order validation and round-trip parsing."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from loanatlas.llm.chat import (
    START,
    ChatTemplate,
    check_turn_order,
    format_conversations,
    format_conversation_chunks,
    extract_loss_text,
    parse_turns,
)
from tests.llm.conversations import make_edge_case_turns
from tests.llm.support import get_query_plan
from tests.support import collect_by_key

# All turns in this module are synthetic, including those that imitate control tokens.
BRACKET_TEMPLATE = ChatTemplate(
    "(*",
    "=>",
    "$.",
    (),
    "\\",
    ("bot",),
    True,
    {START: {"bot": START}},
    final_states=(START,),
)


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {name: F.lit(0) for name in ("turns", "segments", "walk", "valid")}
    )


def test_loss_is_applied_only_to_assistant_text(spark, capsys):
    rows = [(1, 9, "assistant", "4</s>"), (1, 2, "user", "2+2")]
    formatted_df = format_conversations(turns(spark, rows))
    [row] = formatted_df.collect()
    assert row.segments == [
        ("<|im_start|>user<|im_sep|>", False),
        ("2+2", False),
        ("<|im_end|>", False),
        ("<|im_start|>assistant<|im_sep|>", False),
        ("4␛6;", True),
        ("<|im_end|>", False),
    ]
    assert (
        row.text == "".join(text for text, _ in row.segments)
        and row.valid
        and row.complete
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(formatted_df, capsys).partition("\n\n")[0]
    )


@pytest.mark.parametrize("block_turns", [2, 100])
def test_turn_order_state_machine_matches_equivalent_regex(spark, block_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}
    role_seqs = [
        "".join(seq)
        for size in range(1, 6)
        for seq in itertools.product(roles, repeat=size)
    ]
    rows = [
        (n, i, roles[r], "")
        for n, role_seq in enumerate(role_seqs)
        for i, r in enumerate(role_seq)
    ]
    checked_df = check_turn_order(turns(spark, rows), block_turns=block_turns)
    actual = collect_by_key(checked_df, "accepted_turns", "valid", "complete")
    for n, role_seq in enumerate(role_seqs):
        accepted_prefix = re.match("s?(u(a[ut])*a?)?", role_seq)[0]
        is_valid = accepted_prefix == role_seq
        assert actual[n] == (
            len(accepted_prefix),
            is_valid,
            is_valid and role_seq[-1] == "a",
        )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_escaping_prevents_turn_injection_via_text_or_role(spark, template):
    markers = [template.turn_start, template.role_end, template.turn_end]
    control_tokens = [*markers, *template.reserved]
    rng = random.Random(1)
    fragments = [
        *control_tokens,
        *(c[:-1] for c in control_tokens),
        *(c[1:] for c in control_tokens),
        *"01;\n🙂",
    ]
    fragments += [
        template.escape_mark,
        f"{template.escape_mark}1;",
        f"{template.escape_mark}0;",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    loss_role = template.learned_roles[0]
    conversations = [
        [
            (rng.choice([loss_role, make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (n, i, *turn)
        for n, conversation in enumerate(conversations)
        for i, turn in enumerate(conversation)
    ]
    result_df = format_conversations(turns(spark, rows), template).select(
        "conv_id",
        "text",
        parse_turns(F.col("text"), template),
        extract_loss_text(F.col("segments"), template),
    )
    suffix = template.turn_end * template.learn_turn_end
    for n, text, parsed_turns, loss_text in result_df.collect():
        assert parsed_turns == conversations[n]
        assert all(
            text.count(token) == 4 * (token in markers) for token in control_tokens
        )
        assert loss_text == "".join(
            content + suffix for role, content in conversations[n] if role == loss_role
        )


def test_edge_case_rows_are_formatted_and_flagged(spark):
    long_text = "word " * 200_000
    rows = [(1, 0, "user", None), (1, 1, "assistant", long_text), (2, 0, None, "who")]
    rows += [(3, 0, "user", "again")] * 2 + [
        (4, None, "assistant", "b"),
        (4, 7, "user", "a"),
    ]
    rows += [(None, 0, "user", "lost"), (5, 0, "user", "tie"), (5, 0, "system", "tie")]
    result_df = format_conversations(turns(spark, rows)).withColumn(
        "read", parse_turns(F.col("text"))
    )
    assert collect_by_key(result_df, "read", "accepted_turns", "valid") == {
        1: ([("user", ""), ("assistant", long_text)], 2, True),
        2: ([("", "who")], 0, False),
        3: ([("user", "again")] * 2, 1, False),
        4: ([("user", "a"), ("assistant", "b")], 1, False),
        5: ([("system", "tie"), ("user", "tie")], 1, False),
        None: ([("user", "lost")], 1, True),
    }
    assert format_conversations(turns(spark, [])).collect() == []


def test_chunks_are_bounded_preserve_exchanges_and_reassemble_losslessly(spark):
    rng, chunk_size = random.Random(2), 500
    rows = [
        (1, 7 * n, ("user", "assistant")[n % 2], "é" * rng.randrange(90))
        for n in range(2000)
    ]
    rows += [(2, 0, "user", "never answered")] * 100 + [(None, None, None, None)]
    rows += [
        (3, None, "assistant", "</s>"),
        (3, -9000, "user", "x" * 3000),
        (3, 5, "user", None),
    ]
    expected = collect_by_key(format_conversations(turns(spark, rows)), "segments")
    chunks_df = format_conversation_chunks(turns(spark, rows), chunk_size).withColumn(
        "read", parse_turns(F.col("text"))
    )
    reassembled = {conv_id: [] for conv_id in expected}
    for chunk in sorted(chunks_df.collect(), key=lambda chunk: chunk.start):
        assert chunk.start == sum(len(text) for text, _ in reassembled[chunk.conv_id])
        assert sum(len(text) for text, _ in chunk.segments[:-3]) < 2 * chunk_size
        assert chunk.conv_id != 1 or (chunk.read[0].role, chunk.read[-1].role) == (
            "user",
            "assistant",
        )
        reassembled[chunk.conv_id] += chunk.segments
    assert reassembled == expected
    assert format_conversation_chunks(turns(spark, []), chunk_size).collect() == []


@pytest.mark.parametrize(
    "settings",
    [{"turn_end": "##"}, {"role_end": "|"}, {"reserved": ("",)}, {"escape_mark": "<"}],
)
def test_rejects_ambiguous_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_sample_data_matches_reference_string_formatting(spark, small_sample):
    sample_df = spark.read.parquet(f"{small_sample}/conversations.parquet")
    rows = [
        *map(tuple, sample_df.collect()),
        *make_edge_case_turns(),
        (-9, 0, "assistant", "</s>␛[INST]"),
    ]
    expected = {}
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1], r[3] or "")
    ):
        role, text = role or "", text or ""
        escaped = (
            text.replace("␛", "␛0;").replace("</s>", "␛6;").replace("[INST]", "␛7;")
        )
        formatted_text, loss_text = expected.get(conv_id, ("", ""))
        formatted_text += f"<|im_start|>{role}<|im_sep|>{escaped}<|im_end|>"
        expected[conv_id] = formatted_text, loss_text + text * (role == "assistant")
    formatted_df = format_conversations(turns(spark, rows))
    examples_df = formatted_df.withColumn(
        "learned", extract_loss_text(F.col("segments"))
    )
    assert collect_by_key(examples_df, "text", "learned") == expected
