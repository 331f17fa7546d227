"""Test repeated-passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm import plans
from loanatlas.llm.parcels import MessageRouter
from loanatlas.llm.prefix_free import PrefixFreeParser
from loanatlas.llm.ragged import texts_to_buffers
from loanatlas.llm.repeats import (
    HOT_TRIGGER_THRESHOLD,
    _DeduplicationSteps,
    remove_repeated_passages,
)
from tests.llm.support import make_corpus_df, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_by_key


def brute_force(rows, width):
    texts = [
        (2**63 - 1 if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    first_seen, results = {}, []
    for rank, doc_id, data in sorted(texts, key=lambda text: text[0]):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen.setdefault(data[start : start + width], rank) < rank:
                removed_mask[start : start + width] = b"x" * width
        kept = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                kept,
                [run.span() for run in re.finditer(b"x+", removed_mask)],
            )
        )
    return results


def assert_exact(spark, rows, width=50, **options):
    result = remove_repeated_passages(
        make_corpus_df(spark, rows), width, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), [tuple(s) for s in r.removed])
        for r in result
    ]
    assert_same_rows(actual, brute_force(rows, width))


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.text("ab\x00", min_size=20, max_size=90), min_size=1),
    st.integers(8, 20),
)
def test_prefix_free_parse_sorts_all_windows(texts, width):
    parser = PrefixFreeParser(width)
    data, offsets = texts_to_buffers(pa.array(texts))
    phrases = parser.phrases(data, offsets)
    phrase_idx, lead, is_run_start = parser.corpus_order(parser.spell(data, phrases))
    ordered = [
        data[start : start + width].tobytes()
        for start in phrases["at"][phrase_idx] - lead
    ]
    all_windows = [
        t[i : i + width].encode() for t in texts for i in range(len(t) - width + 1)
    ]
    assert ordered == sorted(all_windows)
    assert np.array_equal(
        is_run_start[1:], [a != b for a, b in zip(ordered, ordered[1:])]
    )


def test_removal_requires_50_byte_match_in_earlier_document(spark):
    passage = generate_text(1, 40).replace("é", "e")
    rows = [
        (1, passage[:100]),
        (2, f"<{passage[:49]}>"),
        (3, f"[{passage[:50]}|{passage[20:90]}]"),
        (4, passage[100:130]),
        (5, passage[130:160]),
        (6, passage[100:160] * 2),
    ]
    result = {
        r.doc_id: r
        for r in remove_repeated_passages(make_corpus_df(spark, rows)).collect()
    }
    assert result[3].kept == b"[|]" and result[3].removed == [(1, 51), (52, 122)]
    assert not any(result[doc_id].removed for doc_id in (1, 2, 4, 5, 6))


def test_whole_characters_preserves_partially_matched_characters(spark):
    # In UTF-8, "é" and "©" share their last byte, and the two emoji share their leading bytes.
    passage = generate_text(2, 30)
    rows = [(1, f"é{passage}🙂"), (2, f"©{passage}🙃"), (3, f"{passage}🙂"), (4, None)]
    assert brute_force(rows, 50)[1][2] == b"\xc2\x83"
    result_df = remove_repeated_passages(
        make_corpus_df(spark, rows), whole_characters=True
    )
    size = len(passage.encode())
    assert collect_by_key(result_df, "kept", "removed") == {
        1: (rows[0][1], []),
        2: ("©🙃", [(2, 2 + size)]),
        3: ("", [(0, size + 4)]),
        4: ("", []),
    }


def test_edge_case_documents(spark):
    assert_exact(
        spark,
        [
            *make_edge_case_documents(),
            (None, "x" * 60),
            (None, generate_text("twice", 20)),
        ],
    )


@pytest.mark.parametrize(
    "width, crowded, fan_out", [(50, 4096, 3), (50, 3, 99), (131, 6, 99)]
)
def test_repetitive_texts_with_hot_triggers_and_relay_routing(
    spark, width, crowded, fan_out
):
    rng = random.Random(width)
    common = generate_text("common", 60)
    parts = [
        common,
        common[:70],
        common[33:190],
        "ab" * 80,
        "a" * 140,
        "é" * 31,
        "\x00" * 52,
    ]
    samples = (
        rng.choices([*parts, generate_text(n, 4), "b"], k=rng.randrange(5))
        for n in range(150)
    )
    rows = [(rng.randrange(200), "".join(fragments)) for fragments in samples]
    assert_exact(
        spark, rows, width, block_bytes=3000, crowded_trigger=crowded, fan_out=fan_out
    )


def test_chunking_does_not_change_whole_characters_output(spark):
    rows = [
        (1, "é" + "🙂é" * 90),
        (2, "©" + "🙂é" * 200 + "🙃" + "🙂é" * 9 + "🙃"),
        (2, "short"),
    ]
    unchunked_df, chunked_df = (
        remove_repeated_passages(
            make_corpus_df(spark, rows), whole_characters=True, block_bytes=size
        )
        for size in (1 << 20, 500)
    )
    assert_same_rows(chunked_df.collect(), unchunked_df.collect())


@pytest.mark.parametrize(
    "copies, text",
    [(4200, generate_text("copy", 100)), (3, "tick tock " * 99_000)],
    ids=["many", "long"],
)
def test_repetitive_block_uses_bounded_memory(copies, text):
    steps = _DeduplicationSteps(
        PrefixFreeParser(50),
        MessageRouter(1),
        HOT_TRIGGER_THRESHOLD,
        whole_characters=False,
    )
    chunk_columns = {
        "whole": pa.nulls(copies, pa.binary()),
        "origin": pa.nulls(copies, pa.int64()),
    }
    doc_columns = {
        "doc_id": range(copies),
        "text": [text.encode()] * copies,
        "block": [0] * copies,
    }
    block = pa.table(doc_columns | chunk_columns)
    recurring = steps.find_recurring(steps.report_triggers(block))
    tracemalloc.start()
    messages = steps.send_phrases(block, recurring)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        peak_bytes < 40 * block["text"].nbytes
        and sum(messages["records"].to_pylist()) < 800
    )


def test_block_with_trigger_at_every_byte_uses_bounded_memory():
    size = 1 << 20
    steps = _DeduplicationSteps(
        PrefixFreeParser(50),
        MessageRouter(1),
        HOT_TRIGGER_THRESHOLD,
        whole_characters=False,
    )
    chunk_columns = {
        "whole": pa.nulls(3, pa.binary()),
        "origin": pa.nulls(3, pa.int64()),
    }
    block = pa.table(
        {"doc_id": range(3), "text": [b"a" * size] * 3, "block": [0] * 3}
        | chunk_columns
    )
    tracemalloc.start()
    recurring = steps.find_recurring(steps.report_triggers(block))
    matches = steps.sort_suffixes(steps.send_phrases(block, recurring))
    is_final = pa.array([False] * len(recurring) + [True] * len(matches))
    deduplicated = steps.cut(
        block, pa.concat_tables([recurring, matches]).append_column("final", is_final)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert deduplicated["kept"].to_pylist() == [b"a" * size, b"", b""]
    assert peak_bytes < 70 * block["text"].nbytes


def test_empty_table_and_null_or_empty_text(spark):
    assert_exact(spark, [])
    assert_exact(spark, [(1, None), (2, "")])


def test_sample_report_matches_brute_force(spark, small_sample, sample_documents):
    expected = [
        (doc_id, size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, size, kept, spans in brute_force(sample_documents, 50)
    ]
    assert_same_rows(plans.repeated_passages(spark, small_sample).collect(), expected)
