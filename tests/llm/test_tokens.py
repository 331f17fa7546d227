"""Test that vectorized BPE produces the same token IDs as the `tokenizers` library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanatlas.llm import plans, ragged
from loanatlas.llm.bpe import BytePairEncoder
from loanatlas.llm.tokens import count_tokens
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"'''  \n\t\r\x00\x1c\x85\xa0 　stmdrevlSa1²٣!.é漢🙂́",
    *(
        "'s",
        "'ll",
        "'re",
        "aaa",
        "the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        "...",
        "  ",
    ),
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return BytePairEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def assert_same_ids(encoder, library_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library_ids(text), ascii(text[:200])
    assert np.array_equal(encoder.count(pa.array(texts, pa.string())), np.diff(offsets))


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=4))
def test_arbitrary_text_batches(encoder, library_ids, texts):
    assert_same_ids(encoder, library_ids, texts)


def test_contractions_whitespace_and_special_tokens(encoder, library_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_same_ids(encoder, library_ids, texts)


def test_wide_range_of_unicode_characters(encoder, library_ids):
    code_points = [cp for cp in range(0, 0x32000, 13) if not 0xD800 <= cp < 0xE000]
    assert_same_ids(
        encoder, library_ids, [f"a{c} {c}1{c}'s  {c}" for c in map(chr, code_points)]
    )


def test_very_long_words_and_runs(encoder, library_ids):
    word = "".join(random.Random(2).choices("etaoinshr", k=20_000))
    assert_same_ids(
        encoder, library_ids, [word, "a" * 100_001, " " * 9999 + "x", "-=" * 7001]
    )


def test_map_slices_preserves_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(ragged, "SLICE_BYTES", 4)
    texts = pa.array(["", "abcdefghij", "k", "", "lm", "nopq", ""])
    assert ragged.map_slices(lambda batch: batch, texts) == texts
    assert (
        max(ragged.map_slices(lambda batch: pa.array([len(batch)]), texts).to_pylist())
        < 4
    )


def test_edge_case_documents_and_empty_table(spark, tokenizer_file, library_ids):
    documents_df = make_corpus_df(spark, make_edge_case_documents()).selectExpr(
        "*", "'stale' AS n_tokens"
    )
    counts_df = count_tokens(documents_df, tokenizer_file)
    expected = [
        (doc_id, len(library_ids(text))) for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens").collect(), expected)
    assert_preserves_extra_columns(counts_df)
    assert count_tokens(make_corpus_df(spark, []), tokenizer_file).collect() == []


def test_counts_sample_tokens_without_shuffle(
    spark, small_sample, sample_documents, library_ids, capsys
):
    counts = [
        (i, len(text.encode()), len(library_ids(text))) for i, text in sample_documents
    ]
    report_df = plans.token_counts(spark, small_sample)
    assert_same_rows(report_df.collect(), [(*row, row[2] > 512) for row in counts])
    assert "Exchange" not in get_query_plan(report_df, capsys)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_corpus_df(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        )
