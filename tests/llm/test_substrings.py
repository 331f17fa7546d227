"""Test the FM-index and repeated-substring removal against brute-force n-gram counts."""

import hashlib
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from loanatlas.llm import plans
from loanatlas.llm.anchors import AnchorScheme
from loanatlas.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from loanatlas.llm.substrings import _Search, remove_repeated_substrings
from tests import support
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows


def brute_force(rows, window):
    """Yield each row's ID, its words, and a mask of the words covered by a repeated n-gram."""
    doc_words = [(text or "").encode().split() for _, text in rows]
    doc_ngrams = [list(zip(*(words[n:] for n in range(window)))) for words in doc_words]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = [False] * len(words)
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                removed[start : start + window] = [True] * window
        yield doc_id, words, removed


def join_remaining_words(words, removed):
    return b" ".join(word for word, is_removed in zip(words, removed) if not is_removed)


def assert_equals_brute_force(spark, rows, window, **options):
    expected = []
    for doc_id, words, removed in brute_force(rows, window):
        span_bounds = np.flatnonzero(np.diff([False, *removed, False])).tolist()
        expected.append(
            (
                doc_id,
                len(words),
                sum(removed),
                span_bounds,
                join_remaining_words(words, removed),
            )
        )
    actual = [
        (
            *row[:3],
            [n for span in row.removed for n in span],
            b" ".join(row.text.encode().split()),
        )
        for row in remove_repeated_substrings(
            make_corpus_df(spark, rows), window, **options
        ).collect()
    ]
    assert_same_rows(actual, expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_rank_for_every_symbol_and_position(symbols):
    tree = WaveletTree(np.array(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in range(max(symbols) + 1):
        num_smaller = sum(other < symbol for other in symbols)
        actual = tree.sorted_places(np.full(len(positions), symbol), positions[None])
        assert actual[0].tolist() == [
            num_smaller + symbols[:pos].count(symbol) for pos in positions
        ]


def test_wavelet_tree_is_smaller_for_low_entropy_input():
    rng = np.random.default_rng(1)
    uniform = rng.integers(0, 1024, 500_000)
    skewed = np.where(rng.random(len(uniform)) < 0.9, 0, uniform)
    assert (
        WaveletTree(skewed).nbytes * 3
        < WaveletTree(uniform).nbytes
        < 2.1 * len(uniform)
    )


@pytest.mark.parametrize(
    "depth, alphabet", [(1, 3), (4, 2), (7, 3), (8, 2), (35, 2), (300, 1)]
)
@pytest.mark.parametrize("occurrences", [1, 2, 3])
def test_matching_statistics_equal_brute_force_prefix_lengths(
    depth, alphabet, occurrences
):
    rng = random.Random(depth)

    def sample_symbols(count):
        return rng.choices(range(alphabet + 1), [1] + [40] * alphabet, k=count)

    passage = sample_symbols(150)
    text = [
        *sample_symbols(200),
        *passage,
        *sample_symbols(50),
        *passage[20:],
        SEPARATOR,
    ]
    query = [*sample_symbols(170), *passage, *text[:100]]
    counts = Counter(
        tuple(text[start : start + length])
        for start in range(len(text))
        for length in range(1, min(depth, text.index(SEPARATOR, start) - start) + 1)
    )
    expected = [
        sum(
            counts[tuple(query[start : start + length])] >= occurrences
            for length in range(1, min(depth, len(query) - start) + 1)
        )
        for start in range(len(query))
    ]
    index = FMIndex(np.array(text, np.int32), depth)
    assert index.matching_statistics(np.array(query), occurrences).tolist() == expected


def test_tasks_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['loanatlas'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps(
        _Search(AnchorScheme(35, 12), shard_bytes=1, route_stretches=1)
    )
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_removes_both_occurrences_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a\tb c  d\nkept, too"),
        (2, " first\n\nb c d"),
        (3, "B c d"),
        (4, "x y x y x"),
    ]
    result = support.collect_by_key(
        remove_repeated_substrings(make_corpus_df(spark, rows), 3), "text"
    )
    assert result == {1: "a\tkept, too", 2: " first\n\n", 3: "B c d", 4: ""}


def test_edge_cases_long_words_and_exact_threshold(spark):
    shared = generate_text("shared", 35)
    short = generate_text("short", 34)
    blob = "y" * 200
    texts = [
        f"{generate_text(1, 50)} {shared} {generate_text(2, 9)} {short}",
        f"{short} {generate_text(3, 5)}\n{shared.replace(' ', '\x0b \t')}",
        f"{generate_text(4, 20)} {blob} {generate_text(5, 20)}",
        f"{generate_text(4, 20)} {blob} {generate_text(5, 19)} end",
        f"{generate_text(4, 20)} {blob[:99]}z{blob[100:]} {generate_text(5, 20)}",
        "same " * 35,
        "echo " * 36,
        "tick tock " * 30_000,
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], 35
    )
    assert remove_repeated_substrings(make_corpus_df(spark, [])).collect() == []


@pytest.mark.parametrize("window, route_stretches", [(1, 4), (6, 2), (12, 20)])
def test_small_shards_and_hot_anchors_match_brute_force(spark, window, route_stretches):
    rng = random.Random(window)
    template = generate_text("template", 60).split()
    noise = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(40)]
    near_duplicates = [
        " ".join(
            word if rng.random() < 0.95 else f"w{rng.randint(0, 9)}"
            for word in template
        )
        for _ in range(60)
    ]
    rows = list(
        enumerate([*noise, *near_duplicates, *[generate_text("hot", 40)] * 50, "alone"])
    )
    assert_equals_brute_force(
        spark, rows, window, shard_bytes=600, route_stretches=route_stretches
    )


def test_report_matches_brute_force_and_reuses_exchange(
    spark, sample_documents, tmp_path, capsys
):
    rows = [*sample_documents, *make_edge_case_documents()]
    expected = [
        (
            doc_id,
            len(words),
            sum(removed),
            hashlib.sha256(join_remaining_words(words, removed)).hexdigest(),
        )
        for doc_id, words, removed in brute_force(rows, 35)
    ]
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = plans.repeated_substrings(spark, write_corpus(tmp_path, rows))
        assert_same_rows(report_df.collect(), expected)
    assert "ReusedExchange" in get_query_plan(report_df, capsys)
