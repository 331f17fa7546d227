"""Tests that indexed phrase search and decontamination match a brute-force scan."""

import hashlib
import random
import re

import pytest

from loanatlas.llm import phrase_index, plans, plans_sql
from loanatlas.llm.decontamination import drop_contaminated, flag_contamination
from loanatlas.llm.phrase_index import PhraseIndex
from tests.llm.support import (
    assert_preserves_extra_columns,
    assert_matches_sql,
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, settings


def scan(tokenized_docs, phrases, slop):
    for phrase_id, terms in enumerate(phrases):
        for doc_id, words in enumerate(tokenized_docs):
            for start in range(len(words)):
                windows = [
                    words[start + i : start + i + slop + 1] for i in range(len(terms))
                ]
                if terms and all(
                    term in window for term, window in zip(terms, windows)
                ):
                    offsets = [
                        window.index(term) for term, window in zip(terms, windows)
                    ]
                    end = (
                        start + max(i + offset for i, offset in enumerate(offsets)) + 1
                    )
                    if min(offsets) == 0:
                        yield phrase_id, doc_id, start, end, max(offsets) == 0


@pytest.mark.parametrize("slop, broadcast_bytes", [(0, -1), (2, 1 << 20)])
def test_phrase_and_proximity_search_on_persisted_index(
    spark, tmp_path, slop, broadcast_bytes
):
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcde", [9, 5, 3, 1, 1], k=rng.randrange(40)) for _ in range(30)
    ]
    phrases = [rng.choices("abcdef", [5, 5, 3, 2, 2, 1], k=n % 6) for n in range(30)]
    documents_df = make_corpus_df(spark, list(enumerate(map(" ".join, tokenized_docs))))
    PhraseIndex.build(documents_df, str(tmp_path), sort_terms=slop == 0)
    persisted_index = PhraseIndex.open(spark, str(tmp_path))
    index = PhraseIndex(
        persisted_index.postings, persisted_index.lexicon, broadcast_bytes
    )
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = index.find(phrases_df, slop).select(
            "phrase_id", "doc.doc_id", "start", "end", "exact"
        )
        assert_same_rows(matches_df.collect(), scan(tokenized_docs, phrases, slop))


def test_skewed_posting_list_is_split_when_broadcast_is_disabled(
    spark, monkeypatch, capsys
):
    texts = [" the ".join(generate_text(n, 200).split()) for n in range(200)]
    base_index = PhraseIndex.build(
        make_corpus_df(spark, list(enumerate(texts))).repartition(8)
    )
    index = PhraseIndex(base_index.postings, base_index.lexicon, broadcast_bytes=-1)
    phrases = [["the", "the"], texts[0].split()[:3]]
    phrases_df = spark.createDataFrame(
        enumerate(phrases), "phrase_id long, terms array<string>"
    )
    skew_join_counts = []
    original_write_through = phrase_index.write_through

    def record_skew_joins(df):
        df.collect()
        skew_join_counts.append(
            get_query_plan(df, capsys)
            .partition("== Initial Plan ==")[0]
            .count("skew=true")
        )
        return original_write_through(df)

    monkeypatch.setattr(phrase_index, "write_through", record_skew_joins)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        matches_df = record_skew_joins(index.find(phrases_df)).select(
            "phrase_id", "doc.doc_id", "start", "end", "exact"
        )
    tokenized_docs = [text.replace(".", "").split() for text in texts]
    assert_same_rows(matches_df.collect(), scan(tokenized_docs, phrases, 0))
    # Two joins on the term generate candidates, and one verifies them.
    assert skew_join_counts[-2] >= 2 and skew_join_counts[-1] >= 1, skew_join_counts


def test_report_handles_ngram_windows_short_items_and_edge_cases(spark, tmp_path):
    item_words = [f"w{n}" for n in range(15)]
    benchmark = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:10])),
        (9, "École rouge"),
        (3, None),
    ]
    benchmark += [
        (4, "?!"),
        (None, generate_text("unnamed", 12)),
        *[(5, generate_text("twice", 11))] * 2,
    ]
    documents = [
        (1, "Say: " + ",\n".join(item_words).upper() + " end"),
        (2, " ".join(item_words[:9] + ["gap"] + item_words[9:])),
        (3, " ".join(item_words[2:12] * 2)),
        (4, "L'École ROUGE, l'école rouge"),
        *make_edge_case_documents(),
    ]
    folder = write_corpus(tmp_path, documents, benchmark)
    report_df = plans.contamination_report(spark, folder)
    expected = {1: (17, 15, 2), 2: (16, 0, 0), 3: (20, 20, 1), 4: (6, 2, 1)}
    assert (
        collect_by_key(
            report_df.filter("doc_id BETWEEN 1 AND 4"), "n_words", "n_hit", "n_items"
        )
        == expected
    )
    assert_matches_sql(report_df, folder, plans_sql.CONTAMINATION_REPORT)


def test_report_matches_brute_force_sliding_window_scan(spark, tmp_path):
    def make_random_text(num_words):
        return "".join(
            rng.choices(["a ", "A-", "b, ", "é\n", "É "], [9, 9, 4, 1, 1], k=num_words)
        )

    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())

    rng, expected = random.Random(4), []
    documents = [(n, make_random_text(n)) for n in range(60)]
    benchmark = [(n, make_random_text(n)) for n in range(5, 17)]
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for item_id, item_text in benchmark:
            for offset in range(max(len(tokenize(item_text)) - 9, 1)):
                window = tokenize(item_text)[offset : offset + 10]
                for start in range(len(words)):
                    if words[start : start + len(window)] == window:
                        hit_positions.update(range(start, start + len(window)))
                        item_ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert 5 < sum(row[-1] for row in expected) < 58
    report_df = plans.contamination_report(
        spark, write_corpus(tmp_path, documents, benchmark)
    )
    assert_same_rows(report_df.collect(), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    benchmark_df = make_corpus_df(spark, [(1, generate_text("same id", 10))], "item_id")
    clean_df = drop_contaminated(
        make_corpus_df(spark, make_edge_case_documents()), benchmark_df
    )
    expected = [
        row
        for row in make_edge_case_documents()
        if row[1] != generate_text("same id", 30)
    ]
    assert_same_rows(clean_df.select("doc_id", "text").collect(), expected)
    assert_preserves_extra_columns(clean_df)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    flagged_df = flag_contamination(
        make_corpus_df(spark, [(1, "a b")]), make_corpus_df(spark, [], "item_id")
    )
    assert flagged_df.select("n_hit", "item_ids").collect() == [(0, [])]
    assert_preserves_extra_columns(flagged_df)
    assert flag_contamination(
        make_corpus_df(spark, []), make_corpus_df(spark, [(1, "a")], "item_id")
    ).isEmpty()


def test_report_matches_sql_on_sample_data(spark, sample):
    report_df = plans.contamination_report(spark, sample)
    assert not report_df.filter("contaminated").isEmpty()
    assert_matches_sql(report_df, sample, plans_sql.CONTAMINATION_REPORT)
