"""Tests that quality filters drop bad lines and heavily filtered documents but keep clean text."""

import random
import re
from collections import Counter

from loanatlas.llm import plans, plans_sql
from loanatlas.llm.quality import assess_quality, keep_clean_text
from tests.llm.support import (
    assert_preserves_extra_columns,
    assert_matches_sql,
    make_corpus_df,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key

# Synthetic low-quality lines, each mapped to the rule it violates.
BAD_LINES = {
    "Home | About us | Contact": "navigation",
    "Shop > Shoes > Boots.": "navigation",
    "We use cookies to improve this site.": "boilerplate",
    "cheap shoes boots sandals": "punctuation",
    "BUY!! NOW!! it$$$ is### good.": "punctuation",
}


def test_removes_bad_lines_and_rejects_heavily_filtered_documents(spark):
    clean_lines = [
        generate_text(1, 60),
        "",
        "Is 3 > 2 in the first case, and is 5 > 4 in the second? Yes!!",
    ]
    rows = [
        (1, "\n".join([*BAD_LINES, *clean_lines])),
        (2, "\n".join([*BAD_LINES, generate_text(2, 20)])),
    ]
    actual = collect_by_key(
        assess_quality(make_corpus_df(spark, rows)),
        "removed_lines",
        "base_failed",
        "kept",
    )
    failures = list(enumerate(BAD_LINES.values()))
    assert actual == {1: (failures, False, True), 2: (failures, False, False)}
    corpus_df = make_corpus_df(spark, rows).selectExpr("*", "'own' AS kept")
    cleaned_df = keep_clean_text(corpus_df)
    assert collect_by_key(cleaned_df, "text", "kept") == {
        1: ("\n".join(clean_lines), "own")
    }
    assert cleaned_df.columns == corpus_df.columns


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c d e f X a b c d e f"),
        (2, "é#\n \n \né#\n<é#>\né#"),
        (3, "o o o o o o"),
        (4, f"a b c d e {generate_text(1, 40)} a b c d e"),
        (5, f"a b c d e {generate_text(1, 39)} a b c d e"),
        (6, None),
    ]
    assessed_df = assess_quality(make_corpus_df(spark, rows))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics = collect_by_key(assessed_df, *columns)
    assert [metrics[n] for n in (1, 2, 3, 6)] == [
        (13, 13, 0, 0, 12),
        (4, 10, 6, 2, 0),
        (6, 6, 0, 0, 6),
        (0, 0, 0, 0, 0),
    ]
    assert collect_by_key(assessed_df, "kept") == {n: n == 4 for n in range(1, 7)}
    assert_preserves_extra_columns(assessed_df)


def test_report_matches_sql_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*BAD_LINES, *"\n\n\n \t\x0b\r\xa0|.", " a b", " a b c", " | "]
    fragments += [generate_text(1, 12), generate_text(2, 30)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(500)
    ]
    corpus_dir = write_corpus(
        tmp_path, [*rows, *make_edge_case_documents(), (-1, "spam " * 100_000)]
    )
    assert_matches_sql(
        plans.quality_report(spark, corpus_dir), corpus_dir, plans_sql.QUALITY_REPORT
    )


def test_empty_input_returns_no_rows(spark):
    assert keep_clean_text(make_corpus_df(spark, [])).collect() == []


def test_filter_decisions_match_sample_labels(spark, sample, capsys):
    report_df = plans.quality_report(spark, sample)
    assert_matches_sql(report_df, sample, plans_sql.QUALITY_REPORT)
    labelled_pdf = report_df.join(
        plans.read_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    assert (
        labelled_pdf.kept[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].mean()
        > 0.99
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.1
    assert not re.search("Exchange|Python|Arrow", get_query_plan(report_df, capsys))


def test_metrics_match_python_reference(spark, tmp_path):
    rng, fragments = random.Random(5), [
        "a ",
        "b ",
        "é#\t",
        "<c> ",
        "\n",
        "d.\n",
        "\x0b",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=3 * n))) for n in range(80)),
        *make_edge_case_documents(),
    ]
    expected = []
    for doc_id, raw_text in rows:
        text = raw_text or ""
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        ngrams = list(zip(*(words[n:] for n in range(5))))
        counts = Counter(ngrams)
        repeated_positions = {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
        base_metrics = (
            len(words),
            sum(map(len, words)),
            sum(map(text.count, "#*$%&|<>")),
        )
        failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
        expected.append(
            (
                doc_id,
                *base_metrics,
                len(lines) - len(set(lines)),
                len(repeated_positions),
                failed,
            )
        )
    report_df = plans.quality_report(spark, write_corpus(tmp_path, rows))
    assert_same_rows([row[:7] for row in report_df.collect()], expected)
