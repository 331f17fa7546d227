"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from loanatlas.llm import plans
from loanatlas.scratch import get_app_scratch_folder, write_through
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, settings


@pytest.fixture(autouse=True)
def keyed(spark):
    with settings(spark, {plans.PSEUDONYM_KEY_SETTING: "made up for the test"}):
        yield


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, library_ids
):
    # The email address and low-quality text are synthetic.
    input_texts = {
        1: generate_text(1, 900),
        2: "spam " * 50,
        3: f"Home | News | Help\n{generate_text(3, 80)}",
        4: f"{generate_text(3, 80)} Again.",
        5: f"{generate_text(5, 40)} {generate_text('test item', 10)}",
        6: f"{generate_text(6, 40)} Write to jo.doe@example.com today.",
    }
    corpus_dir = write_corpus(tmp_path, [], [(1, generate_text("test item", 30))])
    corpus_df = make_corpus_df(
        spark, [*input_texts.items(), *make_edge_case_documents()]
    )
    corpus_df = corpus_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    expected_dtypes = corpus_df.dtypes
    ids_after_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        corpus_df = write_through(stage(spark, corpus_df, corpus_dir))
        rows = corpus_df.collect()
        ids_after_stage.append({row.doc_id for row in rows} & input_texts.keys())
        assert corpus_df.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
    assert ids_after_stage == [{1, 3, 4, 5, 6}, {1, 3, 5, 6}, {1, 3, 6}, {1, 3, 6}]
    output_texts = {row.doc_id: row.text for row in rows}
    assert output_texts[1] == input_texts[1] and output_texts[3] == generate_text(3, 80)
    assert "@" in output_texts[6] and "jo.doe" not in output_texts[6]

    chunks = corpus_pipeline.pack_sequences(spark, corpus_df, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(library_ids(row.text)) + 1 for row in rows
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_edge_cases_without_quality_filter(
    spark, tmp_path, library_ids, name
):
    rows = make_edge_case_documents()
    corpus_dir = write_corpus(tmp_path, [], [(1, generate_text("same id", 10))])
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_corpus_df(spark, rows), corpus_dir
    )
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(rows)
        num_tokens = sum(len(library_ids(text)) + 1 for _, text in rows)
        assert result_df.groupBy().sum("length").first()[0] == num_tokens
        return
    expected = {
        "near_duplicates": set(rows) - {(901, generate_text("twice", 30))},
        "decontamination": [
            row for row in rows if row[1] != generate_text("same id", 30)
        ],
        "pii": rows,
    }
    assert_same_rows(result_df.select("doc_id", "text").collect(), expected[name])


def test_cli_requires_pseudonym_key(spark, tmp_path):
    spark.conf.unset(plans.PSEUDONYM_KEY_SETTING)
    with pytest.raises(ValueError, match="undo"):
        corpus_pipeline.main([write_corpus(tmp_path, []), str(tmp_path / "output")])


def test_fully_filtered_corpus_leaves_no_intermediate_tables(spark, tmp_path):
    scratch_dir = Path(urlparse(get_app_scratch_folder(spark)).path)
    existing_tables = set(scratch_dir.glob("table-*"))
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [(1, None), (2, "Too short.")])
    )
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
    assert len(set(scratch_dir.glob("table-*")) - existing_tables) == 1
    assert (tmp_path / "documents.parquet").exists()


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    corpus_dir = write_corpus(tmp_path, [(n, generate_text(n, 20)) for n in range(6)])
    calls = []

    def make_filter_stage(name, condition):
        def stage(spark, df, sf_dir):
            calls.append(name)
            return df.filter(condition)

        return name, stage

    first_stage = make_filter_stage("first", "doc_id > 1")
    argv = [corpus_dir, str(tmp_path / "output")]
    failing_stage = make_filter_stage(
        "second", "assert_true(doc_id < 5, 'stopped') IS NULL"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < 5")],
    )
    corpus_pipeline.main(argv)
    assert calls == ["first", "second", "second"]
    assert capsys.readouterr().out.splitlines() == ["first: 4 rows", "second: 3 rows"]
