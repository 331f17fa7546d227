"""Pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents.parquet` and `benchmark.parquet`. Every stage except the last preserves its input
columns, regardless of their names. All stages process text of any length without truncation and
return an empty result for empty input.

    spark-submit corpus_pipeline.py hdfs:///corpus hdfs:///prepared
"""

import argparse
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas import build_session
from loanatlas.llm import plans
from loanatlas.llm.decontamination import drop_contaminated
from loanatlas.llm.jaccard import drop_near_duplicates
from loanatlas.llm.packing import pack
from loanatlas.llm.pseudonyms import pseudonymise
from loanatlas.llm.quality import keep_clean_text
from loanatlas.scratch import materialize_and_clean_up, delete_materialized
from loanatlas.sources.files import finished_folders


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines and documents that are too short, repetitive or mostly low quality.

    Rows with null or empty text are dropped. Each row is evaluated independently on its full text,
    regardless of its id.
    """
    return _refresh_char_count(keep_clean_text(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and one copy of identical rows is kept. Null and empty texts are never
    treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Rows with null or empty text are kept. Rows with duplicate or null ids are evaluated
    independently.
    """
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII using the session's pseudonym key.

    No rows are dropped, and null or empty text is left unchanged.
    """
    nested_df = docs.select("text", F.struct("*").alias("row"))
    pseudonymised_df = pseudonymise(nested_df, plans.pseudonym_key(spark))
    row = F.col("row").withField("text", F.col("text"))
    return _refresh_char_count(
        pseudonymised_df.select(row.alias("row")).select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 1,024-token sequence.

    Null or empty text produces one chunk containing only the end token. Duplicate rows are
    assigned separate positions.
    """
    packed_df = pack(plans.training_pieces(docs), plans.SEQUENCE_TOKENS)
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output.

    Each intermediate output is deleted once the next is written, so no copy of the PII remains.
    Without a pseudonym key this is a trial run: it warns, and anyone can reverse the pseudonyms.
    """
    docs = raw_docs = plans.read_table(spark, sf_dir)
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        if stage_input is not raw_docs:
            delete_materialized(stage_input)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Checkpoint each stage's output in `folder` and return the outputs keyed by stage name.

    An interrupted run resumes from the first incomplete stage, so do not reuse `folder` with a
    different input or pseudonym key. Each attempt writes to a new subdirectory, and incomplete
    attempts are never read. Checkpoints before the `pii` stage contain PII. A missing key raises
    an error.
    """
    plans.pseudonym_key(spark, required=True)
    docs = plans.read_table(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        stage_dir = f"{folder}/{name}"
        if not finished_folders(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{uuid.uuid4().hex}")
        completed_attempt = min(finished_folders(spark, stage_dir))
        docs = results[name] = spark.read.parquet(f"{stage_dir}/{completed_attempt}")
    return results


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; give it again to resume"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in run_with_checkpoints(
        spark, arguments.input, arguments.output
    ).items():
        print(f"{name}: {result.count()} rows")


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column from `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
