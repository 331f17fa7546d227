"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import assert_same_rows

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "block doc fields found order place rank rewritten row salt share source target".split()


def generate_text(seed, num_words):
    """Generate sentences of random words. Texts with different seeds share no passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abdeéfgilmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (n % 9 == 8 or n == num_words - 1) for n, word in enumerate(words)
    )


def make_edge_case_documents():
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long text."""
    return [
        (-7, None),
        (-6, ""),
        (-5, " \n\t\r\n"),
        (None, generate_text("unnamed", 40)),
        (None, generate_text("unnamed", 40)),
        (None, None),
        (900, generate_text("twice", 30)),
        (900, generate_text("twice", 30)),
        (900, generate_text("same id", 30)),
        (901, generate_text("twice", 30)),
        (902, "ÉCOLE İstanbul 漢字。 🙂🙂 a b c \x00 é ٣٤ <|endoftext|> it's. " * 3),
        (903, generate_text("long", 40_000)),
        (2**63 - 1, "x" * 5000),
    ]


def make_arrow_table(rows, id_col="doc_id"):
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(spark, rows, id_col="doc_id"):
    """Build a corpus DataFrame with extra columns that have edge-case names and types."""
    extra_cols = {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "odd.`name")}
    extra_cols |= {
        "nothing": F.lit(None).cast("int"),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    return (
        spark.createDataFrame(make_arrow_table(rows, id_col))
        .repartition(2)
        .withColumns(extra_cols)
    )


def assert_preserves_extra_columns(df):
    assert df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
        tuple(CONFLICTING_COLUMNS)
    ]
    assert len(df.columns) == len(set(df.columns)) and "odd.`name" in df.columns


def write_corpus(folder, documents, benchmark=()):
    pq.write_table(make_arrow_table(documents), f"{folder}/documents.parquet")
    pq.write_table(
        make_arrow_table(benchmark, "item_id"), f"{folder}/benchmark.parquet"
    )
    return str(folder)


def assert_matches_sql(df, folder, sql):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").to_view(table)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out
