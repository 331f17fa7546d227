"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.frames import (
    prepare_join_side,
    record,
    flatten_struct,
    unique_column_name,
)
from loanatlas.llm.phrase_index import PhraseIndex, document_key, term_of, words
from loanatlas.scratch import materialize_and_clean_up, write_through


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Add `n_hit`, the number of words covered by benchmark n-grams, and their sorted `item_ids`.

    `benchmark` has `item_id` and `text` columns. An n-gram is `window` consecutive words of an
    item; a shorter item with at least one word is a single n-gram. Matching ignores ASCII case and
    punctuation, and `slop` allows proximity matches as in `PhraseIndex.find`. Pass a prebuilt
    `index` of `documents` to reuse it across benchmarks.

    All rows are preserved, and rows with duplicate ids are each matched on their own text. Null
    text is treated as empty. Items with the same id count as one; an item with a null id
    contributes to `n_hit` but not to `item_ids`. Texts are indexed without truncation. Empty
    `documents` yields no rows, and an empty `benchmark` yields no hits.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    key_col = unique_column_name(documents, "doc")
    hits_col = unique_column_name(documents, "found")
    hits = materialize_and_clean_up(
        lambda: _find_benchmark_hits(
            index or PhraseIndex.build(documents), benchmark, window, slop
        )
    )
    empty_ids = F.array().cast(hits.schema["item_ids"].dataType)
    no_hits = record(n_hit=F.lit(0).cast("long"), item_ids=empty_ids)
    hits_by_key = hits.select(
        F.col("doc").alias(key_col), F.struct("n_hit", "item_ids").alias(hits_col)
    )
    joined = documents.withColumn(key_col, document_key()).join(
        prepare_join_side(hits_by_key), key_col, "left"
    )
    return flatten_struct(
        joined.drop(key_col).withColumn(hits_col, F.coalesce(hits_col, no_hits)),
        hits_col,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows for which `flag_contamination` finds no hits, unchanged."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        flag_contamination(rows, benchmark, window, slop)
        .filter("n_hit = 0")
        .select("row.*")
    )


def _find_benchmark_hits(
    index: PhraseIndex, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    """Return `n_hit` and `item_ids` for each `doc` that contains a benchmark n-gram."""
    starts_sql = (
        f"explode(sequence(1, greatest(size(terms) - {window:d} + 1, 1))) AS first"
    )
    ngrams = write_through(
        benchmark.select("item_id", F.transform(words(), term_of).alias("terms"))
        .filter("size(terms) > 0")
        .selectExpr("*", starts_sql)
        .select("item_id", F.slice("terms", "first", window).alias("terms"))
        .distinct()
    )
    phrases = write_through(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )
    matches = write_through(index.find(phrases, slop))
    hit_counts = (
        matches.selectExpr("doc", "explode(sequence(start, end - 1)) AS position")
        .groupBy("doc")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.join(phrases.join(ngrams, "terms").drop("terms"), "phrase_id")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hit_counts.join(matched_items, "doc")
