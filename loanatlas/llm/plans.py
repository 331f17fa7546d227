"""Predefined corpus queries that take `(spark, source)` and use production settings.

`source` is a folder containing `documents.parquet` and, for decontamination, `benchmark.parquet`.
The queries report on every document; texts or ids returned by an operator are reported as digests.
"""

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.llm.decontamination import flag_contamination
from loanatlas.llm.frames import text_or_empty
from loanatlas.llm.jaccard import similarity_classes
from loanatlas.llm.licenses import scan_licenses
from loanatlas.llm.packing import tokenize_and_split, pack
from loanatlas.llm.phrase_index import words
from loanatlas.llm.pseudonyms import pseudonymise
from loanatlas.llm.quality import assess_quality
from loanatlas.llm.repeats import remove_repeated_passages
from loanatlas.llm.sharding import shuffle_into_shards
from loanatlas.llm.substrings import remove_repeated_substrings
from loanatlas.llm.tokens import count_tokens

TOKENIZER_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 8
# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.loanatlas.pseudonym.secret"
_FALLBACK_PSEUDONYM_KEY = "for trial runs only"


def read_table(spark: SparkSession, source: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the `source` folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path of the byte-level tokenizer in `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def pseudonym_key(spark: SparkSession, required: bool = False) -> bytes:
    """Return the session's key. If unset, raise when `required`, else warn and use an insecure one."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key and required:
        raise ValueError(
            f"Set {PSEUDONYM_KEY_SETTING}, or anyone could undo the pseudonyms."
        )
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms."
        )
    return (key or _FALLBACK_PSEUDONYM_KEY).encode()


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte passages seen in earlier documents."""
    return remove_repeated_passages(read_table(spark, source)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Report per-document statistics for removing all duplicated 35-word sequences."""
    normalised_text = F.trim(F.regexp_replace("text", r"\s\s+|[\t-\r]", " "))
    return remove_repeated_substrings(read_table(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return similarity_classes(read_table(spark, source))


def pseudonymised_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each text with its PII pseudonymised, plus the count and kinds of replacements."""
    return pseudonymise(read_table(spark, source), pseudonym_key(spark)).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_replaced",
        "concat_ws(',', sort_array(array_distinct(pseudonyms.kind))) AS kinds",
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 512 tokens."""
    return count_tokens(
        read_table(spark, source), tokenizer_file or default_tokenizer()
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into eight shards of equal row count."""
    text_bytes = text_or_empty().cast("binary")
    return shuffle_into_shards(
        read_table(spark, source).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packing_manifest(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's sequence and offset."""
    chunks = training_pieces(read_table(spark, source), tokenizer_file)
    return pack(chunks.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise `documents` into chunks that fit a sequence, each with a checksum of its token ids."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    chunks = tokenize_and_split(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses each document names or quotes, omitting a family if a version of it matches."""
    has_version_sql = (
        "exists(licenses.license, other -> other RLIKE concat('^', name, '-[0-9]'))"
    )
    names_sql = (
        f"filter(array_distinct(licenses.license), name -> NOT {has_version_sql})"
    )
    return scan_licenses(read_table(spark, source)).selectExpr(
        "doc_id",
        "bigint(size(licenses)) AS n_notices",
        f"concat_ws(',', sort_array({names_sql})) AS licenses",
        "array_max(licenses.containment) AS best_containment",
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and which items match."""
    documents = read_table(spark, source)
    benchmark = read_table(spark, source, "benchmark")
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    with_word_counts = documents.withColumn("n_words", F.size(words()).cast("long"))
    return flag_contamination(with_word_counts, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's quality metrics, line removal statistics and whether it is kept."""
    return assess_quality(read_table(spark, source)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "lost_chars",
    )
