"""Positional inverted index and phrase search, implemented with Spark built-in functions only.

The index is partitioned by document: each file holds the postings of its own documents, so building
it does not shuffle postings and frequent words do not cause skew. Join on the term to retrieve its
posting list.

Subtracting a term's offset in a phrase from its positions gives the candidate start positions of
the phrase. A search intersects these lists starting with the rarest term, so the long posting lists
of common words are only read for the few remaining candidate documents.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanatlas.llm.frames import (
    BROADCAST_BYTES,
    prepare_join_side,
    record,
    text_or_empty,
)
from loanatlas.scratch import new_scratch_folder, write_through

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters. The excluded characters
# are listed individually because Java checks those against a bit set but checks ranges sequentially.
WORD = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_POSTING = ["doc", "position", "term"]


def words() -> Column:
    """Extract the words of `text`, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0)


def term_of(word: Column) -> Column:
    """Lowercase ASCII letters only. `lower` is faster, but would also change non-ASCII letters."""
    is_ascii = F.length(word) == F.octet_length(word)
    translated = F.translate(word, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even if `doc_id` is null or duplicated."""
    return record(doc_id=F.col("doc_id"), text_hash=F.xxhash64("text"))


@dataclass(frozen=True)
class PhraseIndex:
    """Inverted index made up of `postings` (term, doc, position) and a `lexicon` (term, frequency)."""

    postings: DataFrame
    lexicon: DataFrame
    broadcast_bytes: int = BROADCAST_BYTES

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str | None = None, sort_terms: bool = False
    ) -> "PhraseIndex":
        """Index all words in `documents` and write to a new `folder` (default: a scratch folder).

        `sort_terms` sorts each file by term, so filtering on a few terms skips most Parquet pages.
        Searching for a whole benchmark reads every page, in which case sorting only adds overhead.
        """
        spark = documents.sparkSession
        folder = folder or new_scratch_folder(spark, "index")
        postings = (
            documents.select(document_key().alias("doc"), "text")
            .select("doc.*", F.posexplode(words()).alias("position", "word"))
            .select(
                term_of(F.col("word")).alias("term"), "doc_id", "text_hash", "position"
            )
        )
        if sort_terms:
            postings = postings.sortWithinPartitions("term")
        postings.write.parquet(f"{folder}/postings", compression="zstd")
        stored_postings = spark.read.parquet(f"{folder}/postings")
        lexicon = stored_postings.groupBy("term").agg(F.count("*").alias("frequency"))
        lexicon.write.parquet(f"{folder}/lexicon")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load the index that `build` wrote to `folder`."""
        postings = spark.read.parquet(f"{folder}/postings")
        keyed_postings = postings.select(
            "term", F.struct("doc_id", "text_hash").alias("doc"), "position"
        )
        return cls(keyed_postings, spark.read.parquet(f"{folder}/lexicon"))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases`, each with a unique `phrase_id` and a `terms` array.

        Returns `phrase_id`, `doc`, `start`, `end` (zero-based word positions, end exclusive) and
        `exact`. Term i must occur between `start + i` and `start + i + slop`, and at least one term
        must be unshifted. `slop` therefore allows intervening words; an `exact` match has none. An
        empty phrase never matches.
        """
        if slop < 0:
            raise ValueError("slop must not be negative.")
        terms = write_through(self._rarest_first(phrases))
        shifts = F.explode(F.sequence(F.lit(0), F.lit(slop)))

        rarest_terms = terms.selectExpr(
            "phrase_id",
            "inline(array(terms[0]))",
            "coalesce(get(terms, 1), terms[0]) AS next",
        )
        start = F.col("position") - F.col("offset") - F.col("shift")
        seed_matches = (
            self.postings.join(self._side(rarest_terms), "term")
            .withColumn("shift", shifts)
            .select("phrase_id", "doc", start.alias("start"), "next.*")
        )
        candidates = write_through(
            _match_term_positions(
                seed_matches, shifts, self._lists(rarest_terms.select("next.term"))
            )
            .select("phrase_id", "doc", "start")
            .distinct()
        )

        expected_terms = candidates.join(self._side(terms), "phrase_id").select(
            "phrase_id",
            "doc",
            "start",
            F.size("terms").alias("length"),
            F.inline("terms"),
        )
        candidate_postings = self._lists(
            terms.select(F.explode("terms.term").alias("term"))
        ).join(self._side(candidates.select("doc").distinct()), "doc", "left_semi")
        return (
            _match_term_positions(expected_terms, shifts, candidate_postings)
            .groupBy("phrase_id", "doc", "start", "length", "offset")
            .agg(F.min("shift").alias("shift"), F.min("position").alias("position"))
            .groupBy("phrase_id", "doc", "start", "length")
            .agg(
                F.count("*").alias("found"),
                F.min("shift").alias("least_shift"),
                (F.max("position") + 1).alias("end"),
                (F.max("shift") == 0).alias("exact"),
            )
            .filter("found = length AND least_shift = 0 AND start >= 0")
            .select("phrase_id", "doc", "start", "end", "exact")
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Sort each phrase's terms and offsets by frequency, dropping phrases with unindexed terms."""
        sorted_terms = F.sort_array(
            F.collect_list(F.struct("frequency", "offset", "term"))
        )
        return (
            phrases.select("phrase_id", F.posexplode("terms").alias("offset", "term"))
            .join(self.lexicon, "term", "left")
            .groupBy("phrase_id")
            .agg(sorted_terms.alias("terms"))
            .filter("terms[0].frequency IS NOT NULL")
        )

    def _lists(self, terms: DataFrame) -> DataFrame:
        return self.postings.join(self._side(terms.distinct()), "term", "left_semi")

    def _side(self, df: DataFrame) -> DataFrame:
        return prepare_join_side(df, self.broadcast_bytes)


def _match_term_positions(
    expected_terms: DataFrame, shifts: Column, postings: DataFrame
) -> DataFrame:
    """For each shift, keep the `expected_terms` that have a posting at `start + offset + shift`."""
    position = F.col("start") + F.col("offset") + F.col("shift")
    expected_positions = expected_terms.withColumn("shift", shifts).withColumn(
        "position", position
    )
    return expected_positions.join(postings, _POSTING, "left_semi")
