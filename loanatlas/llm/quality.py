"""Line-level quality filters: remove failing lines, then drop documents that lose too much text.

Each row is evaluated independently with built-in functions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.frames import let, record, text_or_empty, total, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WORDS = 5

# Sentence-ending punctuation in Latin, CJK, Arabic and Indic scripts.
_SENTENCE_END = "[.!?…。！？؟۔।]"
# Runs of symbols or emphatic punctuation, which are rare in prose.
_NOISE = r"[#*$%&|<>!?~^=_]{2,}"
# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = r" [|>»›·•/](?= |$)"
# Web page boilerplate phrases. Copyright and license lines are left for the license scan.
BOILERPLATE = (
    "accept cookies",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "forgot your password",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "skip to content",
    "skip to main content",
    "terms of service",
    "terms of use",
    "to our newsletter",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_menu_entry_words: float = 3
    max_noise_per_word: float = 0.25
    boilerplate: tuple[str, ...] = BOILERPLATE
    max_boilerplate_chars: int = 200
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the text with failing lines removed, and a `kept` flag.

    Metrics are computed before cleaning: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in 5-grams that
    occur more than once). `base_failed` is true if there are too few words or too many repeated ones.

    A line fails as `navigation` if it consists of three or more short, delimited entries, as
    `punctuation` if it has no sentence-ending punctuation or too many symbol runs, and as
    `boilerplate` if it is short and contains a listed phrase. Blank lines pass. `removed_lines`
    lists the zero-based line number and rule of each failure, and `clean_text` holds the remaining
    lines. A document is `kept` unless `base_failed` is true or `lost_chars`, the total length of
    its failing lines, is too large a fraction of the text.

    No rows are dropped, and each is evaluated independently and in full, regardless of length. Null
    text is treated as empty, so `kept` is false. Empty input returns no rows.
    """
    text = text_or_empty()
    tokenized = record(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.split(text, "\n"),
    )
    metrics_df = with_struct_fields(
        documents, let(tokenized, lambda x: _compute_metrics(text, x, rules))
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    exceeds_max_loss = 100 * F.col("lost_chars") > rules.max_lost_percent * F.length(
        text
    ).cast("long")
    flagged_df = metrics_df.withColumn(
        "base_failed", (word_count < rules.min_words) | is_repetitive
    )
    return flagged_df.withColumn("kept", ~F.col("base_failed") & ~exceeds_max_loss)


def keep_clean_text(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with the input columns and failing lines removed."""
    assessed_df = assess_quality(
        documents.select("text", F.struct("*").alias("row")), rules
    )
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return assessed_df.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def _compute_metrics(text: Column, tokenized: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(tokenized.lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(tokenized.words),
        "word_chars": F.length(F.concat_ws("", tokenized.words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": let(_windows(tokenized.words), _count_words_in_repeats),
    }

    def build_result(lines: Column) -> Column:
        failed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
        return record(
            **{name: count.cast("long") for name, count in counts.items()},
            clean_text=F.concat_ws(
                "\n", F.filter(lines, lambda line: line.rule.isNull()).text
            ),
            removed_lines=F.transform(
                failed_lines, lambda x: record(line=x.line, rule=x.rule)
            ),
            lost_chars=total(
                F.transform(failed_lines, lambda line: F.length(line.text))
            ),
        )

    labeled_lines = F.transform(
        tokenized.lines,
        lambda line, i: record(line=i, text=line, rule=_first_failed_rule(line, rules)),
    )
    return let(labeled_lines, build_result)


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule the line fails, or null. Words are counted only when a check needs them."""
    word_count = F.regexp_count(line, F.lit(WORD_PATTERN))
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)),
        lambda num_seps: (num_seps >= 2)
        & (word_count - num_seps <= rules.max_menu_entry_words * (num_seps + 1)),
    )
    is_noisy = let(
        F.regexp_count(line, F.lit(_NOISE)),
        lambda num_runs: (num_runs >= 2)
        & (num_runs > rules.max_noise_per_word * word_count),
    )
    phrases = F.lit([phrase.lower() for phrase in rules.boilerplate]).cast(
        "array<string>"
    )
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & let(
        F.lower(line),
        lambda lowered: F.exists(phrases, lambda phrase: lowered.contains(phrase)),
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(is_noisy | ~line.rlike(_SENTENCE_END), "punctuation")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(values) - F.size(F.array_distinct(values))


def _windows(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, i: F.concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WORDS))
        ),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.words.isin(
                F.get(sorted_windows, i - 1).words, F.get(sorted_windows, i + 1).words
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WORDS)
        return total(
            F.transform(
                starts, lambda start, i: F.least(start - F.get(starts, i - 1), width)
            )
        )

    sorted_windows = F.sort_array(
        F.transform(windows, lambda words, i: record(words=words, start=i))
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
