"""Keyed, format-preserving pseudonymisation of personally identifiable information (PII).

A pseudonym depends only on the value and the key. Equal values therefore map to the same pseudonym
across documents and runs without a shuffle or a lookup table, and different values never collide.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.feistel import FeistelCipher
from loanatlas.llm.frames import unique_column_name, valid_text
from loanatlas.llm.personal_formats import PII_FORMATS, PREFILTER_PATTERN
from loanatlas.llm.ragged import map_slices

_ANY_FORMAT = re.compile(
    "|".join(f"(?:{pii_format.pattern})" for pii_format in PII_FORMATS)
)
_PATTERNS = [re.compile(pii_format.pattern) for pii_format in PII_FORMATS]
_RESULT_SCHEMA = (
    "text string, pseudonyms array<struct<kind: string, start: long, end: long>>"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in `text` and add `pseudonyms`: each one's kind and code-point span in the new text.

    Replaces email addresses and secrets in any script, IBANs, card, social security and phone
    numbers, IP and MAC addresses, and dates. Pseudonyms satisfy the same check digit and calendar
    rules as the originals; numbers that fail validation are left unchanged. All rows are preserved
    and processed independently. Null or empty text passes through with no pseudonyms. Texts and
    values of any length are rewritten in full, and empty input returns no rows.
    """
    return _rewrite_documents(documents, FeistelCipher(key))


def depseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse `pseudonymise` using the same key. Dates may be restored in a different format."""
    return _rewrite_documents(documents, FeistelCipher(key, inverse=True))


def _rewrite_documents(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("The key must not be empty.")
    rewrite_udf = F.arrow_udf(
        lambda texts: map_slices(partial(_rewrite_batch, cipher), texts), _RESULT_SCHEMA
    )
    temp_col = unique_column_name(documents, "rewritten")
    output_cols = {
        "text": F.coalesce(F.col(temp_col).text, "text"),
        "pseudonyms": F.col(temp_col).pseudonyms,
    }
    return (
        documents.withColumn(temp_col, rewrite_udf(valid_text()))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _rewrite_batch(cipher: FeistelCipher, texts: pa.Array) -> pa.Array:
    """Rewrite a batch of texts, returning a null `text` for unchanged rows."""
    results = [(None, [])] * len(texts)
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN)):
        text, spans = rewrite_text(texts[row_idx].as_py(), cipher)
        if spans:
            results[row_idx] = text, spans
    return pa.array(
        results, pa.struct({"text": pa.string(), "pseudonyms": pa.list_(_SPAN_TYPE)})
    )


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Apply `cipher` to each valid PII value and return the new text with (kind, start, end) spans."""
    parts = []
    spans = []
    input_pos = 0
    output_pos = 0
    search_pos = 0
    while candidate := _ANY_FORMAT.search(text, search_pos):
        search_pos = candidate.start() + 1
        for pii_format, pattern in zip(PII_FORMATS, _PATTERNS):
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := pii_format.rewrite(match[1], cipher)):
                start = output_pos + match.start(1) - input_pos
                parts += [text[input_pos : match.start(1)], pseudonym]
                output_pos = start + len(pseudonym)
                input_pos = search_pos = match.end(1)
                spans.append((pii_format.kind, start, output_pos))
                break
    return "".join([*parts, text[input_pos:]]), spans
