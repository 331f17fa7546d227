"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, a text is split into windows with 50% overlap,
sized so that any passage that could match fits entirely in one window. This gives a lower bound on
the Jaccard similarity of window and template, which determines the number of bands. Templates that
share a band with a window are then verified by exact shingle containment and by the phrases that
name the license and its version, since related licenses differ in little else.

The templates are serialized in the UDF closure, so no shuffle is needed.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.frames import valid_text
from loanatlas.llm.license_notices import CONTINUATION_MARKER, NOTICES
from loanatlas.llm.ragged import (
    texts_to_buffers,
    expand_ranges,
    map_slices,
    lengths_to_offsets,
    run_starts,
    steps,
    buffers_to_texts,
)
from loanatlas.llm.shingles import Words, compute_band_keys, compute_minhashes

MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARS = 16 << 20
# Maximum ratio of a matching passage's length to its template's length.
STRETCH = 1.25
# Templates with at most this many words must match verbatim.
SHORT_TEMPLATE = 10

_BAND_ROWS = 2
_SHINGLES_PER_STEP = 1 << 12
_BLANK_PUNCTUATION = bytes(
    b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_MATCH = {
    "license": "string",
    "containment": "double",
    "start": "int64",
    "end": "int64",
}
_RESULT_SCHEMA = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    containment: float = 0.8,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Add a `licenses` column with each notice's `license`, `containment`, `start` and `end`.

    `templates` are (license, text) pairs, each text at least two words long. Shingles are word
    bigrams, ignoring case and punctuation. A passage up to `STRETCH` times as long as a template
    matches if it contains at least a `containment` fraction of the template's distinct shingles.
    LSH misses such a passage with probability at most `miss_probability`. When matches overlap,
    the one with the highest score (matched minus missing shingles) is reported. Positions are
    zero-based word offsets, and `end` is exclusive.

    Phrases in braces and entire short templates must match verbatim; "version 2" does not match
    "version 2.1". A template that starts with `CONTINUATION_MARKER` only matches directly after
    another match.

    Every row is preserved and scanned independently and in full, regardless of length. Null or
    empty text has no notices, and an empty DataFrame returns no rows.
    """
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(t) for _, t in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            "Too many templates to send with the tasks; scan for a part at a time."
        )
    scanner = LicenseScanner(templates, containment, miss_probability)
    scan_udf = F.arrow_udf(
        lambda texts: map_slices(scanner.scan, texts), _RESULT_SCHEMA
    )
    return documents.withColumn("licenses", scan_udf(valid_text()))


def bands_needed(similarity: float, miss_probability: float) -> int:
    """Return the band count that caps false negatives at `miss_probability` for `similarity`."""
    return math.ceil(math.log(miss_probability) / math.log1p(-(similarity**_BAND_ROWS)))


class _BandTable:
    """LSH index of the templates that are matched against windows `stride` shingles apart."""

    def __init__(
        self, stride: int, templates: np.ndarray, keys: np.ndarray, mask: np.ndarray
    ):
        order = np.argsort(keys, axis=None)
        bands = keys.shape[1]
        self.stride = stride
        self.bands = bands
        self.members = templates
        self.holds_shingle = mask
        self._keys = keys.ravel()[order]
        self._templates = templates[order // bands]

    def retrieve(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (row of `keys`, template) candidate pairs that share a band."""
        low, high = (
            np.searchsorted(self._keys, keys.ravel(), side)
            for side in ("left", "right")
        )
        key_idx, entry_idx = expand_ranges(low, high - low)
        pairs = np.unique(
            key_idx // self.bands * MAX_TEMPLATES + self._templates[entry_idx]
        )
        return np.divmod(pairs, MAX_TEMPLATES)


class LicenseScanner:
    """Scans a batch of texts for a set of license templates."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        containment: float,
        miss_probability: float,
    ):
        if not (0 < containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "containment and miss_probability must lie between 0 and 1."
            )
        self.names = [name for name, _ in templates]
        words = _normalize_words(pa.array([text for _, text in templates], pa.string()))
        if not templates or np.diff(words.offsets).min() < 2:
            raise ValueError("Give at least one template, each of two words or more.")
        self._vocabulary = words.vocabulary
        self._continues = [
            text.startswith(CONTINUATION_MARKER) for _, text in templates
        ]
        self._phrases = _required_phrases(
            [text for _, text in templates], np.diff(words.offsets)
        )
        bigrams, offsets = self._word_pairs(words)
        self._shingles, codes = np.unique(bigrams, return_inverse=True)
        lengths = np.diff(offsets)
        self._holdings = np.unique(
            np.repeat(np.arange(len(templates)), lengths) << 32 | codes
        )
        self._sizes = np.bincount(self._holdings >> 32)
        self._needed = np.ceil(containment * self._sizes - 1e-9).clip(min=1)
        self._spans = np.ceil(STRETCH * lengths).astype(np.int64)

        strides = 1 << np.ceil(np.log2(self._spans)).astype(np.int64)
        min_similarity = self._needed / (2 * strides + self._sizes - self._needed)
        hashes = words.shingle_hashes(2)[0]
        self.tables = []
        for stride in np.unique(strides).tolist():
            members = np.flatnonzero(strides == stride)
            bands = bands_needed(min_similarity[members].min(), miss_probability)
            keys = _keys(hashes, offsets[members], offsets[members + 1], bands)
            shingle_mask = np.zeros(len(self._shingles), bool)
            shingle_mask[
                codes[expand_ranges(offsets[members], lengths[members])[1]]
            ] = True
            self.tables.append(_BandTable(stride, members, keys, shingle_mask))

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the non-overlapping notices in each text, sorted by position."""
        results: list[list[tuple]] = [[] for _ in texts]
        words = _normalize_words(texts)
        covered = np.zeros(len(words.codes), bool)
        verified = (
            match
            for match in self.matches(words)
            if self._has_phrases(words, *match[:4])
        )
        # Process continuations last, left to right, so the preceding match is already recorded.
        ranked_matches = sorted(
            verified,
            key=lambda m: (
                self._continues[m[3]] * (m[1] + 1),
                self._sizes[m[3]] - 2 * m[4],
                m[2] - m[1],
                m,
            ),
        )
        for row, start, end, template, shared in ranked_matches:
            row_covered = covered[words.offsets[row] :]
            is_eligible = not self._continues[template] or (
                start > 0 and row_covered[start - 1]
            )
            if is_eligible and not row_covered[start:end].any():
                row_covered[start:end] = True
                containment = shared / self._sizes[template]
                results[row].append((self.names[template], containment, start, end))
        sorted_results = [
            sorted(matches, key=lambda match: match[2]) for matches in results
        ]
        return pa.array(sorted_results, pa.list_(pa.struct(_MATCH)))

    def matches(self, words: Words) -> set[tuple[int, ...]]:
        """Return (row, start, end, template, shared shingle count) for every matching passage."""
        bigrams, offsets = self._word_pairs(words)
        codes = pc.index_in(bigrams, pa.array(self._shingles)).fill_null(-1).to_numpy()
        hashes = words.shingle_hashes(2)[0]
        known = np.flatnonzero(codes >= 0)
        matches = set()
        for table in self.tables:
            hit_positions = known[table.holds_shingle[codes[known]]]
            for rows, starts, ends in self._windows(table, offsets, hit_positions):
                window, template = table.retrieve(
                    _keys(hashes, starts, ends, table.bands)
                )
                row = rows[window]
                start = starts[window]
                end = ends[window]
                idx, first, last, shared = self._verify(codes, start, end, template)
                row_start = offsets[row[idx]]
                fields = (
                    row[idx],
                    first - row_start,
                    last + 2 - row_start,
                    template[idx],
                    shared,
                )
                # A passage that starts in the second half is fully contained in the next window.
                in_first_half = first < start[idx] + table.stride
                matches.update(
                    zip(*(field[in_first_half].tolist() for field in fields))
                )
        return matches

    def _has_phrases(
        self, words: Words, row: int, start: int, end: int, template: int
    ) -> bool:
        codes = words.codes[words.offsets[row] : words.offsets[row + 1]][
            start : end + 1
        ]
        passage = f" {' '.join(words.vocabulary.take(codes).to_pylist())} "
        return all(re.search(phrase, passage) for phrase in self._phrases[template])

    def _word_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode each bigram as an int64, collision-free for words in the template vocabulary."""
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        bigrams, offsets = words.shingles(word_ids + np.int32(1), 2)
        return bigrams.view(np.int64).ravel(), offsets

    def _windows(
        self, table: _BandTable, offsets: np.ndarray, hit_positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of windows as (rows, starts, ends) arrays.

        `hit_positions` locates the shingles that also occur in the table's templates. Windows with
        too few hits cannot match and are pruned before hashing.
        """
        counts = -(-np.diff(offsets) // table.stride)
        rows, window_idx = expand_ranges(np.zeros_like(counts), counts)
        starts = offsets[rows] + window_idx * table.stride
        ends = np.minimum(starts + 2 * table.stride, offsets[rows + 1])
        hit_counts = np.searchsorted(hit_positions, ends) - np.searchsorted(
            hit_positions, starts
        )
        candidates = np.flatnonzero(hit_counts >= self._needed[table.members].min())
        for batch in steps(len(candidates), 1 + _SHINGLES_PER_STEP // table.stride):
            yield rows[candidates[batch]], starts[candidates[batch]], ends[
                candidates[batch]
            ]

    def _verify(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        templates: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Check exact containment for passages starting at each shared shingle in each window.

        Returns the candidate index, first and last shingle positions, and shared shingle count of
        each passage that meets the containment threshold.
        """
        candidate, pos = expand_ranges(starts, ends - starts)
        in_template = np.isin(templates[candidate] << 32 | codes[pos], self._holdings)
        candidate = candidate[in_template]
        pos = pos[in_template]
        sort_keys = (candidate << 32) + pos
        span = self._spans[templates[candidate]]

        # Count a shingle only for passages that contain it and start after its previous occurrence.
        min_start = np.searchsorted(sort_keys, sort_keys - span + 1)
        order = np.lexsort((pos, codes[pos], candidate))
        repeats = np.flatnonzero(~run_starts(candidate[order], codes[pos[order]]))
        min_start[order[repeats]] = np.maximum(
            min_start[order[repeats]], order[repeats - 1] + 1
        )
        shared = np.cumsum(np.bincount(min_start, minlength=len(pos))) - np.arange(
            len(pos)
        )

        matched = np.flatnonzero(shared >= self._needed[templates[candidate]])
        last = np.searchsorted(sort_keys, (sort_keys + span)[matched]) - 1
        return candidate[matched], pos[matched], pos[last], shared[matched]


def _required_phrases(templates: list[str], lengths: np.ndarray) -> list[list[str]]:
    """Return the regexes that a normalized, single-spaced passage must match for each template."""
    required = [
        [text] if length <= SHORT_TEMPLATE else re.findall("{(.+?)}", text)
        for text, length in zip(templates, lengths)
    ]
    words = _normalize_words(
        pa.array([phrase for phrases in required for phrase in phrases], pa.string())
    )
    token_lists = pa.ListArray.from_arrays(
        words.offsets, words.vocabulary.take(words.codes)
    )
    normalized = (f" {' '.join(tokens)} " for tokens in token_lists.to_pylist())
    # A phrase that ends with a major version must not be followed by a minor version.
    patterns = (
        re.sub(r"([a-z] ?\d )$", r"\1(?![1-9] )", phrase) for phrase in normalized
    )
    return [[next(patterns) for _ in phrases] for phrases in required]


def _normalize_words(texts: pa.Array) -> Words:
    data, offsets = texts_to_buffers(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
    )
    cleaned = np.frombuffer(data.tobytes().translate(_BLANK_PUNCTUATION), np.uint8)
    return Words.of(buffers_to_texts(cleaned, offsets).cast(pa.large_string()))


def _keys(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int
) -> np.ndarray:
    """Compute the LSH band keys for each range of shingle hashes."""
    _, indices = expand_ranges(starts, ends - starts)
    signatures = compute_minhashes(
        hashes[indices], lengths_to_offsets(ends - starts), bands * _BAND_ROWS
    )
    return compute_band_keys(signatures, _BAND_ROWS)
