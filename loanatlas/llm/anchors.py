"""Batch word tokenization and winnowing fingerprints for matching identical word windows.

A window's *anchor* is the minimum hash of its word n-grams. It depends only on the window's
content, and adjacent windows usually share it, so a text has far fewer anchors than words.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

import hashlib
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanatlas.llm.ragged import (
    texts_to_buffers,
    expand_ranges,
    mix,
    lengths_to_offsets,
    run_starts,
)

_SPACE = ord(" ")
_WORD_BYTES = 63
_LONG_WORD = re.compile(rb"\S{%d,}" % (_WORD_BYTES + 1))


class SplitTexts:
    """Word boundaries for binary texts, concatenated in `data` with a space after each text.

    Words are delimited by ASCII whitespace and may contain any other bytes.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = texts_to_buffers(texts)
        self.data = np.insert(data, text_offsets[1:], _SPACE)
        self.bounds = text_offsets + np.arange(len(text_offsets))
        self._blank = (self.data == _SPACE) | (
            (self.data >= 0x09) & (self.data <= 0x0D)
        )
        word_bounds = np.flatnonzero(np.diff(self._blank, prepend=True))
        self.starts = word_bounds[::2]
        self.ends = word_bounds[1::2]
        self.offsets = np.searchsorted(self.starts, self.bounds)

    @classmethod
    def with_short_words(cls, texts: pa.Array) -> "SplitTexts":
        """Split texts, replacing long words with their SHA-256 digest to cap the bytes per word."""
        words = cls(texts)
        if (words.ends - words.starts).max(initial=0) <= _WORD_BYTES:
            return words
        shortened = (_LONG_WORD.sub(_hash_word, text) for text in texts.to_pylist())
        return cls(pa.array(shortened, pa.binary()))

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each followed by exactly one space."""
        keep_mask = ~self._blank
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = _SPACE
        return data, offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        word_idx, chunk_idx = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        bytes_left = lengths[word_idx] - 8 * chunk_idx
        unused_bits = (64 - 8 * bytes_left).clip(min=0).view(np.uint64)
        values = mix(
            uint64_view[self.starts[word_idx] + 8 * chunk_idx] << unused_bits
        ) + bytes_left.view(np.uint64)
        return np.add.reduceat(mix(values), lengths_to_offsets(chunk_counts)[:-1])


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    `first` and `last` are the starting word indices of each run's first and last windows.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    holds_anchor_twice: np.ndarray


@dataclass(frozen=True)
class AnchorScheme:
    """A winnowing scheme with windows of `window` words and n-grams of `width` words."""

    window: int
    width: int

    def stretches(self, words: SplitTexts) -> AnchorRuns:
        """Group consecutive windows with the same anchor into runs.

        Each window belongs to exactly one run. Run length is capped at the n-grams per window.
        """
        ngrams_per_window = self.window - self.width + 1
        word_hashes = np.pad(words.hashes(), (0, 3 * self.window))
        ngram_hashes = np.zeros(len(word_hashes) - self.width, np.uint64)
        for offset in range(self.width):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes = min_hashes = mix(ngram_hashes).view(np.int64)
        while (covered := len(ngram_hashes) - len(min_hashes) + 1) < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])

        window_counts = (np.diff(words.offsets) - self.window + 1).clip(min=0)
        text_idx, starts = expand_ranges(words.offsets[:-1], window_counts)
        is_run_start = run_starts(text_idx, min_hashes[starts])
        is_run_start = (
            starts - np.maximum.accumulate(starts * is_run_start)
        ) % ngrams_per_window == 0
        first = starts[is_run_start]
        last = starts[np.roll(is_run_start, -1)]
        is_anchor = (
            sliding_window_view(ngram_hashes, 2 * ngrams_per_window - 1)[first]
            == min_hashes[first, None]
        )
        return AnchorRuns(
            text_idx[is_run_start],
            first,
            last,
            min_hashes[first],
            is_anchor.sum(axis=1) > 1,
        )


def _hash_word(word: re.Match) -> bytes:
    return hashlib.sha256(word[0]).hexdigest().encode()
