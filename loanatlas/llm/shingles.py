"""Vectorized word shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanatlas.llm.ragged import (
    texts_to_buffers,
    distinct_rows,
    expand_ranges,
    mix,
    lengths_to_offsets,
    row_hashes,
    steps,
)

_CACHED_VALUES = 1 << 17


@dataclass(frozen=True)
class Words:
    """The lowercased words of a batch of texts, dictionary-encoded as `codes` into a `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Lowercase non-null texts and tokenize them on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    def shingles(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of word `values` per shingle, and the per-text offsets.

        A non-empty text with fewer than `width` words produces a single zero-padded shingle.
        """
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        padded = np.insert(values[self.codes], np.repeat(self.offsets, width), 0)
        _, starts = expand_ranges(
            self.offsets[:-1] + width * np.arange(1, len(self.offsets)), counts
        )
        return np.lib.stride_tricks.sliding_window_view(padded, width)[
            starts
        ], lengths_to_offsets(counts)

    def shingle_hashes(
        self, width: int, dtype: type = np.uint32
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes that are stable across batches, and the per-text offsets."""
        data, offsets = texts_to_buffers(self.vocabulary)
        _, positions = expand_ranges(
            np.ones(len(self.vocabulary), np.int64), np.diff(offsets)
        )
        word_hashes = np.add.reduceat(
            mix((positions << 8 | data).view(np.uint64)), offsets[:-1]
        )
        rows, offsets = self.shingles(word_hashes, width)
        return row_hashes(rows).astype(dtype), offsets

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle codes that are collision-free within the batch, and the per-text offsets."""
        rows, offsets = self.shingles(
            np.arange(1, len(self.vocabulary) + 1, dtype=np.int32), width
        )
        return distinct_rows(rows)[0], offsets


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute `num_perm` MinHash values for each row of 32-bit `hashes`. Empty rows get zeros."""
    multipliers = mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((num_perm, len(offsets) - 1), np.uint32)
    for perm_slice in steps(num_perm, 1 + _CACHED_VALUES // (len(hashes) + 1)):
        permuted = multipliers[perm_slice, None] * hashes
        signatures[perm_slice, non_empty_rows] = np.minimum.reduceat(
            permuted, offsets[non_empty_rows], axis=1
        )
    return np.ascontiguousarray(signatures.T)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per band of each MinHash signature, salted with the band index."""
    num_bands = signatures.shape[1] // rows_per_band
    keys = row_hashes(
        signatures[:, : num_bands * rows_per_band].reshape(-1, rows_per_band)
    ).reshape(-1, num_bands)
    return (keys + np.arange(num_bands, dtype=np.uint64)).view(np.int64)
