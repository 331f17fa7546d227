"""Prefix-free parsing of a block of texts, and suffix sorting for one partition of its phrases.

A *trigger* is a short string whose minimum rolling hash is at its first or last position. This
depends only on the string itself, and every `window` bytes contain a trigger. A *phrase* spans from
one trigger to the end of the next. No phrase suffix that starts after the first trigger is a prefix
of another, so corpus suffixes can be ordered by their phrase suffixes, with ties broken by the
parse suffixes that follow.

See Boucher, Gagie, Kuhnle, Langmead, Manzini and Mun, "Prefix-free parsing for building big BWTs",
2019; and, for the triggers, Edgar, "Syncmers are more sensitive than minimizers", 2021.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanatlas.llm.ragged import (
    dense_ranks,
    distinct_rows,
    expand_ranges,
    lengths_to_offsets,
    row_hashes,
    run_starts,
    steps,
)

_HASHED_BYTES = 4
_SCAN_BYTES = 1 << 16
_PHRASES_PER_STEP = 1 << 18

# A phrase in a block: `at` is the start of its closing trigger and `key` is a hash shared by equal
# windows. It represents the windows that start `nearest` to `farthest` bytes before that trigger.
PHRASE_DTYPE = np.dtype(
    [("key", "u8"), ("at", "i4"), ("nearest", "u1"), ("farthest", "u1")], align=True
)


@dataclass(frozen=True)
class PrefixFreeParser:
    """Prefix-free parser for sorting suffixes by their first `window` bytes."""

    window: int

    def __post_init__(self) -> None:
        if not 8 <= self.window <= 500:
            raise ValueError("The window must be from 8 to 500 bytes long.")

    @property
    def trigger(self) -> int:
        """The maximum trigger length that guarantees a trigger in every window."""
        return (self.window + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a window can extend on either side of its first trigger."""
        return self.window - self.trigger

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Parse texts into `PHRASE_DTYPE` records; each window in a text belongs to exactly one."""
        triggers = self._triggers(data)
        gaps = np.diff(triggers, prepend=np.int32(-1))
        results = [np.zeros(0, PHRASE_DTYPE)]
        for batch in steps(len(triggers), _PHRASES_PER_STEP):
            positions = triggers[batch]
            text_idx = np.searchsorted(offsets, positions, side="right") - 1
            nearest = np.maximum(positions + self.window - offsets[text_idx + 1], 0)
            farthest = np.minimum(gaps[batch] - 1, positions - offsets[text_idx]).clip(
                max=self.reach
            )
            has_windows = nearest <= farthest
            phrases = np.zeros(has_windows.sum(), PHRASE_DTYPE)
            phrases["at"] = positions[has_windows]
            phrases["nearest"], phrases["farthest"] = (
                nearest[has_windows],
                farthest[has_windows],
            )
            phrases["key"] = self._hashes(data, phrases["at"], self.trigger)
            results.append(phrases)
        return np.concatenate(results)

    def distinct(
        self, data: np.ndarray, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the encoded phrases with `distinct_rows`, in batches to limit memory use."""
        if len(phrases) <= _PHRASES_PER_STEP:
            return distinct_rows(self.spell(data, phrases))
        candidate_idx = np.zeros(len(phrases), np.int32)
        is_candidate = np.zeros(len(phrases), bool)
        for batch in steps(len(phrases), _PHRASES_PER_STEP):
            codes, first_idx = distinct_rows(self.spell(data, phrases[batch]))
            candidate_idx[batch] = np.count_nonzero(is_candidate) + codes
            is_candidate[batch.start + first_idx] = True
        codes, first_idx = distinct_rows(self.spell(data, phrases[is_candidate]))
        return codes[candidate_idx], np.flatnonzero(is_candidate)[first_idx]

    def split(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Split `phrases` into one `PHRASE_DTYPE` record per window, keyed by the window's hash."""
        phrase_idx, lead = expand_phrase_windows(phrases)
        windows = phrases[phrase_idx]
        windows["nearest"] = windows["farthest"] = lead
        windows["key"] = self._hashes(data, windows["at"] - lead, self.window)
        return windows

    def spell(self, data: np.ndarray, phrases: np.ndarray) -> np.ndarray:
        """Encode each phrase as a byte row: the phrase, the following parse, `nearest`, `farthest`.

        The phrase ends at column `window`. Bytes outside all of its windows are zeroed.
        """
        rows = self._cut(data, phrases["at"] - self.reach, self.spelling_bytes)
        columns = np.arange(self.spelling_bytes)
        leads = np.arange(self.reach + 1)[:, None]
        rows *= (columns >= self.reach - leads)[phrases["farthest"]]
        rows *= (columns < self.reach - leads + self.window)[phrases["nearest"]]
        rows[:, -2], rows[:, -1] = phrases["nearest"], phrases["farthest"]
        return rows

    @property
    def spelling_bytes(self) -> int:
        """The width in bytes of the rows returned by `spell`."""
        return self.window + self.reach + 2

    def seen_earlier(
        self, encoded_phrases: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a (phrase, lead) mask of windows that also occur in a document with a smaller id.

        Duplicate phrases from multiple blocks are sorted only once, using their minimum id.
        """
        codes, first_idx = distinct_rows(encoded_phrases)
        min_doc_ids = doc_ids[first_idx]
        np.minimum.at(min_doc_ids, codes, doc_ids)
        phrase_idx, lead, is_run_start = self.corpus_order(encoded_phrases[first_idx])
        run_min_ids = np.minimum.reduceat(
            min_doc_ids[phrase_idx], np.flatnonzero(is_run_start)
        )
        window_min_ids = np.full((len(first_idx), self.reach + 1), doc_ids.max())
        window_min_ids[phrase_idx, lead] = run_min_ids[np.cumsum(is_run_start) - 1]
        return doc_ids[:, None] > window_min_ids[codes]

    def corpus_order(
        self, encoded_phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the suffix array of the phrases' windows, as arrays of phrase indices and leads.

        The third array is true where the common prefix with the previous suffix is shorter than
        `window` bytes.
        """
        nearest, farthest = encoded_phrases[:, -2:].T.astype(np.int64)
        counts = farthest - nearest + 1
        phrase_idx, lead = expand_ranges(nearest, counts)

        phrase_bytes = encoded_phrases.copy()
        phrase_bytes[:, self.window : -2] = 0
        codes, first_idx = distinct_rows(phrase_bytes)
        entry_idx, entry_lead = expand_ranges(nearest[first_idx], counts[first_idx])
        dictionary = sliding_window_view(phrase_bytes[first_idx], self.window, axis=1)
        dictionary_ranks = dense_ranks(dictionary[entry_idx, self.reach - entry_lead])
        head_ranks = dictionary_ranks[
            (lengths_to_offsets(counts[first_idx])[codes] - nearest)[phrase_idx] + lead
        ]

        parse_ranks, prefix_ids = _rank_parse_suffixes(
            encoded_phrases[:, self.window : -2]
        )
        order = np.argsort(head_ranks * len(prefix_ids) + parse_ranks[phrase_idx])
        phrase_idx, lead = phrase_idx[order], lead[order]
        tail_ids = prefix_ids[parse_ranks[phrase_idx], self.reach - lead]
        return phrase_idx, lead, run_starts(head_ranks[order], tail_ids)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        span = self.trigger - _HASHED_BYTES
        results = [np.zeros(0, np.int32)]
        for batch in steps(len(data) - self.trigger + 1, _SCAN_BYTES):
            count = batch.stop - batch.start
            ngrams = np.ndarray(count + span, "<u4", data, batch.start, strides=(1,))
            hashes = min_hashes = ngrams * np.uint32(0x9E3779B1)
            while len(min_hashes) > count:
                step = min(len(hashes) - len(min_hashes) + 1, len(min_hashes) - count)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            is_trigger = (min_hashes == hashes[:count]) | (min_hashes == hashes[span:])
            results.append(batch.start + np.flatnonzero(is_trigger).astype(np.int32))
        return np.concatenate(results)

    def _hashes(self, data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for batch in steps(len(starts), _PHRASES_PER_STEP):
            hashes[batch] = row_hashes(self._cut(data, starts[batch], width))
        return hashes

    def _cut(self, data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        return sliding_window_view(np.pad(data, self.window), width)[
            starts + self.window
        ]


def expand_phrase_windows(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's phrase index and lead (the distance from its start to the trigger)."""
    nearest = phrases["nearest"].astype(np.int64)
    return expand_ranges(nearest, phrases["farthest"] - nearest + 1)


def _rank_parse_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each parse suffix and a (rank, depth) table of ids shared by equal prefixes.

    Phrases are prefix-free, so parse suffixes sort in the same order as their bytes.
    """
    ranks = dense_ranks(suffixes)
    sorted_suffixes = np.zeros((ranks.max() + 1, suffixes.shape[1]), np.uint8)
    sorted_suffixes[ranks] = suffixes
    prefix_differs = np.logical_or.accumulate(
        sorted_suffixes[1:] != sorted_suffixes[:-1], axis=1
    )
    return ranks, np.cumsum(
        np.pad(prefix_differs, ((1, 0), (1, 0))), axis=0, dtype=np.int32
    )
