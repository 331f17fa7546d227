"""A compressed FM-index for one shard, with search vectorized across query positions.

The index stores neither the text nor a suffix array. It stores only the Burrows-Wheeler transform,
in a wavelet tree compressed to about its entropy, and the longest common prefix (LCP) array.

See Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000; and
Ohlebusch, Gog and Kügel, "Computing matching statistics and maximal exact matches on compressed
full-text indexes", SPIRE 2010.
"""

from typing import NamedTuple

import numpy as np

from loanatlas.llm.ragged import lengths_to_offsets, run_starts

# End-of-text symbol. It is never part of a match.
SEPARATOR = 0

_LANE_SYMBOLS = 192
_FAN_OUT = 16
_COLUMNS = np.arange(_FAN_OUT)
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FMIndex:
    """Counts substrings of up to `max_length` symbols in `text`, which must end in `SEPARATOR`."""

    def __init__(self, text: np.ndarray, max_length: int):
        suffix_array, lcp = _sort_suffixes(text, max_length)
        self._depth, self._size = max_length, len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = _RangeMinTree(lcp.astype(np.min_scalar_type(max_length)))

    def matching_statistics(
        self, query: np.ndarray, occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of `query`.

        A match must appear at least `occurrences` times in the text, and lengths are capped at
        `max_length`. The query uses the text's alphabet and is split into lanes for vectorized
        backward search. Lanes overlap by `max_length` symbols, so no match is lost at a boundary.
        """
        match_lengths = np.zeros(len(query), np.int32)
        start = np.arange(0, len(query), _LANE_SYMBOLS)
        pos = np.minimum(start + _LANE_SYMBOLS + self._depth, len(query)) - 1
        length = np.zeros(len(pos), np.int64)
        intervals = np.array([length, length + self._size])
        while len(pos):
            symbol = query[pos]
            extended = self._transform.sorted_places(symbol, intervals)
            matched = (extended[1] - extended[0] >= occurrences) & (symbol != SEPARATOR)
            resolved = matched | (length == 0) | (symbol == SEPARATOR)
            intervals = np.where(matched, extended, intervals)
            # If a match cannot be extended, fall back to its parent LCP interval and retry.
            parent_lcp = self._shared.at(intervals).max(axis=0)
            length = np.where(
                matched, np.minimum(length + 1, self._depth), parent_lcp * ~resolved
            )
            self._widen(intervals, length, parent_lcp)
            should_emit = resolved & (pos < start + _LANE_SYMBOLS)
            match_lengths[pos[should_emit]] = length[should_emit]
            pos = pos - resolved
            if not (active := pos >= start).all():
                pos = pos[active]
                start = start[active]
                length = length[active]
                intervals = intervals[:, active]
        return match_lengths

    def _widen(
        self, intervals: np.ndarray, length: np.ndarray, parent_lcp: np.ndarray
    ) -> None:
        """Expand each interval in place to all suffixes that share its first `length` symbols."""
        intervals[:, length == 0] = [[0], [self._size]]
        to_widen = np.flatnonzero((parent_lcp >= length) & (length > 0))
        for bound, step in zip(intervals, (-1, 1)):
            bound[to_widen] = self._shared.nearest_below(
                bound[to_widen], length[to_widen], step
            )


class _WaveletLevel(NamedTuple):
    """One wavelet tree level. `shift` and `child` list all left edges, then all right edges."""

    words: np.ndarray
    ones_before: np.ndarray
    first_right: np.ndarray
    shift: np.ndarray
    child: np.ndarray

    def ones(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        return self.ones_before[word] + np.bitwise_count(
            self.words[word] & _LOW_BITS[positions & 63]
        )


class WaveletTree:
    """A wavelet tree that encodes each symbol with one bit per node on its path.

    Nodes are balanced by frequency rather than alphabet size, so frequent symbols take fewer bits.
    """

    def __init__(self, symbols: np.ndarray):
        offsets = lengths_to_offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(offsets) - 1])
        self._levels: list[_WaveletLevel] = []
        while len(low):
            mid_offset = (offsets[low] + offsets[high]) // 2
            pivot = np.searchsorted(offsets, mid_offset).clip(low + 1, high - 1)
            is_right = symbols >= np.repeat(pivot, offsets[high] - offsets[low])
            packed = np.packbits(is_right, bitorder="little")
            words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")

            low = np.concatenate([low, pivot])
            high = np.concatenate([pivot, high])
            sizes, is_internal = offsets[high] - offsets[low], high - low > 1
            ranks = np.concatenate(
                [lengths_to_offsets(side)[:-1] for side in np.split(sizes, 2)]
            )
            starts = np.where(
                is_internal, lengths_to_offsets(sizes * is_internal)[:-1], offsets[low]
            )
            child = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            tables = (
                lengths_to_offsets(np.bitwise_count(words)),
                pivot,
                starts - ranks,
                child,
            )
            self._levels.append(
                _WaveletLevel(words, *(table.astype(np.int32) for table in tables))
            )
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])[
                np.repeat(is_internal, sizes)
            ]
            low, high = low[is_internal], high[is_internal]

    @property
    def nbytes(self) -> int:
        """The memory usage of the tree, in bytes."""
        return sum(table.nbytes for level in self._levels for table in level)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping for each symbol and its column of `positions`.

        This is the count of all smaller symbols plus the symbol's occurrences before the position.
        """
        result = np.empty_like(positions)
        lane = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            is_right = symbols >= level.first_right[node]
            ones = level.ones(positions)
            edge = node + is_right * len(level.first_right)
            positions = np.where(is_right, ones, positions - ones) + level.shift[edge]
            node = level.child[edge]
            if len(active := np.flatnonzero(node >= 0)) < len(lane):
                result[:, lane[node < 0]] = positions[:, node < 0]
                lane = lane[active]
                symbols = symbols[active]
                node = node[active]
                positions = positions.take(active, axis=1)
        return result


class _RangeMinTree:
    """A range-minimum tree over an array. The first and last values must be 0."""

    def __init__(self, values: np.ndarray):
        self._levels: list[np.ndarray] = []
        while len(values) > 1:
            self._levels.append(
                np.pad(values, (0, -len(values) % _FAN_OUT)).reshape(-1, _FAN_OUT)
            )
            values = self._levels[-1].min(axis=1)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._levels[0].take(positions)

    def nearest_below(
        self, starts: np.ndarray, limits: np.ndarray, step: int, level: int = 0
    ) -> np.ndarray:
        """Return the nearest position to each start whose value is below its limit.

        The search includes the start and proceeds in the direction of `step`.
        """
        blocks = self._levels[level]
        block, column = np.divmod(starts, _FAN_OUT)
        is_below = (blocks[block] < limits[:, None]) & (
            _COLUMNS * step >= column[:, None] * step
        )
        if (not_found := ~is_below.any(axis=1)).any():
            next_block = block[not_found] + step
            block[not_found] = self.nearest_below(
                next_block, limits[not_found], step, level + 1
            )
            is_below[not_found] = blocks[block[not_found]] < limits[not_found, None]
        return block * _FAN_OUT + _COLUMNS[::step][is_below[:, ::step].argmax(axis=1)]


def _sort_suffixes(text: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling, up to `max_length` symbols.

    The LCP array holds each suffix's common prefix length with its predecessor, plus a trailing 0.
    """
    ranks, order = [text], np.argsort(text)
    while (width := 1 << len(ranks) - 1) < max_length:
        rank_pairs = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -width)
        order = np.argsort(rank_pairs)
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][order] = np.cumsum(run_starts(rank_pairs[order]))
    lcp = np.zeros(len(text) - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        previous, current = (
            rank.take(pos + lcp, mode="wrap") for pos in (order[:-1], order[1:])
        )
        lcp += (previous == current) * (1 << len(ranks))
    return order, np.pad(lcp.clip(max=max_length), 1)
