"""Task-local helpers for ragged arrays, stored as flat values with `offsets` marking row boundaries."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `[start, start + length)` into flat arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def steps(count: int, size: int) -> Iterator[slice]:
    """Split `range(count)` into slices of at most `size` elements."""
    return (slice(start, min(start + size, count)) for start in range(0, count, size))


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `texts_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split `texts` into slices of about `size` bytes each. Always yields at least one slice."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [0, *np.flatnonzero(run_starts(starts // size))[1:], len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to batches of whole texts, about `SLICE_BYTES` each, to bound memory usage."""
    return pa.concat_arrays(
        [func(texts[batch_slice]) for batch_slice in iter_slices(texts, SLICE_BYTES)]
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer's multipliers."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    row_bytes = np.ascontiguousarray(matrix).view(np.uint8)
    if padding := -row_bytes.shape[1] % 8:
        row_bytes = np.pad(row_bytes, ((0, 0), (0, padding)))
    hashes = np.ones(len(row_bytes), np.uint64)
    for column in row_bytes.view(np.uint64).T:
        hashes = mix(hashes + column)
    return hashes


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the rows, returning each row's code and each code's first row index."""
    codes = _rows_as_values(matrix).dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(run_starts(np.maximum.accumulate(codes)))


def dense_ranks(matrix: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each row of bytes, in lexicographic order."""
    return (
        pc.rank(_rows_as_values(matrix), tiebreaker="dense").to_numpy().astype(np.int64)
        - 1
    )


def _rows_as_values(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    flat = np.ascontiguousarray(matrix).reshape(-1)
    return pa.Array.from_buffers(row_type, len(matrix), [None, pa.py_buffer(flat)])
