"""NumPy helpers for ragged arrays, stored as a flat array of values and a count of values per row."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    row_offsets = offsets(counts)
    return np.arange(row_offsets[-1]) + np.repeat(starts - row_offsets[:-1], counts)


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each row's values, which may be vectors. Empty rows sum to 0."""
    totals = np.zeros(
        (len(counts), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    is_nonempty = counts > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets(counts)[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run over which all `keys` are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def sorted_rows(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a copy of `values` sorted in ascending order within each row."""
    sorted_values = values.copy()
    for start, end in pairwise(offsets(counts).tolist()):
        sorted_values[start:end].sort()
    return sorted_values


def sorted_sets(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and the distinct count per row."""
    sorted_values = sorted_rows(values, counts)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    is_first[offsets(counts)[:-1][counts > 0]] = True
    return sorted_values[is_first], row_sums(is_first, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly to 64 bits with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize each row as one binary value, so Spark can transfer it without per-element overhead."""
    byte_offsets = pa.array(offsets(counts) * values.itemsize, pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, byte_offsets.buffers()[1], data_buffer]
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type | str) -> np.ndarray:
    """Deserialize a binary column into one flat array of `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
