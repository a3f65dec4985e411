"""NumPy helpers for ragged arrays, stored as a flat array of values and a count per row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def split(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Split the flat array into one view per row."""
    row_offsets = offsets(counts).tolist()
    return [values[start:end] for start, end in zip(row_offsets, row_offsets[1:])]


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets(counts), pa.int32()), pa.array(values)
    )


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into values and counts, treating null lists as empty."""
    counts = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), counts


def binary_to_matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Convert a column of equal-length byte strings to a matrix with one row per value."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)
