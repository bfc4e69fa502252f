"""Executor-side NumPy and Arrow helpers for hashing, runs and ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 32-bit multipliers.

    Each one defines a different pseudorandom permutation of well-mixed hashes.
    """
    return mix64(np.arange(count)).astype(np.uint32) | np.uint32(1)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, in about 2 * log2(width) passes."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    rolling, span = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolling = (
            rolling[:-span] * np.uint64(pow(GOLDEN_RATIO_64, span, 1 << 64))
            + rolling[span:]
        )
        span *= 2
        if bit == "1":
            rolling = rolling[:-1] * np.uint64(GOLDEN_RATIO_64) + hashes[span:]
            span += 1
    return mix64(rolling)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[starts[i], starts[i] + lengths[i])`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any `[start, end)` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(value_set)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Split values into an Arrow list array, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a column."""
    return pc.list_value_length(column).to_numpy()
