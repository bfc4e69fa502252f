"""Sort words in place in a buffer, using multikey quicksort on pointers to their start offsets.

This is the three-way radix quicksort of Bentley and Sedgewick (1997), with an eight-byte chunk as
the character. Each partition of pointers is split around a pivot by the chunk at its depth; the
less-than and greater-than partitions stay at that depth, and the equal partition advances to the
next chunk. Each step is vectorized over all active partitions. No strings are built or hashed.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from oddslens.llm.arrays import lengths_to_offsets, concat_ranges
from oddslens.llm.batches import extract_substrings
from oddslens.llm.words import TokenizedTexts

_CHUNK_BYTES = 8
# At this depth, the rest of a word becomes a single key, so very long words need few iterations.
_MAX_DEPTH_BYTES = 8 * _CHUNK_BYTES
_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n_bytes) for n_bytes in range(9)], np.uint64
)
_LAST_BYTE_MASK = np.uint64(0xFF)


def argsort_words(
    words: TokenizedTexts, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the words between each pair of adjacent boundaries. Words must not contain NUL bytes.

    Returns the word indices in byte order, and a mask marking the start of each run of equal
    words. The sort is stable.
    """
    reader = _ChunkReader(words)
    rng = np.random.default_rng(0)
    order = np.empty(len(words), np.int32)
    is_run_start = np.zeros(len(words), bool)

    # Active partitions are contiguous in `pointers`; `positions` holds their output offsets.
    sizes = np.diff(boundaries)
    positions = boundaries[:-1][sizes > 0]
    sizes = sizes[sizes > 0]
    depths = np.zeros_like(sizes)
    pointers = np.arange(len(words), dtype=np.int32)
    keys = reader.at(pointers, np.zeros_like(pointers))
    while len(sizes):
        starts = lengths_to_offsets(sizes)[:-1]
        pivots = np.sort(
            keys[starts + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivot_per_key = np.repeat(pivots, sizes)
        is_less = keys < pivot_per_key
        is_greater = keys > pivot_per_key
        less, greater, equal = map(
            np.flatnonzero, (is_less, is_greater, is_less == is_greater)
        )
        n_less, n_greater = (
            np.diff(idx.searchsorted(starts), append=len(idx))
            for idx in (less, greater)
        )
        n_equal = sizes - n_less - n_greater

        # Words that end within the pivot chunk are identical, and a single word is already sorted.
        is_run = (pivots & _LAST_BYTE_MASK == 0) | (n_equal == 1)
        in_run = np.repeat(is_run, n_equal)
        equal_pointers = pointers[equal]
        run_starts = (positions + n_less)[is_run]
        order[concat_ranges(run_starts, n_equal[is_run])] = equal_pointers[in_run]
        is_run_start[run_starts] = True

        tied = equal_pointers[~in_run]
        n_tied = n_equal * ~is_run
        next_depths = depths + _CHUNK_BYTES
        next_keys = reader.at(tied, np.repeat(next_depths, n_tied))
        pointers = np.concatenate([pointers[less], pointers[greater], tied])
        keys = np.concatenate([keys[less], keys[greater], next_keys])
        sizes = np.concatenate([n_less, n_greater, n_tied])
        positions = np.concatenate(
            [positions, positions + n_less + n_equal, positions + n_less]
        )[sizes > 0]
        depths = np.concatenate([depths, depths, next_depths])[sizes > 0]
        sizes = sizes[sizes > 0]
    return order, is_run_start


class _ChunkReader:
    """Reads words in eight-byte chunks, as big-endian integers that preserve byte sort order."""

    def __init__(self, words: TokenizedTexts):
        self._starts = words.starts
        self._ends = words.ends
        padded = words.data + bytes(_CHUNK_BYTES)
        self._eight_from = np.ndarray(len(words.data) + 1, ">u8", padded, strides=(1,))
        self._long = np.flatnonzero(words.ends - words.starts >= _MAX_DEPTH_BYTES)
        starts = words.starts[self._long] + _MAX_DEPTH_BYTES
        ends = words.ends[self._long]
        suffixes = extract_substrings(words.data, starts, ends, np.arange(len(starts)))
        self._tail_ranks = pc.rank(suffixes, tiebreaker="dense").to_numpy()

    def at(self, pointers: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return each word's sort key at its depth. The last byte is zero if the word has ended."""
        starts = self._starts[pointers] + depths
        n_remaining = self._ends[pointers] - starts
        keys = self._eight_from[starts] & _PREFIX_MASKS.take(n_remaining, mode="clip")
        at_max_depth = np.flatnonzero(depths == _MAX_DEPTH_BYTES)
        keys[at_max_depth] = self._tail_ranks[
            self._long.searchsorted(pointers[at_max_depth])
        ] << np.uint64(8)
        return keys
