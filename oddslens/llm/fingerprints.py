"""Document fingerprints sensitive to edit distance: Order MinHash (Marçais et al., 2019).

A k-mer is a substring of k characters. Each k-mer is tagged with its occurrence number, so repeats
are treated as distinct. For each of several random permutations, the smallest few k-mers are
selected and hashed in text order to fill one slot. Two texts match in a slot only if they contain
those k-mers in the same order, which plain MinHash cannot detect.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    odd_multipliers,
    rolling_hashes,
    run_start_mask,
)
from oddslens.llm.batches import make_text_udf

_SLOT_DIGITS = 8
_KMERS_PER_BATCH = 4096


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint scheme with `n_slots` hashes of `tuple_size` k-mers of length `kmer_chars`."""

    kmer_chars: int = 8
    tuple_size: int = 2
    n_slots: int = 64

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of each full text, encoded as eight hex digits per slot.

        Null is treated as an empty string. A text shorter than `kmer_chars` forms a single k-mer.
        """

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return pa.array(map(self._of_text, texts.to_pylist()), pa.string())

        return make_text_udf(fingerprint_batch, "string")(text)

    @cached_property
    def _orders(self) -> np.ndarray:
        return odd_multipliers(self.n_slots)[:, None]

    def _of_text(self, text: str) -> str:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32) + np.uint64(1)
        if len(code_points) < self.kmer_chars:
            code_points = np.pad(code_points, (0, self.kmer_chars - len(code_points)))
        kmers = rolling_hashes(code_points, self.kmer_chars)
        sorted_positions = np.sort(
            self._smallest(_hash_kmer_occurrences(kmers)), axis=1
        )
        slots = np.zeros(self.n_slots, np.uint64)
        for selected_kmers in kmers[sorted_positions].T:
            slots = (slots + selected_kmers) * np.uint64(GOLDEN_RATIO_64)
        return (slots >> np.uint64(32)).astype(">u4").tobytes().hex()

    def _smallest(self, hashes: np.ndarray) -> np.ndarray:
        """Find the positions of the smallest hashes under each slot's permutation, in batches."""
        positions = [
            start
            + _argmin_k(
                self._orders * hashes[start : start + _KMERS_PER_BATCH], self.tuple_size
            )
            for start in range(0, len(hashes), _KMERS_PER_BATCH)
        ]
        if len(positions) == 1:
            return positions[0]
        positions = np.hstack(positions)
        min_indices = _argmin_k(self._orders * hashes[positions], self.tuple_size)
        return np.take_along_axis(positions, min_indices, axis=1)


def with_fingerprints(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`. Identical texts get the same fingerprint."""
    return docs.withColumn("fingerprint", scheme.fingerprint("text"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_SLOT_DIGITS))
    width = F.lit(_SLOT_DIGITS)
    matches = F.filter(
        starts, lambda pos: left.substr(pos, width) == right.substr(pos, width)
    )
    return F.when(right.isNotNull(), F.array_size(matches) / F.array_size(starts))


def _hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each k-mer combined with its number of previous occurrences."""
    indices = np.arange(len(kmers), dtype=np.uint32)
    # Pack the position into the low 32 bits so that sorting groups equal k-mers in text order.
    positions, kmer_ids = (
        np.sort(kmers << np.uint64(32) | indices).view("<u4").reshape(-1, 2).T
    )
    n_previous = indices - np.maximum.accumulate(indices * run_start_mask(kmer_ids))
    repeats = np.flatnonzero(n_previous)
    hashes = kmers.astype(np.uint32)
    hashes[positions[repeats]] = mix64(kmers[positions[repeats]] + n_previous[repeats])
    return hashes


def _argmin_k(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` smallest values. Modifies `values` in place."""
    rows = np.arange(len(values))
    columns = np.empty((len(values), min(k, values.shape[1])), np.int64)
    for column in columns.T:
        column[:] = values.argmin(axis=1)
        values[rows, column] = np.iinfo(values.dtype).max
    return columns
