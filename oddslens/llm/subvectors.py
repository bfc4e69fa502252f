"""Lossless dictionary encoding of integer vectors by subvector.

The dimensions are split into blocks, each with a dictionary of its distinct subvectors. Squared
distance is a sum over blocks, so it is computed once per dictionary entry and centroid, then
looked up by code and accumulated. Unlike product quantisation, this is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddslens.llm.arrays import to_list_array

CODED_FIELDS = "sizes array<int>, entries array<bigint>, codes binary"
# Codes are two bytes, which limits a dictionary to this many distinct subvectors.
MAX_VECTORS = 1 << 16

_CENTROID_BATCH_SIZE = 64


@dataclass(frozen=True)
class CodedVectors:
    """Block `b` of vector `v` is `dictionaries[b][codes[b, v]]`. The last block is zero-padded."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, block_width: int) -> CodedVectors:
        """Encode the rows of a matrix, which must have between 1 and `MAX_VECTORS` rows."""
        dictionaries, codes = zip(
            *map(_distinct_rows, _split_into_blocks(vectors, block_width))
        )
        return cls(list(dictionaries), np.array(codes))

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Iterator[CodedVectors]:
        """Deserialize one instance per row of a batch with the `CODED_FIELDS` columns."""
        for sizes, entries, codes in zip(
            batch["sizes"], batch["entries"], batch["codes"]
        ):
            ends = np.cumsum(sizes.values)
            dictionaries = np.split(
                entries.values.to_numpy().reshape(ends[-1], -1), ends[:-1]
            )
            block_codes = np.frombuffer(codes.as_buffer(), np.uint16).reshape(
                len(ends), -1
            )
            yield cls(dictionaries, block_codes)

    def as_row(self) -> dict[str, pa.Array]:
        """Serialize to a single row with the `CODED_FIELDS` columns."""
        entries = np.concatenate(self.dictionaries).ravel()
        return {
            "sizes": pa.array(
                [list(map(len, self.dictionaries))], pa.list_(pa.int32())
            ),
            "entries": to_list_array(entries, np.array([0, len(entries)])),
            "codes": pa.array([self.codes.tobytes()]),
        }

    def decode(self) -> np.ndarray:
        """Decode to a matrix with one row per vector."""
        return np.hstack(
            [entries[codes] for entries, codes in zip(self.dictionaries, self.codes)]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid (lowest index on ties) and squared distance."""
        width = self.dictionaries[0].shape[1]
        n_vectors = self.codes.shape[1]
        max_diff = max(map(_max_abs, self.dictionaries)) + _max_abs(centroids)
        upper_bound = len(self.codes) * width * max_diff**2 + 1
        dtype = _select_exact_dtype(upper_bound)
        nearest = np.zeros(n_vectors, np.int32)
        min_distances = np.full(n_vectors, upper_bound, dtype)
        for start in range(0, len(centroids), _CENTROID_BATCH_SIZE):
            batch = centroids[start : start + _CENTROID_BATCH_SIZE]
            distances = np.zeros((n_vectors, len(batch)), dtype)
            for entries, codes, centroid_block in zip(
                self.dictionaries, self.codes, _split_into_blocks(batch, width)
            ):
                diffs = entries.astype(dtype)[:, None] - centroid_block.astype(dtype)
                distances += (
                    (diffs * diffs).sum(axis=2, dtype=dtype).take(codes, axis=0)
                )
            improved = np.flatnonzero(distances.min(axis=1) < min_distances)
            best_idx = distances[improved].argmin(axis=1)
            nearest[improved], min_distances[improved] = (
                start + best_idx,
                distances[improved, best_idx],
            )
        return nearest, min_distances

    def sums_by(self, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Return the exact sum of the vectors in each group."""
        dtype = _select_exact_dtype(max(map(_max_abs, self.dictionaries)) * len(groups))
        vectors = self.decode().astype(dtype)
        sums = np.zeros((n_groups, vectors.shape[1]), dtype)
        for dimension_sums, components in zip(sums.T, vectors.T):
            np.add.at(dimension_sums, groups, components)
        return sums


def _split_into_blocks(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % width)])
    return np.hsplit(padded, padded.shape[1] // width)


def _distinct_rows(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, and each input row's index into them."""
    order = np.lexsort(block.T[::-1])
    sorted_rows = block[order]
    is_run_start = np.append(True, (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1))
    codes = np.empty(len(block), np.uint16)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_rows[is_run_start], codes


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _select_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that holds integers up to `bound`, falling back to Python ints."""
    return np.int32 if bound < 1 << 31 else np.int64 if bound < 1 << 63 else object
