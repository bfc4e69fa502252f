"""Exact k-means on integer vectors, with results that do not depend on partitioning.

The vectors are dictionary-encoded once (see `subvectors`) into segments of bounded size, which are
written to shared storage. Each iteration reads the segments in place and shuffles only one partial
sum per task and cluster, so skewed clusters and heavily duplicated vectors add no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.llm.arrays import flat, to_list_array
from oddslens.llm.subvectors import CODED_FIELDS, MAX_VECTORS, CodedVectors
from oddslens.sources.storage import materialize_as_parquet

# Every task holds all centroids in memory, so cap their total size at 32 MB.
MAX_CENTROID_COMPONENTS = 1 << 22

_SEGMENT_COMPONENTS = 1 << 20
_WIDE_INTEGER = "decimal(38,0)"


@dataclass(frozen=True)
class ClusteringResult:
    """The final centroids, one per matrix row, and the `(vec_id, cluster, distance)` assignments."""

    centroids: np.ndarray
    members: DataFrame

    def clusters(self) -> DataFrame:
        """Return each `cluster` with its `centroid`, `size`, `cluster_inertia` and total `inertia`.

        Inertia is a sum of distances. Like a distance, it is null if it overflows 64 bits.
        """
        centroids_df = self.members.sparkSession.createDataFrame(
            list(enumerate(self.centroids.tolist())),
            "cluster int, centroid array<bigint>",
        )
        totals = self.members.groupBy("cluster").agg(
            F.count("*").alias("size"),
            F.sum(F.col("distance").cast(_WIDE_INTEGER)).alias("total"),
            F.count_if(F.isnull("distance")).alias("n_unfitting"),
        )
        global_window = Window.partitionBy()

        def null_on_overflow(total: Column, n_overflows: Column) -> Column:
            return F.when(n_overflows == 0, total.try_cast("bigint"))

        return (
            centroids_df.join(totals, "cluster", "left")
            .fillna(0)
            .select(
                "cluster",
                "centroid",
                "size",
                null_on_overflow(F.col("total"), F.col("n_unfitting")).alias(
                    "cluster_inertia"
                ),
                null_on_overflow(
                    F.sum("total").over(global_window),
                    F.sum("n_unfitting").over(global_window),
                ).alias("inertia"),
            )
        )


def quantize_embeddings(
    embeddings: DataFrame, n_dimensions: int, scale: int
) -> DataFrame:
    """Return `(vec_id, vector)`, quantizing each component of `embedding` as `floor(scale * x)`.

    Rows are dropped if the embedding is null, has the wrong length, or contains a null or
    non-finite component. Out-of-range components are clamped to the 64-bit integer range.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_df = embeddings.filter((F.size("embedding") == n_dimensions) & is_finite)
    return valid_df.select("vec_id", scaled.alias("vector"))


def initialize_centroids(
    vectors: DataFrame, n_clusters: int, seed: int = 1
) -> np.ndarray:
    """Return up to `n_clusters` vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in order.

    Ties between duplicate ids are broken by vector, and null ids sort last.
    """
    first_row = vectors.select(F.size("vector")).first()
    if first_row and n_clusters * first_row[0] > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"the centroids may have {MAX_CENTROID_COMPONENTS} components in all"
        )
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled = (
        vectors.orderBy(sort_key.asc_nulls_last(), "vector")
        .select("vector")
        .take(n_clusters)
    )
    return np.array([row.vector for row in sampled], np.int64)


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, n_rounds: int, block_width: int = 2
) -> ClusteringResult:
    """Run k-means on `(vec_id, vector)` rows from the given centroids, and assign every row.

    Vectors must have the same length as the centroids. Each iteration assigns every vector to its
    nearest centroid by squared Euclidean distance, breaking ties by the lowest cluster index. Each
    centroid then becomes the floored mean of its vectors; empty clusters keep their centroid.
    Duplicate rows count once per occurrence, ids may be null or non-unique, other columns are
    ignored, and empty input produces no members.

    Choose `block_width` small enough that each block has at most a few thousand distinct subvectors.
    """
    # No centroids implies no vectors, in which case any dimension works.
    n_dimensions = centroids.shape[-1] or 1
    segments = materialize_as_parquet(
        _pack_segments(vectors, n_dimensions, block_width)
    )
    for _ in range(n_rounds):
        centroids, prev_centroids = _update_centroids(segments, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break
    return ClusteringResult(
        centroids, materialize_as_parquet(_assign_clusters(segments, centroids))
    )


def _pack_segments(
    vectors: DataFrame, n_dimensions: int, block_width: int
) -> DataFrame:
    """Pack each partition into bounded segments, each one row of `ids` and encoded vectors."""
    rows_per_segment = min(MAX_VECTORS, max(1, _SEGMENT_COMPONENTS // n_dimensions))

    def encode_segment(rows: pa.Table) -> pa.RecordBatch:
        encoded = CodedVectors.encode(
            flat(rows["vector"]).reshape(len(rows), -1), block_width
        )
        ids = to_list_array(rows["vec_id"].combine_chunks(), np.array([0, len(rows)]))
        return pa.record_batch({"ids": ids, **encoded.as_row()})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.Table.from_batches([*buffered, batch])
            while len(rows) >= rows_per_segment:
                yield encode_segment(rows[:rows_per_segment])
                rows = rows[rows_per_segment:]
            buffered = rows.to_batches()
        if sum(map(len, buffered)):
            yield encode_segment(pa.Table.from_batches(buffered))

    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.mapInArrow(encode_partition, f"ids array<bigint>, {CODED_FIELDS}")


def _update_centroids(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, object)
        for encoded in (
            encoded for batch in batches for encoded in CodedVectors.read(batch)
        ):
            nearest, _ = encoded.nearest(centroids)
            sizes += np.bincount(nearest, minlength=len(sizes))
            sums += encoded.sums_by(nearest, len(sizes))[:, : sums.shape[1]].astype(
                object
            )
        sizes = np.repeat(sizes, centroids.shape[-1])
        flat_indices = np.flatnonzero(sizes)
        totals = pa.array(sums.ravel()[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch(
            {"cell": flat_indices, "size": sizes[flat_indices], "total": totals}
        )

    means = (
        segments.drop("ids")
        .mapInArrow(
            compute_partial_sums, f"cell bigint, size bigint, total {_WIDE_INTEGER}"
        )
        .groupBy("cell")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
        .select("cell", F.expr("(total - pmod(total, size)) div size").alias("mean"))
        .toArrow()
    )
    updated = centroids.copy()
    updated.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated


def _assign_clusters(segments: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, encoded in zip(batch["ids"], CodedVectors.read(batch)):
                nearest, distances = encoded.nearest(centroids)
                fits_int64 = distances <= np.iinfo(np.int64).max
                distance = pa.array(
                    np.where(fits_int64, distances, 0).astype(np.int64),
                    mask=~fits_int64,
                )
                yield pa.record_batch(
                    {"vec_id": ids.values, "cluster": nearest, "distance": distance}
                )

    return segments.mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint"
    )
