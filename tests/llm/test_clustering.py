"""Test k-means on dictionary-encoded vectors against an exact pure-Python reference."""

import hashlib
import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from oddslens.llm import clustering
from oddslens.llm.clustering import (
    cluster_vectors,
    quantize_embeddings,
    initialize_centroids,
)
from oddslens.llm.subvectors import CodedVectors
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import in_order, with_clashing_columns

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def nearest(vector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, centroids, n_rounds):
    for _ in range(n_rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            [sum(column) // len(members) for column in zip(*members)] or centroid
            for members, centroid in zip(clusters, centroids)
        ]
    return centroids, [(vec_id, *nearest(vector, centroids)) for vec_id, vector in rows]


@pytest.mark.parametrize("block_width", [1, 2, 3, 8])
@pytest.mark.parametrize("reach", [2, 10**6, 2**62])
def test_encoding_is_lossless_and_distances_are_exact(block_width, reach):
    rng = np.random.default_rng(0)
    vectors, centroids = np.split(rng.integers(-reach, reach, (270, 7)), [200])
    batch = pa.record_batch(CodedVectors.encode(vectors, block_width).as_row())
    (encoded,) = CodedVectors.read(batch)
    assert np.array_equal(encoded.decode()[:, :7], vectors)
    assert all(
        len(np.unique(entries, axis=0)) == len(entries)
        for entries in encoded.dictionaries
    )
    expected = [nearest(vector, centroids.tolist()) for vector in vectors.tolist()]
    assert list(zip(*encoded.nearest(centroids))) == expected
    total = encoded.sums_by(np.zeros(200, int), 1)[0, :7]
    assert total.tolist() == [sum(column) for column in vectors.T.tolist()]


def test_matches_reference_k_means_with_ties_duplicates_and_null_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "_SEGMENT_COMPONENTS", 200)
    rng = Random(0)
    rows = [(i, [rng.randint(-4, 3) for _ in range(5)]) for i in range(400)]
    rows += [(i, [1, -1, 0, 2, -3]) for i in [*range(400, 600), 7, 7, None]]
    # The second centroid duplicates the first and loses every tie; the last is far from all vectors.
    initial_centroids = [rows[0][1], rows[0][1], rows[1][1], rows[2][1], [99] * 5]
    vectors = with_clashing_columns(frame(spark, VECTOR_SCHEMA, rows)).repartition(3)
    result = cluster_vectors(vectors, np.array(initial_centroids), n_rounds=3)
    centroids, assignments = reference_k_means(rows, initial_centroids, n_rounds=3)
    assert in_order(result.members.collect()) == in_order(assignments)

    inertia = sum(distance for *_, distance in assignments)
    distances_by_cluster = [
        [d for _, cluster, d in assignments if cluster == i] for i in range(5)
    ]
    assert to_sorted_rows(result.clusters()) == [
        (i, centroids[i], len(distances), sum(distances), inertia)
        for i, distances in enumerate(distances_by_cluster)
    ]


def test_quantization_drops_invalid_embeddings_and_rounds_down(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [-0.01, 0.99]),
        (1, [-0.0, 1e30]),
        *((9, embedding) for embedding in invalid),
    ]
    embeddings = with_clashing_columns(
        frame(spark, "vec_id bigint, embedding array<float>", rows)
    )
    assert to_sorted_rows(quantize_embeddings(embeddings, 2, 64)) == [
        (0, [-1, 63]),
        (1, [0, 2**63 - 1]),
    ]


def test_initial_centroids_are_ordered_by_id_hash_and_capped_at_row_count(spark):
    vectors = frame(spark, VECTOR_SCHEMA, [(None, [-1]), *((i, [i]) for i in range(9))])
    ids_by_hash = sorted(
        range(9), key=lambda i: hashlib.sha256(b"1:%d" % i).hexdigest()
    )
    assert initialize_centroids(vectors, 4).ravel().tolist() == ids_by_hash[:4]
    assert initialize_centroids(vectors, 16).ravel().tolist() == [*ids_by_hash, -1]
    with pytest.raises(ValueError, match="components"):
        initialize_centroids(vectors, clustering.MAX_CENTROID_COMPONENTS + 1)


def test_distance_is_null_on_int64_overflow_and_centroids_stay_exact(spark):
    rows = [(0, [2**63 - 1]), (1, [2**62 + 1]), (2, [-3]), (3, [0])]
    result = cluster_vectors(
        frame(spark, VECTOR_SCHEMA, rows), np.array([[2**62], [0]]), n_rounds=1
    )
    assert to_sorted_rows(result.members) == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 1),
        (3, 1, 4),
    ]
    assert to_sorted_rows(result.clusters()) == [
        (0, [3 * 2**61], 2, None, None),
        (1, [-2], 2, 5, None),
    ]
