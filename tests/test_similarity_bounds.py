"""Tests that similarity searches stay within their cost bounds without missing matches."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.operators.block_search import (
    build_bundles,
    estimate_bundle_count,
    search_bundles,
)
from oddslens.operators.neighbours import nearest_neighbours
from oddslens.operators.set_similarity import generate_size_filtered_pairs
from tests.building import frame
from tests.comparing import to_sorted_rows

VECTOR_SCHEMA = "id string, dimension array<bigint>, weight array<double>"
BLOCK_SCHEMA = "id string, block bigint"
ENTRY_SCHEMA = (
    "roster bigint, n bigint, member string, n_groups bigint, bar double, rival string"
)


@pytest.mark.parametrize("max_narrow_width", [0, 6, 1000])
def test_block_search_matches_brute_force_for_any_width_threshold(
    spark, max_narrow_width
):
    rng = Random(1)
    vectors = {
        f"v{i:02}": {
            d: rng.random()
            for d in rng.sample(range(-30, 30), rng.choice([1, 3, 6, 40]))
        }
        for i in range(40)
    }
    block_members = {
        block: rng.sample(sorted(vectors), rng.randint(1, 12))
        for block in range(-10, 10)
    }
    expected = []
    for members in block_members.values():
        products = defaultdict(list)
        for a, b in permutations(members, 2):
            products[a].append(
                (sum(w * vectors[b].get(d, 0) for d, w in vectors[a].items()), b)
            )
        expected += [
            (a, b, p) for a in products for p, b in sorted(products[a])[-3:] if p > 0
        ]

    blocks_df = frame(
        spark,
        BLOCK_SCHEMA,
        [(name, block) for block in block_members for name in block_members[block]],
    )
    vectors_df = frame(
        spark,
        VECTOR_SCHEMA,
        [(name, [*vec], [*vec.values()]) for name, vec in vectors.items()],
    )
    actual = to_sorted_rows(
        search_bundles(build_bundles(blocks_df, vectors_df, 3), 3, 2, max_narrow_width)
    )
    assert actual == [
        (a, b, pytest.approx(product)) for a, b, product in sorted(expected)
    ]


def test_wide_vector_is_replicated_once_per_bundle(spark):
    blocks = frame(spark, BLOCK_SCHEMA, [("wide", block) for block in range(5000)])
    vectors = frame(spark, VECTOR_SCHEMA, [("wide", [*range(5000)], [1.0] * 5000)])
    assert (
        to_sorted_rows(build_bundles(blocks, vectors, 4).select(F.size("blocks")))
        == [(1250,)] * 4
    )


def test_bundle_count_scales_with_input_size(spark):
    def estimate_count(n_vectors):
        vectors = spark.range(n_vectors).select(
            F.array_repeat("id", 10).alias("dimension")
        )
        return estimate_bundle_count(vectors, F.lit(2), at_least=4, max_entries=1000)

    assert [estimate_count(n_vectors) for n_vectors in (0, 100, 800, 12_800)] == [
        4,
        4,
        16,
        256,
    ]


def test_dense_vectors_are_neighbours_of_dense_and_sparse_vectors(spark):
    n_tags = 6000
    entries = [
        (maker, f"t{i}", 1.0) for maker in ("maker", "rival") for i in range(n_tags)
    ]
    entries += [(f"w{i}", f"t{i}", 2.0) for i in range(n_tags)]
    # A single-tag wallet has cosine similarity 0.013 with a market maker, so the match is only
    # guaranteed with a lower tolerance.
    neighbours = nearest_neighbours(
        frame(spark, "id string, tag string, size double", entries), 2, 0.01
    )
    cosines = {(a, b): cosine for a, b, cosine in to_sorted_rows(neighbours)}
    assert (
        set(Counter(a for a, _ in cosines).values()) == {2}
        and len(cosines) == 2 * n_tags + 4
    )
    assert [
        cosines.pop(pair) for pair in permutations(["maker", "rival"])
    ] == pytest.approx([1, 1])
    np.testing.assert_allclose([*cosines.values()], n_tags**-0.5)


def get_candidate_pairs(spark, entries):
    pairs = generate_size_filtered_pairs(frame(spark, ENTRY_SCHEMA, entries))
    return to_sorted_rows(pairs.selectExpr("n", "a.member AS a", "b.member AS b"))


def test_size_filter_keeps_exactly_the_pairs_that_can_meet_threshold(spark):
    rng = Random(2)
    names = [f"m{i:02}" for i in range(70)]
    entries = [
        (
            length,
            length,
            name,
            rng.randint(1, 8),
            threshold,
            threshold and rng.choice(names),
        )
        for length in (1, 2, 3, 31, 32, 33, 70)
        for name in rng.sample(names, length)
        for threshold in [rng.choice([None, 0.1, 0.25, 0.5, 2 / 3, 1.0])]
    ]
    expected = [
        (n, a, b)
        for (key_a, n, a, size_a, threshold, tiebreak_id), (
            key_b,
            _,
            b,
            size_b,
            *_,
        ) in permutations(entries, 2)
        for bound in [min(size_a, size_b) / max(size_a, size_b)]
        if key_a == key_b
        and (
            threshold is None
            or bound > threshold
            or (bound == threshold and b <= tiebreak_id)
        )
    ]
    assert get_candidate_pairs(spark, entries) == sorted(expected)


def test_many_identical_sets_yield_few_candidate_pairs_per_member(spark):
    entries = [(0, 1, f"m{i:04}", 1, 1.0, "m0009") for i in range(5000)]
    assert len(get_candidate_pairs(spark, entries)) == 10 * 5000 - 10
