"""Tests for nearest-neighbour shuffle size per vector and recall under block partitioning."""

from random import Random

from oddslens.operators import neighbours
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.measuring import long_id, collect_with_shuffle_bytes
from tests.test_graphs import assert_neighbour_recall

ENTRY_SCHEMA = "id string, dimension string, weight double"


def test_high_dimensional_vector_is_not_shuffled_once_per_dimension(spark):
    rng, n_vectors = Random(1), 300
    entries = [
        (long_id(w), f"d{d}", rng.uniform(1, 2))
        for w in range(n_vectors)
        for d in rng.sample(range(120), 60)
    ]
    vectors_df = frame(spark, ENTRY_SCHEMA, entries)
    actual, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: neighbours.nearest_neighbours(vectors_df, 5)
    )
    assert_neighbour_recall(entries, actual, min_recall=1)
    assert shuffle_bytes < 10_000 * n_vectors


def test_full_recall_when_only_some_blocks_fit_in_a_range(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ENTRIES_PER_BUNDLE", 100)
    monkeypatch.setattr(neighbours, "_MARGIN_ENTRIES", 150)
    rng = Random(2)
    entries = [(f"w{w}", f"heavy {w % 20}", rng.uniform(2, 3)) for w in range(300)]
    entries += [(f"w{w}", f"light {w % 7}", rng.uniform(1, 2)) for w in range(300)]
    entries += [(f"only {d}", f"light {d}", 1.0) for d in range(7)]
    actual_df = neighbours.nearest_neighbours(frame(spark, ENTRY_SCHEMA, entries), 5)
    assert_neighbour_recall(entries, to_sorted_rows(actual_df), min_recall=1)
