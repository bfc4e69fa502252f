"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.llm import near_duplicates
from oddslens.llm.hamming_join import (
    HammingIndex,
    find_cross_group_buckets,
    find_remaining_pairs,
)
from oddslens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    in_order,
    ascii_lower,
    edge_case_rows,
    generate_words,
    join_words,
    words_of,
)


def brute_force_groups(rows):
    def extract_shingles(text):
        words = words_of(ascii_lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(a & b)
        if n_shared and 100 * n_shared >= 75 * (len(a) + len(b) - n_shared):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def apply_random_edits(words, seed, n_edits):
    edit_positions = Random(seed).sample(range(len(words)), n_edits)
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def test_groups_match_brute_force_on_chains_large_clusters_borderline_pairs_and_edge_cases(
    spark,
):
    chain = generate_words("chain", 400)
    base = generate_words("base", 150)
    passage = generate_words("passage", 60)
    texts = [join_words(chain[10 * i : 10 * i + 100]) for i in range(30)]
    texts += [join_words(apply_random_edits(base, i, 2 + i % 4)) for i in range(90)]
    texts += [join_words(passage, generate_words(i, i)) for i in range(40)]
    # Sharing 75 of 100 shingles meets the Jaccard threshold; sharing 74 does not.
    texts += [
        join_words(generate_words(f"edge {n}", 104)[:size])
        for n in (79, 78)
        for size in (n, 104)
    ]
    texts += ["Few Words", "few\n\twords ", "few words more", "É", "é"]
    Random(0).shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    groups_df = find_duplicate_groups(documents(spark, rows), tile_rows=16).drop("row")
    assert in_order(groups_df.collect()) == in_order(brute_force_groups(rows))


def test_large_duplicate_cluster_verifies_a_linear_number_of_pairs(spark, monkeypatch):
    n_docs, pair_counts = 3000, []

    def spy_on_confirmed(pairs, *args, original=near_duplicates._confirmed):
        pair_counts.append(pairs.count())
        return original(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_on_confirmed)
    base = generate_words("crowd", 120)
    rows = [(i, join_words(apply_random_edits(base, i, i % 2))) for i in range(n_docs)]
    docs = documents(spark, [*rows, rows[0], (n_docs, None), (n_docs + 1, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df, "doc_id", "row") == [
        (i, "mine") for i in (0, n_docs, n_docs + 1)
    ]
    assert sum(pair_counts) < 2 * n_docs


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_index_finds_exactly_the_pairs_within_radius(spark, radius):
    index = HammingIndex(n_chunks=4, radius=radius)
    rng = np.random.default_rng(radius)
    mutation_mask = rng.random((80, index.n_symbols)) < 0.2
    symbols = np.where(mutation_mask, rng.integers(0, 4096, mutation_mask.shape), 2048)
    signatures_df = frame(
        spark, "node bigint, signature array<bigint>", enumerate(index.pack(symbols))
    )
    entries_df = find_cross_group_buckets(
        index.entries(signatures_df).withColumn("group", F.col("node"))
    )
    sketches_df = signatures_df.select("node", F.struct("signature").alias("sketch"))
    is_within_radius = index.close("sketch_a.signature", "sketch_b.signature")
    pairs_df = find_remaining_pairs(
        index, entries_df, sketches_df, is_within_radius, tile_rows=10
    )
    distances = (symbols[:, None] != symbols).sum(axis=2)
    expected = [
        (a, b) for a in range(80) for b in range(a) if distances[a, b] <= radius
    ]
    assert (
        to_sorted_rows(pairs_df.select(F.greatest("a", "b"), F.least("a", "b")))
        == expected
        != []
    )


def test_default_radius_requires_tolerating_one_mismatch_per_chunk():
    index = SimilarityConfig().index
    assert (index.n_symbols, index.radius) == (120, 2 * index.n_chunks - 1)
