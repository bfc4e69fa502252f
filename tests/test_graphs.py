"""Tests for graph and similarity operators against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from oddslens.operators.communities import detect_communities
from oddslens.operators.graphs import (
    make_edge_step,
    connected_components,
    canonicalize_groups,
    find_nearest_sources,
)
from oddslens.operators.neighbours import nearest_neighbours
from oddslens.operators.overlaps import Overlaps
from oddslens.operators.pagerank import pagerank
from oddslens.operators.set_similarity import (
    top_k_similar_sets,
    generate_candidate_pairs,
    find_similar_sets,
)
from oddslens.plans import markets, network, topics
from oddslens.plans.markets_sql import TAG_COOCCURRENCE
from oddslens.plans.network_sql import COUNTERPARTY_PAIRS
from oddslens.plans.topics_sql import MARKET_TAG_PAIRS
from oddslens.plans.wallet_steps_sql import TOP_TRADERS, TRADES_WITH_TAGS
from tests.building import frame
from tests.comparing import to_sorted_rows, run_sql

EDGE_SCHEMA = "a string, b string, weight bigint"
MEMBERSHIP_SCHEMA = "member string, group string"


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("tiny_groups")
    return request.getfixturevalue(request.param)


def weight_matrix(nodes, edges):
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    return weights


def exact_pagerank(weights):
    n_nodes = len(weights)
    transition_matrix = weights / weights.sum(axis=0)
    return np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )


def test_counterparty_pagerank_matches_exact_solution(spark, data_dir):
    edges = to_sorted_rows(
        run_sql(COUNTERPARTY_PAIRS, data_dir), "wallet_a", "wallet_b", "n_shared"
    )
    wallets = sorted({wallet for edge in edges for wallet in edge[:2]})
    weights = weight_matrix(wallets, edges)
    actual = to_sorted_rows(network.counterparty_pagerank(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(wallets, (weights > 0).sum(axis=0)))
    np.testing.assert_allclose(
        [row[2] for row in actual], exact_pagerank(weights), rtol=1e-9
    )


def test_pagerank_with_sharded_hub(spark):
    edges = [("hub", f"leaf{i:02}", i + 1) for i in range(30)] + [("x", "y", 1)]
    actual = to_sorted_rows(
        pagerank(frame(spark, EDGE_SCHEMA, edges), max_shard_arcs=4)
    )
    expected = exact_pagerank(weight_matrix([node for node, _ in actual], edges))
    np.testing.assert_allclose([score for _, score in actual], expected, rtol=1e-9)


def breadth_first_search(edges, sources):
    visited = {source: (0, source) for source in sources}
    arcs = [*edges, *[(b, a) for a, b in edges]]
    while frontier := [
        (b, visited[a]) for a, b in arcs if a in visited and b not in visited
    ]:
        for node, (hops, source) in sorted(frontier):
            visited.setdefault(node, (hops + 1, source))
    return sorted((node, *hops_and_source) for node, hops_and_source in visited.items())


def test_hops_from_top_traders(spark, data_dir):
    pairs = to_sorted_rows(
        run_sql(COUNTERPARTY_PAIRS, data_dir), "wallet_a", "wallet_b", "n_shared"
    )
    leaderboard = to_sorted_rows(
        run_sql(TOP_TRADERS, data_dir), "board_rank", "proxy_wallet"
    )
    expected = breadth_first_search(
        [(a, b) for a, b, n in pairs if n >= 3], [w for _, w in leaderboard[:3]]
    )
    assert (
        to_sorted_rows(network.hops_from_top_traders(spark, data_dir, n_leaders=3))
        == expected
    )


def test_multi_source_bfs_from_both_ends_of_chain(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(36)]
    sources = ["n00", "n36", "alone"]
    actual_df = find_nearest_sources(
        make_edge_step(frame(spark, "a string, b string", chain)),
        frame(spark, "s string", zip(sources)),
    )
    assert to_sorted_rows(actual_df) == breadth_first_search(chain, sources)


def test_connected_components_on_long_chains(spark):
    edges = [(f"n{i:04}", f"n{i + 1:04}") for i in range(999) if i != 399]
    Random(4).shuffle(edges)
    components_df = canonicalize_groups(
        connected_components(frame(spark, "a string, b string", edges))
    )
    sizes = Counter(to_sorted_rows(components_df, "first_node", "size"))
    assert sizes == {("n0000", 400): 400, ("n0400", 600): 600}


def assert_locally_optimal(weights, communities, tolerance):
    degree = weights.sum(axis=0) / weights.sum()
    modularity_matrix = weights / weights.sum() - np.outer(degree, degree)
    membership = np.array(
        [[label == name for name in sorted(set(communities))] for label in communities]
    )
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert 2 * (affinity - affinity[membership][:, None]).max() <= tolerance
    community_matrix = membership.T @ modularity_matrix @ membership
    assert (
        2 * (community_matrix - np.diag(np.diag(community_matrix))).max() <= tolerance
    )
    return np.trace(community_matrix)


def greedy_modularity(weights):
    degree = weights.sum(axis=0) / weights.sum()
    community_matrix = weights / weights.sum() - np.outer(degree, degree)
    while (gains := np.triu(community_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        community_matrix[target] += community_matrix[source]
        community_matrix[:, target] += community_matrix[:, source]
        community_matrix[source] = community_matrix[:, source] = 0
    return np.trace(community_matrix)


def test_tag_communities_are_connected_locally_optimal_and_near_greedy_modularity(
    spark, data_dir
):
    actual = to_sorted_rows(markets.tag_communities(spark, data_dir))
    tags = [row[0] for row in actual]
    communities = [row[1] for row in actual]
    assert tags == sorted(
        {tag for (tag,) in to_sorted_rows(run_sql(MARKET_TAG_PAIRS, data_dir), "tag")}
    )
    assert all(size == communities.count(community) for _, community, size in actual)
    assert all(
        community == tags[communities.index(community)] for community in communities
    )

    edges = to_sorted_rows(
        run_sql(TAG_COOCCURRENCE, data_dir), "tag_a", "tag_b", "n_markets"
    )
    community_by_tag = dict(zip(tags, communities))
    internal_edges = [
        (a, b) for a, b, _ in edges if community_by_tag[a] == community_by_tag[b]
    ]
    assert len(breadth_first_search(internal_edges, communities)) == len(tags)
    weights = weight_matrix(tags, edges)
    assert assert_locally_optimal(
        weights, communities, 0.001
    ) >= 0.9 * greedy_modularity(weights)


def test_community_detection_finds_cliques_when_modularity_gains_tie(spark):
    cliques = [[f"{name}{i}" for i in range(4)] for name in "abc"]
    edges = [(a, b, 1) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [("a0", "b0", 1), ("b1", "c0", 1), ("x", "y", 1)]
    communities_df = canonicalize_groups(
        detect_communities(frame(spark, EDGE_SCHEMA, edges))
    )
    assert set(to_sorted_rows(communities_df, "first_node", "size")) == {
        ("a0", 4),
        ("b0", 4),
        ("c0", 4),
        ("x", 2),
    }


def random_sets(n_sets, n_elements):
    rng = Random(5)
    base_sets = [
        rng.sample(range(n_elements), rng.randint(1, 15)) for _ in range(n_sets // 4)
    ]
    return {
        f"s{i:02}": {
            "popular",
            *[f"e{e}" for e in rng.choice(base_sets) if rng.random() < 0.92],
        }
        for i in range(n_sets)
    }


def make_memberships_df(spark, sets):
    return frame(
        spark,
        MEMBERSHIP_SCHEMA,
        [(name, group) for name in sets for group in sets[name]],
    )


def similarity(left, right):
    return len(left & right), len(left & right) / len(left | right)


@pytest.mark.usefixtures("tiny_groups", "tiny_slices")
@pytest.mark.parametrize(("threshold", "min_size"), [(0.8, 5), (0.5, 1)])
def test_find_similar_sets_matches_brute_force(spark, threshold, min_size):
    sets = random_sets(80, 100)
    eligible = [name for name in sets if len(sets[name]) >= min_size]
    scored = [
        (a, b, *similarity(sets[a], sets[b])) for a, b in combinations(eligible, 2)
    ]
    expected = [pair for pair in scored if pair[3] >= threshold]
    assert {pair[3] == 1 for pair in expected} == {True, False}
    assert (
        to_sorted_rows(
            find_similar_sets(make_memberships_df(spark, sets), threshold, min_size)
        )
        == expected
    )


@pytest.mark.parametrize("crowded", [True, False])
def test_top_k_similar_sets_matches_brute_force(spark, request, crowded):
    if crowded:
        request.getfixturevalue("tiny_groups")
    sets = random_sets(60, 400)
    expected = []
    for a in sets:
        scored = [(b, *similarity(sets[a], sets[b])) for b in sets if b != a]
        top_k = sorted(scored, key=lambda candidate: (-candidate[2], candidate[0]))[:5]
        expected += [
            (a, rank, *candidate) for rank, candidate in enumerate(top_k, start=1)
        ]
    assert (
        to_sorted_rows(top_k_similar_sets(make_memberships_df(spark, sets), 5))
        == expected
    )


def test_large_groups_prune_pairs_that_cannot_reach_top_k(spark):
    sets = {
        f"s{i:03}": {"everyone", *[f"e{e}" for e in range(i % 2 * 4)]}
        for i in range(400)
    }
    overlaps = Overlaps.of(make_memberships_df(spark, sets), "group", "member")
    pairs_df = generate_candidate_pairs(
        overlaps.rosters, overlaps.group_counts(), limit=5
    )
    assert pairs_df.count() < (math.comb(400, 2) + 4 * math.comb(200, 2)) / 1.5


def test_oversized_group_is_not_expanded_into_pairs(spark):
    large_group_df = spark.range(200_000).selectExpr(
        "string(id) AS member", "'giant' AS group"
    )
    small_groups_df = frame(
        spark, MEMBERSHIP_SCHEMA, [(member, group) for member in "12" for group in "xy"]
    )
    overlaps = Overlaps.of(large_group_df.union(small_groups_df), "group", "member")
    assert to_sorted_rows(overlaps.pairs(min_shared=3)) == [("1", "2", 3)]
    partner_counts_df = overlaps.partner_counts(overlaps.close_pairs())
    assert to_sorted_rows(partner_counts_df.groupBy("n_partners").count()) == [
        (199_999, 200_000)
    ]


def assert_neighbour_recall(entries, actual, min_recall):
    ids, dimensions = (
        {key: i for i, key in enumerate({e[k] for e in entries})} for k in (0, 1)
    )
    vectors = np.zeros((len(ids), len(dimensions)))
    for name, dimension, weight in entries:
        vectors[ids[name], dimensions[dimension]] += weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    neighbours = defaultdict(list)
    for a, b, cosine in actual:
        assert cosine > 0 and cosine == pytest.approx(cosines[ids[a], ids[b]], rel=1e-9)
        neighbours[a].append(cosine)
    n_hits = n_expected = 0
    for name, row in zip(ids, cosines):
        top_k = np.sort(row[row > 0])[-5:]
        assert len(neighbours[name]) <= 5
        n_expected += len(top_k)
        n_hits += sum(cosine >= top_k[0] - 0.05 for cosine in neighbours[name])
    assert n_hits >= min_recall * n_expected


def topic_entries(data_dir):
    sizes_sql = f"""SELECT proxy_wallet, tag, sum(trade_size) FROM ({TRADES_WITH_TAGS})
        WHERE trade_size > 0 GROUP BY ALL"""
    return to_sorted_rows(run_sql(sizes_sql, data_dir))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_similar_traders(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual = to_sorted_rows(topics.similar_traders(spark, input_dir))
    assert_neighbour_recall(topic_entries(input_dir), actual, min_recall=0.97)


def test_neighbour_recall_with_small_blocks(spark, medium):
    entries = topic_entries(medium)
    vectors_df = frame(spark, "id string, dimension string, weight double", entries)
    actual_df = nearest_neighbours(vectors_df, 5, block_size=64)
    assert_neighbour_recall(entries, to_sorted_rows(actual_df), min_recall=0.9)


def test_neighbour_recall_when_highest_weight_dimensions_are_not_shared(spark):
    entries = [(f"w{w}", f"w{w} own {d}", 11.0) for w in range(20) for d in range(8)]
    entries += [(f"w{w}", f"shared {d}", 10.0) for w in range(20) for d in range(40)]
    vectors_df = frame(spark, "id string, dimension string, weight double", entries)
    assert_neighbour_recall(
        entries, to_sorted_rows(nearest_neighbours(vectors_df, 5)), min_recall=1
    )


def test_neighbour_recall_across_block_boundaries(spark):
    rng = Random(2)
    entries = [
        (f"w{w}", f"d{d}", rng.uniform(1, 2))
        for w in range(3000)
        for d in rng.sample(range(20), 7)
    ]
    vectors_df = frame(spark, "id string, dimension string, weight double", entries)
    actual_df = nearest_neighbours(vectors_df, 5, block_size=64)
    assert_neighbour_recall(entries, to_sorted_rows(actual_df), min_recall=0.97)
