"""Wallet network analytics based on shared transactions and portfolio similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.operators.graphs import (
    assign_components,
    canonicalize_groups,
    find_nearest_sources,
)
from oddslens.operators.overlaps import Overlaps
from oddslens.operators.pagerank import pagerank
from oddslens.operators.set_similarity import find_similar_sets
from oddslens.sources.storage import materialize

# Minimum shared transactions for an edge between two wallets; fewer are treated as coincidental.
MIN_SHARED_TRANSACTIONS = 3


def _build_transaction_overlaps(trades: DataFrame) -> Overlaps:
    trades_with_hash = trades.filter(F.col("transaction_hash") != "")
    return Overlaps.of(
        trades_with_hash, group="transaction_hash", member="proxy_wallet"
    )


def find_counterparties(trades: DataFrame) -> DataFrame:
    """Find wallet pairs with shared transactions, and the shared fraction of each one's total."""
    overlaps = _build_transaction_overlaps(trades)
    transaction_counts = overlaps.group_counts()
    return (
        overlaps.pairs()
        .join(transaction_counts.toDF("a", "total_a"), "a")
        .join(transaction_counts.toDF("b", "total_b"), "b")
        .select(
            F.col("a").alias("wallet_a"),
            F.col("b").alias("wallet_b"),
            "n_shared",
            F.try_divide("n_shared", "total_a").alias("share_a"),
            F.try_divide("n_shared", "total_b").alias("share_b"),
        )
    )


def clusters(trades: DataFrame, min_shared: int = MIN_SHARED_TRANSACTIONS) -> DataFrame:
    """Assign each wallet to a connected component, labelled by its first wallet in sort order."""
    wallets = trades.select("proxy_wallet").distinct()
    components = assign_components(
        wallets, _build_transaction_overlaps(trades).spanning_pairs(min_shared)
    )
    return canonicalize_groups(components).toDF(
        "proxy_wallet", "cluster_id", "cluster_size"
    )


def compute_hop_distances(
    trades: DataFrame, leaders: DataFrame, min_shared: int = MIN_SHARED_TRANSACTIONS
) -> DataFrame:
    """Find each wallet's nearest leader in `leaders` and the shortest-path distance in hops."""
    expand_frontier = _build_transaction_overlaps(trades).step(min_shared)
    distances = find_nearest_sources(expand_frontier, leaders.select("proxy_wallet"))
    return distances.toDF("proxy_wallet", "hops", "nearest_leader")


def compute_centrality(trades: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each wallet's counterparty count and PageRank, weighted by shared transactions."""
    overlaps = _build_transaction_overlaps(trades)
    close_pairs = materialize(overlaps.close_pairs())
    scores = pagerank(
        close_pairs.withColumnRenamed("n_small", "weight"),
        cliques=overlaps.crowds.memberships if overlaps.crowds else None,
        damping=damping,
    )
    counterparty_counts = overlaps.partner_counts(close_pairs).toDF(
        "proxy_wallet", "n_counterparties"
    )
    return counterparty_counts.join(
        scores.toDF("proxy_wallet", "score"), "proxy_wallet"
    )


def find_similar_portfolios(
    trades: DataFrame, threshold: float = 0.8, min_markets: int = 5
) -> DataFrame:
    """Find all wallet pairs whose sets of markets have a Jaccard index of at least `threshold`."""
    portfolios = (
        trades.select("proxy_wallet", "condition_id").distinct().toDF("member", "group")
    )
    pairs = find_similar_sets(portfolios, threshold, min_markets)
    return pairs.toDF("wallet_a", "wallet_b", "n_shared", "jaccard")
