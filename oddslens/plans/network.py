"""Graph and similarity analysis of relationships between wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import network
from oddslens.analytics.copy_trading import detect_copy_traders
from oddslens.analytics.rankings import rank_wallets_by_pnl
from oddslens.plans import inputs


def counterparty_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wallet pairs with shared transactions, and the shared fraction of each one's total."""
    return network.find_counterparties(inputs.trades(spark, data_dir))


def copy_trading_pairs(
    spark: SparkSession,
    data_dir: str,
    max_delay_s: int = 60,
    min_copied: int = 5,
    min_markets: int = 3,
) -> DataFrame:
    """Find wallets that repeatedly copy another wallet's trades within `max_delay_s` seconds."""
    return detect_copy_traders(
        inputs.trades(spark, data_dir), max_delay_s, min_copied, min_markets
    )


def shared_portfolio_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_markets: int = 5
) -> DataFrame:
    """Find wallet pairs whose markets have high Jaccard similarity, suggesting a common owner."""
    return network.find_similar_portfolios(
        inputs.trades(spark, data_dir), threshold, min_markets
    )


def wallet_clusters(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = network.MIN_SHARED_TRANSACTIONS,
) -> DataFrame:
    """Group repeat counterparties into connected components to detect closed trading rings."""
    return network.clusters(inputs.trades(spark, data_dir), min_shared)


def counterparty_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank wallets by PageRank on the counterparty graph, which highlights market makers."""
    return network.compute_centrality(inputs.trades(spark, data_dir), damping)


def hops_from_top_traders(
    spark: SparkSession,
    data_dir: str,
    n_leaders: int = 100,
    min_shared: int = network.MIN_SHARED_TRANSACTIONS,
) -> DataFrame:
    """Compute each wallet's hop distance to the top wallets by PnL via repeat counterparties."""
    leaders = rank_wallets_by_pnl(inputs.results(spark, data_dir), n_leaders)
    return network.compute_hop_distances(
        inputs.trades(spark, data_dir), leaders, min_shared
    )
