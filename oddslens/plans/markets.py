"""Analytics jobs for markets, categories and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import markets
from oddslens.ingest.archives import filter_priced_trades
from oddslens.plans import inputs
from oddslens.sources.tables import read_table


def market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trading activity and wallet concentration for each market."""
    return markets.compute_market_activity(inputs.trades(spark, data_dir))


def market_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily open, high, low, close and VWAP of every outcome."""
    return markets.compute_daily_prices(
        filter_priced_trades(inputs.raw_trades(spark, data_dir))
    )


def trader_markouts(
    spark: SparkSession, data_dir: str, horizon_days: int = 7
) -> DataFrame:
    """Compute markouts per wallet: how far prices move in its favor in the days after a trade."""
    return markets.compute_markouts(
        filter_priced_trades(inputs.raw_trades(spark, data_dir)), horizon_days
    )


def market_price_calibration(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Compare traded prices with observed win rates, per market category."""
    trades = filter_priced_trades(inputs.raw_trades(spark, data_dir))
    return markets.compute_price_calibration(
        trades, read_table(spark, data_dir, "markets"), n_bands
    )


def category_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades, size and wallets by event category and subcategory, with subtotals."""
    return markets.rollup_by_category(
        inputs.trades(spark, data_dir), inputs.market_topics(spark, data_dir)
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag co-occurrence to find near-synonyms that inflate a wallet's tag entropy."""
    return markets.compute_tag_cooccurrence(inputs.market_topics(spark, data_dir))


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fine-grained tags into broad communities based on shared markets."""
    return markets.detect_tag_communities(inputs.market_topics(spark, data_dir))
