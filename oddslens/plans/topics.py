"""Jobs that analyze wallet trading by topic tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import topics
from oddslens.analytics.profiles import tag_histograms
from oddslens.operators.histograms import DEFAULT_BINS
from oddslens.plans import inputs


def market_tag_pairs(
    spark: SparkSession, data_dir: str, market_info_csv: str | None = None
) -> DataFrame:
    """List each market's distinct topic tags, from the catalogs or from `market_info_csv`."""
    return inputs.tags(spark, data_dir, market_info_csv)


def trader_tag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wallet-by-topic matrix of trade volume and volume share per tag."""
    return topics.compute_tag_shares(
        inputs.trades(spark, data_dir), inputs.tags(spark, data_dir)
    )


def trader_tag_features(
    spark: SparkSession,
    data_dir: str,
    trades_csv: str | None = None,
    market_info_csv: str | None = None,
) -> DataFrame:
    """Compute each wallet's topic concentration: tag count, entropy and Herfindahl index.

    Pass a study's `trades_data` and `market_info` CSV exports to read them instead of the tables.
    """
    trades = inputs.trades(spark, data_dir, trades_csv)
    return topics.compute_tag_features(
        trades, inputs.tags(spark, data_dir, market_info_csv)
    )


def tag_feature_histograms(
    spark: SparkSession,
    data_dir: str,
    trades_csv: str | None = None,
    market_info_csv: str | None = None,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute histograms of tag count, entropy and Herfindahl index across all wallets."""
    return tag_histograms(
        trader_tag_features(spark, data_dir, trades_csv, market_info_csv), bins
    )


def tag_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's weekly volume, active and new wallets, and week-over-week volume ratio."""
    return topics.compute_weekly_trends(
        inputs.trades(spark, data_dir), inputs.tags(spark, data_dir)
    )


def trader_tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each wallet's tag distribution between consecutive active months."""
    return topics.compute_monthly_drift(
        inputs.trades(spark, data_dir), inputs.tags(spark, data_dir)
    )


def tag_audience_overlap(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Find each tag's most similar tags by the Jaccard similarity of their trader sets."""
    trades = inputs.trades(spark, data_dir)
    tags = inputs.tags(spark, data_dir)
    return topics.compute_audience_overlap(trades, tags, limit)


def similar_traders(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find each wallet's approximate nearest neighbors by tag distribution."""
    trades = inputs.trades(spark, data_dir)
    tags = inputs.tags(spark, data_dir)
    return topics.find_similar_wallets(trades, tags, limit)
