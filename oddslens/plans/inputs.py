"""Loaders for the cleaned inputs shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics.profiles import wallet_features
from oddslens.analytics.realized import aggregate_wallet_results
from oddslens.ingest import archives, catalog
from oddslens.sources.csv_files import import_stage_csv
from oddslens.sources.tables import read_table

# Default as-of date for lookback reports, fixed so that results are reproducible.
DEFAULT_AS_OF = "2025-12-01"


def raw_trades(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load the trade archive, or a `trades_data` CSV if `csv_path` is set."""
    return (
        import_stage_csv(spark, csv_path)
        if csv_path
        else read_table(spark, data_dir, "trades")
    )


def trades(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Load valid trades."""
    return archives.filter_valid_trades(raw_trades(spark, data_dir, csv_path))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load settled positions."""
    return archives.filter_settled_positions(
        read_table(spark, data_dir, "closed_positions")
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid PnL reading for each trader and timestamp."""
    return archives.get_latest_readings(read_table(spark, data_dir, "pnl_points"))


def market_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every catalog market, joined to its event's categories and labels."""
    return catalog.join_market_topics(
        read_table(spark, data_dir, "markets"),
        read_table(spark, data_dir, "market_events"),
    )


def tags(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Load the market-to-tag bridge table from the catalogs or from a `market_info` CSV."""
    if csv_path:
        return catalog.extract_wide_market_tags(import_stage_csv(spark, csv_path))
    return catalog.market_tags(market_topics(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and topic features per wallet."""
    return wallet_features(trades(spark, data_dir), tags(spark, data_dir))


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized PnL per wallet."""
    return aggregate_wallet_results(positions(spark, data_dir))
