"""Jobs that compute approximate aggregates in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import estimates
from oddslens.ingest.archives import filter_sized_trades
from oddslens.plans import inputs
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table, write_table


def approx_trader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wallet's distinct markets, active days and median time between trades."""
    return estimates.estimate_wallet_activity(inputs.trades(spark, data_dir))


def approx_tag_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each tag's distinct wallets by month, by year and for all time.

    Monthly sketches are written to `audience_sketches`, and all estimates are derived from them.
    """
    trades = inputs.trades(spark, data_dir)
    tags = inputs.tags(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/audience_sketches"
    return estimates.estimate_audience_sizes(
        write_table(estimates.audience_sketches(trades, tags), path)
    )


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade size quantiles per category, with a rank error of at most 0.5%."""
    trades = filter_sized_trades(inputs.raw_trades(spark, data_dir))
    return estimates.estimate_size_quantiles(
        trades, read_table(spark, data_dir, "markets")
    )


def heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the wallets and markets that account for at least `min_share` of a month's trades."""
    return estimates.find_heavy_hitters(inputs.trades(spark, data_dir), min_share)
