"""Jobs that measure wallet trading activity and frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import activity
from oddslens.operators.histograms import DEFAULT_BINS, compute_histograms
from oddslens.plans import inputs
from oddslens.sources.responses import filter_by_wallet


def trader_activity(
    spark: SparkSession, data_dir: str, trades_csv: str | None = None
) -> DataFrame:
    """Compute nine activity features per wallet, from the archive or from `trades_csv`."""
    return activity.compute_activity_features(
        inputs.trades(spark, data_dir, trades_csv)
    )


def activity_histograms(
    spark: SparkSession,
    data_dir: str,
    trades_csv: str | None = None,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute histograms of the seven numeric activity features across all wallets."""
    return compute_histograms(trader_activity(spark, data_dir, trades_csv), bins)


def total_markets_traded(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Count the distinct markets traded per wallet, optionally filtered to `wallet`.

    Trades with an unparseable timestamp are included.
    """
    trades = filter_by_wallet(
        inputs.raw_trades(spark, data_dir), wallet, "proxy_wallet"
    )
    return activity.count_markets_per_wallet(trades).withColumnRenamed(
        "n_markets", "traded"
    )


def newest_trades_per_wallet(
    spark: SparkSession, data_dir: str, limit: int = activity.MAX_HISTORY_TRADES
) -> DataFrame:
    """Return each wallet's latest `limit` trades, simulating the collector's history cap."""
    trades = inputs.trades(spark, data_dir)
    projected = trades.select("row_id", "proxy_wallet", "condition_id", "datetime_utc")
    return activity.get_latest_trades(projected, limit)


def intertrade_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the timestamp of the wallet's previous trade and the gap in seconds to each trade."""
    trades = inputs.trades(spark, data_dir).select(
        "row_id", "proxy_wallet", "datetime_utc"
    )
    return activity.build_wallet_timelines(trades).rows


def rolling_wallet_activity(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute activity over a trailing window, for every day on which a wallet traded."""
    return activity.compute_rolling_activity(
        inputs.trades(spark, data_dir), window_days
    )


def wallet_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for wallet cohorts defined by the month of their first trade."""
    return activity.compute_cohort_retention(inputs.trades(spark, data_dir))
