"""Individual steps of the wallet feature pipeline, runnable on their own to debug a metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics import activity, rankings, realized, topics
from oddslens.analytics.profiles import tag_histograms
from oddslens.functions import numbers, times
from oddslens.ingest import archives
from oddslens.ingest.trades import oldest_first
from oddslens.operators import histograms
from oddslens.plans import inputs
from oddslens.plans.activity import intertrade_gaps, trader_activity
from oddslens.plans.topics import trader_tag_features, trader_tag_shares
from oddslens.sources.storage import materialize
from oddslens.sources.tables import read_table


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived trade's timestamp, returning null for invalid values."""
    typed_trades = archives.cast_trades(inputs.raw_trades(spark, data_dir))
    return typed_trades.select("row_id", "datetime_utc")


def drop_incomplete_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only trades that have a wallet, a market and a valid timestamp."""
    valid_trades = inputs.trades(spark, data_dir)
    return valid_trades.select("row_id", "proxy_wallet", "condition_id", "datetime_utc")


def size_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid trade's size, defaulting to 0 if it cannot be parsed."""
    return inputs.trades(spark, data_dir).select("row_id", "trade_size")


def utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each valid trade."""
    date_utc = times.utc_day("datetime_utc").alias("date_utc")
    return inputs.trades(spark, data_dir).select("row_id", date_utc)


def year_start_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trades per UTC year, with each year's start (its cutoff) in epoch seconds."""
    year = F.year(times.utc_day("datetime_utc")).alias("year")
    counts = (
        inputs.trades(spark, data_dir).groupBy(year).agg(F.count("*").alias("n_trades"))
    )
    return counts.withColumn("start_epoch_s", times.year_start(F.col("year")))


def sort_by_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort valid trades by wallet, then timestamp."""
    return oldest_first(
        drop_incomplete_trades(spark, data_dir), "row_id", wallet="proxy_wallet"
    )


def previous_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the wallet's previous trade for each valid trade."""
    return intertrade_gaps(spark, data_dir).select("row_id", "dt_prev")


def intertrade_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds since the wallet's previous trade for each valid trade."""
    return intertrade_gaps(spark, data_dir).select("row_id", "intertrade_s")


def n_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wallet's valid trades."""
    by_wallet = inputs.trades(spark, data_dir).groupBy("proxy_wallet")
    return by_wallet.agg(F.count("*").alias("n_trades"))


def n_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct markets in each wallet's valid trades."""
    return activity.count_markets_per_wallet(inputs.trades(spark, data_dir))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the UTC days on which each wallet traded."""
    return trader_activity(spark, data_dir).select("proxy_wallet", "active_days")


def first_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of each wallet's first and last trade."""
    return (
        inputs.trades(spark, data_dir)
        .groupBy("proxy_wallet")
        .agg(*activity.trade_time_bounds())
    )


def span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calendar days from each wallet's first trade to its last, inclusive."""
    span = times.span_days("first_trade_dt", "last_trade_dt").alias("span_days")
    return first_last_trade(spark, data_dir).select("proxy_wallet", span)


def median_intertrade_s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median interval between each wallet's trades, in seconds."""
    return trader_activity(spark, data_dir).select(
        "proxy_wallet", "median_intertrade_s"
    )


def trades_per_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's average number of trades per active day."""
    return trader_activity(spark, data_dir).select(
        "proxy_wallet", "trades_per_active_day"
    )


def pct_days_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each wallet's active days to its trading span in days."""
    return trader_activity(spark, data_dir).select("proxy_wallet", "pct_days_active")


def trades_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's average number of trades per distinct market."""
    return trader_activity(spark, data_dir).select("proxy_wallet", "trades_per_market")


def trades_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid trades to their market's tags, returning one row per trade and tag."""
    tagged = topics.join_market_tags(
        inputs.trades(spark, data_dir), inputs.tags(spark, data_dir)
    )
    return tagged.select("row_id", "proxy_wallet", "tag", "trade_size")


def tag_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum trade size per wallet and tag."""
    return trader_tag_shares(spark, data_dir).select("proxy_wallet", "tag", "tag_size")


def total_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each wallet's volume across tags, counting a trade once per tag."""
    by_wallet = tag_size(spark, data_dir).groupBy("proxy_wallet")
    return by_wallet.agg(numbers.sum_amounts("tag_size").alias("total_size"))


def attach_wallet_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the wallet's total volume to each of its per-tag rows."""
    return trader_tag_shares(spark, data_dir).drop("tag_frac")


def tag_frac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's share of the wallet's total volume across tags."""
    return trader_tag_shares(spark, data_dir).select("proxy_wallet", "tag", "tag_frac")


def n_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each wallet's distinct tags."""
    return trader_tag_features(spark, data_dir).select("proxy_wallet", "n_tags")


def favourite_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wallet's first tag in code point order and its highest-volume tag."""
    return trader_tag_features(spark, data_dir).select(
        "proxy_wallet", "favourite_tag", "top_tag"
    )


def tag_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each wallet's tag shares, in nats."""
    return trader_tag_features(spark, data_dir).select("proxy_wallet", "tag_entropy")


def tag_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Herfindahl index of each wallet's tag shares."""
    return trader_tag_features(spark, data_dir).select("proxy_wallet", "tag_hhi")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wallet's activity and topic features."""
    return inputs.features(spark, data_dir)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each wallet's numeric features."""
    features = inputs.features(spark, data_dir)
    return features.select("proxy_wallet", *histograms.numeric_columns(features))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of all ten numeric wallet features."""
    features = materialize(inputs.features(spark, data_dir))
    activity_hists = histograms.compute_histograms(
        features.select(*activity.ACTIVITY_FEATURES)
    )
    return activity_hists.unionByName(tag_histograms(features))


def epoch_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each PnL record's epoch seconds to a UTC timestamp."""
    timestamp = times.from_epoch(F.col("epoch_s")).alias("datetime_utc")
    return read_table(spark, data_dir, "pnl_points").select(
        "point_id", "epoch_s", timestamp
    )


def strict_number(
    spark: SparkSession, data_dir: str, on_garbled: str = "report"
) -> DataFrame:
    """Parse each archived position's realized PnL, reporting malformed values in `bad_amount`.

    Set `on_garbled` to `fail` to fail the job on malformed values instead.
    """
    raw_pnl = F.col("realized_pnl")
    if numbers.should_fail_on_malformed(on_garbled):
        pnl = numbers.parse_number_strict(
            raw_pnl, F.to_json(F.struct("proxy_wallet", "epoch_s"))
        )
    else:
        pnl = numbers.parse_number(raw_pnl)
    malformed_pnl = F.when(numbers.is_garbled_number(raw_pnl), raw_pnl)
    return read_table(spark, data_dir, "closed_positions").withColumns(
        {"realized_pnl": pnl, "bad_amount": malformed_pnl}
    )


def cum_realized_pnl(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2024
) -> DataFrame:
    """Compute each wallet's cumulative realized PnL from the archive, from zero at the cutoff."""
    positions = read_table(spark, data_dir, "closed_positions")
    recent = positions.filter(F.col("epoch_s") >= times.year_start_epoch(cutoff_year))
    return realized.with_cumulative_pnl(
        archives.filter_valid_positions(recent), "proxy_wallet", "epoch_s"
    )


def top_traders(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Rank the top wallets by all-time realized PnL."""
    return rankings.rank_wallets_by_pnl(inputs.results(spark, data_dir), limit)
