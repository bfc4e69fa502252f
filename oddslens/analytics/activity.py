"""Per-wallet trading activity metrics. Input trades come from `archives.filter_valid_trades`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.times import seconds_between, span_days, utc_day, utc_month
from oddslens.operators.ranking import median_from_markers, with_median_markers
from oddslens.operators.running import OrderedRows, row_number

# The collector's pagination limit per wallet: 21 pages of 500 trades.
MAX_HISTORY_TRADES = 10_500

ACTIVITY_FEATURES = (
    "n_trades",
    "n_markets",
    "active_days",
    "trades_per_active_day",
    "median_intertrade_s",
    "pct_days_active",
    "trades_per_market",
)


def build_wallet_timelines(trades: DataFrame) -> OrderedRows:
    """Order each wallet's trades by time across markets, breaking ties by `row_id` if present.

    Adds `dt_prev`, the previous trade's timestamp, and `intertrade_s`, the seconds since that trade.
    """
    order_cols = [name for name in ("datetime_utc", "row_id") if name in trades.columns]
    return (
        OrderedRows.of_scan(trades, ["proxy_wallet"], order_cols)
        .with_previous("dt_prev")
        .with_columns(intertrade_s=seconds_between("dt_prev", "datetime_utc"))
    )


def is_first_trade_of_day() -> Column:
    """Flag a wallet's first trade of each UTC day. Requires rows from `build_wallet_timelines`."""
    return ~utc_day("datetime_utc").eqNullSafe(utc_day("dt_prev"))


def trade_time_bounds(
    start_col: str = "datetime_utc", end_col: str = "datetime_utc"
) -> list[Column]:
    """Return `first_trade_dt` and `last_trade_dt` aggregates for raw or pre-aggregated trades."""
    return [
        F.min(start_col).alias("first_trade_dt"),
        F.max(end_col).alias("last_trade_dt"),
    ]


def pct_days_active() -> Column:
    """Return active days as a fraction of the calendar days from the first trade to the last."""
    return F.try_divide("active_days", span_days("first_trade_dt", "last_trade_dt"))


def count_markets_per_wallet(trades: DataFrame) -> DataFrame:
    """Return the exact distinct market count per wallet as `n_markets`, ignoring empty ids."""
    market_id = F.nullif("condition_id", F.lit(""))
    return (
        trades.filter(F.col("proxy_wallet") != "")
        .groupBy("proxy_wallet")
        .agg(F.count_distinct(market_id).alias("n_markets"))
    )


def count_trade_gaps(trades: DataFrame) -> DataFrame:
    """Count each wallet's trades by inter-trade gap and add markers for computing the median gap."""
    timelines = build_wallet_timelines(trades)
    gap_counts = timelines.subtotals(
        ["intertrade_s"],
        F.count("*").alias("n_trades"),
        F.count_if(is_first_trade_of_day()).alias("active_days"),
        *trade_time_bounds(),
    )
    # Only a wallet whose trades had to be sliced can have too many distinct gaps for one task.
    order_rows = OrderedRows.of if timelines.sliced else OrderedRows.of_small_keys
    return with_median_markers(
        order_rows(gap_counts, ["proxy_wallet"], ["intertrade_s"]), "n_trades"
    )


def compute_activity_features(
    trades: DataFrame, market_counts: DataFrame | None = None
) -> DataFrame:
    """Compute nine exact activity features per wallet.

    Pass the output of `count_markets_per_wallet` as `market_counts` to avoid recomputing it.
    """
    timing_stats = (
        count_trade_gaps(trades)
        .groupBy("proxy_wallet")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("active_days").alias("active_days"),
            *trade_time_bounds("first_trade_dt", "last_trade_dt"),
            median_from_markers("intertrade_s").alias("median_intertrade_s"),
        )
    )
    if market_counts is None:
        market_counts = count_markets_per_wallet(trades)
    return timing_stats.join(market_counts, "proxy_wallet", "left").select(
        "proxy_wallet",
        "n_trades",
        "n_markets",
        "active_days",
        "first_trade_dt",
        "last_trade_dt",
        F.try_divide("n_trades", "active_days").alias("trades_per_active_day"),
        "median_intertrade_s",
        pct_days_active().alias("pct_days_active"),
        F.try_divide("n_trades", "n_markets").alias("trades_per_market"),
    )


def get_latest_trades(trades: DataFrame, limit: int = MAX_HISTORY_TRADES) -> DataFrame:
    """Return each wallet's latest `limit` trades with a 1-based `recency`; `row_id` breaks ties."""
    newest_first = [-F.unix_micros("datetime_utc"), "row_id"]
    timelines = OrderedRows.of_scan(trades, ["proxy_wallet"], newest_first)
    return timelines.running(recency=row_number()).rows.filter(
        F.col("recency") <= limit
    )


def compute_rolling_activity(trades: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute activity over the trailing `window_days` for every day on which a wallet traded.

    The rolling distinct market count avoids collecting a set per window. Each market-day emits a
    +1 delta, then a -1 when the market is next traded or the day falls out of the window; the count
    is the running sum of the deltas. Each window partition has at most one row per calendar day.
    """
    day = F.col("day")
    market_days = trades.groupBy(
        "proxy_wallet",
        "condition_id",
        F.unix_date(utc_day("datetime_utc")).alias("day"),
    ).agg(F.count("*").alias("n_trades"))
    next_trade_day = F.lead(day).over(
        Window.partitionBy("proxy_wallet", "condition_id").orderBy(day)
    )

    def make_delta(event_day: Column, market_delta: int, n_trades: Column) -> Column:
        return F.struct(
            event_day.alias("day"),
            F.lit(market_delta).alias("markets"),
            n_trades.alias("trades"),
        )

    deltas = F.array(
        make_delta(day, 1, F.col("n_trades")), make_delta(F.col("leaves"), -1, F.lit(0))
    )
    daily_deltas = (
        market_days.withColumn("leaves", F.least(next_trade_day, day + window_days))
        .select("proxy_wallet", F.inline(deltas))
        .groupBy("proxy_wallet", "day")
        .agg(F.sum("markets").alias("markets"), F.sum("trades").alias("trades"))
    )
    cumulative_window = Window.partitionBy("proxy_wallet").orderBy(day)
    trailing_window = cumulative_window.rangeBetween(1 - window_days, 0)
    is_active = F.col("trades") > 0
    rolling_counts = daily_deltas.select(
        "proxy_wallet",
        F.date_from_unix_date(day).alias("date_utc"),
        F.sum("trades").over(trailing_window).alias("n_trades"),
        F.sum("markets").over(cumulative_window).alias("n_markets"),
        F.count_if(is_active).over(trailing_window).alias("active_days"),
        is_active.alias("is_active"),
    )
    return (
        rolling_counts.filter("is_active")
        .drop("is_active")
        .withColumn("trades_per_active_day", F.try_divide("n_trades", "active_days"))
    )


def compute_cohort_retention(trades: DataFrame) -> DataFrame:
    """Compute monthly retention for wallet cohorts defined by the month of their first trade."""
    month = utc_month("datetime_utc").alias("month")
    wallet_months = trades.select("proxy_wallet", month).distinct()
    cohort_month = F.min("month").over(Window.partitionBy("proxy_wallet"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    active_counts = (
        wallet_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("n_wallets"))
    )
    # Every wallet is active in its cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_wallets").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("cohort_size", cohort_size).withColumn(
        "retention", F.try_divide("n_wallets", "cohort_size")
    )
