"""Leaderboards computed from the raw history.

The service does not publish its ranking method. Here PnL is the realized PnL of settled
positions and volume is the total size of valid trades, so results may differ from the service's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import (
    from_millionths,
    or_zero,
    sum_amounts,
    to_millionths,
)
from oddslens.functions.times import DAY_S, utc_month
from oddslens.ingest.leaderboards import LeaderboardSelection, filter_valid_selections
from oddslens.operators.running import row_number, with_running_aggregates
from oddslens.operators.selection import stack, top_per_key, top_rows
from oddslens.sources.storage import materialize

# Lookback of each period, in days. ALL is unbounded.
PERIOD_DAYS = {"DAY": 1, "WEEK": 7, "MONTH": 30}


def rank_wallets_by_pnl(results: DataFrame, limit: int) -> DataFrame:
    """Rank the top `limit` wallets by `realized_pnl` in `board_rank`, breaking ties by address."""
    return top_rows(
        results, [F.desc("realized_pnl"), "proxy_wallet"], limit, "board_rank"
    )


def build_leaderboards(
    trades: DataFrame,
    positions: DataFrame,
    markets: DataFrame,
    selections: Sequence[LeaderboardSelection],
    as_of: int,
    limit: int = 1000,
) -> DataFrame:
    """Return the top `limit` wallets for each selection at `as_of` (epoch seconds).

    The history is scanned once and pre-aggregated by wallet, category and age bucket before it is
    exploded into the leaderboards it contributes to.
    """
    time = F.col("datetime_utc")
    periods = [*PERIOD_DAYS, "ALL"]
    age_bucket = sum(
        (time <= F.timestamp_seconds(F.lit(as_of - days * DAY_S))).cast("int")
        for days in PERIOD_DAYS.values()
    )
    common_columns = ["proxy_wallet", "condition_id", "datetime_utc"]
    aggregates = [F.sum("pnl").alias("pnl"), F.sum("vol").alias("vol")]
    per_category = (
        stack(
            [
                trades.select(
                    *common_columns, to_millionths("trade_size").alias("vol")
                ),
                positions.select(
                    *common_columns, to_millionths("realized_pnl").alias("pnl")
                ),
            ]
        )
        .filter(time <= F.timestamp_seconds(F.lit(as_of)))
        .groupBy("proxy_wallet", "condition_id", age_bucket.alias("age"))
        .agg(*aggregates)
        .join(markets.select("condition_id", "category"), "condition_id", "left")
        .groupBy("proxy_wallet", "category", "age")
        .agg(*aggregates)
    )

    valid_selections = filter_valid_selections(selections)
    categories = F.array_distinct(F.array(F.lit("OVERALL"), "category"))
    covering_periods = F.slice(F.lit(periods), F.col("age") + 1, len(periods))
    leaderboard_keys = list(LeaderboardSelection._fields)
    entries = (
        per_category.withColumn("category", F.explode(categories))
        .withColumn("time_period", F.explode(covering_periods))
        .filter(
            F.col("category").isin(
                sorted({selection.category for selection in valid_selections})
            )
        )
        .groupBy("category", "time_period", "proxy_wallet")
        .agg(
            *[
                from_millionths(or_zero(F.sum(name))).alias(name)
                for name in ("pnl", "vol")
            ]
        )
        .withColumn("order_by", F.explode(F.lit(["PNL", "VOL"])))
        .filter(
            F.concat_ws("/", *leaderboard_keys).isin(
                [selection.key for selection in valid_selections]
            )
        )
    )
    rank_metric = F.when(F.col("order_by") == "PNL", F.col("pnl")).otherwise(
        F.col("vol")
    )
    top_wallets = top_per_key(
        entries,
        leaderboard_keys,
        [rank_metric.desc(), "proxy_wallet"],
        limit,
        "board_rank",
    )
    return top_wallets.select(
        *leaderboard_keys,
        F.col("board_rank").cast("long"),
        "proxy_wallet",
        "pnl",
        "vol",
    )


def _aggregate_monthly_pnl(positions: DataFrame) -> DataFrame:
    return (
        positions.filter(F.isnotnull("datetime_utc"))
        .groupBy(utc_month("datetime_utc").alias("month_start"), "proxy_wallet")
        .agg(sum_amounts("realized_pnl").alias("pnl"))
    )


def rank_monthly_leaders(positions: DataFrame, limit: int) -> DataFrame:
    """Rank each month's top `limit` wallets by PnL in `board_rank`, breaking ties by address."""
    sort_keys = [F.desc("pnl"), "proxy_wallet"]
    top_wallets = top_per_key(
        _aggregate_monthly_pnl(positions),
        ["month_start"],
        sort_keys,
        limit,
        "board_rank",
    )
    return top_wallets.withColumn("board_rank", F.col("board_rank").cast("long"))


def compute_rank_persistence(positions: DataFrame, limit: int = 100) -> DataFrame:
    """Return each month's top `limit` wallets by PnL, with their rank and PnL in the next month."""
    monthly_pnl = _aggregate_monthly_pnl(positions)
    sort_keys = [-F.col("pnl"), "proxy_wallet"]
    ranked = materialize(
        with_running_aggregates(
            monthly_pnl, ["month_start"], sort_keys, board_rank=row_number()
        )
    )
    next_month = ranked.select(
        F.add_months("month_start", -1).alias("month_start"),
        "proxy_wallet",
        F.col("board_rank").alias("next_rank"),
        F.col("pnl").alias("next_pnl"),
    )
    return (
        ranked.filter(F.col("board_rank") <= limit)
        .join(next_month, ["month_start", "proxy_wallet"], "left")
        .select(
            "month_start", "board_rank", "proxy_wallet", "pnl", "next_rank", "next_pnl"
        )
    )
