"""Realized PnL metrics computed from closed positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.topics import join_market_tags
from oddslens.functions.numbers import (
    from_millionths,
    or_zero,
    sum_amounts,
    to_millionths,
)
from oddslens.operators.ranking import with_rank
from oddslens.operators.running import nulls_last, running_sum, with_running_aggregates

_POSITION_DETAIL_COLUMNS = ("condition_id", "asset", "outcome_index")


def _closing_sort_keys(time: str) -> list[Column | str]:
    """Return sort keys by time, with tie-breakers that make running aggregates deterministic."""
    return [time, *nulls_last(*_POSITION_DETAIL_COLUMNS, "realized_pnl")]


def with_cumulative_pnl(positions: DataFrame, wallet: str, time: str) -> DataFrame:
    """Add the per-wallet running total `cum_realized_pnl`, null only where `realized_pnl` is."""
    pnl = F.col("realized_pnl")
    running_total = running_sum(to_millionths(pnl))
    with_total = with_running_aggregates(
        positions, [wallet], _closing_sort_keys(time), total=running_total
    )
    return with_total.select(
        wallet,
        *_POSITION_DETAIL_COLUMNS,
        "datetime_utc",
        pnl,
        F.when(pnl.isNotNull(), from_millionths("total")).alias("cum_realized_pnl"),
    )


def aggregate_wallet_results(positions: DataFrame) -> DataFrame:
    """Compute `n_positions`, `realized_pnl` and `win_rate` per wallet from settled positions."""
    return positions.groupBy("proxy_wallet").agg(
        F.count("*").alias("n_positions"),
        sum_amounts("realized_pnl").alias("realized_pnl"),
        (F.count_if(F.col("realized_pnl") > 0) / F.count("*")).alias("win_rate"),
    )


def aggregate_tag_results(positions: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute the `aggregate_wallet_results` metrics per wallet and tag, ranked by PnL per tag."""
    per_market = positions.groupBy("proxy_wallet", "condition_id").agg(
        F.count("*").alias("n_positions"),
        sum_amounts("realized_pnl").alias("realized_pnl"),
        F.count_if(F.col("realized_pnl") > 0).alias("n_wins"),
    )
    per_tag = (
        join_market_tags(per_market, tags)
        .groupBy("proxy_wallet", "tag")
        .agg(
            F.sum("n_positions").alias("n_positions"),
            sum_amounts("realized_pnl").alias("realized_pnl"),
            (F.sum("n_wins") / F.sum("n_positions")).alias("win_rate"),
        )
    )
    return with_rank(per_tag, ["tag"], -F.col("realized_pnl"), "tag_rank")


def compute_streaks(positions: DataFrame) -> DataFrame:
    """Compute wins, losses, profit factor and the longest win and loss streaks per wallet.

    Uses gaps and islands: all wins in a streak have the same number of preceding non-wins, which
    serves as the streak ID.
    """
    pnl, sign = F.col("realized_pnl"), F.col("sign")
    with_counts = with_running_aggregates(
        positions.drop("datetime_utc"),
        ["proxy_wallet"],
        _closing_sort_keys("epoch_s"),
        non_wins=running_sum((pnl <= 0).cast("long")),
        non_losses=running_sum((pnl >= 0).cast("long")),
    )
    streak_id = F.when(pnl > 0, F.col("non_wins")).when(pnl < 0, F.col("non_losses"))
    streaks = with_counts.groupBy(
        "proxy_wallet", F.signum(pnl).alias("sign"), streak_id
    ).agg(F.count("*").alias("length"), F.sum(pnl).alias("total"))
    win_length = F.when(sign > 0, F.col("length"))
    loss_length = F.when(sign < 0, F.col("length"))
    gross_profit = F.sum(F.when(sign > 0, F.col("total")))
    gross_loss = F.sum(F.when(sign < 0, -F.col("total")))
    return streaks.groupBy("proxy_wallet").agg(
        or_zero(F.sum(win_length)).alias("n_wins"),
        or_zero(F.sum(loss_length)).alias("n_losses"),
        F.try_divide(or_zero(gross_profit), gross_loss).alias("profit_factor"),
        or_zero(F.max(win_length)).alias("longest_win_run"),
        or_zero(F.max(loss_length)).alias("longest_loss_run"),
    )
