"""Backtest of a strategy that copies the previous month's leaders and holds until settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.json_text import parse_string_array
from oddslens.functions.numbers import or_zero, parse_number
from oddslens.functions.times import MICROS_PER_SECOND, utc_month
from oddslens.operators.joins import broadcast_if_small
from oddslens.operators.running import OrderedRows, max_before, running_max
from oddslens.operators.selection import stack
from oddslens.sources.storage import materialize

_OUTCOME_KEYS = ["condition_id", "outcome_index"]
_LEADER_MONTH_KEYS = ["month_start", "proxy_wallet"]


def run_backtest(
    trades: DataFrame, leaderboards: DataFrame, markets: DataFrame, delay_s: int
) -> DataFrame:
    """Compute copied-trade counts and PnL per month and leader.

    `leaderboards` is the output of `rankings.rank_monthly_leaders`. Leaders are followed in the
    month after they rank, to avoid look-ahead bias. Each buy is copied in full at the price of the
    first trade by another wallet in the same outcome at least `delay_s` seconds later. A buy counts
    as missed if there is no such trade, and as unsettled if its market has not paid out.
    """
    lagged_leaders = leaderboards.withColumn(
        "month_start", F.add_months("month_start", 1)
    )
    leaders = materialize(lagged_leaders.select(*_LEADER_MONTH_KEYS, "board_rank"))
    columns = [
        *_OUTCOME_KEYS,
        "row_id",
        "proxy_wallet",
        "datetime_utc",
        "side",
        "trade_size",
        "price",
    ]
    trades = materialize(
        trades.filter(F.col("side").isin("BUY", "SELL")).select(columns)
    )
    signals = materialize(
        trades.filter(F.col("side") == "BUY")
        .withColumn("month_start", utc_month("datetime_utc"))
        .join(broadcast_if_small(leaders), _LEADER_MONTH_KEYS, "left_semi")
    )
    priced_signals = _with_copy_price(signals, trades, delay_s).join(
        get_outcome_payouts(markets), _OUTCOME_KEYS, "left"
    )

    payout = F.col("payout")
    copy_price = F.col("copy_price")
    is_copied = F.isnotnull(payout) & F.isnotnull(copy_price)

    def sum_copied(per_share: Column) -> Column:
        return F.sum(F.when(is_copied, F.col("trade_size") * per_share))

    results = priced_signals.groupBy(_LEADER_MONTH_KEYS).agg(
        F.count("*").alias("n_signals"),
        F.count_if(F.isnull(payout)).alias("n_unsettled"),
        F.count_if(is_copied).alias("n_copied"),
        F.count_if(F.isnotnull(payout) & F.isnull(copy_price)).alias("n_missed"),
        sum_copied(copy_price).alias("cost"),
        sum_copied(payout - copy_price).alias("copy_pnl"),
        sum_copied(payout - F.col("price")).alias("leader_pnl"),
    )
    return leaders.join(results, _LEADER_MONTH_KEYS, "left").select(
        "month_start",
        F.col("proxy_wallet").alias("leader"),
        "board_rank",
        *[
            or_zero(name).alias(name)
            for name in results.columns[len(_LEADER_MONTH_KEYS) :]
        ],
    )


def get_outcome_payouts(markets: DataFrame) -> DataFrame:
    """Return the per-share payout of each closed market's outcomes, keeping only values in [0, 1]."""
    exploded_prices = F.posexplode(parse_string_array(F.col("outcome_prices"))).alias(
        "outcome_index", "text"
    )
    outcomes = markets.filter("closed").select("condition_id", exploded_prices)
    payouts = outcomes.select(
        *_OUTCOME_KEYS, parse_number(F.col("text")).alias("payout")
    )
    return payouts.filter(F.col("payout").between(0, 1))


def _with_copy_price(signals: DataFrame, trades: DataFrame, delay_s: int) -> DataFrame:
    """Add `copy_price`, the price of the first trade by another wallet after the delay.

    This is a forward as-of join: signals and trades are unioned into one timeline per outcome and
    scanned in reverse time order. The scan tracks the next trade (`next`) and the first trade after
    it by a different wallet (`beyond`). At least one of the two is not the leader's own, so signals
    never need to be joined to the intervening trades.
    """
    reverse_time = -F.unix_micros("datetime_utc")
    sort_keys = [
        reverse_time.alias("backwards"),
        (-F.col("row_id")).alias("tie_breaker"),
    ]
    signal_outcomes = broadcast_if_small(signals.select(_OUTCOME_KEYS).distinct())
    candidate_fills = trades.join(signal_outcomes, _OUTCOME_KEYS, "left_semi").select(
        *_OUTCOME_KEYS,
        *sort_keys,
        F.struct(*sort_keys, "proxy_wallet", "price").alias("offer"),
    )
    timeline = stack(
        [
            signals.withColumn("backwards", reverse_time - delay_s * MICROS_PER_SECOND),
            candidate_fills,
        ]
    )

    is_signal = F.isnull("offer")
    next_wallet = F.col("next.proxy_wallet")
    next_on_wallet_change = F.when(
        F.col("offer.proxy_wallet") != next_wallet, F.col("next")
    )
    matched_fill = F.when(
        F.col("proxy_wallet") != next_wallet, F.col("next")
    ).otherwise(F.col("beyond"))
    return (
        OrderedRows.of(timeline, _OUTCOME_KEYS, ["backwards", is_signal, "tie_breaker"])
        .running(next=max_before(F.col("offer")))
        .running(beyond=running_max(next_on_wallet_change))
        .rows.filter(is_signal)
        .select(*signals.columns, matched_fill["price"].alias("copy_price"))
    )
