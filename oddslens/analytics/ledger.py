"""Reconstruct holdings and PnL from trades at average cost. Sells are capped at the size held.

The calculation looks sequential, but can be expressed without iterating over trades:

* The position size is the running net size, offset by its most negative value so far.
* A sell leaves the average cost unchanged, so it scales the cost of every earlier buy by the
  fraction of the position that remains. A buy's remaining cost is its original cost times the
  product of all later fractions, computed as a running sum of logarithms in reverse time order.
* Realized PnL is the sale proceeds minus the cost basis of the shares sold.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddslens.functions.numbers import from_millionths, or_zero, to_millionths
from oddslens.functions.times import utc_day
from oddslens.operators.joins import broadcast_if_small
from oddslens.operators.running import OrderedRows, running_min, running_sum
from oddslens.session import estimate_num_partitions
from oddslens.sources.storage import materialize_as_parquet

# A holding interval ("spell") covers a position from one trading day to the next, so its length is
# bounded by the number of calendar days.
MAX_INTERVALS_PER_WALLET = 5_000
_MIN_SPELLS_PER_TASK = 5_000
_MAX_SPELLS_PER_TASK = 100_000

_OUTCOME_KEYS = ["condition_id", "outcome_index"]
_POSITION_KEYS = ["proxy_wallet", *_OUTCOME_KEYS]
_STATE_COLUMNS = ("held", "cost", "paid")


def compute_holdings(priced_trades: DataFrame) -> DataFrame:
    """Compute open size, average cost and realized PnL per wallet and outcome."""
    newest_first = Window.partitionBy(_POSITION_KEYS).orderBy(F.desc("slice"))
    later_slices = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    open_size = from_millionths(F.sum("moved"))
    return (
        _aggregate_position_changes(priced_trades)
        .withColumn("cost", F.col("cost") * _remaining_fraction(later_slices))
        .groupBy(_POSITION_KEYS)
        .agg(
            F.sum("n_trades").alias("n_trades"),
            open_size.alias("open_size"),
            F.try_divide(F.sum("cost"), open_size).alias("avg_cost"),
            (F.sum("cost") - F.sum("paid")).alias("realized_pnl"),
        )
    )


def compute_daily_pnl(
    priced_trades: DataFrame,
    prices: DataFrame,
    max_spells: int = MAX_INTERVALS_PER_WALLET,
) -> DataFrame:
    """Compute each wallet's PnL for every day it trades or holds an outcome with a closing price.

    `prices` is the output of `markets.compute_daily_prices` and must cover these trades. PnL is a
    cumulative sum of deltas, so a position adds no work on days with no price update.

    Each holding interval is shuffled by wallet as a single row and exploded into daily rows only
    afterwards. To avoid skew, wallets with more than `max_spells` intervals are instead
    pre-aggregated per day in the partitions that hold their outcomes.
    """
    daily_closes = F.sort_array(
        F.collect_list(F.struct("date_utc", "close_price"))
    ).alias("days")
    padded_prices = F.array_prepend("days.close_price", 0.0).alias("prices")
    dates = F.col("days.date_utc").alias("dates")
    closes = materialize_as_parquet(
        prices.groupBy(_OUTCOME_KEYS)
        .agg(daily_closes)
        .select(*_OUTCOME_KEYS, dates, padded_prices)
    )
    market_key = _market_surrogate_key(closes)
    closes = closes.withColumn("condition_id", market_key)
    intervals = materialize_as_parquet(
        _build_holding_intervals(priced_trades.withColumn("condition_id", market_key))
    )
    interval_counts = intervals.groupBy("proxy_wallet").count()
    skewed_wallets = broadcast_if_small(
        interval_counts.filter(F.col("count") > max_spells)
    )
    skewed_intervals, other_intervals = (
        _with_close_prices(intervals.join(skewed_wallets, "proxy_wallet", how), closes)
        for how in ("left_semi", "left_anti")
    )
    # The exploded data is far larger than the shuffled rows, so these partitions are not coalesced.
    n_intervals = intervals.count()
    n_partitions = estimate_num_partitions(
        intervals.sparkSession, n_intervals, _MIN_SPELLS_PER_TASK
    )
    repartitioned = other_intervals.repartition(
        max(n_partitions, n_intervals // _MAX_SPELLS_PER_TASK), "proxy_wallet"
    )
    return _compute_pnl_series(repartitioned).union(
        _compute_pnl_series(skewed_intervals)
    )


def _market_surrogate_key(closes: DataFrame) -> Column:
    """Return a compact surrogate key for `condition_id`: a hash salted until it has no collisions."""
    markets = closes.select("condition_id").distinct()
    for salt in count():
        market_key = F.xxhash64(F.lit(salt), "condition_id")
        if markets.groupBy(market_key).count().filter("count > 1").isEmpty():
            return market_key


def _build_holding_intervals(priced_trades: DataFrame) -> DataFrame:
    """Return each position's deltas per trading day, and the size `held` until `next_date`."""
    position_window = Window.partitionBy(_POSITION_KEYS).orderBy("date_utc")
    held = F.col("held")

    def get_previous(name: str) -> Column:
        return F.lag(name, default=0.0).over(position_window)

    return _compute_end_of_day_positions(priced_trades).select(
        *_POSITION_KEYS,
        "date_utc",
        F.lead("date_utc").over(position_window).alias("next_date"),
        held,
        *[
            (F.col(name) - get_previous(name)).alias(f"new_{name}")
            for name in _STATE_COLUMNS
        ],
        (F.sign(held) - F.sign(get_previous("held"))).cast("long").alias("opened"),
    )


def _with_close_prices(intervals: DataFrame, closes: DataFrame) -> DataFrame:
    """Attach each interval's slice of `dates` and `prices`; `prices` starts at the previous close."""
    start_idx, next_idx = (
        F.array_position("dates", F.col(date_col))
        for date_col in ("date_utc", "next_date")
    )
    end_idx = F.coalesce(next_idx, F.size("dates") + 1)
    n_days = F.when(F.col("held") > 0, end_idx - start_idx).otherwise(1)
    sliced_cols = {
        "dates": F.slice("dates", start_idx, n_days),
        "prices": F.slice("prices", start_idx, n_days + 1),
    }
    return (
        intervals.join(closes, _OUTCOME_KEYS)
        .withColumns(sliced_cols)
        .drop(*_OUTCOME_KEYS, "date_utc", "next_date")
    )


def _compute_pnl_series(intervals: DataFrame) -> DataFrame:
    """Compute daily PnL per wallet. Requires all of each wallet's intervals, with closing prices."""

    def apply_on_trade_day(delta: Column) -> Column:
        return F.when(F.col("day") == 0, delta).otherwise(0)

    held, n_days = F.col("held"), F.size("dates")
    closes = F.arrays_zip(
        "dates", F.slice("prices", 1, n_days), F.slice("prices", 2, n_days)
    )
    closes = closes.cast(
        "array<struct<date_utc: date, close_before: double, close_price: double>>"
    )
    prev_value = from_millionths(held - apply_on_trade_day(F.col("new_held"))) * F.col(
        "close_before"
    )
    deltas = {
        "n_open": apply_on_trade_day(F.col("opened")),
        "holdings_value": from_millionths(held) * F.col("close_price") - prev_value,
        "cost": apply_on_trade_day(F.col("new_cost")),
        "paid": apply_on_trade_day(F.col("new_paid")),
    }
    # Each window partition has at most one row per calendar day.
    cumulative_window = Window.partitionBy("proxy_wallet").orderBy("date_utc")
    # With no open positions, any residual in the cumulative sums is floating-point error.
    value, cost = (
        F.when(F.col("n_open") > 0, F.col(name)).otherwise(0.0)
        for name in ("holdings_value", "cost")
    )
    return (
        intervals.select("*", F.posexplode(closes).alias("day", "close"))
        .select("*", "close.*")
        .groupBy("proxy_wallet", "date_utc")
        .agg(*[F.sum(delta).alias(name) for name, delta in deltas.items()])
        .withColumns({name: F.sum(name).over(cumulative_window) for name in deltas})
        .select(
            "proxy_wallet",
            "date_utc",
            "n_open",
            value.alias("holdings_value"),
            (cost - F.col("paid")).alias("realized_pnl"),
            (value - cost).alias("unrealized_pnl"),
            (value - F.col("paid")).alias("pnl_value"),
        )
    )


def _compute_end_of_day_positions(priced_trades: DataFrame) -> DataFrame:
    """Return size (`held`, in millionths), cost basis (`cost`) and net spend (`paid`) per trading day.

    The fold processes one element per calendar day and slice, regardless of the number of trades.
    """

    def accumulate_state(acc: Column, delta: Column) -> Column:
        prev_state = F.try_element_at(acc, F.lit(-1))
        state = F.struct(
            delta["date_utc"].alias("date_utc"),
            (or_zero(prev_state["held"]) + delta["moved"]).alias("held"),
            (
                or_zero(prev_state["cost"]) * F.exp(delta["log_left"]) + delta["cost"]
            ).alias("cost"),
            (or_zero(prev_state["paid"]) + delta["paid"]).alias("paid"),
        )
        n_prior_days = F.size(acc) - prev_state["date_utc"].eqNullSafe(
            delta["date_utc"]
        ).cast("int")
        return F.array_append(F.slice(acc, 1, n_prior_days), state)

    delta = F.struct("date_utc", "slice", "moved", "paid", "cost", "log_left")
    empty_states = F.array().cast(
        "array<struct<date_utc: date, held: double, cost: double, paid: double>>"
    )
    return (
        _aggregate_position_changes(priced_trades, "date_utc")
        .groupBy(_POSITION_KEYS)
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list(delta)), empty_states, accumulate_state
            ).alias("states")
        )
        .select(*_POSITION_KEYS, F.inline("states"))
    )


def _aggregate_position_changes(
    priced_trades: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate trades into position deltas per position, `slice` and `group_cols`.

    For each group, `moved` is the net size change in millionths, `paid` is the net spend, `cost` is
    the cost basis of its buys still held at the end of the group, and `log_left` is the log of the
    fraction of any earlier cost basis that remains.
    """
    size = F.col("trade_size")
    change = F.col("change")
    signed_size = F.when(F.col("side") == "BUY", size).when(
        F.col("side") == "SELL", -size
    )
    fills = priced_trades.filter(F.col("side").isin("BUY", "SELL")).select(
        *_POSITION_KEYS,
        "datetime_utc",
        "row_id",
        "price",
        # Use whole millionths so that floating-point error cannot affect whether a position is closed.
        F.rint(to_millionths(signed_size)).alias("change"),
    )

    net, min_net, size_delta, paid = map(F.col, ("net", "dip", "moved", "paid"))
    held_before = net - change - min_net
    held = net - min_net
    log_remaining = F.when(change >= 0, 0.0).when(held > 0, F.ln(held / held_before))
    ledger = (
        OrderedRows.of(fills, _POSITION_KEYS, ["datetime_utc", "row_id"])
        .running(net=running_sum(change))
        .running(dip=running_min(net - change))
        .with_columns(
            log_left=log_remaining.otherwise(-math.inf),
            date_utc=utc_day("datetime_utc"),
        )
        .with_columns(moved=F.greatest(change, -held_before))
        .with_columns(paid=from_millionths(size_delta) * F.col("price"))
    )
    return ledger.with_columns(
        left=_remaining_fraction(ledger.rest_of_slice(*group_cols))
    ).subtotals(
        group_cols,
        F.count("*").alias("n_trades"),
        F.sum(F.greatest(paid, F.lit(0)) * F.col("left")).alias("cost"),
        *[F.sum(name).alias(name) for name in ("moved", "paid", "log_left")],
    )


def _remaining_fraction(later_rows_window: WindowSpec) -> Column:
    return F.exp(or_zero(F.sum("log_left").over(later_rows_window)))
