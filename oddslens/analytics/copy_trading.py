"""Detect wallets that copy another wallet's trades within a short delay.

Trades are bucketed into time slots as wide as the maximum delay, and each wallet's activity in a
slot is aggregated to one row. An equi-join then matches each trade to each candidate leader once.

The join is quadratic in the number of wallets per slot, so bursts of trading in one market cause
skew. Because a qualifying pair must span several markets, it must also appear outside the few most
skewed ones. Those markets are excluded from candidate generation and are only checked for the
resulting candidate pairs. Any remaining skewed slots are spread across tasks with a tiled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import or_zero
from oddslens.functions.times import MICROS_PER_SECOND, floor_to
from oddslens.operators.joins import (
    broadcast_within_limit,
    aggregate_per_key,
    tiled_join,
)
from oddslens.operators.selection import stack
from oddslens.sources.storage import materialize, materialize_with_count

# A slot is skewed if its estimated join output exceeds that of a self-join of this many trades.
BUSY_SLOT_TRADES = 100

_BET = ["condition_id", "outcome_index", "side"]
_SLOT = ["slot", *_BET]
_PAIR = ["leader", "follower"]


def detect_copy_traders(
    trades: DataFrame,
    max_delay_s: int = 60,
    min_copied: int = 5,
    min_markets: int = 3,
    busy_slot_trades: float = BUSY_SLOT_TRADES,
) -> DataFrame:
    """Return `(leader, follower, n_copied, n_markets, copied_share)` for pairs meeting both minimums.

    A trade counts as copied if the leader took the same side of the same outcome strictly earlier,
    by at most `max_delay_s`. `copied_share` is relative to all of the follower's trades.
    """
    delay = max_delay_s * MICROS_PER_SECOND
    events = materialize(
        trades.groupBy(
            F.col("proxy_wallet").alias("follower"),
            *_BET,
            F.unix_micros("datetime_utc").alias("micros"),
        ).agg(F.count("*").alias("n_trades"))
    )
    valid_events = events.dropna(subset=["outcome_index", "side"])
    market_counts = aggregate_per_key(
        valid_events, ["follower"], F.count_distinct("condition_id").alias("n_markets")
    )
    eligible_events = valid_events.join(
        market_counts.filter(F.col("n_markets") >= min_markets), "follower", "left_semi"
    )
    orders = materialize(
        eligible_events.withColumn("slot", floor_to(F.col("micros"), delay))
    )
    copy_counts = _count_copies_per_market(orders, delay, min_markets, busy_slot_trades)
    trade_counts = aggregate_per_key(
        events, ["follower"], F.sum("n_trades").alias("n_trades")
    )
    return (
        copy_counts.groupBy(_PAIR)
        .agg(F.sum("n_copied").alias("n_copied"), F.count("*").alias("n_markets"))
        .filter((F.col("n_copied") >= min_copied) & (F.col("n_markets") >= min_markets))
        .join(trade_counts, "follower")
        .withColumn("copied_share", F.try_divide("n_copied", "n_trades"))
        .select(*_PAIR, "n_copied", "n_markets", "copied_share")
    )


def _count_copies_per_market(
    orders: DataFrame, delay: int, min_markets: int, busy_slot_trades: float
) -> DataFrame:
    """Return `n_copied` per pair and market; only pairs spanning `min_markets` are guaranteed complete."""
    skewed_slots, n_skewed = materialize_with_count(
        _find_skewed_slots(orders, delay, busy_slot_trades)
    )
    if not n_skewed:
        return _count_copies(
            orders.join(_get_leader_candidates(orders, delay), _SLOT), delay
        )

    market_join_sizes = skewed_slots.groupBy("condition_id").agg(
        F.sum("meetings").alias("meetings")
    )
    hot_markets = market_join_sizes.orderBy(F.desc("meetings"), "condition_id").take(
        max(min_markets - 1, 0)
    )
    is_hot_market = F.col("condition_id").isin(
        [market["condition_id"] for market in hot_markets]
    )
    other_orders = orders.filter(~is_hot_market)
    skewed_keys = broadcast_within_limit(skewed_slots, n_skewed)
    leader_candidates = _get_leader_candidates(other_orders, delay)
    matches = [
        other_orders.join(skewed_keys, _SLOT, "left_anti").join(
            leader_candidates, _SLOT
        ),
        tiled_join(
            other_orders.join(skewed_keys, _SLOT, "left_semi"), leader_candidates, _SLOT
        ),
    ]
    copy_counts = materialize(_count_copies(stack(matches), delay))

    markets_per_pair = copy_counts.groupBy(_PAIR).count()
    candidate_pairs = markets_per_pair.filter(
        F.col("count") + len(hot_markets) >= min_markets
    ).select(_PAIR)
    hot_market_matches = _match_candidate_pairs(
        candidate_pairs, orders.filter(is_hot_market), delay
    )
    return copy_counts.unionByName(_count_copies(hot_market_matches, delay))


def _find_skewed_slots(
    orders: DataFrame, delay: int, busy_slot_trades: float
) -> DataFrame:
    """Return slots whose estimated join size (`meetings`) exceeds `busy_slot_trades` squared.

    The estimate pairs each order in a slot with every order in the same or the previous slot.
    """
    slot_counts = orders.groupBy(_SLOT).agg(F.count("*").cast("double").alias("n"))
    prev_counts = slot_counts.withColumn(
        "slot", F.col("slot") + delay
    ).withColumnRenamed("n", "n_before")
    return (
        slot_counts.join(prev_counts, _SLOT, "left")
        .select(
            *_SLOT, (F.col("n") * (F.col("n") + or_zero("n_before"))).alias("meetings")
        )
        .filter(F.col("meetings") > busy_slot_trades**2)
    )


def _get_leader_candidates(orders: DataFrame, delay: int) -> DataFrame:
    """Return each wallet's first trade time in a slot and last trade time in the previous slot."""
    micros, slot = F.col("micros"), F.col("slot")
    return (
        orders.withColumn("slot", F.explode(F.array(slot, slot + delay)))
        .groupBy(*_SLOT, F.col("follower").alias("leader"))
        .agg(
            F.min(F.when(micros >= slot, micros)).alias("first_in_slot"),
            F.max(F.when(micros < slot, micros)).alias("last_before"),
        )
    )


def _match_candidate_pairs(
    candidate_pairs: DataFrame, orders: DataFrame, delay: int
) -> DataFrame:
    """Find slot matches for the candidate pairs, joining first on the wallet with fewer orders."""
    leader_candidates = materialize(_get_leader_candidates(orders, delay))
    order_counts = aggregate_per_key(
        orders, ["follower"], F.count("*").alias("n_orders")
    )
    pairs_with_counts = candidate_pairs.join(
        order_counts.toDF("leader", "n_led"), "leader"
    )
    pairs_with_counts = materialize(
        pairs_with_counts.join(order_counts.toDF("follower", "n_followed"), "follower")
    )
    follower_has_fewer = F.col("n_followed") <= F.col("n_led")
    by_follower = pairs_with_counts.filter(follower_has_fewer).join(orders, "follower")
    by_leader = pairs_with_counts.filter(~follower_has_fewer).join(
        leader_candidates, "leader"
    )
    return stack(
        [
            by_follower.join(leader_candidates, [*_SLOT, "leader"]),
            by_leader.join(orders, [*_SLOT, "follower"]),
        ]
    )


def _count_copies(meetings: DataFrame, delay: int) -> DataFrame:
    micros = F.col("micros")
    follows_leader = (F.col("first_in_slot") < micros) | (
        F.col("last_before") >= micros - delay
    )
    return (
        meetings.filter(follows_leader & (F.col("leader") != F.col("follower")))
        .groupBy(*_PAIR, "condition_id")
        .agg(F.sum("n_trades").alias("n_copied"))
    )
