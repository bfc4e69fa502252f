"""Bot detection based on each wallet's trading behaviour.

The score needs no labels: it is built from interpretable heuristic signals. Each signal rises
linearly from zero to its full strength between a threshold typical of an active human and one that
only a bot reaches. Signals are combined as independent probabilities (noisy-OR).
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import (
    count_markets_per_wallet,
    is_first_trade_of_day,
    build_wallet_timelines,
)
from oddslens.functions.numbers import or_zero
from oddslens.functions.times import utc_hour

RAPID_GAP_S = 10
SLEEP_HOURS = 6
# Pseudocount of ordinary trades, which shrinks shares towards zero for wallets with few trades.
PRIOR_TRADES = 5


class BotSignal(NamedTuple):
    """A metric column, its lower (`human`) and upper (`machine`) thresholds, and its weight."""

    measure: str
    human: float
    machine: float
    strength: float

    def evidence(self) -> Column:
        """Scale the metric between its thresholds to a value from 0 to `strength`."""
        scaled = (F.col(self.measure) - self.human) / (self.machine - self.human)
        return self.strength * F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))


BOT_SIGNALS = {
    "rapid_fire": BotSignal("rapid_share", 0.15, 0.40, 0.9),
    "clockwork": BotSignal("regularity", 0.5, 0.9, 0.9),
    "sleepless": BotSignal("quiet_hours_share", 0.08, 0.18, 0.7),
    "repeated_sizes": BotSignal("repeated_size_share", 0.35, 0.85, 0.45),
    "many_markets": BotSignal("n_markets", 100, 1000, 0.6),
}


def bot_scores(trades: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each wallet's metrics, `bot_score` (0 to 1), `is_bot` and triggered `signs`."""
    score = 1 - math.prod(1 - signal.evidence() for signal in BOT_SIGNALS.values())
    triggered_signals = [
        F.when(signal.evidence() >= signal.strength / 2, name)
        for name, signal in BOT_SIGNALS.items()
    ]
    return (
        _compute_wallet_metrics(trades)
        .withColumn("bot_score", score)
        .withColumn("is_bot", F.col("bot_score") >= threshold)
        .withColumn("signs", F.array_compact(F.array(*triggered_signals)))
    )


def _compute_wallet_metrics(trades: DataFrame) -> DataFrame:
    timelines = build_wallet_timelines(trades)
    # Fills of one order and redelivered trades share a timestamp, so only positive gaps are used.
    gap = F.when(F.col("intertrade_s") > 0, F.col("intertrade_s"))
    hourly_stats = timelines.rows.groupBy(
        "proxy_wallet", utc_hour("datetime_utc").alias("hour")
    ).agg(
        F.count("*").alias("n_trades"),
        F.count_if(is_first_trade_of_day()).alias("active_days"),
        F.count(gap).alias("n_gaps"),
        F.count_if(gap < RAPID_GAP_S).alias("n_rapid"),
        F.sum(gap).alias("gap_sum"),
        F.sum(gap * gap).alias("gap_squares"),
    )
    timing_stats = hourly_stats.groupBy("proxy_wallet").agg(
        *[F.sum(name).alias(name) for name in hourly_stats.columns[2:]],
        F.map_from_entries(F.collect_list(F.struct("hour", "n_gaps"))).alias("by_hour"),
    )
    size_repeats = (
        trades.filter(F.col("trade_size") > 0)
        .groupBy("proxy_wallet")
        .agg((F.count("*") - F.count_distinct("trade_size")).alias("n_repeats"))
    )

    n_gaps = F.col("n_gaps")
    relative_variance = (
        F.try_divide(F.col("gap_squares") * n_gaps, F.pow("gap_sum", 2)) - 1
    )
    regularity = 1 - F.least(F.sqrt(F.abs(relative_variance)), F.lit(1.0))
    return (
        timing_stats.join(count_markets_per_wallet(trades), "proxy_wallet")
        .join(size_repeats, "proxy_wallet", "left")
        .select(
            "proxy_wallet",
            "n_trades",
            "n_markets",
            "active_days",
            _smoothed_share(F.col("n_rapid"), n_gaps).alias("rapid_share"),
            _smoothed_share(regularity * n_gaps, n_gaps).alias("regularity"),
            _smoothed_share(
                _count_in_quietest_hours(F.col("by_hour")), n_gaps + 100
            ).alias("quiet_hours_share"),
            _smoothed_share(or_zero("n_repeats"), F.col("n_trades")).alias(
                "repeated_size_share"
            ),
        )
    )


def _smoothed_share(count: Column, total: Column) -> Column:
    return count / (total + PRIOR_TRADES)


def _count_in_quietest_hours(by_hour: Column) -> Column:
    """Return the count in the least active `SLEEP_HOURS` window, a proxy for local night."""

    def window_count(start: Column) -> Column:
        return sum(
            or_zero(F.try_element_at(by_hour, (start + i) % 24))
            for i in range(SLEEP_HOURS)
        )

    return F.array_min(F.transform(F.sequence(F.lit(0), F.lit(23)), window_count))
