"""Sketch-based approximate aggregations that use bounded memory per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import build_wallet_timelines
from oddslens.analytics.topics import join_market_tags
from oddslens.functions.times import utc_day, utc_month

# 2**13 HyperLogLog registers: about 1.2% standard error, and nearly exact at low cardinality.
HLL_LG_CONFIG_K = 13
# A KLL sketch of this size has a rank error of about 0.1%.
KLL_SKETCH_SIZE = 3000
# Reciprocal of the approximate median's rank error.
MEDIAN_ACCURACY = 1000


def _distinct_sketch(value: Column | str) -> Column:
    return F.hll_sketch_agg(value, HLL_LG_CONFIG_K)


def estimate_wallet_activity(trades: DataFrame) -> DataFrame:
    """Return each wallet's exact trade count and estimated market count, active days and median gap."""
    day = F.unix_date(utc_day("datetime_utc"))
    return (
        build_wallet_timelines(trades.withColumn("market", F.xxhash64("condition_id")))
        .rows.groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("n_trades"),
            F.hll_sketch_estimate(_distinct_sketch("market")).alias("n_markets"),
            F.hll_sketch_estimate(_distinct_sketch(day)).alias("active_days"),
            F.percentile_approx("intertrade_s", 0.5, MEDIAN_ACCURACY).alias(
                "median_intertrade_s"
            ),
        )
    )


def audience_sketches(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of wallets per tag and month.

    Trades are pre-aggregated per market, so the tags are joined to sketches rather than raw trades.
    """
    month = utc_month("datetime_utc").alias("month_start")
    market_sketches = trades.groupBy("condition_id", month).agg(
        _distinct_sketch("proxy_wallet").alias("wallets")
    )
    return (
        join_market_tags(market_sketches, tags)
        .groupBy("tag", "month_start")
        .agg(F.hll_union_agg("wallets").alias("wallets"))
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into distinct wallet estimates per tag by month, year and all time."""
    period_starts = {
        "month": F.col("month_start"),
        "year": F.trunc("month_start", "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.explode(
        F.map_from_arrays(F.lit(list(period_starts)), F.array(*period_starts.values()))
    )
    return (
        sketches.select("tag", "wallets", periods.alias("grain", "period_start"))
        .groupBy("tag", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("wallets")).alias("n_wallets"))
    )


def estimate_size_quantiles(
    sized_trades: DataFrame,
    markets: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate trade size percentiles per market category; unknown markets get a null category."""
    market_sketches = sized_trades.groupBy("condition_id").agg(
        F.count("*").alias("n_trades"),
        F.kll_sketch_agg_double("trade_size", KLL_SKETCH_SIZE).alias("sizes"),
    )
    category_sketches = (
        market_sketches.join(
            markets.select("condition_id", "category"), "condition_id", "left"
        )
        .groupBy("category")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.kll_merge_agg_double("sizes", KLL_SKETCH_SIZE).alias("sizes"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sizes", F.lit([p / 100 for p in percentiles])
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), quantiles))
    return category_sketches.select(
        "category", "n_trades", estimates.alias("percentile", "size_estimate")
    ).select("category", "percentile", "n_trades", "size_estimate")


def find_heavy_hitters(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the wallets and markets that account for at least `min_share` of a month's trades.

    The frequent-items sketch is sized to keep the count error below 10% of that share. There are no
    false negatives, and no item below 80% of `min_share` is reported.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.001 and 1, got {min_share}")
    report_threshold = 0.9 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("hitter"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(35 / min_share)),
    )
    ids_by_kind = F.create_map(
        F.lit("wallet"), "proxy_wallet", F.lit("market"), "condition_id"
    )
    month = utc_month("datetime_utc").alias("month_start")
    top_items = F.inline("top").alias("hitter", "est_trades")
    return (
        trades.select(month, F.explode(ids_by_kind).alias("kind", "hitter"))
        .groupBy("month_start", "kind")
        .agg(top_k.alias("top"), F.count("*").alias("month_trades"))
        .select("month_start", "kind", top_items, "month_trades")
        .filter(F.col("est_trades") >= report_threshold * F.col("month_trades"))
    )
