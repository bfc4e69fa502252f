"""Wallet profiles combining activity, topic and PnL features, and cross-wallet statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import ACTIVITY_FEATURES, compute_activity_features
from oddslens.analytics.rankings import rank_wallets_by_pnl
from oddslens.analytics.topics import (
    TAG_FEATURES,
    sum_size_by_market,
    compute_tag_features,
)
from oddslens.operators.histograms import (
    DEFAULT_BINS,
    compute_histograms,
    to_long_format,
)
from oddslens.operators.joins import broadcast_within_limit
from oddslens.operators.ranking import exact_quantiles, with_average_rank, with_rank
from oddslens.sources.storage import materialize, materialize_with_count

WALLET_FEATURES = ACTIVITY_FEATURES + TAG_FEATURES
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _round_for_stability(value: Column | str) -> Column:
    """Round so that floating-point summation order does not affect a value's bin or rank."""
    return F.round(value, 9)


def wallet_features(trades: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute activity and topic features per wallet; the latter are null with no tagged trades."""
    # Count the per-market sums that the topic features also use, so Spark can reuse the shuffle.
    per_wallet = sum_size_by_market(trades).groupBy("proxy_wallet")
    activity = compute_activity_features(
        trades, per_wallet.agg(F.count("millionths").alias("n_markets"))
    )
    return activity.join(compute_tag_features(trades, tags), "proxy_wallet", "left")


def round_tag_features(features: DataFrame) -> DataFrame:
    """Select the three numeric topic features and round them for binning."""
    return features.select(
        [_round_for_stability(name).alias(name) for name in TAG_FEATURES]
    )


def tag_histograms(features: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Compute histograms of the three numeric topic features."""
    return compute_histograms(round_tag_features(features), bins)


def build_wallet_profiles(features: DataFrame, results: DataFrame) -> DataFrame:
    """Full outer join wallet features and results, adding a PnL percentile.

    `pnl_percentile` is the fraction of wallets in `results` whose PnL is at most this wallet's.
    """
    results, n_wallets = materialize_with_count(
        results.withColumn("population", F.lit(0))
    )
    ranked = with_rank(results, ["population"], -F.col("realized_pnl"), "place")
    percentile = F.try_divide(n_wallets + 1 - F.col("place"), F.lit(n_wallets))
    with_percentile = ranked.withColumn("pnl_percentile", percentile).drop(
        "population", "place"
    )
    return features.join(with_percentile, "proxy_wallet", "full")


def compute_profit_correlations(features: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each feature's Pearson and Spearman correlation with realized PnL across wallets."""
    wallets = features.join(results, "proxy_wallet")
    feature_values = to_long_format(wallets, WALLET_FEATURES, keep=["realized_pnl"])
    feature_values = materialize(
        feature_values.withColumn("value", _round_for_stability("value"))
    )
    ranked = with_average_rank(
        feature_values, ["feature"], value="value_rank", realized_pnl="pnl_rank"
    )

    def correlation(x: str, y: str) -> Column:
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(
            has_variance,
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
        )

    correlations = ranked.groupBy("feature").agg(
        F.count("*").alias("n_wallets"),
        correlation("value", "realized_pnl").alias("pearson"),
        correlation("value_rank", "pnl_rank").alias("spearman"),
    )
    feature_names = features.sparkSession.tvf.explode(
        F.lit(list(WALLET_FEATURES))
    ).toDF("feature")
    return feature_names.join(correlations, "feature", "left").fillna({"n_wallets": 0})


def compare_leaders_to_rest(
    features: DataFrame, results: DataFrame, n_leaders: int = 100
) -> DataFrame:
    """Compute each feature's mean and quartiles for the top wallets by PnL and for all others."""
    leaders = rank_wallets_by_pnl(results, n_leaders).select(
        "proxy_wallet", "board_rank"
    )
    cohort = F.when(F.isnull("board_rank"), "rest").otherwise("top")
    wallets = features.join(
        broadcast_within_limit(leaders, n_leaders), "proxy_wallet", "left"
    )
    wallets = materialize(wallets.select(cohort.alias("cohort"), *WALLET_FEATURES))
    feature_values = to_long_format(wallets, WALLET_FEATURES, keep=["cohort"])
    summary = exact_quantiles(feature_values, ["cohort", "feature"], "value", QUARTILES)
    return summary.withColumnRenamed("n_values", "n_wallets")
