"""Modeling jobs for segmentation, outlier detection, prediction and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.functions.times import iso_to_epoch
from oddslens.models.bots import bot_scores
from oddslens.models.categories import impute_categories
from oddslens.models.feature_space import (
    FeatureSpace,
    outlier_scores,
    principal_components,
)
from oddslens.models.profitability import predict_profitable
from oddslens.models.recommendations import recommend_markets
from oddslens.models.reviews import accuracy_by_threshold, get_latest_review_labels
from oddslens.models.segments import segment_wallets
from oddslens.plans import inputs
from oddslens.sources.tables import read_table


def trader_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster wallets into trading styles by their activity and topic features."""
    return segment_wallets(
        FeatureSpace.of(inputs.features(spark, data_dir)), n_segments
    )


def trader_feature_components(
    spark: SparkSession, data_dir: str, n_components: int = 3
) -> DataFrame:
    """Project the ten wallet features onto principal components for visualization."""
    return principal_components(
        FeatureSpace.of(inputs.features(spark, data_dir)), n_components
    )


def unusual_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wallets as multivariate outliers, which per-feature histograms cannot reveal."""
    return outlier_scores(FeatureSpace.of(inputs.features(spark, data_dir)))


def profitable_trader_prediction(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Predict from a wallet's trading before the cutoff whether it is profitable after it."""
    trades = inputs.trades(spark, data_dir)
    positions = inputs.positions(spark, data_dir)
    return predict_profitable(
        trades, positions, inputs.tags(spark, data_dir), iso_to_epoch(cutoff)
    )


def event_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the missing categories of recent events from the tags of categorized events."""
    return impute_categories(read_table(spark, data_dir, "market_events"))


def market_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-07-01", limit: int = 10
) -> DataFrame:
    """For each wallet active at the cutoff, recommend markets it has not yet traded."""
    trades = inputs.trades(spark, data_dir)
    tags = inputs.tags(spark, data_dir)
    markets = read_table(spark, data_dir, "markets")
    return recommend_markets(trades, markets, tags, iso_to_epoch(cutoff), limit)


def bot_wallet_detection(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Classify wallets as automated or human by their trade timing, sizes and breadth."""
    return bot_scores(inputs.trades(spark, data_dir), threshold)


def wallet_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed wallet's latest human or automated label, and flag conflicts."""
    return get_latest_review_labels(read_table(spark, data_dir, "wallet_labels"))


def bot_detection_accuracy(
    spark: SparkSession, data_dir: str, n_steps: int = 20
) -> DataFrame:
    """Evaluate bot scores against review labels at each threshold, for threshold tuning."""
    scores = bot_scores(inputs.trades(spark, data_dir))
    return accuracy_by_threshold(
        scores, wallet_review_verdicts(spark, data_dir), n_steps
    )
