"""Wallet profiles and the relationship between wallet features and PnL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.analytics import profiles
from oddslens.plans import inputs
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import write_table


def trader_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a feature table that joins each wallet's activity, topics and realized PnL."""
    wallet_profiles = profiles.build_wallet_profiles(
        inputs.features(spark, data_dir), inputs.results(spark, data_dir)
    )
    return write_table(
        wallet_profiles, f"{resolve_output_dir(spark, output_dir)}/trader_profiles"
    )


def feature_pnl_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each feature with realized PnL."""
    features = inputs.features(spark, data_dir)
    wallet_pnl = inputs.results(spark, data_dir)
    return profiles.compute_profit_correlations(features, wallet_pnl)


def top_traders_versus_rest(
    spark: SparkSession, data_dir: str, n_leaders: int = 100
) -> DataFrame:
    """Compare feature quartiles between the most profitable wallets and all other wallets."""
    features = inputs.features(spark, data_dir)
    wallet_pnl = inputs.results(spark, data_dir)
    return profiles.compare_leaders_to_rest(features, wallet_pnl, n_leaders)
