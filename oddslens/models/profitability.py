"""Predict whether a wallet will be profitable from its trading history."""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.profiles import (
    WALLET_FEATURES,
    build_wallet_profiles,
    wallet_features,
)
from oddslens.analytics.realized import aggregate_wallet_results
from oddslens.concurrency import run_concurrently
from oddslens.functions.numbers import or_zero
from oddslens.operators.selection import stack
from oddslens.sources.storage import materialize

# The L2 penalty is uniform, so a feature's scale sets its effective regularization. Past results
# are penalized lightly; style features are scaled down and need many wallets to have an effect.
_STYLE_SCALE = 0.03
_REGULARIZATION = 1.0


def predict_profitable(
    trades: DataFrame,
    positions: DataFrame,
    tags: DataFrame,
    cutoff: int,
    n_folds: int = 5,
) -> DataFrame:
    """Score wallets that have positions both before and after `cutoff` (epoch seconds).

    `profitable` is the outcome after the cutoff. `score` is its out-of-fold probability from a
    logistic regression that uses only pre-cutoff features.
    """
    is_before_cutoff = F.col("epoch_s") < cutoff
    past_trades = trades.filter(F.unix_seconds("datetime_utc") < cutoff)
    past_results = aggregate_wallet_results(positions.filter(is_before_cutoff))
    profiles = build_wallet_profiles(wallet_features(past_trades, tags), past_results)
    labels = aggregate_wallet_results(positions.filter(~is_before_cutoff)).select(
        "proxy_wallet", (F.col("realized_pnl") > 0).alias("profitable")
    )
    wallets = profiles.filter(F.isnotnull("n_positions")).join(labels, "proxy_wallet")

    feature_exprs = _feature_columns()
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    examples = assembler.transform(wallets.withColumns(feature_exprs)).select(
        "proxy_wallet",
        "profitable",
        "features",
        F.col("profitable").cast("double").alias("label"),
        F.pmod(F.xxhash64("proxy_wallet"), n_folds).alias("fold"),
    )
    return _cross_fit(materialize(examples), n_folds)


def _feature_columns() -> dict[str, Column]:
    profit = F.col("realized_pnl")
    n_positions = F.col("n_positions")
    edge = 2 * F.col("win_rate") - 1
    style_features = {
        f"style_{name}": _STYLE_SCALE * F.log1p(F.greatest(or_zero(name), F.lit(0)))
        for name in WALLET_FEATURES
    }
    return {
        "profit_standing": 2 * F.col("pnl_percentile") - 1,
        "profit_magnitude": F.signum(profit) * F.log1p(F.abs(profit)) / 10,
        # Shrink the edge toward zero, since a win rate over few positions is noisy.
        "steady_edge": edge * n_positions / (n_positions + 10),
        **style_features,
    }


def _cross_fit(examples: DataFrame, n_folds: int) -> DataFrame:
    class_counts = examples.groupBy("fold", "profitable").count().collect()

    def score_fold(fold: int) -> DataFrame:
        train_counts = [row for row in class_counts if row["fold"] != fold]
        n_train = sum(row["count"] for row in train_counts)
        n_profitable = sum(row["count"] for row in train_counts if row["profitable"])
        held_out = examples.filter(F.col("fold") == fold)
        if 0 < n_profitable < n_train:
            reg_param = _REGULARIZATION / n_train
            estimator = LogisticRegression(
                regParam=reg_param, standardization=False, tol=1e-4
            )
            held_out = estimator.fit(examples.filter(F.col("fold") != fold)).transform(
                held_out
            )
            probability = vector_to_array("probability")[1]
        else:
            probability = F.lit((n_profitable + 1) / (n_train + 2))
        return held_out.select("proxy_wallet", "profitable", probability.alias("score"))

    fold_jobs = [partial(score_fold, fold) for fold in range(n_folds)]
    return stack(run_concurrently(examples.sparkSession, *fold_jobs))
