"""Wallet labels from manual reviews, and evaluation of bot scores against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.text import is_blank


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each reviewed wallet's review counts and its latest valid label as `is_automated`.

    A label is valid if it is `human` or `automated`, ignoring case and surrounding spaces.
    `is_automated` is null if there is none. `is_disputed` flags wallets that have both labels.
    Reviews with a blank wallet are ignored.
    """
    label = F.lower(F.trim("label"))
    is_automated = F.when(label.isin("human", "automated"), label == "automated")
    valid_label_id = F.when(F.isnotnull(is_automated), F.col("label_id"))
    return (
        reviews.filter(~is_blank(F.col("proxy_wallet")))
        .groupBy("proxy_wallet")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count_if(is_automated).alias("n_automated"),
            F.count_if(~is_automated).alias("n_human"),
            F.max_by(is_automated, valid_label_id).alias("is_automated"),
        )
        .withColumn("is_disputed", F.least("n_automated", "n_human") > 0)
    )


def accuracy_by_threshold(
    scores: DataFrame, labels: DataFrame, n_steps: int = 20
) -> DataFrame:
    """Compute the confusion matrix and classification metrics at each `bot_score` threshold.

    Thresholds run from 0 to 1 in `n_steps` and are inclusive. Only wallets with both a score and a
    label count; the result is empty if there are none. A metric with a zero denominator is null.
    """
    if n_steps < 1:
        raise ValueError(f"there must be at least one step, got {n_steps}")
    threshold = F.explode(F.lit([step / n_steps for step in range(n_steps + 1)]))
    is_flagged = F.col("bot_score") >= F.col("threshold")
    is_automated = F.col("is_automated")
    outcomes = {
        "n_caught": is_flagged & is_automated,
        "n_false_alarms": is_flagged & ~is_automated,
        "n_missed": ~is_flagged & is_automated,
        "n_cleared": ~is_flagged & ~is_automated,
    }
    tp, fp, fn, tn = map(F.col, outcomes)
    metrics = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, tp + fn),
        "false_alarm_rate": F.try_divide(fp, fp + tn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }
    return (
        scores.select("proxy_wallet", "bot_score")
        .join(labels.select("proxy_wallet", "is_automated"), "proxy_wallet")
        .dropna()
        .withColumn("threshold", threshold)
        .groupBy("threshold")
        .agg(*[F.count_if(outcome).alias(name) for name, outcome in outcomes.items()])
        .withColumns(metrics)
    )
