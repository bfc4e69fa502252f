"""Tests for wallet review labels and for evaluating the bot score against them."""

import pytest

from oddslens.models.reviews import accuracy_by_threshold, get_latest_review_labels
from oddslens.plans import models
from tests.building import frame, table
from tests.comparing import to_sorted_rows


def test_uses_latest_conclusive_label_per_wallet(spark):
    reviews = [
        ("a", "human"),
        ("a", "Automated"),
        ("a", "unsure"),
        ("A", "human "),
        ("b", None),
    ]
    reviews += [("", "human"), (None, "automated")]
    rows = [
        {"label_id": i, "proxy_wallet": w, "label": label}
        for i, (w, label) in enumerate(reviews)
    ]
    assert to_sorted_rows(
        get_latest_review_labels(table(spark, "wallet_labels", rows[::-1]))
    ) == [
        ("A", 1, 0, 1, False, False),
        ("a", 3, 1, 1, True, True),
        ("b", 1, 0, 0, None, False),
    ]


def test_accuracy_by_threshold_matches_hand_computed_metrics(spark):
    scores = [("bot", 0.9), ("edge", 0.5), ("shy", 0.1), ("busy", 0.6), ("calm", 0.0)]
    labels = [
        ("bot", True),
        ("edge", True),
        ("shy", True),
        ("busy", False),
        ("calm", False),
    ]
    scores += [("unreviewed", 1.0), ("unclear", 1.0)]
    labels += [("unclear", None), ("never traded", True)]
    metrics = accuracy_by_threshold(
        frame(spark, "proxy_wallet string, bot_score double", scores),
        frame(spark, "proxy_wallet string, is_automated boolean", labels),
        n_steps=2,
    )
    assert sorted(to_sorted_rows(metrics)) == [
        (0.0, 3, 2, 0, 0, 3 / 5, 1.0, 1.0, 6 / 8),
        (0.5, 2, 1, 1, 1, 2 / 3, 2 / 3, 1 / 2, 4 / 6),
        (1.0, 0, 0, 3, 2, None, 0.0, 0.0, 0.0),
    ]


def test_default_threshold_has_high_precision_and_recall(spark, medium):
    rows = models.bot_detection_accuracy(spark, medium).collect()
    metrics = {row.threshold: row for row in rows}
    assert len(metrics) == 21
    assert metrics[0.5].precision > 0.9 and metrics[0.5].recall > 0.85
