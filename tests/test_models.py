"""Tests that check models against NumPy references or by their accuracy on held-out data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.analytics.profiles import WALLET_FEATURES
from oddslens.functions.times import DAY_S, HOUR_S, iso_to_epoch
from oddslens.ingest.archives import filter_valid_trades
from oddslens.models.bots import bot_scores
from oddslens.models.categories import impute_categories
from oddslens.models.feature_space import FeatureSpace, outlier_scores
from oddslens.models.profitability import predict_profitable
from oddslens.models.recommendations import recommend_markets
from oddslens.models.segments import segment_wallets
from oddslens.plans import inputs, models
from oddslens.plans import inputs_sql as sql
from oddslens.plans.wallet_steps_sql import NUMERIC_COLUMNS
from tests.building import frame, table, trade
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def wallet_vectors(data_dir):
    rows = [
        row
        for row in to_sorted_rows(run_sql(NUMERIC_COLUMNS, data_dir))
        if None not in row
    ]
    log_features = np.log1p(np.maximum([row[1:] for row in rows], 0))
    assert log_features.shape[1] == len(WALLET_FEATURES)
    stddev = np.where(
        np.ptp(log_features, axis=0) > 0, log_features.std(axis=0), np.inf
    )
    return [row[0] for row in rows], (log_features - log_features.mean(axis=0)) / stddev


def split(result):
    rows = to_sorted_rows(result)
    return [row[0] for row in rows], np.array([row[1:] for row in rows])


def test_principal_components(spark, data_dir):
    wallets, vectors = wallet_vectors(data_dir)
    axes = np.linalg.svd(vectors, full_matrices=False).Vh[:3]
    axes *= np.sign(axes[np.arange(3), np.abs(axes).argmax(axis=1)])[:, None]
    actual_wallets, coordinates = split(
        models.trader_feature_components(spark, data_dir)
    )
    assert actual_wallets == wallets
    np.testing.assert_allclose(coordinates, vectors @ axes.T, atol=1e-8)


def test_outlier_scores(spark, data_dir):
    wallets, vectors = wallet_vectors(data_dir)
    precision = np.linalg.inv(np.cov(vectors.T, bias=True) + 0.01 * np.eye(10))
    actual_wallets, scores = split(models.unusual_traders(spark, data_dir))
    assert actual_wallets == wallets
    np.testing.assert_allclose(
        scores[:, 0], (vectors @ precision * vectors).sum(axis=1), rtol=1e-9
    )


def squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)


def converged_cost(vectors, rng):
    centroids = rng.choice(np.unique(vectors, axis=0), 5, replace=False)
    for _ in range(100):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = np.array(
            [vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)]
        )
    return squared_distances(vectors, centroids).min(axis=1).sum()


def test_segment_inertia_is_close_to_best_of_ten_kmeans_runs(spark, data_dir):
    wallets, vectors = wallet_vectors(data_dir)
    actual_wallets, actual = split(models.trader_segments(spark, data_dir))
    segment_ids = actual[:, 0].astype(int)
    assert actual_wallets == wallets
    sizes = np.bincount(segment_ids).tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)

    centroids = np.array([vectors[segment_ids == i].mean(axis=0) for i in range(5)])
    sq_distances = squared_distances(vectors, centroids)
    assigned_sq_distances = sq_distances[np.arange(len(segment_ids)), segment_ids]
    np.testing.assert_allclose(actual[:, 1], np.sqrt(assigned_sq_distances), atol=1e-9)
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.97
    rng = np.random.default_rng(0)
    assert assigned_sq_distances.sum() <= 1.15 * min(
        converged_cost(vectors, rng) for _ in range(10)
    )


def test_models_handle_few_distinct_wallets_and_constant_feature(spark):
    rows = [
        ("a", 1.0, 0.1),
        ("b", 1.0, 0.1),
        ("c", 5.0, 0.1),
        ("incomplete", None, 0.1),
    ]
    features_df = frame(spark, "proxy_wallet string, x double, y double", rows)
    space = FeatureSpace.of(features_df, ["x", "y"])
    assert to_sorted_rows(segment_wallets(space)) == [
        ("a", 0, 0.0),
        ("b", 0, 0.0),
        ("c", 1, 0.0),
    ]
    scores = [score for _, score in to_sorted_rows(outlier_scores(space))]
    assert scores == pytest.approx([0.5 / 1.01, 0.5 / 1.01, 2 / 1.01])


def area_under_curve(scores, labels):
    margins = np.subtract.outer(scores[labels], scores[~labels])
    return np.mean(margins > 0) + np.mean(margins == 0) / 2


def test_profitability_scores_are_calibrated_and_comparable_to_past_pnl_baseline(
    spark, data_dir
):
    labels_and_past_pnl_sql = f"""
        WITH {sql.CLOSED_POSITIONS_CTE}
        SELECT proxy_wallet,
            round(sum(realized_pnl) FILTER (year(closed_at) >= 2025), 6) > 0 AS wins,
            sum(realized_pnl) FILTER (year(closed_at) < 2025) AS earlier
        FROM settled GROUP BY ALL HAVING wins IS NOT NULL AND earlier IS NOT NULL"""
    expected = to_sorted_rows(run_sql(labels_and_past_pnl_sql, data_dir))
    predicted = to_sorted_rows(models.profitable_trader_prediction(spark, data_dir))
    assert [row[:2] for row in predicted] == [row[:2] for row in expected]
    scores = np.array([row[2] for row in predicted])
    assert np.all((scores >= 0) & (scores <= 1))
    if len(expected) >= 500:
        labels, past_pnl = (np.array([row[i] for row in expected]) for i in (1, 2))
        assert (
            area_under_curve(scores, labels)
            >= area_under_curve(past_pnl, labels) - 0.03
        )
        assert abs(scores.mean() - labels.mean()) <= 0.05


def test_profitability_score_has_no_leakage_from_future_trades_or_own_label(
    spark, small
):
    trades_df = inputs.trades(spark, small)
    positions_df = inputs.positions(spark, small)
    cutoff = iso_to_epoch("2025-01-01")
    wallet, profitable, score = to_sorted_rows(
        models.profitable_trader_prediction(spark, small)
    )[0]
    is_outcome = (F.col("proxy_wallet") == wallet) & (F.col("epoch_s") >= cutoff)
    flipped_pnl = F.when(is_outcome, -1.0 if profitable else 1.0).otherwise(
        F.col("realized_pnl")
    )
    perturbed_df = predict_profitable(
        trades_df.filter(F.unix_seconds("datetime_utc") < cutoff),
        positions_df.withColumn("realized_pnl", flipped_pnl),
        inputs.tags(spark, small),
        cutoff,
    )
    assert to_sorted_rows(perturbed_df)[0] == (
        wallet,
        not profitable,
        pytest.approx(score),
    )


def test_category_imputation_accuracy_is_comparable_to_tag_vote_baseline(spark, medium):
    labelled_events_sql = """
        SELECT category, list_distinct([t.label FOR t IN tags IF t.label <> ''])
        FROM market_events WHERE category <> ''"""
    labelled_rows = to_sorted_rows(run_sql(labelled_events_sql, medium))
    events = [(category, tags or []) for category, tags in labelled_rows]
    counts_by_tag = defaultdict(Counter)
    for category, tags in events:
        for tag in tags:
            counts_by_tag[tag][category] += 1
    n_baseline_correct = 0
    for category, tags in events:
        votes = Counter()
        for other_counts in (counts_by_tag[tag] - Counter([category]) for tag in tags):
            votes.update(
                {name: n / other_counts.total() for name, n in other_counts.items()}
            )
        n_baseline_correct += max(votes, key=votes.get, default=None) == category

    imputed = to_sorted_rows(models.event_category_imputation(spark, medium))
    assert all(
        filled == (category or predicted) for _, category, predicted, filled in imputed
    )
    assert {predicted for _, _, predicted, _ in imputed} <= {
        category for category, _ in events
    }
    n_model_correct = sum(
        category == predicted for _, category, predicted, _ in imputed
    )
    assert n_model_correct >= n_baseline_correct - 0.01 * len(events)


def test_category_prediction_has_no_leakage_from_own_label(spark):
    def predict(*events):
        rows = [
            {
                "event_id": str(i),
                "category": category,
                "tags": [{"label": tag}],
                "title": tag,
            }
            for i, (category, tag) in enumerate(events)
        ]
        return [
            row[2]
            for row in to_sorted_rows(
                impute_categories(table(spark, "market_events", rows))
            )
        ]

    assert predict(("A", "x"), ("B", "y")) == ["B", "A"]
    assert predict(("A", "x"), ("", None)) == [None, "A"]
    assert predict(("A", "x"), ("A", "z"), ("B", "y"), (None, "y"))[2:] == ["A", "B"]


def test_recommendations_are_untraded_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    periods_sql = f"""
        WITH {sql.VALID_TRADES_CTE}
        SELECT DISTINCT proxy_wallet, condition_id, CASE WHEN date_utc >= '2025-07-01' THEN 'later'
            WHEN date_utc >= '2025-06-01' THEN 'recent' ELSE 'old' END FROM valid"""
    pairs_by_period = defaultdict(set)
    for wallet, market, period in to_sorted_rows(run_sql(periods_sql, data_dir)):
        pairs_by_period[period].add((wallet, market))
    trader_counts = Counter(market for _, market in pairs_by_period["recent"])
    by_popularity = sorted(
        trader_counts, key=lambda market: (-trader_counts[market], market)
    )
    training_pairs = pairs_by_period["old"] | pairs_by_period["recent"]

    recommendations = defaultdict(list)
    for wallet, rank, market in to_sorted_rows(
        models.market_recommendations(spark, data_dir)
    ):
        recommendations[wallet].append(market)
        assert rank == len(recommendations[wallet])
    active_wallets = {wallet for wallet, _ in pairs_by_period["recent"]}
    assert set(recommendations) <= active_wallets
    n_hits = n_baseline_hits = 0
    for wallet in active_wallets:
        untraded = [
            market for market in by_popularity if (wallet, market) not in training_pairs
        ]
        assert set(recommendations[wallet]) <= set(untraded)
        assert len(set(recommendations[wallet])) == min(10, len(untraded))
        n_hits += sum(
            (wallet, market) in pairs_by_period["later"]
            for market in recommendations[wallet]
        )
        n_baseline_hits += sum(
            (wallet, market) in pairs_by_period["later"] for market in untraded[:10]
        )
    assert len(active_wallets) < 300 or n_hits > n_baseline_hits


def test_recommendations_match_brute_force_top_k(spark):
    rng = Random(4)
    ids = [f"m{i:03}" for i in range(150)]
    tags = {
        m: {"common", *rng.sample("abcdefghijklmnop", i % 4)}
        for i, m in enumerate(ids[:140])
    }
    trade_probs = {market: 9 / (i + 20) for i, market in enumerate(ids)}
    traded = {
        f"w{w}": {m for m in ids if rng.random() < trade_probs[m]} for w in range(60)
    }
    traded |= {"heavy": set(ids[:70]), "untagged": {ids[-1]}}
    trader_counts = Counter(
        market for wallet_markets in traded.values() for market in wallet_markets
    )
    popularity = {
        market: n / trader_counts.total() for market, n in trader_counts.items()
    }
    tag_popularity = Counter()
    for market, share in popularity.items():
        tag_popularity.update(dict.fromkeys(tags.get(market, ()), share))

    expected = []
    for wallet, wallet_markets in sorted(traded.items()):
        tag_counts = Counter(
            tag for market in wallet_markets for tag in tags.get(market, ())
        )
        tag_weights = {
            tag: n / tag_counts.total() / tag_popularity[tag] ** 0.5
            for tag, n in tag_counts.items()
        }
        affinity = {
            m: sum(tag_weights.get(t, 0) for t in tags.get(m, ()))
            for m in popularity.keys() - wallet_markets
        }
        candidates = sorted(
            affinity,
            key=lambda m: (-round(popularity[m] * (0.2 + 0.8 * affinity[m]), 13), m),
        )
        expected += [
            (wallet, *ranked) for ranked in enumerate(candidates[:10], start=1)
        ]

    trades_df = table(
        spark, "trades", [trade(w, market) for w in traded for market in traded[w]]
    )
    pairs = [(market, tag) for market in tags for tag in tags[market]]
    market_tags_df = frame(spark, "condition_id string, tag string", pairs)
    cutoff = iso_to_epoch("2024-01-02")
    markets_df = table(spark, "markets", [])
    assert (
        to_sorted_rows(
            recommend_markets(
                filter_valid_trades(trades_df), markets_df, market_tags_df, cutoff
            )
        )
        == expected
    )


def test_recommendations_ignore_trades_at_or_after_cutoff(spark, small):
    cutoff = iso_to_epoch("2025-07-01")
    past_trades_df = inputs.trades(spark, small).filter(
        F.unix_seconds("datetime_utc") < cutoff
    )
    markets_df = spark.read.parquet(f"{small}/markets.parquet")
    recommendations_df = recommend_markets(
        past_trades_df, markets_df, inputs.tags(spark, small), cutoff
    )
    assert_tables_equal(recommendations_df, models.market_recommendations(spark, small))


def test_bot_scores_distinguish_bots_from_humans(spark):
    rng = Random(3)

    def sample_daytime(day):
        return day * DAY_S + rng.randrange(9 * HOUR_S, 22 * HOUR_S)

    burst_starts = [sample_daytime(day) for day in range(30)]
    times = {
        "person": [sample_daytime(day) for day in range(200) for _ in range(3)],
        "newcomer": [0, 3],
        "burst-bot": [start + 2 * i for start in burst_starts for i in range(5)],
        "timer-bot": [i * DAY_S for i in range(100)],
        "all-hours-bot": [rng.randrange(100 * DAY_S) for _ in range(1000)],
    }
    rows = [
        trade(wallet, f"m{rng.randrange(20)}", time, str(rng.randrange(10_000)))
        for wallet in times
        for time in times[wallet]
    ]
    rows += [trade("redelivered", time=0, size=None)] * 200
    scores_df = bot_scores(filter_valid_trades(table(spark, "trades", rows)))
    assert to_sorted_rows(scores_df, "proxy_wallet", "is_bot", "signs") == [
        ("all-hours-bot", True, ["sleepless"]),
        ("burst-bot", True, ["rapid_fire"]),
        ("newcomer", False, []),
        ("person", False, []),
        ("redelivered", False, []),
        ("timer-bot", True, ["clockwork"]),
    ]


def test_bot_detection_flags_few_wallets_including_market_maker(spark, medium):
    scored = to_sorted_rows(
        models.bot_wallet_detection(spark, medium), "n_trades", "is_bot", "bot_score"
    )
    assert all(0 <= score <= 1 for _, _, score in scored)
    assert scored[-1][1]
    assert np.mean([is_bot for _, is_bot, _ in scored]) < 0.1
