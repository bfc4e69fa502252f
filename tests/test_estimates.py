"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import numpy as np
import pytest

from oddslens.plans import estimates
from oddslens.plans import inputs_sql as sql
from oddslens.plans.activity_sql import INTERTRADE_GAPS, TRADER_ACTIVITY
from tests.comparing import to_sorted_rows, run_sql


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(estimated, exact):
    error = np.abs(np.subtract(estimated, exact))
    exact = np.array(exact)
    assert min(estimated) >= 1
    assert np.mean(error <= np.maximum(1, 0.05 * exact)) >= 0.99
    assert np.all(error <= np.maximum(3, 0.2 * exact))


def test_activity_estimates(spark, data_dir):
    columns = (
        "proxy_wallet",
        "n_trades",
        "n_markets",
        "active_days",
        "median_intertrade_s",
    )
    estimated = to_sorted_rows(
        estimates.approx_trader_activity(spark, data_dir), *columns
    )
    exact = to_sorted_rows(run_sql(TRADER_ACTIVITY, data_dir), *columns)
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for column in (2, 3):
        assert_counts_close(
            [row[column] for row in estimated], [row[column] for row in exact]
        )

    gaps = (
        run_sql(INTERTRADE_GAPS, data_dir).to_pandas().dropna().groupby("proxy_wallet")
    )
    for wallet, n_trades, _, _, median in estimated:
        assert (median is None) == (n_trades == 1)
        if median is not None:
            seconds = gaps.get_group(wallet)["intertrade_s"]
            assert min((seconds <= median).mean(), (seconds >= median).mean()) >= 0.49


def test_audience_estimates_use_stored_monthly_sketches(spark, data_dir, tmp_path):
    estimated = to_sorted_rows(
        estimates.approx_tag_audience(spark, data_dir, str(tmp_path))
    )
    exact_audience_sql = f"""
        WITH {sql.VALID_TRADES_CTE}, {sql.MARKET_TAGS_CTE}
        SELECT tag, coalesce(unit, 'all'), CAST(date_trunc(unit, date_utc) AS DATE),
            count(DISTINCT proxy_wallet)
        FROM valid JOIN bridge USING (condition_id), unnest(['month', 'year', NULL]) units(unit)
        GROUP BY ALL"""
    exact = to_sorted_rows(run_sql(exact_audience_sql, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_counts_close([row[3] for row in estimated], [row[3] for row in exact])
    sketches_df = spark.read.parquet(str(tmp_path / "audience_sketches"))
    assert sketches_df.count() == sum(grain == "month" for _, grain, _, _ in exact)


def test_size_quantiles(spark, data_dir):
    valid_sizes_sql = f"""
        SELECT category, list(trade_size) FROM ({sql.TYPED_TRADES})
        LEFT JOIN markets USING (condition_id)
        WHERE proxy_wallet <> '' AND condition_id <> '' AND datetime_utc IS NOT NULL
            AND trade_size IS NOT NULL GROUP BY ALL"""
    sizes = {
        category: np.array(v)
        for category, v in to_sorted_rows(run_sql(valid_sizes_sql, data_dir))
    }
    estimated = to_sorted_rows(estimates.approx_trade_size_quantiles(spark, data_dir))
    assert len(estimated) == 5 * len(sizes)
    for category, percentile, n_trades, size in estimated:
        assert n_trades == len(sizes[category])
        assert np.mean(sizes[category] <= size) >= percentile / 100 - 0.005
        assert np.mean(sizes[category] < size) <= percentile / 100 + 0.005


def test_heavy_hitters(spark, data_dir):
    monthly_counts_sql = f"""
        WITH {sql.VALID_TRADES_CTE}
        SELECT *, CAST(sum(n) OVER (PARTITION BY month, kind) AS BIGINT) FROM (
            SELECT CAST(date_trunc('month', date_utc) AS DATE) AS month, kind,
                if(kind = 'wallet', proxy_wallet, condition_id), count(*) AS n
            FROM valid, unnest(['wallet', 'market']) kinds(kind) GROUP BY ALL)"""
    estimated = {
        row[:3]: row[3:]
        for row in to_sorted_rows(estimates.heavy_hitters(spark, data_dir))
    }
    for *key, n_trades, month_trades in to_sorted_rows(
        run_sql(monthly_counts_sql, data_dir)
    ):
        if reported := estimated.pop(tuple(key), None):
            assert n_trades >= 0.008 * month_trades
            assert reported[1] == month_trades
            assert abs(reported[0] - n_trades) <= 0.001 * month_trades
        else:
            assert n_trades < 0.01 * month_trades
    assert not estimated
