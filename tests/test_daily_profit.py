"""Test daily PnL shuffle size for long-held positions and correctness for wallets of any size."""

import pytest

from oddslens.analytics.ledger import compute_daily_pnl
from oddslens.analytics.markets import compute_daily_prices
from oddslens.ingest.archives import deduplicate_raw_trades, filter_priced_trades
from oddslens.plans import inputs
from oddslens.plans.profit import pnl_series_from_trades
from tests.building import deliver
from tests.comparing import assert_tables_equal, run_sql, sql_of
from tests.measuring import long_id, collect_with_shuffle_bytes
from tests.test_features import make_fill


def test_does_not_shuffle_one_row_per_position_per_day(spark, tmp_path):
    wallets = [*map(long_id, range(100))]
    markets = [*map(long_id, range(-20, 0))]
    n_days = 200
    rows = [
        make_fill(wallet, market, 0, "BUY", 1, 0.0)
        for wallet in wallets
        for market in markets
    ]
    rows += [
        make_fill("seller", m, day, "SELL", 1, day / 256)
        for m in markets
        for day in range(n_days)
    ]
    data_dir = deliver(tmp_path, trades=rows)
    series, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: pnl_series_from_trades(spark, data_dir)
    )
    expected = [len(markets) * day / 256 for day in range(n_days)] * len(wallets)
    assert [row[-1] for row in series if row[0] != "seller"] == pytest.approx(expected)
    assert shuffle_bytes < 8 * len(wallets) * len(markets) * n_days


def test_high_activity_wallets_match_reference_sql(spark, awkward):
    raw_df = inputs.raw_trades(spark, awkward)
    trades = filter_priced_trades(deduplicate_raw_trades(raw_df))
    prices = compute_daily_prices(filter_priced_trades(raw_df))
    expected = run_sql(sql_of(pnl_series_from_trades), awkward)
    assert_tables_equal(compute_daily_pnl(trades, prices, max_spells=3), expected)
