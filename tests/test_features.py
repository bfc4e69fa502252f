"""Tests for wallet features and PnL on small, hand-computed cases."""

import math

import pytest

from oddslens.analytics.copy_trading import detect_copy_traders
from oddslens.functions.times import DAY_S
from oddslens.plans import activity, inputs, markets, profit, stored_tables, topics
from oddslens.plans.network_sql import COPY_TRADING_PAIRS
from tests.building import NEW_YEAR_2024, at, deliver, make_response, trade
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql

# Synthetic CSV files that mimic exports from an external tool.
TRADES_CSV = """\
size,proxyWallet,conditionId,datetime_utc
10,A,m1,2024-01-01 00:00:00+00:00
20,A,m1,2024-01-01 00:01:00+00:00
30,A,m2,2024-01-01 23:59:59+00:00
x,A,m2,2024-01-02 00:00:01+00:00
40,A,m3,2024-01-04 00:00:01+00:00
5,B,m4,2024-01-01 12:00:00+00:00
0,C,m1,2024-01-01 00:00:00+00:00
,C,m1,2024-01-01 00:00:00+00:00
7,D,m3,2024-01-05 00:00:00+00:00
1,,m1,2024-01-01 00:00:00+00:00
1,E,m1,junk
1,E,,2024-01-01 00:00:00+00:00
"""
MARKET_INFO_CSV = """\
conditionId,tag_1,tag_2,_missing,tag_extra
m1,Sports,NBA,,Sports
m2,Sports,,,Crypto
m3,,,True,
m4,Politics,,,
"""


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(name, text):
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    return write_csv


def test_activity_features(spark, csv_file):
    features_df = activity.trader_activity(
        spark, "unused", csv_file("trades.csv", TRADES_CSV)
    )
    assert to_sorted_rows(features_df.drop("first_trade_dt", "last_trade_dt")) == [
        ("A", 5, 3, 3, 5 / 3, 43_199.5, 0.75, 5 / 3),
        ("B", 1, 1, 1, 1.0, None, 1.0, 1.0),
        ("C", 2, 1, 1, 2.0, 0.0, 1.0, 2.0),
        ("D", 1, 1, 1, 1.0, None, 1.0, 1.0),
    ]


def test_tag_features(spark, csv_file):
    paths = csv_file("trades.csv", TRADES_CSV), csv_file("markets.csv", MARKET_INFO_CSV)
    assert to_sorted_rows(topics.trader_tag_features(spark, "unused", *paths)) == [
        ("A", 3, "Crypto", "Sports", pytest.approx(1.5 * math.log(2)), 0.375),
        ("B", 1, "Politics", "Politics", 0.0, 1.0),
        ("C", 2, "NBA", "NBA", 0.0, 0.0),
    ]


def test_market_csv_without_tag_columns_yields_no_tags(spark, csv_file):
    untagged_path = csv_file("markets.csv", "conditionId,_missing\nm1,True\n")
    assert topics.market_tag_pairs(spark, "unused", untagged_path).isEmpty()


def test_average_cost_positions_cap_sells_at_held_quantity(spark, tmp_path):
    fills_by_market = {
        "open": [("BUY", 10, 0.2), ("SELL", 5, 0.6), ("BUY", 5, 0.4), ("SELL", 2, 0.1)],
        "reopened": [
            ("SELL", 9, 1.0),
            ("BUY", 4, 0.5),
            ("SELL", 9, 0.75),
            ("BUY", 1, 0.9),
        ],
        "shut": [("BUY", 0.1, 0.5), ("BUY", 0.2, 0.5), ("SELL", 0.3, 1.0)],
    }
    rows = [
        trade("w", market, second, str(size), side=side, price=price, outcome_index=0)
        for market, fills in fills_by_market.items()
        for second, (side, size, price) in enumerate(fills)
        for _ in range(2)
    ]
    positions_df = profit.positions_from_trades(spark, deliver(tmp_path, trades=rows))
    assert [row[3:] for row in to_sorted_rows(positions_df)] == [
        pytest.approx((4, 8.0, 0.3, 1.6)),
        pytest.approx((4, 1.0, 0.9, 1.0)),
        (3, 0.0, None, pytest.approx(0.15)),
    ]


def make_fill(wallet, market, day, side, size, price, outcome=0):
    offset_s = day * DAY_S
    return trade(
        wallet,
        market,
        offset_s,
        str(size),
        side=side,
        price=price,
        outcome_index=outcome,
    )


def test_daily_pnl_marks_open_positions_to_market(spark, tmp_path):
    rows = [
        make_fill("w", "m", 0, "BUY", 8, 0.25),
        make_fill("w", "m", 2, "SELL", 4, 0.75),
    ]
    rows += [make_fill("w", "m", 5, "SELL", 9, 0.5)]
    rows += [make_fill("other", "m", day, "SELL", 1, 0.5) for day in (1, 4, 7)]
    pnl_df = profit.pnl_series_from_trades(spark, deliver(tmp_path, trades=rows))
    assert [
        (row[1].day, *row[2:])
        for row in to_sorted_rows(pnl_df.filter("proxy_wallet = 'w'"))
    ] == [
        (1, 1, 2.0, 0.0, 0.0, 0.0),
        (2, 1, 4.0, 0.0, 2.0, 2.0),
        (3, 1, 3.0, 2.0, 2.0, 4.0),
        (5, 1, 2.0, 2.0, 1.0, 3.0),
        (6, 0, 0.0, 3.0, 0.0, 3.0),
    ]


def test_markout_requires_later_close_and_elapsed_horizon(spark, tmp_path):
    rows = [
        make_fill("early", "m", 0, "BUY", 10, 0.25),
        make_fill("early", "dead", 0, "BUY", 99, 0.5),
        make_fill("seller", "m", 3, "SELL", 4, 0.5),
        make_fill("no later close", "m", 7, "BUY", 1, 0.75),
        make_fill("week not over", "m", 15, "BUY", 1, 0.1),
        make_fill("week not over", "m", 22, "BUY", 1, 0.9),
    ]
    assert to_sorted_rows(
        markets.trader_markouts(spark, deliver(tmp_path, trades=rows))
    ) == [
        ("early", 1, 1, 10.0, 5.0, 0.5),
        ("no later close", 0, 1, None, None, None),
        ("seller", 1, 0, 4.0, -1.0, -0.25),
        ("week not over", 0, 2, None, None, None),
    ]


def test_calibration_counts_resolved_market_trades_by_price_band(spark, tmp_path):
    bets = [
        ("won", 0, 0.75),
        ("won", 0, 1.0),
        ("won", 1, 0.5),
        ("won", 1, 0.25),
        ("open", 0, 0.9),
    ]
    market_fields = {"category": "TECH", "outcome_prices": '["1", "0"]'}
    data_dir = deliver(
        tmp_path,
        trades=[
            make_fill("w", market, 0, "BUY", 1, price, outcome)
            for market, outcome, price in bets
        ],
        markets=[
            {"condition_id": m, "resolved": m == "won", **market_fields}
            for m in ("won", "open")
        ],
    )
    assert to_sorted_rows(
        markets.market_price_calibration(spark, data_dir, n_bands=2)
    ) == [
        ("TECH", 0, 1, 1, 0.25, 0.0),
        ("TECH", 1, 2, 3, 0.75, 2 / 3),
    ]


def test_asof_tag_join_keeps_all_trades_and_flags_backfills(spark, tmp_path):
    trade_times = [
        ("m", 0),
        ("m", 10),
        ("m", 19),
        ("m", 20),
        ("unseen", 0),
        ("eventless", 0),
        ("x", 0),
    ]
    events = {"m": [{"id": "e"}], "unseen": [{"id": "f"}], "eventless": []}
    data_dir = deliver(
        tmp_path,
        trades=[trade("w", market, second) for market, second in trade_times],
        markets=[
            {"condition_id": market, "event_refs": refs}
            for market, refs in events.items()
        ],
        event_responses=[
            make_response(
                key, {"tags": [{"label": label}]}, fetched_at=at(NEW_YEAR_2024 + second)
            )
            for key, label, second in [
                ("e", "old", 10),
                ("e", "new", 20),
                ("", "stray", 0),
            ]
        ],
    )
    tagged_df = stored_tables.trades_with_tags_asof(spark, data_dir)
    assert [
        row[1:]
        for row in to_sorted_rows(
            tagged_df, "row_id", "event_id", "labels", "back_filled"
        )
    ] == [
        ("e", ["old"], True),
        ("e", ["old"], False),
        ("e", ["old"], False),
        ("e", ["new"], False),
        ("f", None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_drawdown_spans_latest_peak_to_first_trough(spark, tmp_path):
    series = {"dips": [5, 9, 8, 9, 2, 6, 2, 9, 7], "rises": [1, 1, 2]}
    observations = [
        (name, *point) for name, values in series.items() for point in enumerate(values)
    ]
    points = [
        {"point_id": i, "trader": name, "epoch_s": second, "pnl_value": value}
        for i, (name, second, value) in enumerate(observations)
    ]
    dips, rises = to_sorted_rows(
        profit.pnl_drawdown(spark, deliver(tmp_path, pnl_points=points))
    )
    assert (*dips[:4], *[time.second for time in dips[4:]]) == (
        "dips",
        9,
        7.0,
        7.0,
        3,
        4,
        7,
    )
    assert rises == ("rises", 3, 2.0, 0.0, None, None, None)


def test_selected_leaderboard_as_of_given_time(spark, tmp_path):
    sizes = {0: "100", 1: "1", DAY_S: "2", DAY_S + 1: "100"}
    data_dir = deliver(
        tmp_path,
        trades=[trade("a", "m", second, size) for second, size in sizes.items()],
        closed_positions=[
            {"proxy_wallet": "b", "epoch_s": NEW_YEAR_2024 + 5, "realized_pnl": "7"}
        ],
        markets=[{"condition_id": "m", "category": "TECH"}],
    )

    def get_leaderboard(key):
        top_traders_df = profit.top_traders_by_selection(
            spark, data_dir, key, as_of="2024-01-02"
        )
        return to_sorted_rows(
            top_traders_df, "board_rank", "proxy_wallet", "pnl", "vol"
        )

    assert get_leaderboard("OVERALL/DAY/PNL") == [
        (1, "b", 7.0, 0.0),
        (2, "a", 0.0, 3.0),
    ]
    assert get_leaderboard("TECH/ALL/VOL") == [(1, "a", 0.0, 103.0)]
    assert get_leaderboard("TECH/YEAR/VOL") == []


@pytest.mark.parametrize("busy_slot_trades", [0, 2])
def test_copy_trading_is_exact_with_low_skew_threshold(
    spark, awkward, busy_slot_trades
):
    actual_df = detect_copy_traders(
        inputs.trades(spark, awkward), busy_slot_trades=busy_slot_trades
    )
    assert_tables_equal(actual_df, run_sql(COPY_TRADING_PAIRS, awkward))
