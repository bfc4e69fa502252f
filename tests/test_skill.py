"""Tests for the copy-trading backtest and the sign-flip permutation test of trader skill."""

from collections import Counter
from datetime import date
from math import sqrt
from random import Random

import pytest

from oddslens.analytics import luck
from oddslens.plans import profit
from tests.building import NEW_YEAR_2024, deliver, trade
from tests.comparing import to_sorted_rows


@pytest.mark.usefixtures("tiny_slices")
def test_backtest_copies_buy_at_first_eligible_price_from_another_wallet(
    spark, tmp_path
):
    def make_fill(wallet, market, time, price, side="BUY"):
        return trade(
            wallet, market, time, "10", side=side, price=price, outcome_index=1
        )

    signal = make_fill("leader", "won", 0, 0.2)
    trades = [
        signal,
        signal | {"row_id": -1},
        make_fill("early", "won", 59, 0.3),
        *[make_fill("leader", "won", 60 + second, 0.4, "SELL") for second in range(30)],
        make_fill("other", "won", 90, 0.5, "SELL"),
        make_fill("later row", "won", 90, 0.6),
        make_fill("leader", "won", 31, 0.7),
        make_fill("leader", "open", 0, 0.5),
        make_fill("leader", "won", -1, 0.1),
    ]
    closed_positions = [
        {"proxy_wallet": wallet, "epoch_s": NEW_YEAR_2024 - 1, "realized_pnl": pnl}
        for wallet, pnl in {"leader": "9", "idle": "8", "other": "7"}.items()
    ]
    markets = [
        {"condition_id": name, "closed": name == "won", "outcome_prices": '[0, "1"]'}
        for name in ("won", "open")
    ]
    data_dir = deliver(
        tmp_path, trades=trades, closed_positions=closed_positions, markets=markets
    )
    assert to_sorted_rows(
        profit.copy_trading_backtest(spark, data_dir, n_leaders=2)
    ) == [
        (date(2024, 1, 1), "idle", 2, 0, 0, 0, 0, 0.0, 0.0, 0.0),
        (date(2024, 1, 1), "leader", 1, 3, 1, 1, 1, 5.0, 5.0, 8.0),
    ]


def exact_p_value(market_pnls):
    sum_counts = Counter({0: 1})
    for pnl in market_pnls:
        unflipped, flipped = (
            {s + x: n for s, n in sum_counts.items()} for x in (pnl, -pnl)
        )
        sum_counts = Counter(unflipped) + Counter(flipped)
    return (
        sum(n for total, n in sum_counts.items() if total >= sum(market_pnls))
        / sum_counts.total()
    )


def test_p_values_approximate_exact_test_and_q_values_match_benjamini_hochberg(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(luck, "_RESULTS_PER_PART", 40)
    rng = Random(0)
    wallet_pnls = {
        f"w{i}": [rng.randint(-5, 6) for _ in range(1 + i * i // 8)] for i in range(32)
    }
    wallet_pnls |= {"flat": [0, 0], "star": [3] * 30}
    closed_positions = [
        {
            "proxy_wallet": wallet,
            "condition_id": f"m{i}" if i else None,
            "epoch_s": epoch_s,
        }
        | {"realized_pnl": str(market_pnl / 20)}
        for wallet, market_pnls in wallet_pnls.items()
        for i, market_pnl in enumerate(market_pnls)
        for epoch_s in (1, 2, 2)
    ]
    data_dir = deliver(tmp_path, closed_positions=closed_positions)
    actual = to_sorted_rows(profit.skill_or_luck(spark, data_dir))
    assert actual == to_sorted_rows(profit.skill_or_luck(spark, data_dir)) and len(
        actual
    ) == len(wallet_pnls)

    p_values = [row[3] for row in actual]
    for wallet, n_markets, pnl, p_value, q_value, is_skilled in actual:
        exact_p = exact_p_value(wallet_pnls[wallet])
        assert (n_markets, pnl) == (
            len(wallet_pnls[wallet]),
            sum(wallet_pnls[wallet]) / 10,
        )
        assert abs(p_value - exact_p) <= (n_markets > 14) * (
            0.0003 + 0.03 * sqrt(exact_p * (1 - exact_p))
        )
        fdr_estimates = [
            len(actual) * x / sum(y <= x for y in p_values)
            for x in p_values
            if x >= p_value
        ]
        assert (q_value, is_skilled) == (min(fdr_estimates), min(fdr_estimates) <= 0.05)
    assert ("star", True) in [(row[0], row[-1]) for row in actual]
