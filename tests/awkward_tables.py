"""Small synthetic input tables with many edge cases and malformed values.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. The data
is skewed: one wallet, one market and one transaction each account for about a third of the rows.
"""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.building import at, deliver, make_response, trade

WALLETS = ["whale"] * 8 + [f"w{i}" for i in range(12)] + ["W0", " ", "é", "📈", "￮"]
MARKETS = ["hot"] * 5 + [f"m{i}" for i in range(10)]
EVENTS = [str(i) for i in range(100, 108)]
LABELS = [
    "Sports",
    "sports",
    " Sports",
    "NBA",
    "NA",
    "None",
    "007",
    " ",
    'a,"b"',
    "📈",
    "￮",
]
AMOUNTS = ["0", "1", "1.0", "-1", "2.5", " 4 ", "+1e1", ".5", "7.", "-0.25", "100"]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "n/a",
    "1,250.00",
    "1d",
    "0x1p3",
    "Infinity",
    "1e999",
]
TITLES = [
    "plain",
    "",
    " padded ",
    'a "quote", too',
    "back\\slash",
    "two\nlines",
    "NA",
    "#1",
    None,
]
BAD_TIMES = [
    None,
    "",
    "NaT",
    "2025-02-30 10:00:00",
    "2025-01-01",
    "2025-01-01 24:00:00",
    "now",
]
EDGE_CASE_FINAL_PRICES = {
    "m2": "[1, 0]",
    "m3": '["n/a", "0.5"]',
    "m4": "[]",
    "m5": "[0.9",
    "m6": None,
}
BAD_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '[{"a":1},',
    "[] trailing",
    "[][]",
    "null",
    '"[]"',
    "7",
]
# Cutoff timestamps used by the jobs: year boundaries, report period starts, and the as-of time.
BOUNDARY_EPOCHS = [
    1_640_995_200,
    1_704_067_200,
    1_735_689_600,
    1_751_328_000,
    1_761_955_200,
]
BOUNDARY_EPOCHS += [1_763_942_400, 1_764_460_800, 1_764_547_200]
ZONES = [("", 0), ("Z", 0), ("+00:00", 0), ("+05:30", 19_800), ("-08:00", -28_800)]
EPOCH_OFFSETS = [-86_400, -1_801, -1_800, -61, -60, -30, -1, 0, 0, 0, 1, 59]


def write(folder: Path, seed: int = 7) -> str:
    """Write all input tables to a folder and return its path."""
    return deliver(folder, **build_tables(seed))


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of all input tables, keyed by table name."""
    rng = Random(seed)
    wallets = [*dict.fromkeys(WALLETS), ""]
    leaderboard_keys = [
        "OVERALL/ALL/PNL",
        "TECH/DAY/VOL",
        "CRYPTO/WEEK/PNL",
        "tech/DAY/VOL",
        "OVERALL/ALL",
    ]
    return {
        "trades": _random_trades(rng),
        "closed_positions": _with_duplicates(
            rng, [_random_position(rng) for _ in range(400)]
        ),
        "pnl_points": _with_duplicates(rng, [_reading(rng, i) for i in range(400)]),
        "markets": [_random_market(rng, key) for key in dict.fromkeys(MARKETS[:-1])],
        "market_events": [_random_event(rng, key) for key in EVENTS[:-1]],
        "leaderboard_pages": _random_pages(
            rng, leaderboard_keys, _random_leaderboard_entry
        ),
        "trade_pages": _random_pages(rng, wallets, _random_trade_record),
        "position_pages": _random_pages(rng, wallets, _random_position_record),
        "pnl_responses": [
            attempt
            for key in wallets
            for attempt in _random_attempts(
                rng, key, 0, lambda: _random_records(rng, _random_pnl_record)
            )
        ],
        "market_responses": _random_lookups(
            rng, [*dict.fromkeys(MARKETS), "untraded"], _random_market_record
        ),
        "event_responses": _random_lookups(rng, EVENTS * 3, _random_event_record),
        "wallet_labels": [_random_review(rng, i) for i in range(60)],
    }


def _random_review(rng: Random, label_id: int) -> dict:
    return {
        "label_id": label_id,
        "proxy_wallet": rng.choice([*WALLETS, "never traded", "", None]),
        "label": rng.choice(
            ["human", "human ", "automated", "Automated", "unsure", "", None]
        ),
        "labelled_at": at(BOUNDARY_EPOCHS[-1]),
    }


def _choose_with_edge_cases(
    rng: Random, values: list, edge_cases: list, edge_case_rate: float = 0.1
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else values)


def _random_epoch(rng: Random, boundaries: list[int] = BOUNDARY_EPOCHS) -> int:
    return rng.choice(boundaries) + rng.choice(EPOCH_OFFSETS)


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20


def _random_timestamp_string(rng: Random) -> str:
    epoch = _random_epoch(rng)
    zone, utc_offset_s = rng.choice(ZONES)
    fraction = _choose_with_edge_cases(rng, [""], [".25", ".000001"])
    return at(epoch + utc_offset_s).strftime(
        f"%Y-%m-%d{rng.choice('T ')}%H:%M:%S{fraction}{zone}"
    )


def _random_trades(rng: Random) -> list[dict]:
    hashes = ["crowd"] * 60 + ["pool"] * 10 + [f"x{i}" for i in range(150)]
    fills = [
        {
            "wallet": _choose_with_edge_cases(rng, WALLETS, [None, ""], 0.04),
            "market": _choose_with_edge_cases(rng, MARKETS, [None, ""], 0.04),
            "time": _choose_with_edge_cases(
                rng, [_random_timestamp_string(rng)], BAD_TIMES, 0.05
            ),
            "size": _choose_with_edge_cases(rng, AMOUNTS, INVALID_NUMBERS),
            "transaction_hash": _choose_with_edge_cases(rng, hashes, [None, ""]),
            "side": _choose_with_edge_cases(rng, ["BUY", "BUY", "SELL"], [None, "buy"]),
            "outcome_index": _choose_with_edge_cases(rng, [0, 0, 1], [None]),
            "price": _choose_with_edge_cases(
                rng, [0.0, 0.25, 0.4, 0.9, 1.0], [None, -0.1, 1.5, float("inf")]
            ),
            "title": rng.choice(TITLES),
        }
        for _ in range(600)
    ]
    return [
        trade(**fill, loaded_at=at(_random_epoch(rng) + 0.000_001 * rng.randrange(2)))
        for fill in _with_duplicates(rng, fills)
    ]


def _random_position(rng: Random) -> dict:
    return {
        "proxy_wallet": _choose_with_edge_cases(rng, WALLETS, ["", "only-positions"]),
        "condition_id": _choose_with_edge_cases(rng, MARKETS, [None, ""]),
        "asset": _choose_with_edge_cases(rng, ["1", "9" * 78], [None]),
        "outcome_index": _choose_with_edge_cases(rng, [0, 1], [None]),
        "epoch_s": _choose_with_edge_cases(rng, [_random_epoch(rng)], [None, -5], 0.05),
        "realized_pnl": _choose_with_edge_cases(
            rng, AMOUNTS + ["-3", "-100"], INVALID_NUMBERS
        ),
    }


def _reading(rng: Random, point_id: int) -> dict:
    return {
        "point_id": point_id,
        "trader": rng.choice(WALLETS),
        "epoch_s": _choose_with_edge_cases(rng, [_random_epoch(rng)], [None]),
        "pnl_value": _choose_with_edge_cases(
            rng, [-2.5, 0.0, 0.1, 0.3, 5.0], [None, float("nan"), float("-inf")]
        ),
    }


def _random_tags(rng: Random) -> list | None:
    invalid_tags = [None, {}, {"label": None}, {"label": ""}]
    n_tags = rng.randint(2, 8)
    tags = [
        _choose_with_edge_cases(rng, [{"label": rng.choice(LABELS)}], invalid_tags)
        for _ in range(n_tags)
    ]
    return _choose_with_edge_cases(rng, [tags], [None, []])


def _random_event_refs(rng: Random) -> list | None:
    edge_cases = [
        None,
        [],
        [None, {"id": "100"}],
        [{"id": ""}],
        [{}],
        [{"id": "unknown"}],
    ]
    return _choose_with_edge_cases(
        rng, [[{"id": rng.choice(EVENTS)}, {"id": "100"}]], edge_cases, 0.2
    )


def _random_market(rng: Random, condition_id: str) -> dict:
    return {
        "condition_id": condition_id,
        "category": rng.choice(
            ["TECH", "SPORTS", "SPORTS", "OVERALL", "tech", "", None]
        ),
        "end_date": rng.choice(
            ["2025-06-30T00:00:00Z", "2025-09-01T00:00:00Z", "soon", None]
        ),
        "event_refs": _random_event_refs(rng),
        "resolved": {"m0": False, "m1": None}.get(condition_id, True),
        "outcome_prices": EDGE_CASE_FINAL_PRICES.get(
            condition_id, '["0.004", "0.996"]'
        ),
        "updated_at": at(rng.choice(BOUNDARY_EPOCHS[-3:])),
    }


def _random_event(rng: Random, event_id: str) -> dict:
    return {
        "event_id": event_id,
        **_random_event_record(rng),
        "title": rng.choice(TITLES),
        "updated_at": at(0),
    }


def _random_json_number(rng: Random, number, edge_cases: list):
    return _choose_with_edge_cases(rng, [number, number, str(number)], edge_cases, 0.06)


def _random_record_time(rng: Random):
    boundaries = _choose_with_edge_cases(
        rng, [BOUNDARY_EPOCHS[2:]], [BOUNDARY_EPOCHS[:2]], 0.06
    )
    return _random_json_number(rng, _random_epoch(rng, boundaries), [None, "x"])


def _random_leaderboard_entry(rng: Random) -> dict:
    return {
        "rank": _random_json_number(rng, rng.randint(1, 99), [None, "first"]),
        "proxyWallet": _choose_with_edge_cases(rng, WALLETS, [None]),
        "pnl": _random_json_number(rng, rng.randint(-99, 99) / 4, INVALID_NUMBERS),
        "vol": rng.randint(0, 9),
    }


def _random_trade_record(rng: Random) -> dict:
    return {
        "proxyWallet": _choose_with_edge_cases(rng, WALLETS, [None, ""]),
        "conditionId": _choose_with_edge_cases(rng, MARKETS, [None, ""]),
        "transactionHash": _choose_with_edge_cases(
            rng, [f"x{rng.randrange(40)}"], [None, ""]
        ),
        "timestamp": _random_record_time(rng),
        "size": _choose_with_edge_cases(rng, [1, 2.5, *AMOUNTS], INVALID_NUMBERS),
        "asset": rng.choice(["1", 12]),
        "outcomeIndex": _random_json_number(rng, rng.randrange(2), [None]),
        "title": rng.choice(TITLES),
        "bio": 'likes {braces} and "quotes"',
        **_choose_with_edge_cases(
            rng,
            [{}],
            [{"fee/bps": 3}, {"fee/bps": {"maker": [True]}}, {"taker": False}],
        ),
    }


def _random_position_record(rng: Random) -> dict:
    return {
        "conditionId": _choose_with_edge_cases(rng, MARKETS[4:7], [None]),
        "asset": "1",
        "outcomeIndex": _choose_with_edge_cases(rng, [0], [None, "1"]),
        "timestamp": _random_record_time(rng),
        "realizedPnl": _choose_with_edge_cases(
            rng, [1, "1.0", -2.5, 0, None, "", "NaN"], ["n/a"], 0.01
        ),
    }


def _random_pnl_record(rng: Random) -> dict:
    return {
        "t": _random_record_time(rng),
        "pnl_value": _random_json_number(rng, rng.randint(-9, 9) / 2, INVALID_NUMBERS),
    }


def _random_market_record(rng: Random) -> dict:
    return {
        "conditionId": rng.choice(MARKETS),
        "id": rng.choice(["007", 7]),
        "active": rng.choice([True, False, None, "yes"]),
        "volume": rng.choice(["1.50", ""]),
        "volumeNum": _random_json_number(rng, 1.5, INVALID_NUMBERS),
        "outcomes": '["Yes", "No"]',
        "events": _choose_with_edge_cases(
            rng, [_random_event_refs(rng)], [["100"], [{"id": 101}], "none"], 0.2
        ),
    }


def _random_event_record(rng: Random) -> dict:
    return {
        "category": rng.choice(["Sports", "Sports", "Tech", "", None]),
        "subcategory": rng.choice(["NBA", None]),
        "tags": _choose_with_edge_cases(
            rng, [_random_tags(rng)], [[{"label": "NA"}]], 0.3
        ),
    }


def _random_records(rng: Random, make_record) -> list:
    malformed_records = [
        None,
        5,
        "text",
        [{"t": 1}],
        '{"t": 1, "timestamp": 1, "rank": 1}',
        {},
    ]
    n_records = _choose_with_edge_cases(rng, [3, 5, 6], [0])
    return [
        _choose_with_edge_cases(rng, [make_record(rng)], malformed_records, 0.05)
        for _ in range(n_records)
    ]


def _random_attempts(rng: Random, key: str, offset: int, make_body) -> list[dict]:
    attempts = []
    for _ in range(rng.choice([1, 1, 2, 3])):
        body = json.dumps(make_body(), indent=rng.choice([None, 1]))
        body = _choose_with_edge_cases(
            rng, [body], [*BAD_BODIES, body[:-1], '{"error": "busy"}'], 0.15
        )
        status = _choose_with_edge_cases(rng, [200], [429, 503])
        limit = _choose_with_edge_cases(rng, [5], [0, 9_995], 0.05)
        fetched_at = at(rng.choice(BOUNDARY_EPOCHS[-3:]))
        attempts.append(
            make_response(
                key, body, offset, status, page_limit=limit, fetched_at=fetched_at
            )
        )
    return attempts


def _random_pages(rng: Random, keys: list[str], make_record) -> list[dict]:
    offsets = [0, 5, 10, 15, 20, 30, 10_000, 10_005, 100_000, 100_005]
    return [
        attempt
        for key in keys
        for offset in rng.sample(offsets, 9)
        for attempt in _random_attempts(
            rng, key, offset, lambda: _random_records(rng, make_record)
        )
    ]


def _random_lookups(rng: Random, keys: list[str], make_record) -> list[dict]:
    def make_body():
        valid_bodies = [
            make_record(rng),
            [make_record(rng)],
            [make_record(rng), make_record(rng)],
        ]
        return _choose_with_edge_cases(
            rng,
            valid_bodies,
            [[], {}, [{}], [None, make_record(rng)], {"other": None}],
            0.2,
        )

    return [
        attempt for key in keys for attempt in _random_attempts(rng, key, 0, make_body)
    ]
