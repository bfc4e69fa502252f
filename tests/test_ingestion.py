"""Tests for pagination rules and market enrichment, using synthetic API responses."""

import json
from random import Random

import pytest

from oddslens.ingest.paging import PagingRules
from oddslens.ingest.trades import read_paged_history
from oddslens.operators import joins
from oddslens.operators.selection import stack
from oddslens.plans import (
    activity,
    dossiers,
    ingestion,
    profit,
    response_steps,
    top_traders,
)
from oddslens.plans.wallet_steps import strict_number
from oddslens.sources.tables import read_table
from tests.building import (
    NEW_YEAR_2024,
    deliver,
    make_trade_page,
    make_response,
    table,
    trade,
)
from tests.comparing import assert_tables_equal, to_sorted_rows

TOO_OLD = NEW_YEAR_2024 - 1


def get_retained_hashes(spark, pages, rules=PagingRules(), **options):
    history = read_paged_history(table(spark, "trade_pages", pages), rules, **options)
    return "".join(
        row[0] or "-" for row in to_sorted_rows(history.rows, "transaction_hash")
    )


def test_duplicate_truncates_page_without_marking_remaining_hashes_seen(spark):
    pages = [
        make_response("w", make_trade_page(page), 3 * i)
        for i, page in enumerate(["abc", "cde", "efg"])
    ]
    assert get_retained_hashes(spark, pages) == "abcefg"
    assert get_retained_hashes(spark, pages, page_break=False) == "abcdefg"


def test_deduplication_is_per_wallet_and_treats_null_hashes_as_equal(spark):
    pages = [
        make_response("w", make_trade_page(["a", None, "b", None, "c"])),
        make_response("v", make_trade_page("a")),
    ]
    assert get_retained_hashes(spark, pages) == "aab-"


def test_pagination_skips_gaps_and_stops_at_empty_page_cutoff_or_max_offset(spark):
    pages = [
        make_response("empty", make_trade_page("a"), 0),
        make_response("empty", [], 3),
        make_response("empty", make_trade_page("x"), 6),
        make_response(
            "old",
            make_trade_page("y", TOO_OLD)
            + make_trade_page("y", None)
            + make_trade_page("b"),
            0,
        ),
        make_response("old", make_trade_page("x"), 3),
        make_response("long", make_trade_page("c"), 10_000),
        make_response("long", make_trade_page("z"), 10_001),
    ]
    assert get_retained_hashes(spark, pages) == "abc"
    assert (
        get_retained_hashes(
            spark, pages, PagingRules(max_offset=None), page_break=False
        )
        == "abcz"
    )
    assert get_retained_hashes(spark, pages, PagingRules(max_offset=None)) == "abcz"


def test_page_break_deduplication_matches_reference_loop_over_all_pages(
    spark, tmp_path
):
    rng, pages, expected = Random(0), [], []
    for wallet in "vw":
        seen = set()
        for page in range(400):
            hashes = [str(3 * page + rng.randint(-6, 6)) for _ in range(page % 6)]
            hashes += [None] * (page % 7 == 0)
            pages.append(
                make_response(
                    wallet, make_trade_page(hashes, page % 2 or None), 500 * page
                )
            )
            for pos, tx_hash in enumerate(hashes):
                if tx_hash in seen:
                    break
                seen.add(tx_hash)
                expected.append((wallet, 500 * page, pos))
    deduplicated_df = response_steps.dedup_trades_page_break(
        spark, deliver(tmp_path, trade_pages=pages)
    )
    assert to_sorted_rows(deduplicated_df, "trader", "page_offset", "pos") == expected


def test_uses_latest_valid_response_and_reports_only_required_failed_pages(spark):
    pages = [
        make_response("w", make_trade_page("x"), 0),
        make_response("w", make_trade_page("a"), 0),
        make_response("w", json.dumps(make_trade_page("yz"))[:-5], 0),
        make_response("w", [], 0, status=429),
        make_response("w", "<html>", 3, status=503),
        make_response("w", [], 6),
        make_response("w", None, 9, status=500),
    ]
    history = read_paged_history(table(spark, "trade_pages", pages), PagingRules())
    assert to_sorted_rows(history.rows, "transaction_hash") == [("a",)]
    assert to_sorted_rows(history.unanswered, "page_offset", "last_http_status") == [
        (3, 503)
    ]


@pytest.mark.parametrize(
    "job", [ingestion.trade_history_page_break, ingestion.realized_pnl_series]
)
def test_rejects_cutoff_before_1970(spark, tiny, job):
    with pytest.raises(ValueError, match="1970"):
        job(spark, tiny, cutoff_year=1969)


@pytest.mark.parametrize(
    ("board", "max_entries", "wallets"),
    [
        ("SPORTS/ALL/PNL", 4, "12345"),
        ("SPORTS/ALL/PNL", 3, "123"),
        ("SPORTS/ALL/PNL", 99, "1234567"),
        ("SPORTS/ALL/PNL", 0, ""),
        ("sports/ALL/PNL", 4, ""),
    ],
)
def test_leaderboard_is_read_in_whole_pages(
    spark, tmp_path, board, max_entries, wallets
):
    pages = [
        make_response(board, [{"proxyWallet": wallet} for wallet in page], 2 * i)
        for i, page in enumerate(["12", "23", "45", "67", "", "89"])
    ]
    data_dir = deliver(tmp_path, leaderboard_pages=pages)
    entries_df = ingestion.leaderboard_ingest(
        spark, data_dir, board=board, max_entries=max_entries
    )
    assert (
        "".join(wallet for (wallet,) in to_sorted_rows(entries_df, "proxy_wallet"))
        == wallets
    )


def test_leaderboard_joins_keep_all_ranked_wallets_unless_limited(spark, tmp_path):
    entries = [{"proxyWallet": f"w{rank}", "rank": rank} for rank in range(1, 1201)]
    data_dir = deliver(
        tmp_path,
        leaderboard_pages=[
            make_response("OVERALL/ALL/PNL", entries[i : i + 50], i)
            for i in range(0, 1200, 50)
        ],
        trade_pages=[
            make_response(wallet, make_trade_page("a"))
            for wallet in ("w1", "w1200", "unranked")
        ],
        pnl_responses=[
            make_response(wallet, [{"t": 1}]) for wallet in ("w1", "w1200", "unranked")
        ],
    )
    for job in (
        response_steps.trades_with_leaderboard,
        response_steps.pnl_with_leaderboard,
    ):
        assert to_sorted_rows(job(spark, data_dir), "board_rank") == [(1,), (1200,)]
        assert to_sorted_rows(job(spark, data_dir, max_entries=100), "board_rank") == [
            (1,)
        ]


@pytest.mark.parametrize(
    "job",
    [
        activity.total_markets_traded,
        dossiers.wallet_dossier,
        ingestion.realized_pnl_series,
        response_steps.scan_closed_positions,
        response_steps.scan_pnl_points,
        response_steps.scan_trades,
    ],
)
def test_wallet_filter_returns_only_matching_rows(spark, tiny, job):
    all_rows = to_sorted_rows(job(spark, tiny))
    wallet = all_rows[-1][0]
    assert to_sorted_rows(job(spark, tiny, wallet=wallet)) == [
        row for row in all_rows if row[0] == wallet
    ]
    with pytest.raises(ValueError, match="must not be empty"):
        job(spark, tiny, wallet="")


def test_realized_pnl_deduplicates_and_rejects_wallets_with_malformed_amounts(
    spark, tmp_path
):
    closed_positions = [
        ("m3", 200, 1),
        ("m3", 200, "1.0"),
        ("m4", 100, None),
        ("m2", 0, -3),
        ("m1", 0, 5),
    ]
    records = [
        {
            "conditionId": market,
            "timestamp": NEW_YEAR_2024 + offset_s,
            "realizedPnl": amount,
        }
        for market, offset_s, amount in [
            *closed_positions,
            ("m0", -1, "too old to matter"),
        ]
    ]
    malformed_records = [*records, {"timestamp": NEW_YEAR_2024, "realizedPnl": "1,5"}]
    data_dir = deliver(
        tmp_path,
        position_pages=[
            make_response("w", records),
            make_response("bad", malformed_records),
        ],
    )
    series_df = ingestion.realized_pnl_series(spark, data_dir, str(tmp_path / "out"))
    totals = to_sorted_rows(series_df, "condition_id", "cum_realized_pnl")
    assert totals == [("m1", 5.0), ("m2", 2.0), ("m3", 3.0), ("m4", None)]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_wallets"))
    assert to_sorted_rows(rejected_df, "trader", "realized_pnl") == [("bad", "1,5")]


def test_market_info_uses_first_record_and_first_event(spark, tmp_path):
    bodies = {
        "two": [{"id": 1, "events": [{"id": 7}, {"id": "8"}]}, {"id": 2}],
        "no-event": {"id": "3", "events": [{}, {"id": "8"}]},
        "none": [],
        "hollow": [{}],
    }
    data_dir = deliver(
        tmp_path,
        trades=[
            trade("w", market) for market in [*bodies, "failed", "unasked", "", None]
        ],
        market_responses=[make_response(key, body) for key, body in bodies.items()]
        + [make_response(key, None, status=500) for key in ("failed", "untraded")],
        event_responses=[
            make_response(key, {"tags": [{"label": key}] * 2}) for key in "78"
        ],
    )
    market_info_df = top_traders.market_info(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(
        market_info_df, "condition_id", "missing", "market_id", "tag_2", "tag_3"
    ) == [
        ("failed", True, None, None, None),
        ("hollow", True, None, None, None),
        ("no-event", False, "3", None, None),
        ("none", True, None, None, None),
        ("two", False, "1", "7", None),
        ("unasked", True, None, None, None),
    ]
    failed_requests_df = spark.read.parquet(
        str(tmp_path / "out/market_info_unanswered")
    )
    assert to_sorted_rows(failed_requests_df, "feed", "request_key") == [
        ("market_responses", "failed")
    ]


@pytest.mark.parametrize(
    "job", [top_traders.market_info, top_traders.top_trader_trades]
)
def test_results_are_unchanged_when_tables_exceed_broadcast_threshold(
    spark, awkward, monkeypatch, job
):
    expected = job(spark, awkward).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_tables_equal(job(spark, awkward), expected)


def test_landing_table_keeps_extra_fields_and_drops_profile_fields(spark, tmp_path):
    record = {
        "transactionHash": "a",
        "bio": "made up",
        "pseudonym": "made up",
        "slug": "rain",
    }
    pages = [
        make_response("w", [record, {"transactionHash": "b"}]),
        make_response("w", "[{", 3),
    ]
    data_dir = deliver(tmp_path, trade_pages=pages)
    jsonl_path = str(tmp_path / "lines")
    read_table(spark, data_dir, "trade_pages").write.json(jsonl_path)
    ingestion.trade_page_records(
        spark, "unused", str(tmp_path / "out"), json_lines=jsonl_path
    )

    landing_df = spark.read.parquet(str(tmp_path / "out/trade_records"))
    assert to_sorted_rows(landing_df, "pos", "extra_fields") == [
        (0, '{"slug":"rain"}'),
        (1, None),
    ]
    assert "made up" not in str(landing_df.collect())
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert to_sorted_rows(quarantine_df, "reason", "body") == [("malformed", "[{")]


def test_scans_preserve_full_records_and_json_types(spark, tmp_path):
    extra_fields = {
        "fee": 1.5,
        "ok": True,
        "text": "1",
        "none": None,
        's"\\': {"bio": ["s", 10**70]},
    }
    fill = {"timestamp": NEW_YEAR_2024, "side": "BUY", "bio": "made up", **extra_fields}
    leaderboard = [{"rank": 2}, {"rank": "1"}, "{}", 3, None, ["]"]]
    data_dir = deliver(
        tmp_path,
        pnl_responses=[],
        leaderboard_pages=[make_response("board", leaderboard, 50)],
        position_pages=[
            make_response("w", [{"asset": "7"}]),
            make_response("w", "[{", 3),
        ],
        trade_pages=[
            make_response("w", make_trade_page("x"), 20_000),
            make_response("w", [fill], 20_000),
        ],
    )
    flattened = to_sorted_rows(response_steps.scan_pages(spark, data_dir))
    assert [(*row[:4], json.loads(row[4])) for row in flattened] == [
        *[
            ("leaderboard_pages", "board", 50, *element)
            for element in enumerate(leaderboard)
        ],
        ("position_pages", "w", 0, 0, {"asset": "7"}),
        ("trade_pages", "w", 20_000, 0, fill),
    ]
    (trade_row,) = response_steps.scan_trades(
        spark, data_dir, max_offset=None
    ).collect()
    assert (trade_row.side, json.loads(trade_row.extra_fields)) == ("BUY", extra_fields)
    assert "made up" not in str(trade_row)
    *_, record, n_fields = to_sorted_rows(dossiers.wallet_dossier(spark, data_dir))[-1]
    assert (json.loads(record) | {"bio": "made up"}, n_fields) == (fill, len(fill) - 1)


def test_union_of_no_batches_is_empty(spark):
    assert stack([]).collect() == []


def test_invalid_positions_are_rejected_with_reason(spark, tmp_path):
    closed_positions = [(1, " 2e0"), (2, "1,5"), (3, None), (None, "4")]
    rows = [
        {"proxy_wallet": "w", "epoch_s": epoch_s, "realized_pnl": pnl}
        for epoch_s, pnl in closed_positions
    ]
    data_dir = deliver(tmp_path, closed_positions=rows)
    profit.running_realized_pnl(spark, data_dir, str(tmp_path / "out"))
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_positions"))
    assert to_sorted_rows(rejected_df, "realized_pnl", "reason") == [
        ("1,5", "bad_amount"),
        ("4", "no_time"),
    ]
    amounts = to_sorted_rows(
        strict_number(spark, data_dir), "epoch_s", "realized_pnl", "bad_amount"
    )
    assert amounts == [
        (1, 2.0, None),
        (2, None, "1,5"),
        (3, None, None),
        (None, 4.0, None),
    ]


def test_leaderboard_is_reconciled_with_ingested_data(spark, tmp_path):
    entries = [("a", 10, "8"), ("no data", 5, 1), ("no volume", None, 0), ("", 1, 1)]
    leaderboard = [
        {"rank": rank, "proxyWallet": wallet, "pnl": pnl, "vol": vol}
        for rank, (wallet, pnl, vol) in enumerate(entries, 1)
    ]
    points = [
        {"t": t, "pnl_value": value}
        for t, value in [(9, 1), (9, "12"), (3, 2), (10, None)]
    ]
    closed_positions = [
        {"asset": asset, "realizedPnl": pnl}
        for asset, pnl in zip("xxyz", [4, 4, "-1", "?"])
    ]
    fills = [
        {**fill, "size": size}
        for fill, size in zip(make_trade_page("hhi"), [1.5, 1.5, "0.5"])
    ]
    data_dir = deliver(
        tmp_path,
        leaderboard_pages=[make_response("OVERALL/ALL/PNL", leaderboard)],
        pnl_responses=[make_response("a", points)],
        position_pages=[make_response("a", closed_positions)],
        trade_pages=[make_response("a", fills), make_response("no volume", fills)],
    )
    assert to_sorted_rows(dossiers.leaderboard_reconciliation(spark, data_dir)) == [
        ("a", 1, 10.0, 8.0, 12.0, 3.0, 2.0, 2.0, -7.0, 0.25),
        ("no data", 2, 5.0, 1.0, *[None] * 6),
        ("no volume", 3, None, 0.0, None, None, 2.0, None, None, None),
    ]
