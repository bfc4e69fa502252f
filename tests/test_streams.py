"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

from datetime import time
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from oddslens.operators import joins
from oddslens.plans import streams
from oddslens.streaming.profits import pnl_leaderboard
from oddslens.streaming.runner import FILES_PER_BATCH_SETTING, StreamRun, read_stream
from oddslens.streaming.trades import tag_volume
from tests import awkward_tables
from tests.building import deliver, frame, setting, trade
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql, sql_of
from tests.interrupting import drop_last_checkpoint_entries, stop_at_write
from tests.measuring import long_id, collect_with_shuffle_bytes

FEEDS = ("trades", "closed_positions", "pnl_points", "trade_pages")


def stopped():
    return pytest.raises(StreamingQueryException, match="stopped")


@pytest.mark.parametrize(
    ("job", "writes_per_batch"),
    [
        (streams.stream_trade_page_ingest, 3),
        (streams.stream_trade_dedup, 0),
        (streams.stream_wallet_activity, 3),
        (streams.stream_tag_volume, 3),
        (streams.stream_trading_sessions, 6),
        (streams.stream_pnl_leaderboard, 0),
        (streams.stream_latest_pnl, 3),
        (streams.stream_position_trade_match, 0),
    ],
)
def test_stream_matches_batch_with_out_of_order_data_and_restarts(
    spark, tmp_path, job, writes_per_batch
):
    tables = awkward_tables.build_tables()
    for name in FEEDS:
        Random(1).shuffle(tables[name])
    input_dir = tmp_path / "inbox"
    deliver(input_dir, markets=tables["markets"], market_events=tables["market_events"])

    def run_with_chunks(*chunk_ids):
        for chunk_id in chunk_ids:
            deliver(input_dir, **{name: tables[name][chunk_id::4] for name in FEEDS})
        return job(spark, str(input_dir), str(tmp_path / "out"))

    run_with_chunks(0)
    if writes_per_batch:
        with stop_at_write(writes_per_batch), stopped():
            run_with_chunks(1)
        with stop_at_write(2, committed=True), stopped():
            run_with_chunks()
    else:
        run_with_chunks(1)
        drop_last_checkpoint_entries(tmp_path / "out", "commits", "_spark_metadata")
        run_with_chunks()
        drop_last_checkpoint_entries(tmp_path / "out", "commits")
    with setting(spark, FILES_PER_BATCH_SETTING, "1"):
        result = run_with_chunks(2, 3)
    assert_tables_equal(result, run_sql(sql_of(job), str(input_dir)))


def test_late_trade_merges_sessions_across_midnight(spark, tmp_path):
    def ingest_and_get_sessions(*seconds):
        data_dir = deliver(
            tmp_path, trades=[trade("w", time=second) for second in seconds]
        )
        sessions = streams.stream_trading_sessions(
            spark, data_dir, str(tmp_path / "out")
        )
        return [
            (start.time(), end.time(), n)
            for _, start, end, n, _ in to_sorted_rows(sessions)
        ]

    before, after = time(23, 30), time(0, 30)
    assert ingest_and_get_sessions(-1800, 1800) == [
        (before, before, 1),
        (after, after, 1),
    ]
    assert ingest_and_get_sessions(0) == [(before, after, 3)]


def test_leaderboard_promotes_low_ranked_wallet_after_top_wallets_drop(spark, tmp_path):
    def ingest_and_get_leader(epoch_s, pnl_deltas):
        closed_positions = [
            {"proxy_wallet": f"w{i}", "epoch_s": epoch_s, "realized_pnl": str(pnl)}
            for i, pnl in pnl_deltas.items()
        ]
        stream = read_stream(
            spark,
            deliver(tmp_path, closed_positions=closed_positions),
            "closed_positions",
        )
        return (
            pnl_leaderboard(stream, StreamRun(str(tmp_path / "out")), limit=1)
            .first()
            .proxy_wallet
        )

    assert ingest_and_get_leader(0, {i: i for i in range(30)}) == "w29"
    assert ingest_and_get_leader(1, {29: -5}) == "w28"
    assert ingest_and_get_leader(2, dict.fromkeys(range(20, 30), -15)) == "w19"


def test_tag_volume_matches_batch_without_broadcast(spark, awkward, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    expected = run_sql(sql_of(streams.stream_tag_volume), awkward)
    assert_tables_equal(streams.stream_tag_volume(spark, awkward), expected)


def test_tag_volume_shuffle_is_bounded_with_large_tag_table_and_skewed_market(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    n_markets, n_trades = 5000, 20_000
    tag_rows = [(long_id(market), "tag") for market in range(n_markets)]
    tags = frame(spark, "condition_id string, tag string", tag_rows)
    data_dir = deliver(
        tmp_path, trades=[trade("w", long_id(0), s) for s in range(n_trades)]
    )
    stream = read_stream(spark, data_dir, "trades")
    run = StreamRun(str(tmp_path / "out"))
    volumes, shuffle_bytes = collect_with_shuffle_bytes(
        spark, lambda: tag_volume(stream, tags, run)
    )
    assert [row[2:] for row in volumes] == [(n_trades, n_trades)] * 4
    assert shuffle_bytes < 100 * n_markets
