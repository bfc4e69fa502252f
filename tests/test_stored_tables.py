"""Tests that table loads give the same result when batched, rerun or interrupted."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oddslens import maintenance
from oddslens.functions.times import DAY_S
from oddslens.ingest.archives import filter_valid_trades
from oddslens.plans import stored_tables
from oddslens.sources.tables import read_table
from oddslens.sources.updates import ParquetTable
from tests.building import frame, make_trade_page, make_response, table, trade
from tests.comparing import (
    assert_tables_equal,
    get_query_plan,
    to_sorted_rows,
    run_sql,
    sql_of,
)
from tests.interrupting import SimulatedCrash, stop_at_write

ROWS = "key string, value int, part int"


@pytest.mark.parametrize("nth_write", [1, 2, 3])
def test_upsert_retried_after_crash_leaves_plain_parquet_table(
    spark, tmp_path, nth_write
):
    def upsert(rows, deletes=()):
        target = ParquetTable(spark, str(tmp_path), ROWS, "part")
        target.upsert(frame(spark, ROWS, rows), ["key"], frame(spark, ROWS, deletes))

    upsert(
        [
            ("a", 1, 0),
            ("b", 1, 0),
            (None, 1, 1),
            ("c", 1, 1),
            ("d", 1, 2),
            ("gone", 1, 3),
        ]
    )
    updates = [("a", 2, 0), (None, 2, 1), ("e", 2, 2), ("f", 2, 4)]
    deletes = [("gone", 0, 3)]
    with stop_at_write(nth_write), pytest.raises(SimulatedCrash):
        upsert(updates, deletes)
    upsert(updates, deletes)
    actual = to_sorted_rows(spark.read.parquet(str(tmp_path)), "key", "value")
    assert actual == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
        ("d", 1),
        ("e", 2),
        ("f", 2),
        (None, 2),
    ]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, tmp_path):
    target = ParquetTable(spark, str(tmp_path), ROWS, "part")
    target.append(frame(spark, ROWS, [("a", 1, 0), ("b", 1, 1), ("c", 1, 2)]))
    files_before = set(tmp_path.glob("part=*/*.parquet"))
    target.upsert(frame(spark, ROWS, [("a", 2, 0), ("new", 2, 1)]), ["key"])
    assert [file.parent.name for file in files_before if not file.exists()] == [
        "part=0"
    ]
    matches = target.lookup(frame(spark, ROWS, [("b", 0, 1)]), ["key"])
    assert to_sorted_rows(matches) == [("b", 1, 1)]
    assert all("part=1" in file for file in matches.inputFiles())


def test_large_lookup_does_not_shuffle_stored_table(spark, tmp_path):
    df = spark.range(1_000_000).selectExpr("string(id) AS key", "int(id) AS value")
    target = ParquetTable(spark, str(tmp_path), df.schema)
    target.append(df)
    candidates = target._near(df.filter("value % 4 = 0"), ["key"])
    n_matches, n_candidates = candidates.agg(
        F.expr("count_if(value % 4 = 0)"), F.count("*")
    ).first()
    assert n_matches == 250_000 and n_candidates < 251_000
    plan_above_scan, _ = get_query_plan(candidates, "simple").split("FileScan")
    assert "Exchange" not in plan_above_scan


@pytest.mark.parametrize(
    ("job", "n_writes"),
    [
        (stored_tables.trade_archive_merge, 2),
        (stored_tables.market_catalog_upsert, 4),
        (stored_tables.event_tag_history, 2),
        (stored_tables.trades_by_day_table, 2),
        (stored_tables.activity_incremental_refresh, 6),
    ],
)
def test_job_recovers_from_crash_and_is_idempotent(
    spark, awkward, tmp_path, job, n_writes
):
    expected = run_sql(sql_of(job), awkward)
    with stop_at_write(n_writes), pytest.raises(SimulatedCrash):
        job(spark, awkward, str(tmp_path))
    assert_tables_equal(job(spark, awkward, str(tmp_path)), expected)
    assert_tables_equal(job(spark, awkward, str(tmp_path)), expected)


def test_single_wallet_crawl_reads_only_its_partition(spark, tmp_path):
    archived = [trade(f"w{i}", transaction_hash="old") for i in range(40)]
    maintenance.add_archived_trades(str(tmp_path), table(spark, "trades", archived))
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if "w0"
        not in pq.read_table(path, partitioning=None)["proxy_wallet"].to_pylist()
    }
    for path in other_files:
        path.write_text("made unreadable for the test")

    overrides = {"proxyWallet": "w0", "conditionId": "m"}
    responses = [
        make_response(
            "w0", [record | overrides for record in make_trade_page(["old", "new"])]
        )
    ]
    maintenance.add_crawled_trades(
        str(tmp_path), table(spark, "trade_pages", responses)
    )
    for path, content in other_files.items():
        path.write_bytes(content)
    origin_counts = (
        spark.read.parquet(str(tmp_path)).groupBy("origin", "transaction_hash").count()
    )
    assert other_files and to_sorted_rows(origin_counts) == [
        ("archive", "old", 40),
        ("crawl", "new", 1),
    ]


def test_late_responses_split_and_renumber_event_versions(spark, awkward, tmp_path):
    responses = read_table(spark, awkward, "event_responses")
    for batch_id in (2, 0, 2, 1):
        batch = responses.filter(F.col("response_id") % 3 == batch_id)
        history = maintenance.merge_event_history(str(tmp_path), batch)
    assert_tables_equal(
        history, run_sql(sql_of(stored_tables.event_tag_history), awkward)
    )


def test_date_partition_files_are_sorted_and_not_rewritten_by_late_trades(
    spark, tmp_path
):
    def load_trades(*rows):
        trades = filter_valid_trades(table(spark, "trades", list(rows)))
        return maintenance.load_trades_by_day(str(tmp_path), trades)

    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    repeated_trade = trade("b", time=5)
    load_trades(
        repeated_trade, trade("a", time=9), trade("a", time=1), trade("a", time=DAY_S)
    )
    mtimes_before = get_file_mtimes()
    trades_by_day = load_trades(
        repeated_trade, trade("late", time=2), trade("a", time=2 * DAY_S)
    )
    assert mtimes_before.items() < get_file_mtimes().items()
    for path in get_file_mtimes():
        file_rows = pq.read_table(
            path, columns=["proxy_wallet", "datetime_utc"], partitioning=None
        )
        assert file_rows == file_rows.sort_by(
            [(name, "ascending") for name in file_rows.column_names]
        )

    for path in get_file_mtimes():
        if "date_utc=2024-01-01" not in str(path):
            path.write_text("made unreadable for the test")
    first_day_trades = trades_by_day.read().filter(F.col("date_utc") <= "2024-01-01")
    assert to_sorted_rows(first_day_trades, "proxy_wallet") == [
        ("a",),
        ("a",),
        ("b",),
        ("late",),
    ]
