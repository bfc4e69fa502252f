"""Tests that bucketing by wallet and partitioning by date avoid downstream shuffles and parsing."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from oddslens.functions.times import DAY_S
from oddslens.ingest import landing
from oddslens.plans import layouts, response_steps
from oddslens.sources.bucketed import read_bucketed
from tests.building import NEW_YEAR_2024, deliver, make_trade_page, make_response, trade
from tests.comparing import (
    assert_tables_equal,
    get_query_plan,
    to_sorted_rows,
    run_sql,
    sql_of,
)
from tests.interrupting import SimulatedCrash, stop_at_write


def test_window_by_wallet_over_bucketed_series_avoids_shuffle(spark, tiny, tmp_path):
    output_dir = tmp_path / "it's here"
    response_steps.sort_series(spark, tiny, str(output_dir))
    changes_df = layouts.pnl_series_changes(
        spark, "unused", table=str(output_dir / "pnl_series")
    )
    assert "Window" in get_query_plan(changes_df) and "Exchange" not in get_query_plan(
        changes_df
    )
    assert_tables_equal(changes_df, run_sql(sql_of(layouts.pnl_series_changes), tiny))
    assert not spark.catalog.listTables()

    files = [
        pq.read_table(path) for path in (output_dir / "pnl_series").glob("*.parquet")
    ]
    wallets = [
        wallet for file in files for wallet in file["trader"].unique().to_pylist()
    ]
    assert len(files) > 1 and len(wallets) == len(set(wallets))
    assert all(
        f == f.sort_by([("trader", "ascending"), ("seq", "ascending")]) for f in files
    )


def test_reading_incomplete_bucketed_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, str(tmp_path))


@pytest.mark.usefixtures("tiny_slices")
def test_skewed_wallet_spans_buckets_and_its_trades_are_not_shuffled(spark, tmp_path):
    trades = [trade("huge", time=i * i % 997) for i in range(600)] + [trade("small")]
    data_dir = deliver(tmp_path / "in", trades=trades)
    timeline_df = layouts.wallet_trade_timeline(spark, data_dir, str(tmp_path))
    assert_tables_equal(
        timeline_df, run_sql(sql_of(layouts.wallet_trade_timeline), data_dir)
    )
    files = (tmp_path / "trades_by_wallet").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 200
    plan_above_scan = get_query_plan(timeline_df.select("*"), "simple").split(
        "FileScan"
    )[0]
    assert "Window" in plan_above_scan and "Exchange" not in plan_above_scan


def test_rerun_with_new_cutoff_skips_parsing_and_prunes_partitions(
    spark, tiny, tmp_path
):
    response_steps.since_year(spark, tiny, 2022, str(tmp_path))
    with patch.object(landing, "decode", side_effect=AssertionError):
        rerun_df = response_steps.since_year(spark, tiny, 2024, str(tmp_path))
    assert re.search(
        r"PartitionFilters: .*date_utc#\d+ >= 2024-01-01", get_query_plan(rerun_df)
    )
    assert "body" not in get_query_plan(rerun_df).replace(tmp_path.name, "")
    assert_tables_equal(rerun_df, run_sql(sql_of(response_steps.since_year), tiny))


@pytest.mark.parametrize("nth_write", [1, 3, 4])
def test_newer_page_overwrites_only_affected_partitions_even_after_crash(
    spark, tmp_path, nth_write
):
    def make_page_for_day(day, hashes):
        return make_trade_page(hashes, NEW_YEAR_2024 + day * DAY_S)

    def ingest(*pages):
        data_dir = deliver(tmp_path / "in", trade_pages=list(pages))
        return response_steps.since_year(
            spark, data_dir, 2024, str(tmp_path), period="day"
        )

    def list_partition_files(day):
        return set(
            tmp_path.glob(
                f"landed_trades/records/date_utc=2024-01-0{day + 1}/*.parquet"
            )
        )

    stale_response = make_response("v", make_page_for_day(2, "s"))
    ingest(
        make_response("w", make_page_for_day(0, "a") + make_page_for_day(1, "b")),
        make_response("v", make_page_for_day(1, "c")),
    )
    ingest(make_response("u", make_page_for_day(3, "d")))
    unaffected_files = list_partition_files(3)
    with stop_at_write(nth_write), pytest.raises(SimulatedCrash):
        ingest(
            make_response("w", make_page_for_day(1, "e") + make_page_for_day(4, "f")),
            make_response("v", "[{"),
            stale_response,
        )
    assert to_sorted_rows(ingest(), "transaction_hash") == list(zip("cdef"))
    assert unaffected_files and unaffected_files == list_partition_files(3)


@pytest.mark.parametrize(
    "job", [response_steps.trades_with_leaderboard, response_steps.pnl_with_leaderboard]
)
def test_leaderboard_semi_join_filters_responses_before_parsing(spark, tiny, job):
    plan = get_query_plan(job(spark, tiny), "simple")
    plan_above_join, plan_below_join = plan.split("LeftSemi")
    assert "from_json" in plan_above_join and "from_json" not in plan_below_join
