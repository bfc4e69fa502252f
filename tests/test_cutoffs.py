"""Test that a landed feed matches its raw responses under any paging rules, without reparsing."""

import json
from unittest.mock import patch

import pytest

from oddslens.ingest import landing
from oddslens.ingest.landing import LandedFeed
from oddslens.ingest.paging import PagingRules
from oddslens.ingest.profits import build_paged_positions, read_paged_positions
from oddslens.ingest.trades import read_landed_history, read_paged_history
from oddslens.plans import cutoffs, ingestion_sql, inputs_sql
from oddslens.sources.feeds import POSITIONS, TRADES
from oddslens.sources.tables import read_table
from tests.building import NEW_YEAR_2024, deliver, make_trade_page, make_response
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql

RULES = [
    PagingRules(2024),
    PagingRules(2022, max_offset=3),
    PagingRules(2021, max_offset=None),
]


def ingest_out_of_order(spark, responses, landing_dir, feed):
    landed = LandedFeed(spark, str(landing_dir), feed)
    for parity in (1, 0):
        landed.load(responses.filter(f"response_id % 2 = {parity}"))
    return landed


def test_landed_trades_match_raw_responses(spark, awkward, tmp_path):
    responses = read_table(spark, awkward, TRADES.table)
    landed = ingest_out_of_order(spark, responses, tmp_path, TRADES)
    for rules in RULES:
        actual = read_landed_history(landed, rules)
        expected = read_paged_history(responses, rules, TRADES)
        assert_tables_equal(actual.rows, expected.rows.drop("response_id"))
        assert_tables_equal(actual.unanswered, expected.unanswered)


def test_landed_positions_match_raw_responses(spark, awkward, tmp_path):
    responses = read_table(spark, awkward, POSITIONS.table)
    landed = ingest_out_of_order(spark, responses, tmp_path, POSITIONS)
    for rules in RULES:
        actual = build_paged_positions(landed.read(rules))
        expected = read_paged_positions(responses, rules)
        assert_tables_equal(actual.positions.rows, expected.positions.rows)
        assert_tables_equal(actual.positions.unanswered, expected.positions.unanswered)
        assert_tables_equal(actual.rejected, expected.rejected)


def test_sample_history_matches_reference_sql_and_includes_extra_fields(spark, small):
    actual = cutoffs.landed_trade_history(spark, small).toArrow()
    query = inputs_sql.with_records(
        ingestion_sql.TRADE_HISTORY_PAGE_BREAK, TRADES.table
    )
    expected = run_sql(query, small)
    fees = [
        json.loads(record).get("feeRateBps")
        for record in expected["record"].to_pylist()
    ]
    expected = expected.drop_columns("record").append_column("fee_rate_bps", [fees])
    assert any(fees)
    assert_tables_equal(actual.select(expected.column_names), expected)


def test_schema_evolves_for_new_field_and_old_partitions_are_pruned(spark, tmp_path):
    def load_history(*pages):
        data_dir = deliver(tmp_path / "in", trade_pages=list(pages))
        return cutoffs.landed_trade_history(spark, data_dir, str(tmp_path))

    page_spanning_cutoff = make_response(
        "w", make_trade_page("a") + make_trade_page("b", NEW_YEAR_2024 - 1)
    )
    assert (
        "fee"
        not in load_history(
            page_spanning_cutoff, make_response("w", make_trade_page("c"), 3)
        ).columns
    )
    load_history(make_response("v", [make_trade_page("d")[0] | {"fee": {"bps": 5}}]))
    for path in tmp_path.glob("landed_trades/records/date_utc=2023-*/*.parquet"):
        path.write_text("made unreadable for the test")
    with patch.object(landing, "decode", side_effect=AssertionError):
        actual_df = load_history().select("transaction_hash", "fee.bps")
    assert to_sorted_rows(actual_df) == [("a", None), ("d", 5)]


def test_earlier_cutoff_reads_more_pages_and_can_reject_wallet(spark, tmp_path):
    def make_sized_trades(hashes, offset_seconds):
        return [
            record | {"size": 2}
            for record in make_trade_page(hashes, NEW_YEAR_2024 + offset_seconds)
        ]

    def make_position(realized_pnl, offset_seconds):
        return {
            "timestamp": NEW_YEAR_2024 + offset_seconds,
            "realizedPnl": realized_pnl,
        }

    trades = [
        make_response("w", make_sized_trades("a", 0) + make_sized_trades("b", -1)),
        make_response("w", make_sized_trades("c", 5), 3),
    ]
    positions = [
        make_response(
            "w",
            [make_position(1.5, 0), make_position(1.5, 0), make_position("junk", -1)],
        )
    ]
    data_dir = deliver(tmp_path, trade_pages=trades, position_pages=positions)
    assert to_sorted_rows(
        cutoffs.cutoff_sensitivity(spark, data_dir, first_year=2023)
    ) == [
        (2023, "w", 3, 6.0, None, None),
        (2024, "w", 1, 2.0, 1, 1.5),
    ]
    with pytest.raises(ValueError, match="lies after"):
        cutoffs.cutoff_sensitivity(spark, data_dir, first_year=2026)
