"""Test that schema inference maps every payload field to a typed column. Records are synthetic."""

import json

import pytest

from oddslens.plans import layouts, response_steps, response_steps_sql
from oddslens.sources import discovery
from oddslens.sources.discovery import infer_field_types
from oddslens.sources.feeds import PNL, TRADES
from tests.building import NEW_YEAR_2024, deliver, make_response, table
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql

VALUES_AND_TYPES = [
    ("true false null", "boolean"),
    ("1 -0 9223372036854775807 null", "bigint"),
    ("1 1.0", "double"),
    ("1e2", "double"),
    ("9223372036854775808", "double"),
    ('1 "1"', "string"),
    ("1 true", "string"),
    ("[1] {}", "string"),
    ("null", "string"),
]


def test_infers_narrowest_type_that_fits_all_values(spark):
    records = [
        f'{{"f{i}": {value}}}'
        for i, (values, _) in enumerate(VALUES_AND_TYPES)
        for value in values.split()
    ]
    records += [
        '{"twice": "a", "twice": 2, "deep": {"x": 1, "x": 2}}',
        "7",
        '"{\\"no\\": 1}"',
    ]
    responses = [
        make_response("w", [{"superseded": 1}]),
        make_response("w", f"[{','.join(records[::2])}]"),
        make_response("v", f"[{','.join(records[1::2])}]"),
        *[
            make_response("w", body)
            for body in ('[{"cut": 1}', '[{"trailed": 1}] x', '{"bare": 1}')
        ],
        make_response("w", [{"failed": 1}], status=500),
    ]
    expected = {f"f{i}": data_type for i, (_, data_type) in enumerate(VALUES_AND_TYPES)}
    actual = infer_field_types(table(spark, PNL.table, responses), PNL)
    assert actual == expected | {"twice": "bigint", "deep": "string"}


def test_rejects_feed_with_too_many_distinct_fields(spark, monkeypatch):
    monkeypatch.setattr(discovery, "MAX_FIELDS", 2)
    with pytest.raises(ValueError, match="over 2 different fields"):
        infer_field_types(
            table(spark, PNL.table, [make_response("w", [dict.fromkeys("abc")])]), PNL
        )


def test_feed_tables_avoid_column_name_collisions_and_preserve_long_ids(
    spark, tmp_path
):
    edge_case_fields = {
        "fee": 1,
        "Fee": "high",
        "": True,
        "a.b `c`": 0.5,
        "_origin": "x",
        "pos": 9,
    }
    first_record = {
        "timestamp": "12",
        "size": "junk",
        "asset": 10**70,
        "bio": "made up",
        **edge_case_fields,
    }
    pages = [
        make_response(
            "w", [first_record, 3, {"timestamp": 1.5, "asset": "7"}, {}], response_id=1
        ),
        make_response("w", "[{", 500),
    ]
    pnl_responses = [make_response("w", [{}, {}])]
    data_dir = deliver(
        tmp_path, trade_pages=pages, position_pages=[], pnl_responses=pnl_responses
    )
    field_stats_df = layouts.typed_feed_tables(spark, data_dir, str(tmp_path / "out"))
    assert to_sorted_rows(
        field_stats_df, "field", "data_type", "n_rows", "n_filled", "max_value"
    ) == [
        ("", "boolean", 3, 1, None),
        ("Fee", "string", 3, 1, None),
        ("_origin", "string", 3, 1, None),
        ("a.b `c`", "double", 3, 1, 0.5),
        ("asset", "string", 3, 2, None),
        ("fee", "bigint", 3, 1, 1.0),
        ("pos", "bigint", 3, 1, 9.0),
        ("size", "double", 3, 0, None),
        ("timestamp", "bigint", 3, 1, 12.0),
    ]

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    landed_rows = to_sorted_rows(
        read_output("trade_pages").select("_origin.*", "asset")
    )
    assert landed_rows == [
        ("w", 1, 0, str(10**70)),
        ("w", 1, 2, "7"),
        ("w", 1, 3, None),
    ]
    assert read_output("pnl_responses").count() == 2
    assert to_sorted_rows(read_output("unanswered_requests"), "page_offset") == [(500,)]


def test_undeclared_fields_become_columns_in_trades_and_exports(spark, tmp_path):
    extra_fields = {
        "eventSlug": "rain",
        "feeBps": 3,
        "isMaker": True,
        "vol": 1.5,
        "legs": [1, "2"],
    }
    data_dir = deliver(
        tmp_path,
        leaderboard_pages=[
            make_response("OVERALL/ALL/PNL", [{"proxyWallet": "w", "vol": 7}])
        ],
        trade_pages=[
            make_response(
                "w", [{"timestamp": NEW_YEAR_2024, "bio": "made up", **extra_fields}]
            )
        ],
        pnl_responses=[make_response("w", [{"t": 1, **extra_fields}])],
    )
    columns = ["event_slug", "fee_bps", "is_maker", "legs", "vol_2"]
    trades = response_steps.drop_profile_columns(spark, data_dir)
    assert trades.columns[3 + len(TRADES.fields) :] == columns
    assert to_sorted_rows(trades, *columns) == [("rain", 3, True, '[1,"2"]', 1.5)]
    for job in (response_steps.trades_data, response_steps.pnl_data):
        expected_strings = ("7.0", "rain", "3", "true", '[1,"2"]', "1.5")
        assert to_sorted_rows(job(spark, data_dir), "vol", *columns) == [
            expected_strings
        ]


def test_sample_trades_keep_all_fields_except_profile_columns(spark, small):
    actual = response_steps.drop_profile_columns(spark, small).toArrow()
    expected_declared = run_sql(response_steps_sql.LISTED_TRADE_FIELDS, small)
    assert_tables_equal(
        actual.select(expected_declared.column_names), expected_declared
    )

    known_fields = {*(field.json_name for field in TRADES.fields), *TRADES.discarded}
    records = to_sorted_rows(run_sql(response_steps_sql.SCAN_PAGES, small))
    payloads = {
        row[1:4]: json.loads(row[4]) for row in records if row[0] == TRADES.table
    }
    payloads = {
        key: record if isinstance(record, dict) else {}
        for key, record in payloads.items()
    }
    extra_fields = sorted(
        {name for record in payloads.values() for name in record} - known_fields
    )
    expected = [
        (*key, *map(record.get, extra_fields)) for key, record in payloads.items()
    ]
    assert (
        extra_fields
        and to_sorted_rows(actual.drop_columns(expected_declared.column_names[3:]))
        == expected
    )
