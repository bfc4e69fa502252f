"""Tests for expanding extra JSON fields into typed columns on read, using synthetic records."""

import json

import pytest

from oddslens.plans import response_steps
from oddslens.sources import unlisted
from oddslens.sources.unlisted import expand_extra_fields
from tests.building import NEW_YEAR_2024, deliver, frame, make_response


def expand_records(spark, *records):
    json_strings = [
        json.dumps(record) if isinstance(record, dict) else record for record in records
    ]
    df = expand_extra_fields(
        frame(spark, "id int, extra_fields string", enumerate(json_strings))
    )
    return dict(df.dtypes[1:]), df.orderBy("id").drop("id").toArrow().to_pydict()


def test_preserves_nested_objects_and_arrays(spark):
    types, values = expand_records(
        spark,
        {
            "feeInfo": {"rateBps": 1, "waived": False},
            "fills": [{"size": 1}, None],
            "grid": [[1]],
        },
        {
            "feeInfo": {"rateBps": 2.5, "payer": "7"},
            "fills": [{"ids": ["a"]}],
            "grid": [[], None],
        },
        {"feeInfo": None, "fills": []},
        None,
    )
    assert types == {
        "fee_info": "struct<payer:string,rate_bps:double,waived:boolean>",
        "fills": "array<struct<ids:array<string>,size:bigint>>",
        "grid": "array<array<bigint>>",
    }
    assert values["fee_info"] == [
        {"payer": None, "rate_bps": 1.0, "waived": False},
        {"payer": "7", "rate_bps": 2.5, "waived": None},
        None,
        None,
    ]
    first = [{"ids": None, "size": 1}, None]
    second = [{"ids": ["a"], "size": None}]
    assert values["fills"] == [first, second, [], None]
    assert values["grid"] == [[[1]], [[], None], None, None]


def test_mixed_empty_and_deeply_nested_values_remain_json_strings(spark, monkeypatch):
    monkeypatch.setattr(unlisted, "MAX_DEPTH", 2)
    types, values = expand_records(
        spark,
        '{"mixed":{"a":1},"empty":{},"deep":{"er":{"still":[1]}}}',
        '{"mixed":[10]}',
    )
    assert types == {"deep": "struct<er:string>", "empty": "string", "mixed": "string"}
    assert values == {
        "deep": [{"er": '{"still":[1]}'}, None],
        "empty": ["{}", None],
        "mixed": ['{"a":1}', "[10]"],
    }


def test_object_with_high_cardinality_keys_becomes_map(spark, monkeypatch):
    monkeypatch.setattr(unlisted, "MAX_FIELDS", 20)
    records = [{"shares": {f"0x{i}": i}, "fee": {"bps": i}} for i in range(300)]
    types, values = expand_records(spark, *records)
    assert types == {"fee": "struct<bps:bigint>", "shares": "map<string,string>"}
    assert values["shares"] == [[(f"0x{i}", str(i))] for i in range(300)]
    with pytest.raises(ValueError, match="over 20 different"):
        expand_records(spark, *[record["shares"] for record in records])


def test_colliding_names_get_suffix_and_duplicate_keys_keep_last_value(spark):
    raw_json = '{"ID": 5, "a.b": {"x": 1, "X": true}, "extraFields": 2, "twice": "a", "twice": 3}'
    _, values = expand_records(spark, raw_json)
    assert values == {
        "id_2": [5],
        "a_b": [{"x": True, "x_2": 1}],
        "extra_fields": [2],
        "twice": [3],
    }


@pytest.mark.parametrize("records", [[], [None]])
def test_adds_no_columns_without_extra_fields(spark, records):
    assert expand_records(spark, *records) == ({}, {})


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (response_steps.scan_trades, "trade_pages", "w"),
        (response_steps.scan_closed_positions, "position_pages", "w"),
        (response_steps.scan_leaderboard, "leaderboard_pages", "OVERALL/ALL/PNL"),
    ],
)
def test_scans_expand_extra_fields_in_columns_mode(spark, tmp_path, job, table, key):
    record = {"timestamp": NEW_YEAR_2024, "zone": {"name": "EU", "hours": [1, 2]}}
    data_dir = deliver(tmp_path, **{table: [make_response(key, [record])]})
    (row,) = job(spark, data_dir, unlisted="columns").toArrow().to_pylist()
    assert row["zone"] == record["zone"] and "extra_fields" not in row
    with pytest.raises(ValueError, match="'json' or 'columns'"):
        job(spark, data_dir, unlisted="typed")
