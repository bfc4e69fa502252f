"""Tests for the timestamp, number, JSON and label parsers. All malformed inputs are synthetic."""

import json
import math
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from oddslens.functions import json_text, labels, numbers, times
from tests.building import frame
from tests.comparing import to_sorted_rows


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def assert_parses(spark, parser, cases: dict):
    input_df = frame(spark, "i int, text string", enumerate(cases))
    actual = to_sorted_rows(input_df.select("i", parser(F.col("text")).alias("value")))
    assert dict(zip(cases, (value for _, value in actual))) == cases


def test_parse_time_requires_iso_8601_and_defaults_to_utc(spark):
    noon = datetime(2024, 2, 29, 12)
    equivalent_times = [
        "12:00:00",
        "12:00:00Z",
        "12:00:00+00:00",
        "17:30:00+05:30",
        "04:00:00-08:00",
    ]
    unparseable = [
        None,
        "",
        "NaT",
        "now",
        "2024-02-29",
        "2024-2-9 12:00:00",
        "2023-02-29 12:00:00",
    ]
    invalid_times = [
        "12:00",
        "24:00:00",
        "12:00:00 ",
        "12:00:00\n",
        "12:00:00 UTC",
        "12:00:00+0100",
    ]
    assert_parses(
        spark,
        times.parse_time,
        {f"2024-02-29{sep}{time}": noon for sep in "T " for time in equivalent_times}
        | {"2024-02-29 12:00:00.25+00:00": noon.replace(microsecond=250_000)}
        | dict.fromkeys(unparseable + [f"2024-02-29 {time}" for time in invalid_times]),
    )


def test_day_week_and_month_truncation_uses_utc(spark):
    def truncate_to_periods(text):
        time = times.parse_time(text)
        return F.array(times.utc_day(time), times.utc_week(time), times.utc_month(time))

    assert_parses(
        spark,
        truncate_to_periods,
        {
            "2024-04-01 00:00:00": [date(2024, 4, 1)] * 3,
            "2024-04-01 01:59:59+02:00": [
                date(2024, 3, 31),
                date(2024, 3, 25),
                date(2024, 3, 1),
            ],
            "1969-12-31 23:59:59.5": [
                date(1969, 12, 31),
                date(1969, 12, 29),
                date(1969, 12, 1),
            ],
        },
    )


def test_year_start_epoch(spark):
    expected = {"1970": 0, "2024": 1_704_067_200, "2040": 2_208_988_800}
    assert_parses(spark, lambda year: times.year_start(year.cast("int")), expected)
    assert {year: times.year_start_epoch(int(year)) for year in expected} == expected
    with pytest.raises(ValueError, match="1970"):
        times.year_start_epoch(1969)


def test_out_of_range_epoch_returns_null(spark):
    cases = {"-1": datetime(1969, 12, 31, 23, 59, 59), str(2**62): None, None: None}
    assert_parses(spark, lambda text: times.from_epoch(text.cast("long")), cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "1,250.00",
        "12 shares",
        "1d",
        "0x1p3",
        ".",
    ]
    valid = {"12": 12.0, " -1.5 ": -1.5, "+1e2": 100.0, ".5": 0.5, "7.": 7.0}
    assert_parses(spark, numbers.parse_number, valid | dict.fromkeys(invalid))


def test_integer_parsing_preserves_precision(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        "7.0": 7,
        "1e3": 1000,
        "7.5": None,
        "1e30": None,
    }
    assert_parses(spark, numbers.parse_long, cases)
    assert_parses(spark, numbers.parse_int, {"1": 1, str(2**31): None})


def test_distinguishes_malformed_from_missing_amounts(spark):
    cases = dict.fromkeys([None, "", "NaN", "1.5"], False) | dict.fromkeys(
        ["n/a", "1,5"], True
    )
    assert_parses(spark, numbers.is_garbled_number, cases)


def test_large_sums_are_exact_to_six_decimals(spark):
    rng = Random(1)
    amounts = [Decimal(rng.randrange(10**11)).scaleb(-6) for _ in range(40_000)]
    df = frame(spark, "amount double", [(float(amount),) for amount in amounts])
    for n_partitions in (1, 7):
        total = (
            df.repartition(n_partitions).agg(numbers.sum_amounts("amount")).first()[0]
        )
        assert total == float(sum(amounts))


def test_offsetting_amounts_sum_to_positive_zero(spark):
    df = frame(spark, "amount double", [(0.3,), (-0.1,), (-0.2,), (-1e-9,)])
    total = df.agg(numbers.sum_amounts("amount")).first()[0]
    assert (total, math.copysign(1, total)) == (0, 1)


def test_is_json_requires_single_complete_value(spark):
    valid = ["[]", "{}", " 7 ", '"text"', "null", '[{"a": [1]}]\n']
    invalid = [
        "<html>",
        "[1,",
        "[] trailing",
        "[][]",
        "[],[]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        " ",
    ]
    assert_parses(
        spark, json_text.is_json, {text: text in valid for text in valid + invalid}
    )


def test_parse_objects_preserves_positions_of_non_object_elements(spark):
    def parse_ids(text):
        return json_text.parse_objects(text, "struct<id:string>")["id"]

    cases = {
        '[{"id": 7}, 5, null, "{\\"id\\": 1}", [{"id": 2}]]': [
            "7",
            None,
            None,
            None,
            None,
        ],
        '[true, {"id": "\\u00e9"}]': [None, "é"],
        f'[{{"id": {"9" * 78}}}]': ["9" * 78],
        "[]": [],
        '{"id": 1}': None,
        '[{"id": 1}, {"id"': None,
    }
    assert_parses(spark, parse_ids, cases)


def test_parse_first_object_requires_non_empty_first_object(spark):
    def parse_first_id(text):
        return json_text.parse_first_object(text, "struct<id:string>")["id"]

    cases = {
        '{"id": 1}': ["1"],
        '[{"id": 1}, {"id": 2}]': ["1"],
        '{"other": null}': [None],
    }
    cases |= {text: [] for text in ("[]", "{}", "[{}]", '[null, {"id": 1}]')}
    assert_parses(
        spark, parse_first_id, cases | dict.fromkeys(["7", '{"id": 1} x', None])
    )


def test_market_labels_are_capped_at_six_and_stop_at_first_empty_label(spark):
    def parse_market_labels(text):
        return labels.market_labels(F.from_json(text, "array<struct<label:string>>"))

    cases = {
        "abcdefg": "abcdef",
        "aa ": "aa ",
        ("a", "", "c"): "a",
        ("a", None, "c"): "a",
        "": "",
    }
    json_cases = {
        json.dumps([{"label": x} for x in tags]): list(expected)
        for tags, expected in cases.items()
    }
    assert_parses(spark, parse_market_labels, json_cases | {None: []})
