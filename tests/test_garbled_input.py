"""Tests for corrupt log lines and malformed amounts, using synthetic data."""

import json

import pytest

from oddslens.plans import ingestion, response_steps, wallet_steps
from oddslens.sources.json_lines import read_log
from oddslens.sources.tables import read_table
from tests.building import NEW_YEAR_2024, at, deliver, make_response, setting
from tests.comparing import assert_tables_equal, to_sorted_rows


def line(**overrides):
    defaults = {
        "response_id": 1,
        "request_key": "w",
        "page_offset": 0,
        "http_status": 200,
    }
    return json.dumps(defaults | overrides)


def test_corrupt_lines_are_quarantined_with_reason(spark, tmp_path):
    valid_lines = [
        line(body="[1]", fetched_at="2024-01-01T01:00:00+01:00", unknown=1),
        line(response_id="2", body=[{"a": "b"}], fetched_at=NEW_YEAR_2024),
    ]
    corrupt_lines = [
        ("bad_value", line(fetched_at="noon")),
        ("bad_value", line(http_status=2**40)),
        ("incomplete", line(request_key=None)),
        ("malformed", "\0\0\0"),
        ("malformed", line()[:-9]),
        ("malformed", line() + line()),
        ("wrong_shape", f"[{line()}]"),
        ("wrong_shape", "null"),
    ]
    (tmp_path / "log.jsonl").write_text(
        "\n".join([*[text for _, text in corrupt_lines], " ", *valid_lines])
    )
    log = read_log(spark, str(tmp_path), "trade_pages")
    new_year = at(NEW_YEAR_2024).replace(tzinfo=None)
    actual = to_sorted_rows(log.responses, "response_id", "fetched_at", "body")
    assert actual == [(1, new_year, "[1]"), (2, new_year, '[{"a":"b"}]')]
    assert to_sorted_rows(log.broken, "reason", "line") == sorted(corrupt_lines)
    assert log.broken.first().file.endswith("log.jsonl")


def test_paginated_feeds_load_from_logs_with_truncated_line(spark, tiny, tmp_path):
    feeds = ("leaderboard_pages", "trade_pages", "position_pages")
    for name in feeds:
        read_table(spark, tiny, name).write.json(str(tmp_path / "logs" / name))
        (tmp_path / "logs" / name / "torn.json").write_text(f'{{"body": "{name}')
    actual_df = response_steps.scan_pages(
        spark, "unused", str(tmp_path / "logs"), str(tmp_path)
    )
    assert_tables_equal(actual_df, response_steps.scan_pages(spark, tiny))
    for name in feeds:
        quarantine_df = spark.read.parquet(str(tmp_path / f"{name}_broken_lines"))
        assert to_sorted_rows(quarantine_df, "line") == [(f'{{"body": "{name}',)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "job", [wallet_steps.strict_number, ingestion.realized_pnl_series]
)
def test_fail_mode_raises_on_malformed_amounts_but_allows_missing_values(
    spark, tmp_path, job, ansi
):
    def parse_amounts(*texts):
        rows = [{"proxy_wallet": "w", "realized_pnl": text} for text in texts]
        page = [
            {"asset": text, "timestamp": NEW_YEAR_2024, "realizedPnl": text}
            for text in texts
        ]
        page.append({"timestamp": 0, "realizedPnl": "before the cutoff"})
        data_dir = deliver(
            tmp_path, closed_positions=rows, position_pages=[make_response("w", page)]
        )
        return to_sorted_rows(job(spark, data_dir, on_garbled="fail"), "realized_pnl")

    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert parse_amounts(" 1e1", "", "NaN", None) == [
            (10.0,),
            (None,),
            (None,),
            (None,),
        ]
        with pytest.raises(Exception, match="'1,250.00' is not a number: .*\"w\""):
            parse_amounts("2", "1,250.00")
