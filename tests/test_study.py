"""Tests for the three-stage study pipeline: output files, resuming and the CLI."""

import csv
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from oddslens import cli, study
from oddslens.jobs import discover_jobs
from oddslens.plans import response_steps, top_traders
from oddslens.sources.feeds import PROFILE_FIELDS
from tests.building import deliver, make_trade_page, make_response
from tests.comparing import assert_tables_equal, to_sorted_rows, run_sql, sql_of
from tests.interrupting import SimulatedCrash


def read_csv_records(directory):
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def test_interrupted_study_resumes_after_last_completed_stage(spark, awkward, tmp_path):
    def run_study(**options):
        return top_traders.top_trader_study(spark, awkward, str(tmp_path), **options)

    def crash_mid_write(df, path, original_write=study.write_csv):
        if path.endswith("market_info"):
            original_write(df.limit(1), path)
            raise SimulatedCrash
        original_write(df, path)

    with patch.object(study, "write_csv", crash_mid_write), pytest.raises(
        SimulatedCrash
    ):
        run_study()
    collected_files = set((tmp_path / "trades_data").iterdir())
    with pytest.raises(RuntimeError, match="'enrich' has not finished"):
        run_study(stage="describe")
    with pytest.raises(RuntimeError, match="'collect' has not finished"):
        run_study(stage="enrich", cutoff_year=2025)

    assert_tables_equal(
        run_study(), run_sql(sql_of(top_traders.top_trader_study), awkward)
    )
    assert set((tmp_path / "trades_data").iterdir()) == collected_files
    for name, n_features in {"activity_histograms": 7, "tag_histograms": 3}.items():
        assert spark.read.parquet(str(tmp_path / name)).count() == 50 * n_features


def test_study_does_not_resume_from_files_overwritten_by_another_job(
    spark, awkward, tmp_path
):
    top_traders.top_trader_study(spark, awkward, str(tmp_path), stage="collect")
    top_traders.top_trader_trades(spark, awkward, str(tmp_path), cutoff_year=2100)
    resumed = top_traders.top_trader_study(spark, awkward, str(tmp_path))
    assert_tables_equal(resumed, run_sql(sql_of(top_traders.top_trader_study), awkward))


def test_study_checkpoint_count_is_bounded(spark, tiny):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        top_traders.top_trader_study(spark, tiny)
    assert 0 < checkpoint_spy.call_count <= 7


def test_cli_can_disable_max_offset(spark, tmp_path):
    data_dir = deliver(
        tmp_path,
        leaderboard_pages=[make_response("OVERALL/ALL/PNL", [{"proxyWallet": "w"}])],
        trade_pages=[
            make_response("w", make_trade_page("ab")),
            make_response("w", make_trade_page("cad"), 50_000),
        ],
    )
    output_path = str(tmp_path / "saved")
    with patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "top_trader_trades",
                data_dir,
                "--max-offset",
                "none",
                "--save",
                output_path,
            ]
        )
    assert to_sorted_rows(spark.read.parquet(output_path), "transaction_hash") == list(
        zip("abc")
    )


def test_collected_files_are_grouped_by_wallet_and_sorted_by_time(
    spark, tiny, tmp_path
):
    trades = top_traders.top_trader_study(spark, tiny, str(tmp_path), stage="collect")
    assert {"side", "asset", "price", "title", "board_rank"} <= set(trades.columns)
    assert not set(PROFILE_FIELDS) & set(trades.columns)
    for name in ("trades_data", "pnl_data"):
        by_trader = groupby(
            read_csv_records(tmp_path / name), lambda record: record["trader"]
        )
        groups = [
            (trader, [row["datetime_utc"] for row in rows])
            for trader, rows in by_trader
        ]
        assert len(groups) == len(dict(groups)) > 1
        assert all(
            times == sorted(times, key=lambda time: (not time, time))
            for _, times in groups
        )


@pytest.mark.parametrize(
    ("as_written", "job"),
    [
        (response_steps.trades_data, top_traders.top_trader_trades),
        (response_steps.pnl_data, top_traders.top_trader_pnl),
    ],
)
def test_collected_files_match_job_result(spark, awkward, as_written, job):
    result_df = job(spark, awkward)
    csv_df = as_written(spark, awkward)
    typed_df = csv_df.select(
        [csv_df[field.name].cast(field.dataType) for field in result_df.schema]
    )
    assert_tables_equal(typed_df, result_df.replace("", None))


def test_cli_passes_options_and_rejects_existing_output_dir(spark, tiny, tmp_path):
    command = [
        "top_traders_by_selection",
        tiny,
        "--board",
        "OVERALL/ALL/VOL",
        "--limit",
        "3",
    ]
    with patch.object(cli, "build_session", return_value=spark):
        cli.main([*command, "--save", str(tmp_path / "board")])
        with pytest.raises(AnalysisException, match="already exists"):
            cli.main([*command, "--save", str(tmp_path), "--format", "csv"])
    saved_rows = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "board")), "order_by", "board_rank"
    )
    assert saved_rows == [("VOL", 1), ("VOL", 2), ("VOL", 3)]


def test_cli_help_and_readme_list_all_jobs():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
