"""Jobs that run the top-trader study end to end or one stage at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.ingest.leaderboards import (
    DEFAULT_LEADERBOARD,
    STANDING_COLUMNS,
    LeaderboardSelection,
)
from oddslens.ingest.paging import MAX_TRADE_OFFSET, PagingRules
from oddslens.plans import inputs
from oddslens.sources.feeds import CORE_TRADE_COLUMNS
from oddslens.sources.responses import IngestResult
from oddslens.sources.storage import materialize, resolve_output_dir
from oddslens.study import Study


def _create_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    board: str,
    n_wallets: int,
    cutoff_year: int = 2022,
    max_offset: int | None = MAX_TRADE_OFFSET,
) -> Study:
    study_dir = resolve_output_dir(spark, output_dir)
    rules = PagingRules(cutoff_year, max_offset)
    return Study(
        spark, data_dir, study_dir, LeaderboardSelection.parse(board), n_wallets, rules
    )


def _export_table(study: Study, name: str, result: IngestResult) -> DataFrame:
    """Export a table as CSV and return its typed rows, materialized to avoid recomputation."""
    df = materialize(result.rows)
    study.deliver(name, result._replace(rows=df))
    return df


def top_trader_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    board: str = DEFAULT_LEADERBOARD,
    n_wallets: int = 100,
    cutoff_year: int = 2022,
    max_offset: int | None = MAX_TRADE_OFFSET,
) -> DataFrame:
    """Collect the trades of a leaderboard's top wallets, joined with each wallet's standing.

    Writes `trades_data` as CSV, with all payload fields except the trader's profile. Set
    `max_offset` to None to remove the pagination limit on each wallet's history.
    """
    study = _create_study(
        spark, data_dir, output_dir, board, n_wallets, cutoff_year, max_offset
    )
    trades = _export_table(study, "trades_data", study.trades(study.board()))
    return trades.select(
        "trader", "page_offset", "pos", *CORE_TRADE_COLUMNS, *STANDING_COLUMNS
    )


def top_trader_pnl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    board: str = DEFAULT_LEADERBOARD,
    n_wallets: int = 100,
) -> DataFrame:
    """Collect the PnL time series of a leaderboard's top wallets and write it as `pnl_data`."""
    study = _create_study(spark, data_dir, output_dir, board, n_wallets)
    # The responses are already stored, so recomputing the rows is cheaper than materializing them.
    pnl_series = study.pnl(study.board())
    study.deliver("pnl_data", pnl_series)
    return pnl_series.rows


def market_info(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trades_csv: str | None = None,
) -> DataFrame:
    """Return each traded market's metadata, enriched with its event's category and tags.

    Writes `market_info` as CSV. Reads trades from `trades_csv` if given, otherwise the archive.
    """
    study = Study(spark, data_dir, resolve_output_dir(spark, output_dir))
    trades = inputs.raw_trades(spark, data_dir, trades_csv)
    return _export_table(study, "market_info", study.markets(trades))


def top_trader_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    board: str = DEFAULT_LEADERBOARD,
    n_wallets: int = 100,
    cutoff_year: int = 2022,
    max_offset: int | None = MAX_TRADE_OFFSET,
    stage: str | None = None,
) -> DataFrame:
    """Collect the top wallets' trades, enrich their markets, and compute wallet features.

    An interrupted run resumes after the last completed stage. Pass `stage` (collect, enrich or
    describe) to run only that stage and return its main table.
    """
    study = _create_study(
        spark, data_dir, output_dir, board, n_wallets, cutoff_year, max_offset
    )
    study.run(only=stage)
    if stage in ("collect", "enrich"):
        return study.read("trades_data" if stage == "collect" else "market_info")
    return spark.read.parquet(study.path("wallet_features"))
