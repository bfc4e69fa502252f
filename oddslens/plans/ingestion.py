"""Ingestion jobs that parse stored API responses and files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics.realized import with_cumulative_pnl
from oddslens.functions.numbers import should_fail_on_malformed
from oddslens.ingest import catalog, leaderboards, profits, trades
from oddslens.ingest.archives import cast_trades
from oddslens.ingest.leaderboards import ALL_SELECTIONS, LeaderboardSelection
from oddslens.ingest.paging import MAX_POSITION_OFFSET, MAX_TRADE_OFFSET, PagingRules
from oddslens.operators.selection import stack
from oddslens.sources.csv_files import read_csv, write_csv
from oddslens.sources.feeds import CORE_TRADE_COLUMNS, TRADES
from oddslens.sources.json_lines import load_log
from oddslens.sources.responses import (
    filter_by_wallet,
    decode,
    write_failed_requests,
    validate_responses,
)
from oddslens.sources.storage import materialize, resolve_output_dir
from oddslens.sources.tables import read_table, write_report, write_table

_HISTORY_COLUMNS = ("trader", "page_offset", "pos", *CORE_TRADE_COLUMNS)


def leaderboard_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    board: str | None = None,
    max_entries: int = 1000,
) -> DataFrame:
    """Read the deduplicated top wallets of every valid leaderboard, or of a single `board`."""
    selections = [LeaderboardSelection.parse(board)] if board else ALL_SELECTIONS
    pages = read_table(spark, data_dir, "leaderboard_pages")
    entries = leaderboards.read_leaderboards(pages, selections, max_entries)
    write_failed_requests(resolve_output_dir(spark, output_dir), entries)
    return entries.rows


def trader_basic_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, wallet and PnL of every trader on the overall leaderboard."""
    pages = read_table(spark, data_dir, "leaderboard_pages")
    entries = leaderboards.read_leaderboards(
        pages, [LeaderboardSelection()], max_entries=None
    )
    return leaderboards.select_basic_info(entries.rows)


def trade_page_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_lines: str | None = None,
) -> DataFrame:
    """Decode every stored trade page into a landing table that preserves arrival order.

    Unknown fields are stored in `extra_fields`, and invalid responses are written to
    `quarantine`. If `json_lines` is set, responses are read from that directory instead, and
    malformed lines are written to `trade_pages_broken_lines`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    if json_lines:
        responses = load_log(spark, json_lines, TRADES.table, output_root)
    else:
        responses = read_table(spark, data_dir, TRADES.table)
    pages = materialize(decode(responses, TRADES))
    write_report(
        validate_responses(pages.filter(F.isnull("records")), TRADES),
        f"{output_root}/quarantine",
    )
    landing_df = write_table(
        trades.extract_page_trades(pages, TRADES), f"{output_root}/trade_records"
    )
    field_columns = [field.column for field in TRADES.fields]
    return landing_df.select(
        "response_id", "pos", "trader", "page_offset", *field_columns
    )


def trade_history_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every wallet's complete trade history from its pages, one row per transaction."""
    output_root = resolve_output_dir(spark, output_dir)
    history = trades.read_full_history(
        read_table(spark, data_dir, TRADES.table), TRADES
    )
    write_failed_requests(output_root, history)
    sorted_df = trades.oldest_first(history.rows, "page_offset", "pos")
    return write_table(sorted_df, f"{output_root}/trade_history").select(
        *_HISTORY_COLUMNS
    )


def trade_history_page_break(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_TRADE_OFFSET,
) -> DataFrame:
    """Read trades exactly as the collector does, truncating each page at its first duplicate."""
    rules = PagingRules(cutoff_year, max_offset)
    history = trades.read_paged_history(
        read_table(spark, data_dir, TRADES.table), rules
    )
    write_failed_requests(resolve_output_dir(spark, output_dir), history)
    return history.rows.select(*_HISTORY_COLUMNS)


def pnl_series_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode every wallet's stored PnL response into a time series."""
    series = profits.pnl_series(read_table(spark, data_dir, "pnl_responses"))
    write_failed_requests(resolve_output_dir(spark, output_dir), series)
    return series.rows


def realized_pnl_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_POSITION_OFFSET,
    wallet: str | None = None,
    on_garbled: str = "report",
) -> DataFrame:
    """Compute cumulative realized PnL from position pages, per wallet or for a single `wallet`.

    Wallets with a malformed amount are excluded and written to `rejected_wallets` along with that
    amount. If `on_garbled` is `fail`, a malformed amount fails the job instead.
    """
    rules = PagingRules(cutoff_year, max_offset)
    output_root = resolve_output_dir(spark, output_dir)
    pages = filter_by_wallet(read_table(spark, data_dir, "position_pages"), wallet)
    positions, rejected = profits.read_paged_positions(
        pages, rules, strict=should_fail_on_malformed(on_garbled)
    )
    write_failed_requests(output_root, positions)
    write_report(rejected, f"{output_root}/rejected_wallets")
    return with_cumulative_pnl(positions.rows, wallet="trader", time="datetime_utc")


def event_tag_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_tags: int = 5
) -> DataFrame:
    """Decode stored event responses into each event's categories and first `n_tags` tag labels."""
    events = catalog.extract_event_labels(
        read_table(spark, data_dir, "event_responses"), n_tags
    )
    write_failed_requests(resolve_output_dir(spark, output_dir), events)
    return events.rows


def trades_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the trade archive as CSV and read it back as the downstream stage would."""
    archive = read_table(spark, data_dir, "trades")
    path = f"{resolve_output_dir(spark, output_dir)}/trades_csv"
    write_csv(archive, path)
    return read_csv(spark, path, archive.schema)


def union_trade_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and newly collected trades, whose schemas differ, into one table."""
    archive = cast_trades(read_table(spark, data_dir, "trades"))
    pages = read_table(spark, data_dir, TRADES.table)
    crawl = trades.read_raw_trades(pages, TRADES.only(*CORE_TRADE_COLUMNS, "asset"))
    batches = {"archive": archive, "crawl": crawl}
    combined_df = stack(
        [df.withColumn("batch", F.lit(name)) for name, df in batches.items()]
    )
    return combined_df.select(
        "batch", "row_id", "response_id", "pos", *CORE_TRADE_COLUMNS, "asset"
    )
