"""Individual ingestion steps, each runnable on its own to trace row-level lineage.

The scans keep a fixed schema by storing undeclared fields as JSON in `extra_fields`. Set
`unlisted` to `columns` to expand each of those fields into a typed column instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.concurrency import run_concurrently
from oddslens.ingest import leaderboards, paging, profits, trades
from oddslens.ingest.archives import cast_positions
from oddslens.ingest.landing import LandedFeed
from oddslens.ingest.leaderboards import DEFAULT_LEADERBOARD, LeaderboardSelection
from oddslens.ingest.paging import MAX_POSITION_OFFSET, MAX_TRADE_OFFSET, PagingRules
from oddslens.operators.selection import stack
from oddslens.sources.bucketed import read_bucketed
from oddslens.sources.discovery import with_inferred_fields
from oddslens.sources.feeds import (
    CORE_TRADE_COLUMNS,
    CORE_TRADES,
    LEADERBOARD,
    PNL,
    POSITIONS,
    TRADES,
    Feed,
)
from oddslens.sources.json_lines import load_log
from oddslens.sources.responses import (
    filter_by_wallet,
    get_latest_responses,
    get_latest_raw_records,
    write_failed_requests,
    explode_records,
)
from oddslens.sources.storage import materialize, resolve_output_dir
from oddslens.sources.tables import read_table
from oddslens.sources.unlisted import format_unlisted_fields
from oddslens.study import Study


def _read_records(
    spark: SparkSession, data_dir: str, feed: Feed, wallet: str | None = None
) -> DataFrame:
    return _parse_records(
        filter_by_wallet(read_table(spark, data_dir, feed.table), wallet), feed
    )


def _parse_records(responses: DataFrame, feed: Feed) -> DataFrame:
    latest_responses = get_latest_responses(responses, feed)
    return explode_records(latest_responses, feed, feed.request).withColumnRenamed(
        "request_key", "trader"
    )


def _read_leaderboard_records(
    spark: SparkSession, data_dir: str, feed: Feed, board: str, max_entries: int | None
) -> DataFrame:
    """Read a feed's records for a leaderboard's wallets, filtering before parsing or shuffling."""
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    entries = leaderboards.read_leaderboards(
        pages, [LeaderboardSelection.parse(board)], max_entries
    )
    standings = leaderboards.prepare_standings(entries.rows)
    responses = leaderboards.filter_responses_by_leaderboard(
        read_table(spark, data_dir, feed.table), standings
    )
    return _parse_records(responses, feed).join(standings, "trader")


def _page_sizes(pages: DataFrame) -> DataFrame:
    return pages.filter(F.isnotnull("records")).select(
        F.col("request_key").alias("trader"),
        "page_offset",
        F.size("records").alias("n_records"),
    )


def scan_pages(
    spark: SparkSession,
    data_dir: str,
    json_lines: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Flatten the three paginated feeds into raw JSON records in arrival order.

    If `json_lines` is set, each feed is read from the logs in `<json_lines>/<feed>`, and lines
    that are not valid responses are written to `<feed>_broken_lines`.
    """

    def flatten_feed(feed: Feed) -> DataFrame:
        if json_lines:
            output_root = resolve_output_dir(spark, output_dir)
            responses = load_log(
                spark, f"{json_lines}/{feed.table}", feed.table, output_root
            )
        else:
            responses = read_table(spark, data_dir, feed.table)
        return get_latest_raw_records(responses, feed).select(
            F.lit(feed.table).alias("feed"), "*"
        )

    feeds = (LEADERBOARD, TRADES, POSITIONS)
    return stack(
        run_concurrently(spark, *[partial(flatten_feed, feed) for feed in feeds])
    )


def scan_leaderboard(
    spark: SparkSession,
    data_dir: str,
    board: str = DEFAULT_LEADERBOARD,
    max_entries: int | None = 1000,
    unlisted: str = "json",
) -> DataFrame:
    """Read all fields of one leaderboard's top `max_entries` wallets. None disables the limit."""
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    feed = LEADERBOARD.with_unlisted()
    entries = leaderboards.read_leaderboards(
        pages, [LeaderboardSelection.parse(board)], max_entries, feed
    )
    return format_unlisted_fields(
        entries.rows.drop(*LeaderboardSelection._fields), unlisted
    )


def leaderboard_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each stored leaderboard that has a valid selection."""
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    entries = leaderboards.read_leaderboards(pages, max_entries=None).rows
    return entries.groupBy(*LeaderboardSelection._fields).agg(
        F.count("*").alias("n_entries")
    )


def dedup_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each leaderboard by wallet, keeping the first entry."""
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    entries = leaderboards.read_leaderboards(pages, max_entries=None).rows
    request_key = F.concat_ws("/", *LeaderboardSelection._fields).alias("request_key")
    return entries.select(request_key, "*").drop(*LeaderboardSelection._fields)


def limit_by_page(
    spark: SparkSession, data_dir: str, max_entries: int = 100
) -> DataFrame:
    """Return each leaderboard's size and last offset after reading whole pages to `max_entries`."""
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    entries = leaderboards.read_leaderboards(pages, max_entries=max_entries).rows
    return entries.groupBy(*LeaderboardSelection._fields).agg(
        F.count("*").alias("n_entries"), F.max("page_offset").alias("last_offset")
    )


def cap_history(
    spark: SparkSession, data_dir: str, max_offset: int | None = MAX_TRADE_OFFSET
) -> DataFrame:
    """List the trade pages whose offset does not exceed `max_offset`."""
    within_cap = PagingRules(max_offset=max_offset).within_cap()
    pages = read_table(spark, data_dir, TRADES.table).filter(within_cap)
    return _page_sizes(get_latest_responses(pages, TRADES.outline()))


def stop_at_page(
    spark: SparkSession, data_dir: str, cutoff_year: int = 2024
) -> DataFrame:
    """List each wallet's trade pages up to the first that is empty or reaches the cutoff."""
    pages = read_table(spark, data_dir, TRADES.table)
    feed = TRADES.only("datetime_utc")
    return _page_sizes(
        paging.apply_paging_rules(
            pages, feed, PagingRules(cutoff_year, max_offset=None)
        )
    )


def since_year(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = 2024,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Return the paginated trades made in or after `cutoff_year`.

    Parsed trades are stored in `landed_trades`, partitioned by `period` (month or day). Reruns
    with the same `output_dir` parse only new responses, regardless of the cutoff year.
    """
    output_root = resolve_output_dir(spark, output_dir)
    landed_trades = LandedFeed.up_to_date(spark, data_dir, output_root, TRADES, period)
    return landed_trades.since(cutoff_year).select(
        "trader", "page_offset", "pos", *CORE_TRADE_COLUMNS
    )


def dedup_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paginated trades by wallet and transaction, keeping the first record."""
    return trades.deduplicate_transactions(_read_records(spark, data_dir, CORE_TRADES))


def dedup_trades_page_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each stored page at its first duplicate transaction, with no other paging rules."""
    records = materialize(_read_records(spark, data_dir, CORE_TRADES))
    return trades.deduplicate_with_page_breaks(records, PagingRules(max_offset=None))


def drop_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse paginated trades into typed columns, excluding the six trader profile fields."""
    pages = read_table(spark, data_dir, TRADES.table)
    return _parse_records(pages, with_inferred_fields(pages, TRADES))


def scan_trades(
    spark: SparkSession,
    data_dir: str,
    wallet: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_TRADE_OFFSET,
    unlisted: str = "json",
) -> DataFrame:
    """Read trades for one wallet or all wallets, applying the paging rules.

    Duplicates are dropped without truncating their page. All fields are kept except the trader
    profile fields. Set `max_offset` to None to disable the offset cap.
    """
    pages = filter_by_wallet(read_table(spark, data_dir, TRADES.table), wallet)
    rules = PagingRules(cutoff_year, max_offset)
    history = trades.read_paged_history(pages, rules, TRADES, page_break=False)
    return format_unlisted_fields(history.rows.drop("response_id"), unlisted)


def dedup_closed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each wallet's paginated closed positions, keeping the first record."""
    return profits.deduplicate_position_records(
        _read_records(spark, data_dir, POSITIONS)
    )


def scan_closed_positions(
    spark: SparkSession,
    data_dir: str,
    wallet: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_POSITION_OFFSET,
    unlisted: str = "json",
) -> DataFrame:
    """Read all fields of closed positions for one or all wallets, applying the paging rules."""
    pages = filter_by_wallet(read_table(spark, data_dir, POSITIONS.table), wallet)
    rules = PagingRules(cutoff_year, max_offset)
    positions, _ = profits.read_paged_positions(pages, rules, POSITIONS.with_unlisted())
    return format_unlisted_fields(positions.rows, unlisted)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and paginated closed positions by name, filling missing columns with null."""
    paged_positions = dedup_closed_positions(spark, data_dir).withColumnRenamed(
        "trader", "proxy_wallet"
    )
    return stack(
        [
            cast_positions(read_table(spark, data_dir, "closed_positions")),
            paged_positions,
        ]
    )


def scan_pnl_points(
    spark: SparkSession, data_dir: str, wallet: str | None = None
) -> DataFrame:
    """Read PnL readings for one wallet or all wallets, in response order."""
    return _read_records(spark, data_dir, PNL, wallet)


def sort_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write PnL readings bucketed by wallet and sorted oldest first, and return them in order.

    The resulting `pnl_series` table supports windows and joins by wallet without a shuffle.
    """
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/pnl_series"
    write_failed_requests(
        output_root, profits.write_series(read_table(spark, data_dir, PNL.table), path)
    )
    return read_bucketed(spark, path).orderBy("trader", "seq")


def trades_with_leaderboard(
    spark: SparkSession,
    data_dir: str,
    max_entries: int | None = None,
    board: str = DEFAULT_LEADERBOARD,
) -> DataFrame:
    """Return the paginated trades of a leaderboard's wallets, joined to their standings."""
    return _read_leaderboard_records(spark, data_dir, CORE_TRADES, board, max_entries)


def pnl_with_leaderboard(
    spark: SparkSession,
    data_dir: str,
    max_entries: int | None = None,
    board: str = DEFAULT_LEADERBOARD,
) -> DataFrame:
    """Return the PnL readings of a leaderboard's wallets, joined to their standings."""
    return _read_leaderboard_records(spark, data_dir, PNL, board, max_entries)


def trades_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study's `trades_data` output and read it back with all columns."""
    study = Study(spark, data_dir, resolve_output_dir(spark, output_dir))
    study.deliver("trades_data", study.trades(study.board()))
    return study.read("trades_data")


def pnl_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the study's `pnl_data` output and read it back."""
    study = Study(spark, data_dir, resolve_output_dir(spark, output_dir))
    study.deliver("pnl_data", study.pnl(study.board()))
    return study.read("pnl_data")
