"""Jobs that write tables once in a storage layout optimized for repeated reads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics.progress import compute_pnl_changes, compute_running_trade_stats
from oddslens.concurrency import run_concurrently
from oddslens.ingest import profits
from oddslens.ingest.feed_tables import describe_fields, build_feed_table
from oddslens.operators.selection import stack
from oddslens.plans import inputs
from oddslens.sources.bucketed import read_bucketed, read_ordered, write_ordered
from oddslens.sources.feeds import PNL, POSITIONS, TRADES, Feed
from oddslens.sources.responses import IngestResult, write_failed_requests
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table, write_table


def typed_feed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write trades, positions and PnL readings as typed tables and return per-field statistics.

    Every field gets a column, even if it is undeclared and appears in only one record.
    """
    output_root = resolve_output_dir(spark, output_dir)
    feeds = (TRADES, POSITIONS, PNL)

    def ingest_feed(feed: Feed) -> IngestResult:
        result = build_feed_table(read_table(spark, data_dir, feed.table), feed)
        write_table(result.rows, f"{output_root}/{feed.table}")
        return result

    def describe_feed(feed: Feed) -> DataFrame:
        field_stats = describe_fields(spark.read.parquet(f"{output_root}/{feed.table}"))
        return field_stats.select(F.lit(feed.table).alias("feed"), "*")

    write_failed_requests(
        output_root,
        *run_concurrently(spark, *[partial(ingest_feed, feed) for feed in feeds]),
    )
    return stack([describe_feed(feed) for feed in feeds])


def pnl_series_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Compute the change and drawdown from peak for each PnL reading, without a shuffle.

    `table` is the `pnl_series` table written by `sort_series`. If omitted, it is written first.
    """
    if table is None:
        table = f"{resolve_output_dir(spark, output_dir)}/pnl_series"
        profits.write_series(read_table(spark, data_dir, PNL.table), table)
    return compute_pnl_changes(read_bucketed(spark, table))


def wallet_trade_timeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Compute each trade's sequence number, time since last trade and cumulative size per wallet.

    Trades are first written sorted to `trades_by_wallet`, unless `table` points to such a table.
    Reading it avoids shuffling the trades while still splitting large wallets across tasks.
    """
    if table is None:
        table = f"{resolve_output_dir(spark, output_dir)}/trades_by_wallet"
        trades = inputs.trades(spark, data_dir)
        write_ordered(trades, table, ["proxy_wallet"], ["datetime_utc", "row_id"])
    return compute_running_trade_stats(read_ordered(spark, table))
