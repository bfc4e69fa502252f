"""Streaming jobs that incrementally update tables from incoming files.

Each job processes the available files and stops, or runs continuously when given a trigger
`interval` such as "1 minute". Rerunning with the same `output_dir` resumes from the checkpoint.
Late-arriving rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.plans import inputs
from oddslens.sources.storage import resolve_output_dir
from oddslens.streaming import profits, trades
from oddslens.streaming.runner import StreamRun, read_stream


def stream_trade_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming trade pages into a table with one row per wallet and transaction."""
    run = StreamRun(f"{resolve_output_dir(spark, output_dir)}/page_ingest", interval)
    return trades.ingest_pages(read_stream(spark, data_dir, "trade_pages"), run)


def stream_trade_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate redelivered trades in a stream, keeping distinct fills of one transaction."""
    run = StreamRun(f"{resolve_output_dir(spark, output_dir)}/trade_dedup", interval)
    return trades.deduplicate_trades(read_stream(spark, data_dir, "trades"), run)


def stream_wallet_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each wallet's activity counts as trades arrive."""
    run = StreamRun(
        f"{resolve_output_dir(spark, output_dir)}/wallet_activity", interval
    )
    return trades.wallet_activity(read_stream(spark, data_dir, "trades"), run)


def stream_tag_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate trade volume per tag over 24-hour windows that slide every six hours."""
    run = StreamRun(f"{resolve_output_dir(spark, output_dir)}/tag_volume", interval)
    stream = read_stream(spark, data_dir, "trades")
    return trades.tag_volume(stream, inputs.tags(spark, data_dir), run)


def stream_trading_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each wallet's incoming trades, splitting on inactivity gaps over 30 minutes."""
    run = StreamRun(
        f"{resolve_output_dir(spark, output_dir)}/trading_sessions", interval
    )
    return trades.trading_sessions(read_stream(spark, data_dir, "trades"), run)


def stream_pnl_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Publish a live top 100 by realized PnL from a stream that contains duplicates."""
    run = StreamRun(
        f"{resolve_output_dir(spark, output_dir)}/pnl_leaderboard", interval
    )
    return profits.pnl_leaderboard(
        read_stream(spark, data_dir, "closed_positions"), run
    )


def stream_latest_pnl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each wallet's latest PnL, handling late, duplicate and corrected records."""
    run = StreamRun(f"{resolve_output_dir(spark, output_dir)}/latest_pnl", interval)
    return profits.latest_pnl(read_stream(spark, data_dir, "pnl_points"), run)


def stream_position_trade_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join two streams, matching each closed position to its trades in the preceding 24 hours."""
    run = StreamRun(
        f"{resolve_output_dir(spark, output_dir)}/position_matches", interval
    )
    positions = read_stream(spark, data_dir, "closed_positions")
    return profits.match_positions(
        positions, read_stream(spark, data_dir, "trades"), run
    )
