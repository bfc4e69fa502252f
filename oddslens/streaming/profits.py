"""Streaming PnL jobs. Each function runs a streaming query and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import sum_amounts
from oddslens.functions.times import DAY_S, from_epoch, seconds_between, utc_day
from oddslens.ingest.archives import (
    filter_raw_settled_positions,
    cast_positions,
    filter_valid_readings,
    filter_valid_trades,
)
from oddslens.operators.selection import top_rows
from oddslens.sources.tables import write_table
from oddslens.sources.updates import ParquetTable
from oddslens.streaming.runner import (
    StreamRun,
    foreach_batch_writer,
    deduplicate_stream,
)

_OUTCOME_KEYS = ["proxy_wallet", "condition_id", "outcome_index"]
_LEADERBOARD_SCHEMA = (
    "board_rank bigint, proxy_wallet string, pnl double, n_positions bigint"
)


def latest_pnl(pnl_points: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain each wallet's latest PnL reading, breaking ties by the latest correction."""
    latest_point = F.max(F.struct("epoch_s", "point_id", "pnl_value")).alias("newest")
    latest_df = (
        filter_valid_readings(pnl_points)
        .groupBy("trader")
        .agg(latest_point)
        .select(
            "trader",
            "newest.point_id",
            from_epoch(F.col("newest.epoch_s")).alias("datetime_utc"),
            "newest.pnl_value",
        )
    )
    return run.keep_current(latest_df, "latest_pnl", "trader")


def pnl_leaderboard(
    closed_positions: DataFrame, run: StreamRun, limit: int = 100
) -> DataFrame:
    """Write the top `limit` wallets by PnL to `board` after each micro-batch and return the table.

    The state store holds totals for all wallets, so a wallet can re-enter the leaderboard.
    """
    spark = closed_positions.sparkSession
    path = run.path("board")
    totals_df = (
        _prepare_settled_positions(closed_positions)
        .groupBy("proxy_wallet")
        .agg(
            sum_amounts("realized_pnl").alias("pnl"), F.count("*").alias("n_positions")
        )
    )

    def write_leaderboard(batch_df: DataFrame) -> None:
        write_table(
            top_rows(batch_df, [F.desc("pnl"), "proxy_wallet"], limit, "board_rank"),
            path,
        )

    run.process(
        spark, board=foreach_batch_writer(totals_df, write_leaderboard, mode="complete")
    )
    return ParquetTable(spark, path, _LEADERBOARD_SCHEMA).read()


def match_positions(
    closed_positions: DataFrame,
    trades: DataFrame,
    run: StreamRun,
    lookback_s: int = DAY_S,
) -> DataFrame:
    """Join each settled position to the wallet's trades of that outcome in the lookback window.

    Both sides are buffered in the state store, so either can arrive first. The join key includes
    the trade date, so positions in heavily traded outcomes are compared only with nearby trades.
    """
    positions_df = _prepare_settled_positions(closed_positions).withColumnRenamed(
        "datetime_utc", "closed_at"
    )
    closing_day = utc_day("closed_at")
    lookback_dates = F.sequence(
        F.date_sub(closing_day, -(-lookback_s // DAY_S)), closing_day
    )
    trades_df = filter_valid_trades(trades).select(
        *_OUTCOME_KEYS,
        "row_id",
        F.col("datetime_utc").alias("traded_at"),
        utc_day("datetime_utc").alias("day"),
    )
    matches_df = (
        positions_df.withColumn("day", F.explode(lookback_dates))
        .join(trades_df, [*_OUTCOME_KEYS, "day"])
        .filter(seconds_between("traded_at", "closed_at").between(0, lookback_s))
        .select(*_OUTCOME_KEYS, "closed_at", "realized_pnl", "row_id", "traded_at")
    )
    return run.append(matches_df, "matches")


def _prepare_settled_positions(closed_positions: DataFrame) -> DataFrame:
    return cast_positions(
        deduplicate_stream(filter_raw_settled_positions(closed_positions))
    )
