"""Read each wallet's full history from stored responses, with no offset limit or date cutoff."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import parse_number, sum_amounts
from oddslens.ingest.leaderboards import LeaderboardSelection, read_leaderboards
from oddslens.ingest.profits import deduplicate_position_records
from oddslens.ingest.trades import read_full_history
from oddslens.operators.selection import stack
from oddslens.sources.feeds import LEADERBOARD, PNL, POSITIONS, TRADES, Feed
from oddslens.sources.responses import (
    RECORD_COLUMN,
    IngestResult,
    get_latest_responses,
    unanswered,
    explode_records,
)
from oddslens.sources.storage import materialize

WALLET_FEEDS = (TRADES, POSITIONS, PNL)


class WalletRecords(NamedTuple):
    """Ingest results for each of the `WALLET_FEEDS`, with the wallet in the `trader` column."""

    trades: IngestResult
    positions: IngestResult
    readings: IngestResult


def read_overall_leaderboard(
    pages: DataFrame, feed: Feed = LEADERBOARD
) -> IngestResult:
    """Return each wallet's first entry on the full overall leaderboard, keyed by `trader`."""
    leaderboard = read_leaderboards(pages, [LeaderboardSelection()], None, feed)
    entries = leaderboard.rows.withColumnRenamed("proxy_wallet", "trader")
    return leaderboard._replace(rows=entries.filter(F.col("trader") != ""))


def read_wallet_records(
    responses: Mapping[Feed, DataFrame],
    transform_feed: Callable[[Feed], Feed] = lambda feed: feed,
) -> WalletRecords:
    """Read deduplicated trades and positions, and all PnL readings. `transform_feed` may add fields."""

    def read_all_records(feed: Feed, *numeric_columns: str) -> IngestResult:
        """Parse `numeric_columns` as doubles to keep fractional values and out-of-range times."""
        fields = tuple(
            (
                field._replace(convert=parse_number)
                if field.column in numeric_columns
                else field
            )
            for field in feed.fields
        )
        transformed_feed = transform_feed(replace(feed, fields=fields))
        latest_responses = materialize(
            get_latest_responses(responses[feed], transformed_feed)
        )
        records = explode_records(
            latest_responses, transformed_feed, feed.request
        ).withColumnRenamed("request_key", "trader")
        return IngestResult(records, unanswered(latest_responses, feed))

    trades_feed = transform_feed(
        TRADES.only("transaction_hash", "datetime_utc", "trade_size")
    )
    positions = read_all_records(POSITIONS, "outcome_index", "datetime_utc")
    return WalletRecords(
        read_full_history(responses[TRADES], trades_feed),
        positions._replace(rows=deduplicate_position_records(positions.rows)),
        read_all_records(PNL, "epoch_s"),
    )


def combine_wallet_records(
    leaderboard: IngestResult, records: WalletRecords
) -> DataFrame:
    """Union the raw JSON records of all feeds. The feeds must have been read using `with_text`."""
    feed_results = zip((LEADERBOARD, *WALLET_FEEDS), (leaderboard, *records))
    selected_columns = {"trader", "page_offset", "pos", RECORD_COLUMN}
    combined = stack(
        [
            result.rows.select(
                F.lit(feed.table).alias("feed"),
                *selected_columns & set(result.rows.columns),
            )
            for feed, result in feed_results
        ]
    )
    n_fields = F.size(F.array_distinct(F.json_object_keys(RECORD_COLUMN))).alias(
        "n_fields"
    )
    valid_records = combined.filter(
        F.isnotnull(RECORD_COLUMN) & (F.col("trader") != "")
    )
    return valid_records.select(
        "trader", "feed", "page_offset", "pos", RECORD_COLUMN, n_fields
    )


def reconcile_leaderboard(leaderboard: DataFrame, records: WalletRecords) -> DataFrame:
    """Compare each leaderboard entry's PnL and volume with totals from its wallet's records."""
    readings = records.readings.rows.dropna(subset=["epoch_s", "pnl_value"])
    metrics = {
        "series_pnl": (readings, F.max_by("pnl_value", F.struct("epoch_s", "pos"))),
        "positions_pnl": (records.positions.rows, sum_amounts("realized_pnl")),
        "trades_vol": (records.trades.rows, sum_amounts("trade_size")),
    }
    for name, (df, agg_expr) in metrics.items():
        leaderboard = leaderboard.join(
            df.groupBy("trader").agg(agg_expr.alias(name)), "trader", "left"
        )
    return leaderboard.select(
        F.col("trader").alias("proxy_wallet"),
        "board_rank",
        F.col("pnl").alias("board_pnl"),
        F.col("vol").alias("board_vol"),
        *metrics,
        (F.col("series_pnl") - F.col("pnl")).alias("series_gap"),
        (F.col("positions_pnl") - F.col("pnl")).alias("positions_gap"),
        F.try_divide("trades_vol", "vol").alias("vol_coverage"),
    )
