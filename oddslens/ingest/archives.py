"""Clean the three archives: trades, closed positions and PnL readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from oddslens.functions.numbers import (
    finite_or_null,
    is_garbled_number,
    or_zero,
    parse_number,
)
from oddslens.functions.text import is_blank
from oddslens.functions.times import from_epoch, parse_time
from oddslens.operators.selection import with_pushdown_barrier

POSITION_COLUMNS = (
    "proxy_wallet",
    "condition_id",
    "asset",
    "outcome_index",
    "epoch_s",
    "realized_pnl",
)
TRADE_QUALITY_FLAGS = ("no_wallet", "no_market", "bad_time", "bad_size")


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _parse_trade_time(trades: DataFrame) -> Column:
    time = F.col("datetime_utc")
    return parse_time(time) if _is_string_column(trades, "datetime_utc") else time


def _parse_trade_size(trades: DataFrame) -> Column:
    size = F.col("trade_size")
    return (
        parse_number(size)
        if _is_string_column(trades, "trade_size")
        else finite_or_null(size.cast("double"))
    )


def cast_trades(trades: DataFrame) -> DataFrame:
    """Cast `datetime_utc` to timestamp and `trade_size` to double; invalid values become null."""
    with_timestamp = with_pushdown_barrier(
        trades, "datetime_utc", _parse_trade_time(trades)
    )
    return with_timestamp.withColumn("trade_size", _parse_trade_size(trades))


def _filter_complete_trades(trades: DataFrame) -> DataFrame:
    trades_with_ids = trades.filter(
        (F.col("proxy_wallet") != "") & (F.col("condition_id") != "")
    )
    return cast_trades(trades_with_ids).filter(F.isnotnull("datetime_utc"))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return typed trades with a wallet, market and timestamp. Missing or invalid sizes become 0."""
    return _filter_complete_trades(trades).withColumn(
        "trade_size", or_zero("trade_size")
    )


def filter_sized_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades with a parseable size."""
    return _filter_complete_trades(trades).filter(F.isnotnull("trade_size"))


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades with an outcome, a price from 0 to 1 and a positive size."""
    priced_trades = trades.filter(
        F.isnotnull("outcome_index") & F.col("price").between(0, 1)
    )
    return filter_valid_trades(priced_trades).filter(F.col("trade_size") > 0)


def deduplicate_raw_trades(trades: DataFrame) -> DataFrame:
    """Deduplicate raw trades that differ only in `row_id` and `loaded_at`.

    The long `title` column is compared by hash and dropped, which keeps it out of the shuffle.
    """
    dedup_columns = [
        name for name in trades.columns if name not in ("row_id", "loaded_at", "title")
    ]
    grouped = trades.groupBy(*dedup_columns, F.xxhash64("title"))
    return grouped.agg(F.min("row_id").alias("row_id")).select("row_id", *dedup_columns)


def with_quality_flags(trades: DataFrame) -> DataFrame:
    """Add data quality flags to raw trades, plus `dropped` for rows `filter_valid_trades` excludes."""
    flagged = trades.withColumns(
        {
            "no_wallet": is_blank(F.col("proxy_wallet")),
            "no_market": is_blank(F.col("condition_id")),
            "bad_time": F.isnull(_parse_trade_time(trades)),
            "bad_size": F.isnull(_parse_trade_size(trades)),
        }
    )
    return flagged.withColumn("dropped", F.expr("no_wallet OR no_market OR bad_time"))


def _is_invalid_position() -> Column:
    return F.isnull("epoch_s") | is_garbled_number(F.col("realized_pnl"))


def find_invalid_positions(closed_positions: DataFrame) -> DataFrame:
    """Return raw positions with a missing timestamp or malformed amount, labeled with a `reason`."""
    reason = F.when(F.isnull("epoch_s"), "no_time").otherwise("bad_amount")
    return closed_positions.filter(_is_invalid_position()).withColumn("reason", reason)


def cast_positions(closed_positions: DataFrame) -> DataFrame:
    """Cast `realized_pnl` to double and add the closing timestamp as `datetime_utc`."""
    return closed_positions.withColumns(
        {
            "realized_pnl": parse_number(F.col("realized_pnl")),
            "datetime_utc": from_epoch(F.col("epoch_s")),
        }
    )


def filter_valid_positions(closed_positions: DataFrame) -> DataFrame:
    """Return typed, deduplicated valid positions. Missing amounts are kept as null."""
    valid_positions = closed_positions.filter(~_is_invalid_position())
    return cast_positions(valid_positions.select(*POSITION_COLUMNS).distinct())


def filter_raw_settled_positions(closed_positions: DataFrame) -> DataFrame:
    """Return raw positions with a timestamp and an amount, including duplicates."""
    is_settled = F.isnotnull("epoch_s") & F.isnotnull(
        parse_number(F.col("realized_pnl"))
    )
    return closed_positions.filter(is_settled).select(*POSITION_COLUMNS)


def filter_settled_positions(closed_positions: DataFrame) -> DataFrame:
    """Return typed, deduplicated positions with a timestamp and an amount, used for realized PnL."""
    return cast_positions(filter_raw_settled_positions(closed_positions).distinct())


def filter_valid_readings(pnl_points: DataFrame) -> DataFrame:
    """Return PnL readings with a timestamp and a finite value."""
    return pnl_points.filter(
        F.isnotnull("epoch_s") & F.isnotnull(finite_or_null(F.col("pnl_value")))
    )


def get_latest_readings(pnl_points: DataFrame) -> DataFrame:
    """Return the latest valid reading (highest `point_id`) for each trader and timestamp."""
    return (
        filter_valid_readings(pnl_points)
        .groupBy("trader", "epoch_s")
        .agg(F.max_by("pnl_value", "point_id").alias("pnl_value"))
    )
