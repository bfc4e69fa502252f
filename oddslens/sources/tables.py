"""Table schemas and I/O. Each input table is a Parquet file or directory, `<name>.parquet`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from oddslens.sources.storage import get_file_size

logger = logging.getLogger(__name__)

# A task takes about half a second to parse this many bytes of compressed response bodies.
_BODY_BYTES_PER_TASK = 512 * 1024

RESPONSE_SCHEMA = """
    response_id bigint, request_key string, fetched_at timestamp_ltz, http_status int, body string
"""
PAGE_SCHEMA = """
    response_id bigint, request_key string, page_offset bigint, page_limit int,
    fetched_at timestamp_ltz, http_status int, body string
"""

SCHEMAS = {
    "trades": """
        row_id bigint, proxy_wallet string, condition_id string, transaction_hash string,
        datetime_utc string, trade_size string, side string, outcome_index int, price double,
        title string, loaded_at timestamp_ltz
    """,
    "closed_positions": """
        proxy_wallet string, condition_id string, asset string, outcome_index int,
        epoch_s bigint, realized_pnl string
    """,
    "pnl_points": "point_id bigint, trader string, epoch_s bigint, pnl_value double",
    "markets": """
        condition_id string, market_id string, start_date string, start_date_iso string,
        end_date string, end_date_iso string, closed_time string, active boolean, closed boolean,
        resolved boolean, category string, market_type string, format_type string,
        amm_type string, enable_order_book boolean, fpmm_live boolean, neg_risk boolean,
        enable_neg_risk boolean, volume string, volume_num double, liquidity string,
        liquidity_num double, volume_24hr double, volume_1wk double, volume_1mo double,
        volume_1yr double, outcomes string, outcome_prices string, last_trade_price double,
        best_bid double, best_ask double, fee string, maker_base_fee string,
        taker_base_fee string, event_refs array<struct<id: string>>, updated_at timestamp_ltz
    """,
    "market_events": """
        event_id string, title string, category string, subcategory string,
        tags array<struct<label: string>>, updated_at timestamp_ltz
    """,
    "leaderboard_pages": PAGE_SCHEMA,
    "trade_pages": PAGE_SCHEMA,
    "position_pages": PAGE_SCHEMA,
    "pnl_responses": RESPONSE_SCHEMA,
    "market_responses": RESPONSE_SCHEMA,
    "event_responses": RESPONSE_SCHEMA,
    "wallet_labels": """
        label_id bigint, proxy_wallet string, label string, labelled_at timestamp_ltz
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(data_dir, name)
    return repartition_responses(spark.read.schema(SCHEMAS[name]).parquet(path), path)


def repartition_responses(df: DataFrame, path: str) -> DataFrame:
    """Repartition responses read from a single file; return other inputs unchanged.

    A single file often has only one row group, so one task would do all the parsing.
    """
    if "body" not in df.columns:
        return df
    spark = df.sparkSession
    n_splits = (get_file_size(spark, path) or 0) // _BODY_BYTES_PER_TASK
    n_partitions = min(n_splits, spark.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, "response_id") if n_partitions > 1 else df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Write rows that need review with `write_table`, logging a warning if there are any."""
    report_df = write_table(df, path)
    if not report_df.isEmpty():
        logger.warning("some rows need attention: see %s", path)
    return report_df
