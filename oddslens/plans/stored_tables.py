"""Incremental table maintenance. Reruns on the same `output_dir` apply only new data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens import maintenance
from oddslens.analytics.markets import with_point_in_time_tags
from oddslens.functions.numbers import sum_amounts
from oddslens.functions.times import iso_to_timestamp, utc_day
from oddslens.plans import inputs
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table


def _split_backlog(
    trades: DataFrame, backlog_until: str
) -> tuple[DataFrame, DataFrame]:
    is_backlog = F.col("loaded_at") < iso_to_timestamp(backlog_until)
    return trades.filter(is_backlog), trades.filter(~is_backlog)


def trade_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge collected trade pages into the stored history, inserting only new transactions."""
    path = f"{resolve_output_dir(spark, output_dir)}/transactions"
    maintenance.add_archived_trades(path, read_table(spark, data_dir, "trades"))
    return maintenance.add_crawled_trades(
        path, read_table(spark, data_dir, "trade_pages")
    )


def market_catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer market responses into the market catalog, ignoring stale ones."""
    return maintenance.upsert_markets(
        f"{resolve_output_dir(spark, output_dir)}/market_catalog",
        read_table(spark, data_dir, "markets"),
        read_table(spark, data_dir, "market_responses"),
    )


def event_tag_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each event's category and tags for point-in-time joins."""
    path = f"{resolve_output_dir(spark, output_dir)}/event_history"
    return maintenance.merge_event_history(
        path, read_table(spark, data_dir, "event_responses")
    )


def trades_with_tags_asof(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the event history and join each trade to the category and tags valid at trade time.

    The history starts with the first stored response. Earlier trades are marked `back_filled`.
    """
    trades = inputs.trades(spark, data_dir).select(
        "row_id", "condition_id", "datetime_utc"
    )
    event_versions = event_tag_history(spark, data_dir, output_dir)
    return with_point_in_time_tags(
        trades, read_table(spark, data_dir, "markets"), event_versions
    )


def trades_by_day_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_until: str = "2025-07-01",
) -> DataFrame:
    """Load trades into a table partitioned by UTC day and return a daily summary.

    Rows that arrived before `backlog_until` are loaded first, then the rest as a second batch.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/trades_by_day"
    backlog, new_trades = _split_backlog(inputs.trades(spark, data_dir), backlog_until)
    maintenance.load_trades_by_day(path, backlog)
    table = maintenance.load_trades_by_day(path, new_trades)
    return (
        table.read()
        .groupBy("date_utc")
        .agg(
            F.count("*").alias("n_trades"),
            F.count_distinct("proxy_wallet").alias("n_wallets"),
            sum_amounts("trade_size").alias("total_size"),
            F.count_if(utc_day("loaded_at") > F.col("date_utc")).alias("n_late"),
        )
    )


def activity_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backlog_until: str = "2025-11-01",
) -> DataFrame:
    """Refresh stored activity features from new trades, recomputing only the affected wallets.

    The initial load uses the rows that arrived before `backlog_until`.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/activity"
    backlog, new_trades = _split_backlog(inputs.trades(spark, data_dir), backlog_until)
    maintenance.refresh_activity(path, backlog)
    return maintenance.refresh_activity(path, new_trades)
