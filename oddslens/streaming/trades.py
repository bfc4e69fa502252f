"""Streaming trade jobs. Each function runs its streaming query and returns its output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import trade_time_bounds, pct_days_active
from oddslens.functions.numbers import from_millionths, sum_amounts, to_millionths
from oddslens.functions.times import HOUR_S, MICROS_PER_SECOND, utc_day, utc_month
from oddslens.ingest.archives import filter_valid_trades
from oddslens.ingest.trades import extract_page_trades
from oddslens.operators.joins import fits_broadcast
from oddslens.operators.selection import stack
from oddslens.operators.timelines import merge_spans
from oddslens.sources.feeds import CORE_TRADE_COLUMNS, CORE_TRADES
from oddslens.sources.responses import decode, validate_responses
from oddslens.sources.storage import materialize, materialize_with_count
from oddslens.sources.updates import ParquetTable
from oddslens.streaming.runner import (
    StreamRun,
    foreach_batch_writer,
    deduplicate_stream,
    subtotals,
    upsert_writer,
)

# Consecutive steps of a tag assigned to the same partition, so that few windows span partitions.
_STEPS_PER_GROUP = 64


def ingest_pages(trade_pages: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert the earliest record per wallet and transaction; quarantine invalid responses.

    The state store tracks each transaction's record, so redelivered records never reach the
    table. The table is partitioned by the day a transaction was first seen: new transactions are
    appended, and a late-arriving earlier record rewrites only that day's partition.
    """
    spark = trade_pages.sparkSession
    key_columns = ["trader", "transaction_hash"]
    columns = ["response_id", "pos", "trader", *CORE_TRADE_COLUMNS]
    updates = (
        extract_page_trades(decode(trade_pages, CORE_TRADES))
        .filter(F.isnotnull("datetime_utc"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(key_columns)
        .agg(
            F.min(F.struct(*columns, "batch_time")).alias("earliest"),
            utc_day(F.min("batch_time")).alias("first_seen"),
            F.max("batch_time").alias("this_batch"),
        )
        .filter(F.col("earliest.batch_time") == F.col("this_batch"))
        .select(*[f"earliest.{name}" for name in columns], "first_seen")
    )
    table = ParquetTable(spark, run.path("trades"), updates.schema, "first_seen")
    invalid_responses = decode(trade_pages, CORE_TRADES.outline()).filter(
        F.isnull("records")
    )
    quarantine = run.file_sink(
        validate_responses(invalid_responses, CORE_TRADES), "quarantine"
    )
    run.process(
        spark, trades=upsert_writer(updates, table, key_columns), quarantine=quarantine
    )
    return table.read().select(columns)


def deduplicate_trades(trades: DataFrame, run: StreamRun) -> DataFrame:
    """Append valid trades, dropping duplicate deliveries but keeping distinct fills."""
    # Adding zero normalizes -0.0 to 0.0, so both produce the same deduplication key.
    size = (F.col("trade_size") + 0.0).alias("trade_size")
    fill_columns = [
        "proxy_wallet",
        "transaction_hash",
        "condition_id",
        "datetime_utc",
        size,
    ]
    return run.append(
        deduplicate_stream(filter_valid_trades(trades).select(fill_columns)), "trades"
    )


def wallet_activity(trades: DataFrame, run: StreamRun) -> DataFrame:
    """Incrementally update the activity metrics of each wallet.

    Distinct markets are counted by deduplicating (wallet, market) pairs. Active days are collected
    in a set, whose size is bounded by the number of calendar days.
    """
    valid_trades = filter_valid_trades(trades)
    new_markets = deduplicate_stream(
        valid_trades.select("proxy_wallet", "condition_id")
    )
    activity = (
        stack([valid_trades.select("proxy_wallet", "datetime_utc"), new_markets])
        .groupBy("proxy_wallet")
        .agg(
            F.count("datetime_utc").alias("n_trades"),
            F.count("condition_id").alias("n_markets"),
            F.size(F.collect_set(utc_day("datetime_utc")))
            .cast("long")
            .alias("active_days"),
            *trade_time_bounds(),
        )
        .withColumn("pct_days_active", pct_days_active())
    )
    return run.keep_current(activity, "wallet_activity", "proxy_wallet")


def tag_volume(
    trades: DataFrame,
    tags: DataFrame,
    run: StreamRun,
    step_s: int = 6 * HOUR_S,
    n_steps: int = 4,
) -> DataFrame:
    """Aggregate trade count and size per tag over sliding windows of `n_steps` steps.

    Windows slide by `step_s` seconds. Trades are pre-aggregated per step and repartitioned by tag
    and step range before each row is expanded into its overlapping windows.
    """
    epoch_micros = F.unix_micros("datetime_utc")
    step_micros = step_s * MICROS_PER_SECOND
    steps = filter_valid_trades(trades).select(
        "condition_id",
        (epoch_micros - F.pmod(epoch_micros, F.lit(step_micros))).alias("step_start"),
        F.lit(1).cast("long").alias("n_trades"),
        to_millionths("trade_size").alias("millionths"),
    )
    start = F.col("step_start")
    window = F.window(
        F.timestamp_micros(start), f"{n_steps * step_s} seconds", f"{step_s} seconds"
    )
    tag_size = from_millionths(F.sum("millionths"))
    volumes = (
        subtotals(
            _join_tags_to_subtotals(steps, tags).drop("condition_id"),
            ["tag", "step_start"],
        )
        .repartition("tag", F.floor(start / (step_micros * _STEPS_PER_GROUP)))
        .groupBy("tag", window)
        .agg(F.sum("n_trades").alias("n_trades"), tag_size.alias("tag_size"))
        .select(
            "tag", F.col("window.start").alias("window_start"), "n_trades", "tag_size"
        )
        .withColumn("month", utc_month("window_start"))
    )
    table = ParquetTable(
        trades.sparkSession, run.path("tag_volume"), volumes.schema, "month"
    )
    run.process(
        table.spark, tag_volume=upsert_writer(volumes, table, ["tag", "window_start"])
    )
    return table.read().drop("month")


def _join_tags_to_subtotals(steps: DataFrame, tags: DataFrame) -> DataFrame:
    tags, n_tags = materialize_with_count(tags.select("condition_id", "tag"))
    if fits_broadcast(n_tags):
        return steps.join(F.broadcast(tags), "condition_id")
    # AQE does not split skewed streaming joins, so pre-aggregate by step to shrink hot markets.
    return subtotals(steps, ["condition_id", "step_start"]).join(tags, "condition_id")


def trading_sessions(
    trades: DataFrame, run: StreamRun, max_gap_s: int = 1800
) -> DataFrame:
    """Sessionize each wallet's trades, allowing at most `max_gap_s` seconds between trades.

    Without a watermark, Spark's `session_window` must re-emit all sessions in every batch. Instead,
    the state holds tumbling windows of `max_gap_s` seconds, whose trades always share a session,
    and only sessions near an updated window are rebuilt. Sessions are partitioned by end month.
    """
    spark = trades.sparkSession
    session_key = ["proxy_wallet", "session_start"]
    month = utc_month("session_end")
    windows = (
        filter_valid_trades(trades)
        .groupBy("proxy_wallet", F.window("datetime_utc", f"{max_gap_s} seconds"))
        .agg(
            F.min("datetime_utc").alias("session_start"),
            F.max("datetime_utc").alias("session_end"),
            F.count("*").alias("n_trades"),
            sum_amounts("trade_size").alias("total_size"),
        )
        .withColumn("month", month)
    )
    window_table = ParquetTable(spark, run.path("windows"), windows.schema, "month")
    session_table = ParquetTable(
        spark, run.path("sessions"), windows.drop("window").schema, "month"
    )
    totals = [
        F.sum("n_trades").alias("n_trades"),
        sum_amounts("total_size").alias("total_size"),
    ]

    def rebuild_sessions(updated_windows: DataFrame) -> None:
        updated_windows = materialize(updated_windows)
        window_table.upsert(updated_windows, ["proxy_wallet", "window"])
        stale_sessions = materialize(
            _find_nearby_spans(session_table, updated_windows, max_gap_s)
        )
        affected_windows = _find_nearby_spans(
            window_table, stack([updated_windows, stale_sessions]), 0
        )
        new_sessions = merge_spans(
            affected_windows, *session_key, "session_end", totals, max_gap_s
        )
        session_table.upsert(
            new_sessions.withColumn("month", month), session_key, removed=stale_sessions
        )

    run.process(spark, sessions=foreach_batch_writer(windows, rebuild_sessions))
    return session_table.read().drop("month")


def _find_nearby_spans(
    table: ParquetTable, spans: DataFrame, margin_s: int
) -> DataFrame:
    """Return stored spans within `margin_s` seconds of their wallet's time range in `spans`."""

    def add_seconds(timestamp: Column, seconds: int) -> Column:
        return F.timestamp_micros(
            F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND
        )

    wallet_ranges = spans.groupBy("proxy_wallet").agg(
        add_seconds(F.min("session_start"), -margin_s).alias("since"),
        add_seconds(F.max("session_end"), margin_s).alias("until"),
    )
    (first_month,) = wallet_ranges.agg(utc_month(F.min("since"))).first()
    return (
        table.read()
        .filter(F.col("month") >= first_month)
        .join(wallet_ranges, "proxy_wallet")
        .filter("session_end >= since AND session_start <= until")
        .select(table.schema.names)
    )
