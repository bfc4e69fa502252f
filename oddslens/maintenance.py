"""Incremental batch updates of stored tables.

Each update determines what is new from the table's contents and records the processed input last.
Updates are therefore idempotent and safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.activity import compute_activity_features
from oddslens.functions.labels import first_event_id, market_labels
from oddslens.functions.times import utc_day
from oddslens.ingest.archives import cast_trades
from oddslens.ingest.catalog import extract_event_records, extract_market_records
from oddslens.ingest.trades import read_raw_trades
from oddslens.operators.running import OrderedRows, max_before, running_sum
from oddslens.operators.selection import first_per_key
from oddslens.sources.feeds import EVENTS, MARKETS
from oddslens.sources.responses import decode, get_latest_responses
from oddslens.sources.storage import materialize, materialize_as_parquet
from oddslens.sources.updates import BUCKET, ParquetTable, hash_bucket_column

_TRANSACTION_KEYS = ["transaction_hash", "proxy_wallet"]
_VERSION_SCHEMA = """
    event_id string, version bigint, category string, subcategory string, labels array<string>,
    valid_from timestamp_ltz, valid_to timestamp_ltz, bucket int
"""
_ACTIVITY_SCHEMA = """
    proxy_wallet string, n_trades bigint, n_markets bigint, active_days bigint,
    first_trade_dt timestamp_ltz, last_trade_dt timestamp_ltz, trades_per_active_day double,
    median_intertrade_s double, pct_days_active double, trades_per_market double, action string,
    bucket int
"""


def add_archived_trades(path: str, trades: DataFrame) -> DataFrame:
    """Append raw archive rows, deduplicated by wallet and transaction, and return the history."""
    return _add_transactions(path, cast_trades(trades), ["row_id"], "archive")


def add_crawled_trades(path: str, trade_pages: DataFrame) -> DataFrame:
    """Append new transactions from stored trade pages and return the history."""
    return _add_transactions(
        path, read_raw_trades(trade_pages), ["response_id", "pos"], "crawl"
    )


def _add_transactions(
    path: str, trades: DataFrame, order_by: list[str], origin: str
) -> DataFrame:
    """Append new transactions. Bucketing by wallet lets a small crawl read only its partitions."""
    valid_trades = trades.filter(
        (F.col("proxy_wallet") != "")
        & (F.col("transaction_hash") != "")
        & (F.col("condition_id") != "")
        & F.isnotnull("datetime_utc")
    )
    transactions = first_per_key(valid_trades, _TRANSACTION_KEYS, order_by).select(
        "proxy_wallet",
        "transaction_hash",
        "condition_id",
        "datetime_utc",
        "trade_size",
        F.lit(origin).alias("origin"),
        hash_bucket_column(trades.sparkSession, path, "proxy_wallet").alias(BUCKET),
    )
    history = ParquetTable(
        transactions.sparkSession, path, transactions.schema, BUCKET, ["proxy_wallet"]
    )
    history.append_new(transactions, _TRANSACTION_KEYS)
    return history.read().drop(BUCKET)


def load_trades_by_day(path: str, trades: DataFrame) -> ParquetTable:
    """Append valid trades to a table partitioned by UTC day, with files sorted by wallet and time.

    Late-arriving trades go to a new file in their day's partition; existing files are not modified.
    """
    dated_trades = trades.withColumn("date_utc", utc_day("datetime_utc"))
    sort_cols = ["proxy_wallet", "datetime_utc"]
    table = ParquetTable(
        dated_trades.sparkSession, path, dated_trades.schema, "date_utc", sort_cols
    )
    table.append_new(dated_trades, ["row_id"])
    return table


def upsert_markets(
    path: str, markets: DataFrame, market_responses: DataFrame
) -> DataFrame:
    """Upsert newer responses into the catalog and return it; `markets` seeds a new catalog.

    `action` is the last operation on a row: `inserted`, `updated`, or `kept` if unchanged since
    the initial load.
    """
    bucket = hash_bucket_column(markets.sparkSession, path, "condition_id")
    initial_markets = markets.select(
        *[name for name in markets.columns if name not in ("event_refs", "updated_at")],
        first_event_id(F.col("event_refs")).alias("event_id"),
        "updated_at",
        F.lit("kept").alias("action"),
        bucket.alias(BUCKET),
    )
    catalog = ParquetTable(markets.sparkSession, path, initial_markets.schema, BUCKET)
    if not catalog.exists():
        catalog.append_new(initial_markets, ["condition_id"])

    existing_markets = catalog.read().select(
        "condition_id", F.col("updated_at").alias("known_at")
    )
    is_new = F.isnull("known_at")
    changes = (
        extract_market_records(get_latest_responses(market_responses, MARKETS))
        .withColumnRenamed("fetched_at", "updated_at")
        .join(existing_markets, "condition_id", "left")
        .filter(is_new | (F.col("updated_at") > F.col("known_at")))
        .withColumn("action", F.when(is_new, "inserted").otherwise("updated"))
    )
    catalog.upsert(changes.withColumn(BUCKET, bucket), ["condition_id"])
    return catalog.read().drop(BUCKET)


def merge_event_history(path: str, event_responses: DataFrame) -> DataFrame:
    """Merge responses into the SCD Type 2 history of event categories and tags, and return it.

    A late-arriving response can split a version in two, which cannot be derived from the versions
    alone. Every snapshot is therefore stored too, and versions are rebuilt for events that have a
    new snapshot.
    """
    spark = event_responses.sparkSession
    incoming = extract_event_records(decode(event_responses, EVENTS))
    bucket = hash_bucket_column(spark, path, "event_id")
    incoming = incoming.withColumns(
        {"labels": market_labels(F.col("tags")), BUCKET: bucket}
    ).drop("tags")
    snapshots = ParquetTable(spark, f"{path}/sightings", incoming.schema, BUCKET)
    versions = ParquetTable(spark, f"{path}/versions", _VERSION_SCHEMA, BUCKET)

    new_snapshots = materialize(snapshots.unknown(incoming, ["response_id"]))
    affected_snapshots = snapshots.lookup(new_snapshots, ["event_id"]).union(
        new_snapshots
    )
    versions.upsert(
        _build_event_versions(affected_snapshots).withColumn(BUCKET, bucket),
        ["event_id"],
    )
    snapshots.append(new_snapshots)
    return versions.read().drop(BUCKET)


def _build_event_versions(snapshots: DataFrame) -> DataFrame:
    state = F.struct("category", "subcategory", "labels")
    order_by = ["fetched_at", "response_id"]
    version_starts = materialize(
        OrderedRows.of(snapshots, ["event_id"], order_by)
        .running(previous=max_before(F.struct(*order_by, state.alias("state"))))
        .with_columns(is_change=~state.eqNullSafe(F.col("previous.state")))
        .running(version=running_sum(F.col("is_change").cast("long")))
        .rows.filter("is_change")
        .select(
            "event_id", "version", "category", "subcategory", "labels", "fetched_at"
        )
    )
    version_ends = version_starts.select(
        "event_id",
        (F.col("version") - 1).alias("version"),
        F.col("fetched_at").alias("valid_to"),
    )
    return version_starts.withColumnRenamed("fetched_at", "valid_from").join(
        version_ends, ["event_id", "version"], "left"
    )


def refresh_activity(path: str, trades: DataFrame) -> DataFrame:
    """Refresh the stored activity features from valid trades and return them.

    An exact median cannot be updated incrementally, so trade times and markets are stored as well,
    and wallets with new trades are recomputed from them. `action` is the last operation on a
    wallet: `inserted`, `updated`, or `kept` if unchanged since the initial load.
    """
    spark = trades.sparkSession
    wallet_key = ["proxy_wallet"]
    bucket = hash_bucket_column(spark, path, *wallet_key)
    incoming = trades.select(
        "row_id", *wallet_key, "condition_id", "datetime_utc", bucket.alias(BUCKET)
    )
    history = ParquetTable(spark, f"{path}/trades", incoming.schema, BUCKET, wallet_key)
    features = ParquetTable(spark, f"{path}/features", _ACTIVITY_SCHEMA, BUCKET)

    new_trades = materialize_as_parquet(history.unknown(incoming, ["row_id"]))
    stored_counts = features.lookup(new_trades, wallet_key).select(
        *wallet_key, F.col("n_trades").alias("n_known")
    )
    action = F.when(F.isnull("n_known"), "inserted").otherwise("updated")
    changes = (
        compute_activity_features(
            materialize_as_parquet(history.lookup(new_trades, wallet_key)).union(
                new_trades
            )
        )
        .join(stored_counts, wallet_key, "left")
        # An interrupted refresh may already have updated some wallets.
        .filter(~F.col("n_trades").eqNullSafe(F.col("n_known")))
        .withColumns(
            {"action": action if history.exists() else F.lit("kept"), BUCKET: bucket}
        )
    )
    features.upsert(changes, wallet_key)
    history.append(new_trades)
    return features.read().drop(BUCKET)
