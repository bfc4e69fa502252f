"""Individual market enrichment steps, each runnable on its own to trace tag lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.functions import labels
from oddslens.ingest import catalog
from oddslens.plans import inputs
from oddslens.sources import csv_files
from oddslens.sources.feeds import EVENTS, MARKETS
from oddslens.sources.responses import decode, get_latest_responses
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table


def distinct_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of traded markets."""
    return catalog.get_traded_market_ids(inputs.raw_trades(spark, data_dir))


def first_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a `found` flag and the market ID for every usable market response."""
    feed = MARKETS.only("market_id")
    decoded = decode(read_table(spark, data_dir, feed.table), feed)
    return catalog.extract_first_records(decoded, feed, "condition_id").drop(
        "fetched_at"
    )


def scan_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest record of every requested market that was found."""
    responses = get_latest_responses(
        read_table(spark, data_dir, MARKETS.table), MARKETS
    )
    return catalog.extract_market_records(responses).drop("response_id", "fetched_at")


def market_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 34 market attribute columns."""
    return scan_markets(spark, data_dir).select(*catalog.MARKET_COLUMNS)


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the categories and all tag labels of every requested event that was found."""
    responses = get_latest_responses(read_table(spark, data_dir, EVENTS.table), EVENTS)
    all_labels = F.coalesce("tags.label", F.array()).alias("labels")
    return catalog.extract_event_records(responses).select(
        "event_id", "category", "subcategory", all_labels
    )


def lookup_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join traded markets to their API records, flagging unmatched ones as `missing`."""
    market_records = scan_markets(spark, data_dir).withColumn("missing", F.lit(False))
    traded_markets = distinct_markets(spark, data_dir)
    return traded_markets.join(market_records, "condition_id", "left").fillna(
        {"missing": True}
    )


def first_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first event ID of every catalog market."""
    event_id = labels.first_event_id(F.col("event_refs")).alias("event_id")
    return read_table(spark, data_dir, "markets").select("condition_id", event_id)


def labels_until_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog event's first six labels, truncated at the first blank label."""
    events = catalog.extract_event_topics(read_table(spark, data_dir, "market_events"))
    return events.select("event_id", "labels")


def lookup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every catalog market to its event's categories and labels."""
    return inputs.market_topics(spark, data_dir)


def tags_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every catalog market's labels into the columns `tag_1` to `tag_6`."""
    topics = inputs.market_topics(spark, data_dir)
    return topics.select("*", *labels.labels_to_columns(F.col("labels"))).drop("labels")


def tag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the market ID and tag columns from the wide market table."""
    wide_df = tags_wide(spark, data_dir)
    return wide_df.select("condition_id", *catalog.get_tag_columns(wide_df))


def tags_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the tag columns into rows, including null and empty values."""
    return catalog.unpivot_tag_columns(tags_wide(spark, data_dir))


def nonblank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out null and empty tags, keeping duplicates."""
    return tags_long(spark, data_dir).filter(F.col("tag") != "")


def distinct_market_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (market, tag) pairs in the wide market table."""
    return catalog.extract_wide_market_tags(tags_wide(spark, data_dir))


def write_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the wide tag columns as a `market_tags` CSV for topic jobs, and read it back."""
    path = f"{resolve_output_dir(spark, output_dir)}/market_tags"
    csv_files.write_csv(tag_columns(spark, data_dir), path)
    return csv_files.read_csv(spark, path)
