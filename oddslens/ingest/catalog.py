"""Build market, event and tag tables from stored responses or saved catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.labels import (
    TAG_PREFIX,
    first_event_id,
    first_labels,
    market_labels,
    labels_to_columns,
)
from oddslens.operators.joins import fits_broadcast
from oddslens.operators.selection import stack, with_pushdown_barrier
from oddslens.sources.feeds import EVENTS, MARKET_FIELDS, MARKETS, Feed
from oddslens.sources.responses import (
    IngestResult,
    get_latest_responses,
    record_columns,
    unanswered,
)
from oddslens.sources.storage import materialize, materialize_with_count

MARKET_COLUMNS = tuple(field.column for field in MARKET_FIELDS)


def get_traded_market_ids(trades: DataFrame) -> DataFrame:
    """Return the distinct, non-empty market ids in `trades`."""
    return trades.filter(F.col("condition_id") != "").select("condition_id").distinct()


def extract_first_records(decoded: DataFrame, feed: Feed, key_column: str) -> DataFrame:
    """Return each valid response's request key, a `found` flag and its first record's fields."""
    return decoded.filter(F.isnotnull("records")).select(
        F.col("request_key").alias(key_column),
        "response_id",
        "fetched_at",
        (F.array_size("records") > 0).alias("found"),
        *record_columns(F.get("records", 0), feed),
    )


def extract_market_records(decoded: DataFrame) -> DataFrame:
    """Extract markets and their `event_id` from decoded responses, keyed by the requested id."""
    markets = extract_first_records(decoded, MARKETS, "condition_id").filter("found")
    with_event = with_pushdown_barrier(
        markets, "event_id", first_event_id(F.col("event_refs"))
    )
    return with_event.drop("found", "event_refs")


def extract_event_records(decoded: DataFrame) -> DataFrame:
    """Extract events from decoded responses, keyed by the requested id."""
    return (
        extract_first_records(decoded, EVENTS, "event_id").filter("found").drop("found")
    )


def extract_event_labels(responses: DataFrame, n_tags: int = 5) -> IngestResult:
    """Return the categories and first `n_tags` tag labels of each requested event."""
    latest_responses = materialize(get_latest_responses(responses, EVENTS))
    labels = first_labels(F.col("tags"), n_tags).alias("labels")
    events = extract_first_records(latest_responses, EVENTS, "event_id")
    return IngestResult(
        events.select("event_id", "found", "category", "subcategory", labels),
        unanswered(latest_responses, EVENTS),
    )


def extract_event_topics(events: DataFrame) -> DataFrame:
    """Select the categories and `labels` that markets inherit from each event."""
    return with_pushdown_barrier(events, "labels", market_labels(F.col("tags"))).select(
        "event_id",
        F.col("category").alias("event_category"),
        F.col("subcategory").alias("event_subcategory"),
        "labels",
    )


def build_market_info(
    market_ids: DataFrame, market_responses: DataFrame, event_responses: DataFrame
) -> IngestResult:
    """Build a wide row per `condition_id`: its fields, its first event's categories and six tags.

    Markets not found by the API keep their id and are flagged as `missing`.
    """
    market_ids, n_markets = materialize_with_count(market_ids)
    latest_market_responses = _get_responses_for_ids(
        market_ids, n_markets, market_responses, MARKETS
    )
    markets = extract_market_records(latest_market_responses)
    latest_event_responses = _get_responses_for_ids(
        markets.select("event_id"), n_markets, event_responses, EVENTS
    )
    market_info = (
        market_ids.join(markets, "condition_id", "left")
        .join(
            extract_event_topics(extract_event_records(latest_event_responses)),
            "event_id",
            "left",
        )
        .select(
            "condition_id",
            *MARKET_COLUMNS,
            "event_category",
            "event_subcategory",
            *labels_to_columns(F.col("labels")),
            F.isnull("response_id").alias("missing"),
        )
    )
    return IngestResult(
        market_info,
        stack(
            [
                unanswered(latest_market_responses, MARKETS),
                unanswered(latest_event_responses, EVENTS),
            ]
        ),
    )


def _get_responses_for_ids(
    ids: DataFrame, max_ids: int, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Return the latest responses for up to `max_ids` ids, filtering before parsing if broadcastable."""
    keys = ids.toDF("request_key")
    if fits_broadcast(max_ids):
        matching_responses = responses.join(
            F.broadcast(keys), "request_key", "left_semi"
        )
        return materialize(get_latest_responses(matching_responses, feed))
    latest_responses = get_latest_responses(responses, feed)
    return materialize(
        latest_responses.join(keys.distinct(), "request_key", "left_semi")
    )


def join_market_topics(markets: DataFrame, market_events: DataFrame) -> DataFrame:
    """Left join catalog markets to `extract_event_topics` on each market's first `event_id`."""
    market_event_ids = markets.select(
        "condition_id", first_event_id(F.col("event_refs")).alias("event_id")
    )
    return market_event_ids.join(
        extract_event_topics(market_events), "event_id", "left"
    )


def market_tags(topics: DataFrame) -> DataFrame:
    """Build the market-tag bridge table from `join_market_topics`, with each tag's first position."""
    labelled = topics.filter(F.isnotnull("labels"))
    return labelled.withColumn("tag", F.explode(F.array_distinct("labels"))).select(
        "condition_id",
        "tag",
        F.array_position("labels", F.col("tag")).cast("int").alias("tag_position"),
    )


def get_tag_columns(market_info: DataFrame) -> list[str]:
    """Return the tag column names of a wide market table."""
    return [name for name in market_info.columns if name.startswith(TAG_PREFIX)]


def unpivot_tag_columns(market_info: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per market and `tag_` column; empty without tag columns."""
    tag_values = F.array(
        *[market_info[name].cast("string") for name in get_tag_columns(market_info)]
    )
    exploded = market_info.select(
        "condition_id", F.posexplode(tag_values.cast("array<string>"))
    )
    return exploded.select(
        "condition_id",
        F.col("col").alias("tag"),
        (F.col("pos") + 1).alias("tag_position"),
    )


def extract_wide_market_tags(market_info: DataFrame) -> DataFrame:
    """Build the same bridge table as `market_tags` from the non-empty tags of a wide table."""
    non_empty_tags = unpivot_tag_columns(market_info).filter(F.col("tag") != "")
    return non_empty_tags.groupBy("condition_id", "tag").agg(
        F.min("tag_position").alias("tag_position")
    )
