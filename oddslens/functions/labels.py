"""Column expressions for the arrays in catalog records: market events and event tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddslens.functions.text import blank_to_null, is_blank

TAGS_PER_MARKET = 6
TAG_PREFIX = "tag_"


def first_event_id(events: Column) -> Column:
    """Return the first event's id, or null if it is missing. Never falls back to later events."""
    return blank_to_null(F.get(events, 0)["id"])


def first_labels(tags: Column, count: int = 5) -> Column:
    """Return the unmodified labels of the first `count` tags; an empty array if there are none."""
    return F.coalesce(F.slice(tags["label"], 1, count), F.array())


def take_until_blank(labels: Column) -> Column:
    """Return the labels before the first null or empty one."""
    first_blank = F.array_position(F.transform(labels, is_blank), True)
    return F.when(first_blank == 0, labels).otherwise(
        F.slice(labels, 1, first_blank - 1)
    )


def market_labels(tags: Column) -> Column:
    """Return the labels a market inherits from its event, preserving order and duplicates."""
    return take_until_blank(first_labels(tags, TAGS_PER_MARKET))


def labels_to_columns(labels: Column) -> list[Column]:
    """Expand a label array into the columns `tag_1` to `tag_6`."""
    return [
        F.get(labels, i).alias(f"{TAG_PREFIX}{i + 1}") for i in range(TAGS_PER_MARKET)
    ]
