"""Apply the collector's pagination rules to the stored pages of all wallets at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.times import year_start_epoch
from oddslens.operators.running import OrderedRows, max_before
from oddslens.sources.feeds import Feed
from oddslens.sources.responses import get_latest_responses
from oddslens.sources.storage import materialize

# The maximum page offsets that the API serves for a wallet.
MAX_TRADE_OFFSET = 10_000
MAX_POSITION_OFFSET = 100_000


@dataclass(frozen=True)
class PagingRules:
    """Stop conditions for reading a wallet's pages, which are ordered newest first.

    Pagination stops at an empty page, after the first page with a record before 1 January of
    `cutoff_year`, or past `max_offset`. Set `max_offset` to None to disable the offset cap.
    """

    cutoff_year: int = 2024
    max_offset: int | None = MAX_TRADE_OFFSET

    def __post_init__(self) -> None:
        year_start_epoch(self.cutoff_year)

    @property
    def cutoff_epoch(self) -> int:
        """The inclusive cutoff, in epoch seconds."""
        return year_start_epoch(self.cutoff_year)

    @property
    def bounds_trades(self) -> bool:
        """True if the offset cap is low enough for a wallet's trades to fit in one task."""
        return self.max_offset is not None and self.max_offset <= MAX_TRADE_OFFSET

    def is_recent(self, timestamp: Column) -> Column:
        """Return true at or after the cutoff, or null for a null timestamp."""
        return timestamp >= F.timestamp_seconds(F.lit(self.cutoff_epoch))

    def within_cap(self) -> Column:
        """Return true for pages up to and including the offset cap."""
        return (
            F.lit(True)
            if self.max_offset is None
            else F.col("page_offset") <= self.max_offset
        )

    def ends_reading(self, feed: Feed) -> Column:
        """Return true for a decoded page that stops pagination."""
        time_field = feed.field("datetime_utc")
        return is_empty_page() | F.exists(
            "records", lambda r: ~self.is_recent(time_field.read(r))
        )


def is_empty_page() -> Column:
    """Return true for a decoded page with no records, or null if it has no usable response."""
    return F.array_size("records") == 0


def get_pages_within_cap(
    responses: DataFrame, feed: Feed, rules: PagingRules
) -> DataFrame:
    """Return the latest response for each page within the offset cap.

    The added `after_stop` column is true if pagination stops at an earlier page.
    """
    latest_responses = get_latest_responses(responses.filter(rules.within_cap()), feed)
    # The cap bounds the number of pages per wallet; without it, a key can be arbitrarily large.
    order_rows = (
        OrderedRows.of if rules.max_offset is None else OrderedRows.of_small_keys
    )
    flagged = latest_responses.withColumn("_ends", rules.ends_reading(feed))
    ordered_pages = order_rows(flagged, ["request_key"], ["page_offset"])
    pages = ordered_pages.running(_ended=max_before(F.col("_ends"))).rows
    return pages.select(
        *latest_responses.columns, F.col("_ended").eqNullSafe(True).alias("after_stop")
    )


def apply_paging_rules(
    responses: DataFrame, feed: Feed, rules: PagingRules
) -> DataFrame:
    """Return the pages selected by the paging rules. Missing pages do not stop pagination."""
    pages = get_pages_within_cap(responses, feed, rules)
    return materialize(pages.filter(~F.col("after_stop")).drop("after_stop"))
