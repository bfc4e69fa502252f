"""Parse leaderboard entries from stored API pages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.ingest.paging import is_empty_page
from oddslens.operators.joins import broadcast_if_small, fits_broadcast
from oddslens.operators.selection import first_per_key, top_per_key
from oddslens.sources.feeds import LEADERBOARD, Feed
from oddslens.sources.responses import (
    IngestResult,
    get_latest_responses,
    unanswered,
    explode_records,
)
from oddslens.sources.storage import materialize

# Selection values supported by the API.
CATEGORIES = (
    "OVERALL",
    "POLITICS",
    "SPORTS",
    "CRYPTO",
    "CULTURE",
    "MENTIONS",
    "WEATHER",
    "ECONOMICS",
    "TECH",
    "FINANCE",
)
TIME_PERIODS = ("DAY", "WEEK", "MONTH", "ALL")
ORDERINGS = ("PNL", "VOL")

DEFAULT_LEADERBOARD = "OVERALL/ALL/PNL"
STANDING_COLUMNS = ("board_rank", "pnl", "vol")


class LeaderboardSelection(NamedTuple):
    """Identifies a leaderboard. A selection that the API does not support has no entries."""

    category: str = "OVERALL"
    time_period: str = "ALL"
    order_by: str = "PNL"

    @classmethod
    def parse(cls, key: str) -> LeaderboardSelection:
        """Parse a selection from a `CATEGORY/PERIOD/ORDER` key."""
        parts = key.split("/")
        if len(parts) != len(cls._fields):
            raise ValueError(
                f"a board is written as CATEGORY/PERIOD/ORDER, got {key!r}"
            )
        return cls(*parts)

    @property
    def key(self) -> str:
        """The request key of this selection."""
        return "/".join(self)


ALL_SELECTIONS = tuple(
    LeaderboardSelection(*s) for s in product(CATEGORIES, TIME_PERIODS, ORDERINGS)
)


def filter_valid_selections(
    selections: Sequence[LeaderboardSelection],
) -> list[LeaderboardSelection]:
    """Return the supported selections, without duplicates."""
    return [selection for selection in ALL_SELECTIONS if selection in selections]


def _deduplicate_entries(pages: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first entry per leaderboard and wallet.

    Duplicates occur when the rankings change during pagination.
    """
    entries = explode_records(pages, feed, feed.request)
    return first_per_key(
        entries, ["request_key", "proxy_wallet"], ["page_offset", "pos"]
    )


def _is_within_entry_limit(responses: DataFrame, max_entries: int | None) -> Column:
    """Build a predicate that matches each leaderboard's pages up to and including its stop page.

    The stop page is the first one that is empty or brings the entry count to `max_entries`.
    """
    stop_pages = responses.filter(is_empty_page()).select(LEADERBOARD.request)
    if max_entries is not None:
        entries = _deduplicate_entries(responses, LEADERBOARD.only("proxy_wallet"))
        ranked = top_per_key(
            entries, ["request_key"], ["page_offset", "pos"], max_entries, "n_held"
        )
        stop_pages = stop_pages.union(
            ranked.filter(F.col("n_held") == max_entries).select(stop_pages.columns)
        )
    # Safe to collect: at most one row per supported selection.
    last_offsets = stop_pages.groupBy("request_key").agg(F.min("page_offset")).collect()
    if not last_offsets:
        return F.lit(True)
    keys, offsets = (F.lit(list(column)) for column in zip(*last_offsets))
    last_offset = F.try_element_at(F.map_from_arrays(keys, offsets), "request_key")
    return F.isnull(last_offset) | (F.col("page_offset") <= last_offset)


def read_leaderboards(
    responses: DataFrame,
    selections: Sequence[LeaderboardSelection] = ALL_SELECTIONS,
    max_entries: int | None = 1000,
    feed: Feed = LEADERBOARD,
) -> IngestResult:
    """Read the entries of each selected leaderboard until `max_entries` is reached.

    Pages are read whole, so the last one may exceed the limit. If `max_entries` is None, reading
    continues until the first empty page.
    """
    selected = (
        filter_valid_selections(selections)
        if max_entries is None or max_entries > 0
        else []
    )
    is_selected = F.col("request_key").isin([selection.key for selection in selected])
    latest_responses = materialize(
        get_latest_responses(responses.filter(is_selected), feed)
    )
    pages = latest_responses.filter(
        _is_within_entry_limit(latest_responses, max_entries)
    )
    key_parts = F.split("request_key", "/")
    selection_cols = [
        F.get(key_parts, i).alias(name)
        for i, name in enumerate(LeaderboardSelection._fields)
    ]
    entries = (
        _deduplicate_entries(pages, feed)
        .select(*selection_cols, "*")
        .drop("request_key")
    )
    return IngestResult(entries, unanswered(pages, feed))


def select_basic_info(entries: DataFrame) -> DataFrame:
    """Select the rank, wallet and PnL columns of leaderboard entries."""
    return entries.select("board_rank", "proxy_wallet", "pnl")


def prepare_standings(entries: DataFrame, max_entries: int | None = None) -> DataFrame:
    """Prepare one leaderboard's entries for a join to a large table on `trader`.

    A leaderboard read with `max_entries` exceeds that limit by less than a page, so its size is
    known without a count. The metrics are a snapshot that the join repeats on every row of a
    wallet, so they must never be summed.
    """
    standings = entries.select(F.col("proxy_wallet").alias("trader"), *STANDING_COLUMNS)
    if max_entries is not None and fits_broadcast(max_entries):
        # Collect to the driver once so that each query's broadcast does not recompute the rows.
        return F.broadcast(
            standings.sparkSession.createDataFrame(
                standings.toArrow(), standings.schema
            )
        )
    return broadcast_if_small(standings)


def filter_responses_by_leaderboard(
    responses: DataFrame, standings: DataFrame
) -> DataFrame:
    """Keep the responses for wallets in a `prepare_standings` result, without parsing bodies."""
    return responses.join(
        standings, F.col("request_key") == F.col("trader"), "left_semi"
    )
