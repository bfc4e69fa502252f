"""Parse PnL series and closed positions from stored responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.functions.numbers import (
    is_garbled_number,
    parse_number,
    parse_number_strict,
)
from oddslens.functions.times import from_epoch
from oddslens.ingest.paging import PagingRules, apply_paging_rules
from oddslens.operators.joins import broadcast_within_limit
from oddslens.operators.selection import first_per_key, with_pushdown_barrier
from oddslens.sources.bucketed import write_bucketed
from oddslens.sources.feeds import PNL, POSITIONS, Feed
from oddslens.sources.responses import (
    IngestResult,
    get_latest_responses,
    record_columns,
    unanswered,
    explode_records,
)
from oddslens.sources.storage import materialize, materialize_with_count


class PagedPositions(NamedTuple):
    """Closed positions, plus the records whose malformed amounts excluded their entire wallet."""

    positions: IngestResult
    rejected: DataFrame


def pnl_series(responses: DataFrame, feed: Feed = PNL) -> IngestResult:
    """Return each wallet's PnL points, numbered in time order by `seq`.

    Duplicates and nulls are preserved. Each series comes from a single response, so it is sorted
    as an array within its row, which avoids another shuffle.
    """
    latest_responses = materialize(get_latest_responses(responses, feed))
    points = F.transform(
        "records", lambda record: F.struct(*record_columns(record, feed))
    )
    sortable_points = F.transform(
        "points",
        lambda point, pos: F.struct(
            F.isnull(point["epoch_s"]), point["epoch_s"], pos, point.alias("point")
        ),
    )
    sorted_points = with_pushdown_barrier(latest_responses, "points", points).select(
        "request_key",
        F.posexplode(F.sort_array(sortable_points)["point"]).alias("index", "point"),
    )
    series = sorted_points.select(
        F.col("request_key").alias("trader"),
        (F.col("index") + 1).cast("long").alias("seq"),
        "point.epoch_s",
        from_epoch(F.col("point.epoch_s")).alias("datetime_utc"),
        *[
            F.col("point")[field.column].alias(field.column)
            for field in feed.fields[1:]
        ],
    )
    return IngestResult(series, unanswered(latest_responses, feed))


def write_series(responses: DataFrame, path: str) -> IngestResult:
    """Write `pnl_series` bucketed by wallet, so each series is in one file, oldest point first."""
    series = pnl_series(responses)
    write_bucketed(series.rows, path, ["trader"], ["seq"])
    return series


def deduplicate_position_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `realized_pnl` and keep the first record per wallet and closed position, in page order.

    A malformed amount becomes null, or fails the query if `strict` is set.
    """
    raw_amount = F.col("realized_pnl")
    error_context = F.to_json(F.struct("trader", "page_offset", "pos"))
    amount = (
        parse_number_strict(raw_amount, error_context)
        if strict
        else parse_number(raw_amount)
    )
    parsed = records.withColumn("realized_pnl", amount)
    key_cols = ["trader", *[field.column for field in POSITIONS.fields]]
    return first_per_key(parsed, key_cols, ["page_offset", "pos"])


def read_paged_positions(
    responses: DataFrame,
    rules: PagingRules,
    feed: Feed = POSITIONS,
    strict: bool = False,
) -> PagedPositions:
    """Apply the paging rules and run `build_paged_positions` on the records since the cutoff."""
    pages = apply_paging_rules(responses, feed, rules)
    records = explode_records(pages, feed, feed.request).withColumnRenamed(
        "request_key", "trader"
    )
    recent = records.filter(rules.is_recent(F.col("datetime_utc")))
    return build_paged_positions(IngestResult(recent, unanswered(pages, feed)), strict)


def build_paged_positions(
    records: IngestResult, strict: bool = False
) -> PagedPositions:
    """Build deduplicated closed positions from paged records.

    One malformed amount would corrupt every later running total, so its whole wallet is rejected.
    If `strict` is set, the query fails instead, which avoids the extra validation pass.
    """
    recent = records.rows
    order_cols = ["page_offset", "pos"]
    malformed = (
        recent.filter(is_garbled_number(F.col("realized_pnl")))
        .drop(*order_cols)
        .distinct()
    )
    if strict:
        positions = deduplicate_position_records(recent, strict=True).drop(*order_cols)
        return PagedPositions(records._replace(rows=positions), malformed.limit(0))
    rejected, n_rejected = materialize_with_count(malformed)
    rejected_wallets = broadcast_within_limit(rejected.select("trader"), n_rejected)
    positions = deduplicate_position_records(
        recent.join(rejected_wallets, "trader", "left_anti")
    )
    return PagedPositions(records._replace(rows=positions.drop(*order_cols)), rejected)
