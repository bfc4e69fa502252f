"""Parse trades from stored pages.

`trader` is the requested wallet; `proxy_wallet` is the wallet returned in the response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.ingest.landing import LandedFeed
from oddslens.ingest.page_breaks import with_break_pos
from oddslens.ingest.paging import PagingRules, apply_paging_rules
from oddslens.operators.selection import first_per_key
from oddslens.sources.feeds import CORE_TRADES, Feed
from oddslens.sources.responses import (
    IngestResult,
    decode,
    get_latest_responses,
    unanswered,
    explode_records,
)
from oddslens.sources.storage import materialize


def extract_page_trades(pages: DataFrame, feed: Feed = CORE_TRADES) -> DataFrame:
    """Explode decoded pages into typed trades, each with its response ID and page position."""
    trader_pages = pages.withColumnRenamed("request_key", "trader")
    return explode_records(trader_pages, feed, ["response_id", "trader", "page_offset"])


def read_raw_trades(responses: DataFrame, feed: Feed = CORE_TRADES) -> DataFrame:
    """Read all records from usable responses, including superseded attempts and duplicates."""
    return extract_page_trades(decode(responses, feed), feed)


def deduplicate_transactions(trades: DataFrame) -> DataFrame:
    """Keep the first record per wallet and transaction. Two wallets may share a transaction."""
    return first_per_key(trades, ["transaction_hash", "trader"], ["page_offset", "pos"])


def deduplicate_with_page_breaks(trades: DataFrame, rules: PagingRules) -> DataFrame:
    """Like `deduplicate_transactions`, but also drop the rest of the page after a duplicate."""
    is_kept = F.isnull("break_pos") | (F.col("pos") < F.col("break_pos"))
    return with_break_pos(trades, rules).filter(is_kept).select(trades.columns)


def _filter_wallet_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("request_key") != "")


def read_full_history(responses: DataFrame, feed: Feed = CORE_TRADES) -> IngestResult:
    """Read each wallet's transactions from all pages, with no offset cap, cutoff or early stop."""
    pages = materialize(get_latest_responses(_filter_wallet_responses(responses), feed))
    timestamped = extract_page_trades(pages, feed).filter(F.isnotnull("datetime_utc"))
    return IngestResult(deduplicate_transactions(timestamped), unanswered(pages, feed))


def read_paged_history(
    responses: DataFrame,
    rules: PagingRules,
    feed: Feed = CORE_TRADES,
    page_break: bool = True,
) -> IngestResult:
    """Read each wallet's transactions since the cutoff from the pages selected by the paging rules.

    If `page_break` is set, a duplicate hash also discards the rest of its page, matching the
    collector. Otherwise only the duplicate is dropped, and no valid trade is lost.
    """
    pages = apply_paging_rules(_filter_wallet_responses(responses), feed, rules)
    recent = extract_page_trades(pages, feed).filter(
        rules.is_recent(F.col("datetime_utc"))
    )
    deduped = (
        deduplicate_with_page_breaks(recent, rules)
        if page_break
        else deduplicate_transactions(recent)
    )
    return IngestResult(deduped, unanswered(pages, feed))


def read_landed_history(landed: LandedFeed, rules: PagingRules) -> IngestResult:
    """Like `read_paged_history` with page breaks enabled, but for already decoded trades."""
    recent, failed = landed.read(rules)
    deduped = deduplicate_with_page_breaks(recent.filter(F.col("trader") != ""), rules)
    return IngestResult(deduped, _filter_wallet_responses(failed))


def oldest_first(
    rows: DataFrame, *tie_breakers: str, wallet: str = "trader"
) -> DataFrame:
    """Sort rows by wallet, then time, for writing. A large wallet spans consecutive files."""
    return rows.orderBy(wallet, F.asc_nulls_last("datetime_utc"), *tie_breakers)
