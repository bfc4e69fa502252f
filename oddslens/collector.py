"""Fetch API feeds into stored response tables for downstream jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.concurrency import run_concurrently
from oddslens.ingest.catalog import extract_market_records, get_traded_market_ids
from oddslens.ingest.leaderboards import (
    LeaderboardSelection,
    filter_valid_selections,
    read_leaderboards,
)
from oddslens.ingest.paging import PagingRules
from oddslens.ingest.trades import read_paged_history
from oddslens.sources.crawling import PaginationLimits, fetch_pages
from oddslens.sources.feeds import EVENTS, LEADERBOARD, MARKETS, PNL, TRADES, Feed
from oddslens.sources.fetching import (
    FetchLimits,
    Service,
    to_stored_responses,
    fetch_by_key,
)
from oddslens.sources.responses import decode
from oddslens.sources.storage import materialize
from oddslens.sources.tables import table_path, write_report, write_table


@dataclass(frozen=True)
class Collector:
    """Fetches feeds into a folder incrementally: reruns request only the missing responses."""

    spark: SparkSession
    folder: str
    connection: Callable[[Feed], Service]
    pace: FetchLimits = FetchLimits()

    def fetch(
        self, feed: Feed, keys: DataFrame, limits: PaginationLimits = PaginationLimits()
    ) -> DataFrame:
        """Fetch each distinct, non-empty key and return one row per request.

        Failed requests are also written to `<feed>_failed`.
        """
        keys = keys.toDF("request_key").filter(F.col("request_key") != "")
        path = f"{self.folder}/{feed.table}"
        service = self.connection(feed)
        if feed.paged:
            fetched = fetch_pages(keys, service, path, limits, self.pace)
        else:
            fetched = fetch_by_key(keys, service, path, self.pace)
        failed = fetched.filter(F.isnotnull("error")).select(*feed.request, "error")
        write_report(failed, f"{path}_failed")
        return fetched

    def publish(
        self, feed: Feed, keys: DataFrame, limits: PaginationLimits = PaginationLimits()
    ) -> DataFrame:
        """Run `fetch`, write the responses as an input table under `tables`, and return them."""
        responses = to_stored_responses(self.fetch(feed, keys, limits))
        return write_table(responses, table_path(f"{self.folder}/tables", feed.table))

    def study_inputs(
        self, selection: LeaderboardSelection, n_wallets: int, rules: PagingRules
    ) -> dict[Feed, DataFrame]:
        """Publish a study's inputs: a leaderboard and its wallets' trades, PnL, markets and events."""
        leaderboard_key = F.lit(
            [valid.key for valid in filter_valid_selections([selection])]
        ).cast("array<string>")
        leaderboard = self.publish(
            LEADERBOARD,
            self.spark.tvf.explode(leaderboard_key),
            PaginationLimits(n_wallets=n_wallets),
        )
        entries = read_leaderboards(leaderboard, [selection], n_wallets).rows
        wallets = materialize(entries.select("proxy_wallet"))
        trades, pnl = run_concurrently(
            self.spark,
            lambda: self.publish(TRADES, wallets, get_fetch_limits(rules)),
            lambda: self.publish(PNL, wallets),
        )
        markets = self.publish(
            MARKETS, get_traded_market_ids(read_paged_history(trades, rules).rows)
        )
        events = self.publish(
            EVENTS, extract_market_records(decode(markets, MARKETS)).select("event_id")
        )
        return {
            LEADERBOARD: leaderboard,
            TRADES: trades,
            PNL: pnl,
            MARKETS: markets,
            EVENTS: events,
        }


def get_fetch_limits(rules: PagingRules) -> PaginationLimits:
    """Return the pagination limits needed to fetch every wallet page that the rules read."""
    limits = PaginationLimits(since_epoch=rules.cutoff_epoch)
    return (
        limits
        if rules.max_offset is None
        else limits._replace(max_offset=rules.max_offset)
    )
