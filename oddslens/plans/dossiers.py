"""Jobs that export each wallet's stored records and reconcile them with the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.ingest import dossiers, leaderboards
from oddslens.ingest.dossiers import WALLET_FEEDS
from oddslens.operators.joins import broadcast_if_small
from oddslens.sources.feeds import LEADERBOARD, Feed
from oddslens.sources.responses import filter_by_wallet, write_failed_requests
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table, write_table


def wallet_dossier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wallet: str | None = None,
) -> DataFrame:
    """Write each wallet's leaderboard entry, trades, positions and PnL points as JSON records.

    Pass `wallet` to export a single wallet. Records keep all their fields and original JSON types,
    except that trader profile fields are dropped from trades.
    """
    pages = read_table(spark, data_dir, LEADERBOARD.table)
    responses = {
        feed: filter_by_wallet(read_table(spark, data_dir, feed.table), wallet)
        for feed in WALLET_FEEDS
    }
    leaderboard = dossiers.read_overall_leaderboard(pages, LEADERBOARD.with_text())
    records = dossiers.read_wallet_records(responses, Feed.with_text)
    output_path = resolve_output_dir(spark, output_dir)
    write_failed_requests(output_path, leaderboard, *records)
    combined_df = filter_by_wallet(
        dossiers.combine_wallet_records(leaderboard, records), wallet, "trader"
    )
    return write_table(combined_df, f"{output_path}/wallet_dossier")


def leaderboard_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each wallet's leaderboard PnL and volume with its PnL series, positions and trades.

    Metrics with no underlying data are null, never 0.
    """
    leaderboard = dossiers.read_overall_leaderboard(
        read_table(spark, data_dir, LEADERBOARD.table)
    ).rows
    wallets = broadcast_if_small(leaderboard.select("trader"))
    responses = {
        feed: leaderboards.filter_responses_by_leaderboard(
            read_table(spark, data_dir, feed.table), wallets
        )
        for feed in WALLET_FEEDS
    }
    return dossiers.reconcile_leaderboard(
        leaderboard, dossiers.read_wallet_records(responses)
    )
