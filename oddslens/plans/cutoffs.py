"""Jobs that apply pagination rules to landed feeds, which are parsed only once.

Rerunning a job with the same `output_dir` parses only new responses, even if the rules change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.concurrency import run_concurrently
from oddslens.functions.numbers import or_zero, sum_amounts
from oddslens.ingest.landing import LandedFeed
from oddslens.ingest.paging import MAX_POSITION_OFFSET, MAX_TRADE_OFFSET, PagingRules
from oddslens.ingest.profits import build_paged_positions
from oddslens.ingest.trades import read_landed_history
from oddslens.operators.selection import stack
from oddslens.sources.feeds import POSITIONS, TRADES
from oddslens.sources.responses import write_failed_requests
from oddslens.sources.storage import resolve_output_dir, materialize_as_parquet
from oddslens.sources.unlisted import expand_extra_fields


def landed_trade_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_TRADE_OFFSET,
) -> DataFrame:
    """Read each wallet's trades under the pagination rules, with a typed column for every field."""
    output_path = resolve_output_dir(spark, output_dir)
    rules = PagingRules(cutoff_year, max_offset)
    history = read_landed_history(
        LandedFeed.up_to_date(spark, data_dir, output_path, TRADES), rules
    )
    write_failed_requests(output_path, history)
    return expand_extra_fields(materialize_as_parquet(history.rows))


def cutoff_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2022,
    last_year: int = 2025,
) -> DataFrame:
    """Compute each wallet's trade and position totals per cutoff year, to help choose a cutoff.

    An earlier cutoff does not just add rows: pagination continues further, so it can encounter
    different duplicates and malformed amounts. If a wallet has a malformed amount, `n_positions`
    and `realized_pnl` are null. A wallet with no records since a cutoff has no row for that year.
    """
    if first_year > last_year:
        raise ValueError(
            f"the first year, {first_year}, lies after the last, {last_year}"
        )
    land_feed = partial(
        LandedFeed.up_to_date, spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    trades, positions = run_concurrently(
        spark, partial(land_feed, TRADES), partial(land_feed, POSITIONS)
    )

    def read_records_for_cutoff(year: int) -> DataFrame:
        history = read_landed_history(trades, PagingRules(year))
        closed_positions, malformed_df = build_paged_positions(
            positions.read(PagingRules(year, MAX_POSITION_OFFSET))
        )
        dfs_by_kind = {
            "trade": history.rows.select("trader", "trade_size"),
            "position": closed_positions.rows.select("trader", "realized_pnl"),
            "garbled": malformed_df.select("trader"),
        }
        records = stack(
            [df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()]
        )
        return records.withColumn("cutoff_year", F.lit(year))

    tasks = [
        partial(read_records_for_cutoff, year)
        for year in range(first_year, last_year + 1)
    ]
    kind = F.col("kind")
    has_valid_amounts = F.count_if(kind == "garbled") == 0
    return (
        stack(run_concurrently(spark, *tasks))
        .groupBy("cutoff_year", "trader")
        .agg(
            F.count_if(kind == "trade").alias("n_trades"),
            or_zero(sum_amounts("trade_size")).alias("total_size"),
            F.when(has_valid_amounts, F.count_if(kind == "position")).alias(
                "n_positions"
            ),
            F.when(has_valid_amounts, or_zero(sum_amounts("realized_pnl"))).alias(
                "realized_pnl"
            ),
        )
    )
