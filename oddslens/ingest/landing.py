"""Load a paginated feed into a date-partitioned table, so changing the cutoff needs no reparsing.

Alongside the `records` table, a `responses` manifest lists every decoded response with its record
count and partition dates. Incremental loads decode only responses missing from the manifest. When
one supersedes a loaded page, only the partitions containing that page are rewritten. The manifest
also determines where the paging rules stop for any cutoff, without reading earlier records.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.functions.json_text import STRING_MAP_TYPE
from oddslens.functions.times import utc_day, utc_month, year_start_epoch
from oddslens.ingest.paging import PagingRules
from oddslens.operators.joins import (
    broadcast_if_small,
    broadcast_within_limit,
    with_key_aggregates,
)
from oddslens.operators.selection import first_per_key
from oddslens.sources.feeds import POSITIONS, TRADES, Feed
from oddslens.sources.responses import (
    IngestResult,
    decode,
    record_columns,
    unanswered,
    explode_records,
)
from oddslens.sources.storage import materialize, materialize_with_count
from oddslens.sources.tables import read_table
from oddslens.sources.updates import ParquetTable

# Supported partition granularities. Each partition is named after the first day of its period.
PERIODS = {"day": utc_day, "month": utc_month}

_FOLDERS = {TRADES.table: "landed_trades", POSITIONS.table: "landed_positions"}
_RESPONSES = """
    response_id bigint, request_key string, page_offset bigint, http_status int, n_records int,
    dates array<date>
"""


@dataclass(frozen=True)
class LandedFeed:
    """A landing table of trade or closed position records, with all their fields."""

    spark: SparkSession
    path: str
    feed: Feed

    @classmethod
    def up_to_date(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        feed: Feed,
        period: str = "month",
    ) -> LandedFeed:
        """Load the feed's input table into its landing table under `folder` and return the latter."""
        landed = cls(spark, f"{folder}/{_FOLDERS[feed.table]}", feed.with_unlisted())
        landed.load(read_table(spark, data_dir, feed.table), period)
        return landed

    def load(self, responses: DataFrame, period: str = "month") -> None:
        """Upsert the records of each request's latest valid response across this and earlier loads.

        Records without a timestamp are dropped because they can never pass a cutoff. The load is
        idempotent and safe to rerun after an interruption.
        """
        if period not in PERIODS:
            raise ValueError(f"a period is one of {list(PERIODS)}, not {period!r}")
        records_table = ParquetTable(
            self.spark,
            f"{self.path}/records",
            self._schema(),
            "date_utc",
            ["datetime_utc"],
        )
        manifest_table = self._listing()
        request_columns = self.feed.request
        manifest = manifest_table.read()
        if manifest_table.exists():
            unprocessed_ids = responses.select("response_id").join(
                manifest, "response_id", "left_anti"
            )
            new_ids, n_new = materialize_with_count(unprocessed_ids)
            if not n_new:
                return
            new_ids = broadcast_within_limit(new_ids, n_new)
            responses = responses.join(new_ids, "response_id", "left_semi")

        pages = materialize(self._decoded(responses, period))
        new_entries = pages.select(manifest.columns)
        candidates = new_entries.union(
            manifest.join(new_entries, request_columns, "left_semi").select(
                manifest.columns
            )
        )
        candidates = candidates.filter(F.isnotnull("dates"))
        latest = first_per_key(candidates, request_columns, [F.desc("response_id")])
        superseded, n_superseded = materialize_with_count(
            candidates.join(latest, "response_id", "left_anti")
        )

        superseded_ids = broadcast_within_limit(
            superseded.select("response_id"), n_superseded
        )
        current_pages = pages.join(superseded_ids, "response_id", "left_anti")
        new_records = (
            explode_records(current_pages, self.feed, ["response_id", *request_columns])
            .withColumnRenamed("request_key", "trader")
            .withColumn("date_utc", PERIODS[period]("datetime_utc"))
            .dropna(subset="date_utc")
        )
        delete_keys = superseded.select(
            "response_id", F.explode("dates").alias("date_utc")
        )
        records_table.upsert(new_records, ["response_id"], delete_keys)
        # Update the manifest last, so an interrupted load reprocesses these responses on retry.
        manifest_table.append(new_entries)

    def since(self, cutoff_year: int) -> DataFrame:
        """Return records from `cutoff_year` onward. Partition pruning skips earlier years."""
        records = self.spark.read.schema(self._schema()).parquet(f"{self.path}/records")
        return records.filter(
            F.col("date_utc") >= _first_day_of_year(cutoff_year)
        ).drop("date_utc")

    def read(self, rules: PagingRules) -> IngestResult:
        """Return records since the cutoff from the pages the rules select, including duplicates."""
        manifest = self._listing().read().filter(rules.within_cap())
        latest_valid_first = [F.isnull("dates"), F.desc("response_id")]
        latest_responses = first_per_key(
            manifest, self.feed.request, latest_valid_first
        )
        stop_condition = (F.col("n_records") == 0) | (
            F.array_min("dates") < _first_day_of_year(rules.cutoff_year)
        )
        last_offset = F.min(F.when(stop_condition, F.col("page_offset"))).alias(
            "last_offset"
        )
        pages = with_key_aggregates(
            latest_responses, ["request_key"], last_offset
        ).filter(
            F.isnull("last_offset") | (F.col("page_offset") <= F.col("last_offset"))
        )
        response_ids = broadcast_if_small(pages.select("response_id"))
        records = self.since(rules.cutoff_year).join(
            response_ids, "response_id", "left_semi"
        )
        failed = unanswered(pages.withColumnRenamed("dates", "records"), self.feed)
        return IngestResult(records.drop("response_id"), failed)

    def _decoded(self, responses: DataFrame, period: str) -> DataFrame:
        """Decode responses into `records`, `n_records` and `dates`; all null for invalid responses."""

        def get_partition_date(record: Column) -> Column:
            return PERIODS[period](self.feed.field("datetime_utc").read(record))

        dates = F.array_distinct(
            F.array_compact(F.transform("records", get_partition_date))
        )
        pages = decode(responses, self.feed).drop("body")
        return pages.withColumns({"n_records": F.array_size("records"), "dates": dates})

    def _listing(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.path}/responses", _RESPONSES)

    def _schema(self) -> str:
        empty_records = self.spark.range(0).select(
            record_columns(F.lit(None).cast(STRING_MAP_TYPE), self.feed)
        )
        lineage_ddl = "response_id bigint, trader string, page_offset bigint, pos int"
        return f"{lineage_ddl}, {empty_records.schema.toDDL()}, date_utc date"


def _first_day_of_year(year: int) -> date:
    year_start_epoch(year)
    return date(year, 1, 1)
