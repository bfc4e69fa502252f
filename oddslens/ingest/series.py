"""Process PnL series responses, keyed by wallet, period and step; see `sources.pnl_source`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.analytics.pnl_series import resample
from oddslens.functions.times import from_epoch
from oddslens.sources.feeds import PNL
from oddslens.sources.pnl_source import SERIES_KEY_COLUMNS
from oddslens.sources.responses import HTTP_OK, decode, record_columns


def extract_series_points(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Explode responses into points, sorting each series oldest first without a shuffle.

    A failed request yields no points, or fails the query if `strict` is set.
    """

    def to_sortable(record: Column, pos: Column) -> Column:
        epoch_s, pnl_value = record_columns(record, PNL)
        return F.struct(
            F.isnull(epoch_s).alias("is_untimed"), epoch_s, pos.alias("pos"), pnl_value
        )

    status = F.when(F.isnull("error"), HTTP_OK)
    if strict:
        status = status.otherwise(
            F.raise_error(F.concat_ws(" ", *SERIES_KEY_COLUMNS, "error"))
        )
    decoded = decode(responses.withColumn("http_status", status), PNL)
    points = decoded.select(
        *SERIES_KEY_COLUMNS, F.inline(F.sort_array(F.transform("records", to_sortable)))
    )
    timestamp = from_epoch(F.col("epoch_s")).alias("datetime_utc")
    return points.select(*SERIES_KEY_COLUMNS, "epoch_s", timestamp, "pnl_value")


def summarize_series(responses: DataFrame, points: DataFrame) -> DataFrame:
    """Return each request's point count (null if it failed) and its first and last points."""
    point = F.when(
        F.isnotnull("epoch_s"), F.struct("epoch_s", "datetime_utc", "pnl_value")
    )
    series_stats = points.groupBy(*SERIES_KEY_COLUMNS).agg(
        F.count("*").alias("n_points"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )
    return responses.join(series_stats, list(SERIES_KEY_COLUMNS), "left").select(
        *SERIES_KEY_COLUMNS,
        F.coalesce("n_points", F.when(F.isnull("error"), 0)).alias("n_points"),
        F.col("first.datetime_utc").alias("first_dt"),
        F.col("last.datetime_utc").alias("last_dt"),
        F.col("first.pnl_value").alias("first_pnl"),
        F.col("last.pnl_value").alias("last_pnl"),
    )


def simulate_series_responses(
    requests: DataFrame, stored_points: DataFrame, as_of: int
) -> DataFrame:
    """Simulate the API's responses at `as_of` (epoch seconds) from stored PnL points.

    A response has at most one point per step, so its size is bounded by the time range.
    """
    points = resample(stored_points, as_of).join(
        requests, list(SERIES_KEY_COLUMNS), "left_semi"
    )
    point = F.struct(F.col("epoch_s").alias("t"), "pnl_value")
    bodies = points.groupBy(*SERIES_KEY_COLUMNS).agg(
        F.to_json(F.collect_list(point)).alias("body")
    )
    responses = requests.join(bodies, list(SERIES_KEY_COLUMNS), "left").fillna(
        {"body": "[]"}
    )
    return responses.withColumn("response_id", F.lit(None).cast("long"))
