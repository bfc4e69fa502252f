"""Time-series operators that have no skew-safe equivalent in Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.times import MICROS_PER_SECOND, floor_to, seconds_between
from oddslens.operators.running import (
    OrderedRows,
    max_before,
    running_max,
    with_running_aggregates,
)
from oddslens.operators.selection import stack


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Both sides are unioned and the right values are forward-filled, so the cost is one sort no
    matter how many right rows precede a left row. Timestamp ties resolve to the greatest right
    row, and null timestamps sort first.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_struct = F.struct(time_col, *value_cols).alias("_reading")
    unioned = stack([left, right.select(*keys, time_col, right_struct)])
    is_left = F.isnull("_reading")
    filled = with_running_aggregates(
        unioned, keys, [time_col, is_left], _latest=running_max(F.col("_reading"))
    )
    return filled.filter(is_left).select(
        *left.columns, *[F.col("_latest")[name].alias(name) for name in value_cols]
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    aggs: Sequence[Column],
    max_gap_s: int,
) -> DataFrame:
    """Merge each key's time spans that are at most `max_gap_s` seconds apart, applying `aggs`.

    Spans that start in the same time bucket of that width always merge, so they are pre-aggregated.
    The window then processes at most one row per bucket, even for a hot key.
    """
    bounds = [F.min(start_col).alias(start_col), F.max(end_col).alias(end_col)]
    bucket = floor_to(F.unix_micros(start_col), max_gap_s * MICROS_PER_SECOND + 1)
    is_within_gap = seconds_between("_reached", start_col) <= max_gap_s
    return (
        OrderedRows.of_small_keys(
            spans.groupBy(key, bucket).agg(*bounds, *aggs), [key], [start_col]
        )
        .running(_reached=max_before(F.col(end_col)))
        .running(
            _opening=running_max(
                F.when(is_within_gap, None).otherwise(F.col(start_col))
            )
        )
        .rows.groupBy(key, F.col("_opening").alias(start_col))
        .agg(F.max(end_col).alias(end_col), *aggs)
    )
