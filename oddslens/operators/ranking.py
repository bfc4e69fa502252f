"""Exact ranks and quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.operators.running import (
    OrderedRows,
    key_sum,
    max_before,
    row_number,
    running_max,
    running_sum,
    with_running_aggregates,
)


def with_rank(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add each row's rank within its key: 1 plus the number of smaller values, so ties share it."""
    is_new_value = ~value.eqNullSafe(F.col("_previous"))
    return (
        OrderedRows.of(df, keys, [value])
        .running(_place=row_number(), _previous=max_before(value))
        .running(**{output_col: running_max(F.when(is_new_value, F.col("_place")))})
        .rows.drop("_place", "_previous")
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the count `n` and cumulative count `n_up_to` for each key and non-null value."""
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n"))
    )
    return with_running_aggregates(
        counts, keys, [value_col], n_up_to=running_sum(F.col("n"))
    )


def with_average_rank(
    df: DataFrame, keys: Sequence[str], **output_cols: str
) -> DataFrame:
    """For each `column=output_col`, add the rank of a non-null column, averaging tied ranks."""
    average_rank = F.col("n_up_to") - (F.col("n") - 1) / 2
    ranked = df
    for column, output_col in output_cols.items():
        ranks = value_counts(df, keys, column).select(
            *keys, column, average_rank.alias(output_col)
        )
        ranked = ranked.join(ranks, [*keys, column])
    return ranked


def with_median_markers(counts: OrderedRows, frequency_col: str) -> DataFrame:
    """Add the markers for `median_from_markers` to value-ordered rows, weighted by frequency."""
    frequency = F.when(F.isnotnull(counts.order[0]), F.col(frequency_col))
    cumulative = counts.running(
        _so_far=running_sum(frequency), _all=key_sum(frequency)
    ).rows
    return cumulative.withColumn("_past_half", 2 * F.col("_so_far") - F.col("_all"))


def median_from_markers(value_col: str) -> Column:
    """Return an aggregate that computes the median of `with_median_markers` rows.

    For an even count, this is the mean of the two middle values.
    """
    midpoint_offset = F.col("_past_half")
    lower, upper = (
        F.min(F.when(condition, F.col(value_col)))
        for condition in (midpoint_offset >= 0, midpoint_offset > 0)
    )
    return (lower + upper) / 2


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return `n_values`, `mean_value` and the requested linearly interpolated quantiles per key.

    Unlike Spark's `percentile`, this never holds a group's values in memory.
    """
    key_stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("n_values"), F.avg(value_col).alias("mean_value")
    )

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("n_up_to") > index, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        index = (F.col("n_values") - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * (index - F.floor(index))

    return (
        value_counts(df, keys, value_col)
        .join(key_stats, list(keys))
        .groupBy(*keys, "n_values", "mean_value")
        .agg(
            *[
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ]
        )
    )
