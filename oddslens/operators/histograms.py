"""Equal-width histograms of a DataFrame's numeric columns, as rows ready to plot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from oddslens.functions.numbers import finite_or_null
from oddslens.sources.storage import materialize

DEFAULT_BINS = 50


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def to_long_format(
    df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the feature columns into one `(keep..., feature, value)` row per finite value."""
    value_cols = [F.col(name).cast("double").alias(name) for name in feature_cols]
    long_df = df.unpivot(list(keep), value_cols, "feature", "value")
    return long_df.filter(finite_or_null(F.col("value")).isNotNull())


def compute_histograms(df: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Like `histograms_from_materialized`, but materialize `df` to avoid computing it twice."""
    return histograms_from_materialized(
        materialize(df.select(numeric_columns(df))), bins
    )


def histograms_from_materialized(df: DataFrame, bins: int = DEFAULT_BINS) -> DataFrame:
    """Return `(feature, bin, lo, hi, n)` for every numeric column that has a finite value.

    Empty bins are included. Binning follows NumPy: each bin covers `lo <= value < hi`, the last
    also includes the maximum, and a constant column's range is widened by 0.5 on either side.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    feature_cols = numeric_columns(df)
    double_cols = [
        finite_or_null(F.col(name).cast("double")).alias(name) for name in feature_cols
    ]
    values = df.select(double_cols)
    bounds = values.agg(*map(F.min, feature_cols), *map(F.max, feature_cols)).first()
    bin_ranges = [
        _bin_range(name, min_value, max_value)
        for name, min_value, max_value in zip(
            feature_cols, bounds, bounds[len(feature_cols) :]
        )
    ]
    value, low, high, bin_index = map(F.col, ("value", "low", "high", "bin"))

    def bin_edge(index: Column) -> Column:
        return low + index * ((high - low) / bins)

    # Floating-point division can be off by one for a value on a bin edge, so check the edges.
    approx_bin = F.least(
        F.floor(F.try_divide(value - low, high - low) * bins), F.lit(bins - 1)
    )
    exact_bin = (
        F.when(value < bin_edge(approx_bin), approx_bin - 1)
        .when(
            (approx_bin < bins - 1) & (value >= bin_edge(approx_bin + 1)),
            approx_bin + 1,
        )
        .otherwise(approx_bin)
    )
    value_structs = [
        bin_range.withField("value", F.col(name))
        for name, bin_range in zip(feature_cols, bin_ranges)
    ]
    binned = values.select(F.inline(F.array(*value_structs))).withColumn(
        "bin", exact_bin.cast("int")
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).select(
        F.col("id").cast("int").alias("bin"), F.inline(F.array(*bin_ranges))
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .filter(low.isNotNull())
        .groupBy("feature", "low", "high", "bin")
        .agg(F.count(value).alias("n"))
        .select(
            "feature",
            "bin",
            bin_edge(bin_index).alias("lo"),
            F.when(bin_index == bins - 1, high)
            .otherwise(bin_edge(bin_index + 1))
            .alias("hi"),
            "n",
        )
    )


def _bin_range(
    feature: str, min_value: float | None, max_value: float | None
) -> Column:
    """Return the range covered by a feature's bins, with null bounds if it has no values."""
    if min_value is not None and min_value == max_value:
        min_value = min_value - 0.5
        max_value = max_value + 0.5
    range_struct = F.struct(F.lit(feature), F.lit(min_value), F.lit(max_value))
    return range_struct.cast("struct<feature: string, low: double, high: double>")
