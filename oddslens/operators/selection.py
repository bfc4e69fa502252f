"""Helpers for top-N selection, unions and controlling predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but keep later filters from re-evaluating its expression.

    Catalyst inlines a projected expression into every filter that it pushes below the projection.
    It cannot push those filters through a generator, and exploding one element keeps the row count.
    """
    return df.withColumn(output_col, F.explode(F.array(value)))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each key, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark also applies the limit within each input partition, so a skewed
    key shuffles few rows. For larger limits, use `running.with_running_aggregates`.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each key. Null is treated as a regular key value."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def top_rows(
    df: DataFrame, order: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows overall, numbered from 1 in `rank_col`.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    top_df = df.orderBy(*order).limit(limit)
    return top_df.withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order)).cast("long")
    )


def stack(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null.

    An empty sequence returns a DataFrame with no rows or columns.
    """
    if not dfs:
        return SparkSession.active().range(0).select()
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
