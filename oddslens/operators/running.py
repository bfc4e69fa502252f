"""Skew-resistant running aggregates over each key's ordered rows.

A plain window sorts all rows of a key in one task, and a single wallet can account for a third of
a table. Skewed keys are therefore split into slices first (see `slicing`). The window runs per
slice, and each slice is combined with a summary of the preceding slices. Results are exact, the
rows are shuffled once, and without skewed keys the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from oddslens.operators.slicing import CUT_BEFORE_COLUMN, SLICE_COLUMN, SliceBoundaries
from oddslens.sources.storage import materialize_with_count

_ROW = "_row"


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed independently per slice and then merged.

    Each slice is combined with a summary of all slices up to the offset `reach` from it.
    """

    within_slice: Callable[[WindowSpec], Column]
    value: Column
    summarise: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    reach: int = -1


def _null_safe_add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried + own, own, carried)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return RunningAggregate(
        lambda w: F.row_number().over(w).cast("long"), F.lit(1), F.sum, _null_safe_add
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of the non-null values up to and including the current row."""
    return RunningAggregate(
        lambda w: F.sum(value).over(_cumulative_frame(w, 0)),
        value,
        F.sum,
        _null_safe_add,
    )


def key_sum(value: Column) -> RunningAggregate:
    """Return the sum of the non-null values over all rows with the same key."""
    frame_end = Window.unboundedFollowing
    return RunningAggregate(
        lambda w: F.sum(value).over(_cumulative_frame(w, frame_end)),
        value,
        F.sum,
        F.coalesce,
        frame_end,
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null value up to and including the current row."""
    return RunningAggregate(
        lambda w: F.min(value).over(_cumulative_frame(w, 0)), value, F.min, F.least
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row.

    For a value that increases with the sort order, this is a forward fill.
    """
    return RunningAggregate(
        lambda w: F.max(value).over(_cumulative_frame(w, 0)), value, F.max, F.greatest
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum non-null value before the current row.

    For a value that increases with the sort order, this is the previous non-null value.
    """
    return RunningAggregate(
        lambda w: F.max(value).over(_cumulative_frame(w, -1)), value, F.max, F.greatest
    )


def nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions that order each column ascending with nulls last."""
    return [
        sort_expr
        for column in columns
        for sort_expr in (F.isnull(column), F.col(column))
    ]


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within each key. Chained running aggregates share one shuffle."""

    frame: DataFrame
    keys: list[str]
    order: list[Column]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedRows:
        """Materialize and order rows that are expensive to compute. Pass only the columns needed.

        Ties are broken by an arbitrary but stable row id, so tied rows can be split across slices.
        """
        materialized, n_rows = materialize_with_count(
            df.withColumn(_ROW, F.monotonically_increasing_id())
        )
        return cls.of_scan(materialized, keys, [*order, _ROW], n_rows)

    @classmethod
    def of_scan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        n_rows: int | None = None,
    ) -> OrderedRows:
        """Order rows read directly from files, which are cheaper to rescan than to materialize.

        Rows that tie on every sort column share a slice, so `order` should end with an id.
        """
        unsliced = cls.of_small_keys(df, keys, order)
        boundaries = SliceBoundaries.find(df, keys, unsliced.order, n_rows)
        return (
            replace(unsliced, frame=boundaries.assign(df), sliced=True)
            if boundaries
            else unsliced
        )

    @classmethod
    def of_small_keys(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedRows:
        """Order rows without slicing, for keys whose row count has a known bound."""
        columns = [
            F.col(sort_expr) if isinstance(sort_expr, str) else sort_expr
            for sort_expr in order
        ]
        return cls(df, list(keys), columns, sliced=False)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self.frame.drop(SLICE_COLUMN, CUT_BEFORE_COLUMN, _ROW)

    def with_columns(self, **columns: Column) -> OrderedRows:
        """Add ordinary columns between chained running aggregates."""
        return replace(self, frame=self.frame.withColumns(columns))

    def with_previous(self, output_col: str) -> OrderedRows:
        """Add the previous row's value of the first sort column, which must not be null.

        No summary of earlier slices is needed: the row preceding a slice is its boundary row.
        """
        previous = F.lag(self.order[0]).over(self._window)
        if self.sliced:
            previous = F.coalesce(previous, CUT_BEFORE_COLUMN)
        return self.with_columns(**{output_col: previous})

    def running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one new column per running aggregate."""
        window = self._window
        df = self.frame.withColumns(
            {name: agg.within_slice(window) for name, agg in aggregates.items()}
        )
        if self.sliced:
            combined = {
                name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
                for name, agg in aggregates.items()
            }
            df = (
                df.join(
                    F.broadcast(self._carried(aggregates)), self._slice_keys, "left"
                )
                .withColumns(combined)
                .select(df.columns)
            )
        return replace(self, frame=df)

    def subtotals(self, by: Sequence[Column | str], *aggregates: Column) -> DataFrame:
        """Aggregate by key and `by` within the existing partitions, without a shuffle.

        A skewed key yields partial aggregates per `slice`, numbered in sort order, which the
        caller must combine.
        """
        totals = self.frame.groupBy(*self._slice_keys, *by).agg(*aggregates)
        return totals.withColumn(
            "slice", F.col(SLICE_COLUMN) if self.sliced else F.lit(0)
        ).drop(SLICE_COLUMN)

    def rest_of_slice(self, *by: str) -> WindowSpec:
        """Return a window over the following rows in the same slice with the same `by` values."""
        descending_order = [sort_expr.desc() for sort_expr in self.order]
        return _cumulative_frame(
            Window.partitionBy(*self._slice_keys, *by).orderBy(*descending_order), -1
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, SLICE_COLUMN] if self.sliced else self.keys

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self.order)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a skewed key, summarising the slices up to each `reach`."""
        summaries = (
            self.frame.filter(F.isnotnull(SLICE_COLUMN))
            .groupBy(*self._slice_keys)
            .agg(
                *[
                    agg.summarise(agg.value).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carried = [
            agg.summarise(name)
            .over(_cumulative_frame(slice_window, agg.reach))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return summaries.select(*self._slice_keys, *carried)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one new column per running aggregate; see `OrderedRows.of`."""
    return OrderedRows.of(df, keys, order).running(**aggregates).rows
