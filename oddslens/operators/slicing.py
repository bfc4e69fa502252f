"""Range-partition skewed keys that are too large for one task into ordered slices.

Skewed keys and evenly spaced boundaries are estimated from a sample. The sample only affects load
balancing: every row is kept and assigned to the correct slice for any choice of boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslens.operators.selection import with_pushdown_barrier
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import materialize, materialize_with_count

MIN_SLICE_ROWS_SETTING = "spark.oddslens.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

SLICE_COLUMN = "_slice"
CUT_BEFORE_COLUMN = "_cut_before"

_SAMPLES_PER_SLICE = 32
_SLICES_PER_PARTITION = 8
# Tables that fit in this many minimum-size slices are not split.
_FEW_SLICES = 4


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted slice boundaries for each skewed key. A boundary is the sort key of a slice's last row.

    The number of boundaries is capped by the shuffle partition count regardless of data size, so
    they, and any other table with one row per slice, are safe to broadcast.
    """

    by_key: DataFrame
    keys: list[str]
    position: Column
    longest: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column],
        n_rows: int | None,
    ) -> SliceBoundaries | None:
        """Compute the boundaries, or return None if no key is large enough to split.

        If `n_rows` is None, it is estimated from an initial sample.
        """
        spark = df.sparkSession
        min_slice_rows = _get_min_slice_rows(spark)
        samples_per_slice = min(_SAMPLES_PER_SLICE, min_slice_rows)
        sort_key = F.struct(
            *[column.alias(f"by_{i}") for i, column in enumerate(order_by)]
        )
        key_cols = [*keys, sort_key.alias("_at")]
        fraction = 1.0
        sort_keys_df = df.select(key_cols)
        if n_rows is None:
            fraction = samples_per_slice / min_slice_rows
            # Unlike `sample`, a filter on the hash of the ID is evaluated before the row is parsed.
            is_sampled = F.abs(F.hash(order_by[-1]) / 2**31) <= fraction
            sample_df = df.filter(is_sampled).select(key_cols)
            sample_threshold = _FEW_SLICES * samples_per_slice
            # `take` reads only the first files of a large table and avoids materializing a small one.
            if (
                len(sample_df.select(F.lit(0)).take(sample_threshold + 1))
                <= sample_threshold
            ):
                return None
            sort_keys_df, n_sampled = materialize_with_count(sample_df)
            n_rows = round(n_sampled / fraction)
        if n_rows <= _FEW_SLICES * min_slice_rows:
            return None

        n_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
        rows_per_slice = max(min_slice_rows, n_rows / n_slices)
        row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("_at"))
        boundaries = (
            sort_keys_df.sample(samples_per_slice / rows_per_slice / fraction, seed=2)
            .withColumn("_place", row_num)
            .filter(F.col("_place") % samples_per_slice == 0)
            .limit(2 * n_slices)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("_at")).alias("_cuts"))
        )
        # Materialize so that a retried task assigns its rows to the same slices.
        boundaries = materialize(boundaries)
        max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
        return (
            cls(boundaries, list(keys), sort_key, max_boundaries)
            if max_boundaries
            else None
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index and preceding boundary; both are null for unsplit keys."""
        sliced_df = df.join(F.broadcast(self.by_key), self.keys, "left").withColumns(
            {"_at": self.position, SLICE_COLUMN: F.when(F.isnotnull("_cuts"), 0)}
        )
        slice_index = F.col(SLICE_COLUMN)
        # Binary search the boundaries, resolving one bit of the slice index per iteration.
        for bit in reversed(range(self.longest.bit_length())):
            probe = slice_index + (1 << bit)
            is_after_boundary = F.get("_cuts", probe - 1) < F.col("_at")
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN, F.when(is_after_boundary, probe).otherwise(slice_index)
            )
        return with_pushdown_barrier(sliced_df, SLICE_COLUMN, slice_index).select(
            *df.columns,
            SLICE_COLUMN,
            F.get("_cuts", slice_index - 1)["by_0"].alias(CUT_BEFORE_COLUMN),
        )


def _get_min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
