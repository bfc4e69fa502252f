"""Bucketed, sorted tables that can be processed by key without a shuffle.

Spark only tracks bucketing in its catalog, so the bucket spec is also saved in the table directory.
This lets other applications read the table with or without a shared metastore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.operators.running import OrderedRows
from oddslens.operators.slicing import SLICE_COLUMN
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import read_marker, write_marker


class BucketSpec(NamedTuple):
    """A table's DDL schema, bucket keys, sort columns and bucket count."""

    columns: str
    keys: list[str]
    order: list[str]
    n_buckets: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> BucketSpec:
        """Load the spec from the table's `_layout` marker, which is written after the data."""
        if not (spec_json := read_marker(spark, f"{path}/_layout")):
            raise FileNotFoundError(f"{path} holds no finished bucketed table")
        return cls(**json.loads(spec_json))


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_buckets: int | None = None,
) -> None:
    """Overwrite a table with one sorted file per bucket.

    `n_buckets` defaults to the number of shuffle partitions. Each bucket is written and read by a
    single task, so use `write_ordered` if the number of rows per key is unbounded.
    """
    spark = df.sparkSession
    name = _generate_table_name()
    n_buckets = n_buckets or get_shuffle_partitions(spark)
    writer = (
        df.repartition(n_buckets, *keys).write.format("parquet").option("path", path)
    )
    writer.bucketBy(n_buckets, *keys).sortBy(*keys, *order_by).saveAsTable(
        name, mode="overwrite"
    )
    _drop_external_table(spark, name)
    spec = BucketSpec(
        df.schema.toNullable().toDDL(), list(keys), list(order_by), n_buckets
    )
    write_marker(spark, f"{path}/_layout", json.dumps(spec._asdict()))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table so that windows, aggregations and joins on its keys need no shuffle."""
    spec = BucketSpec.of(spark, path)
    name = _generate_table_name()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"""
        CREATE TABLE {name} ({spec.columns}) USING parquet
        CLUSTERED BY ({_quote_columns(spec.keys)}) SORTED BY ({_quote_columns(spec.keys + spec.order)})
        INTO {int(spec.n_buckets)} BUCKETS LOCATION '{escaped_path}'
    """)
    df = spark.table(name)
    _drop_external_table(spark, name)
    return df


def write_ordered(
    df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Write a bucketed table, splitting skewed keys into slices that are bucketed separately.

    `order_by` should end with an ID column as a tiebreaker; see `OrderedRows.of_scan`.
    """
    ordered = OrderedRows.of_scan(df, keys, order_by)
    write_bucketed(
        ordered.frame, path, [*keys, SLICE_COLUMN] if ordered.sliced else keys, order_by
    )


def read_ordered(spark: SparkSession, path: str) -> OrderedRows:
    """Read a table written by `write_ordered`.

    Running aggregates over the result shuffle at most one row per slice.
    """
    spec = BucketSpec.of(spark, path)
    keys = [key for key in spec.keys if key != SLICE_COLUMN]
    order_by = list(map(F.col, spec.order))
    return OrderedRows(
        read_bucketed(spark, path), keys, order_by, sliced=SLICE_COLUMN in spec.keys
    )


def _generate_table_name() -> str:
    return f"oddslens_{uuid.uuid4().hex}"


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog, leaving its data files in place."""
    spark.sql(f"DROP TABLE {name}")


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column.replace('`', '``')}`" for column in columns)
