"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether a document is in `fold` by the CRC-32 of `doc_id` as a string; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def row_key() -> Column:
    """Build a join key that distinguishes documents even when `doc_id` is null or duplicated."""
    # Keep the hash nullable to match its stored copy, or a join would add a cast and a shuffle.
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )
