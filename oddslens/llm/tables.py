"""Corpus tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslens.sources.storage import get_file_size
from oddslens.sources.tables import table_path

# The columns that the jobs expect. Any extra columns in a table are read as well.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_BYTES_PER_TASK = 1 << 20
_DEFAULT_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single file that may have only one row group."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    n_bytes = get_file_size(spark, path) or 0
    n_partitions = min(
        n_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes <= _DEFAULT_ROW_GROUP_BYTES
        else df
    )
