"""Read tables as file streams and write streams to plain Parquet tables.

All streaming state is kept in Spark's state store. No job sets a watermark because late rows must
never be dropped, so state grows with the number of distinct keys and is stored in RocksDB.
Immutable rows go to Spark's file sink. Mutable rows are upserted, which is idempotent when a
micro-batch is replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddslens.session import get_local_settings, unless_chosen
from oddslens.sources.storage import get_file_size
from oddslens.sources.tables import SCHEMAS, repartition_responses, table_path
from oddslens.sources.updates import BUCKET, ParquetTable, hash_bucket_column

FILES_PER_BATCH_SETTING = "spark.oddslens.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1_000

# An Arrow batch has 10,000 rows by default.
_MAX_CONCURRENT_BATCHES = 50

# RocksDB keeps state off-heap, and changelog checkpointing persists only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table's existing and new files with its declared schema."""
    path = table_path(data_dir, name)
    # The file source requires a directory or glob, so turn a single file's path into a glob.
    pattern = path if get_file_size(spark, path) is None else f"{path[:-1]}[{path[-1]}]"
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return repartition_responses(reader.parquet(pattern), path)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the first micro-batch that contains it."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate before the shuffle, which streaming `dropDuplicates` does not do."""
        for batch in batches:
            yield from pa.table(batch).group_by(batch.column_names).aggregate(
                []
            ).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def subtotals(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute map-side partial sums of the non-key columns, with no shuffle or state.

    A key may appear in several output rows, so a downstream aggregation must sum them.
    """
    columns = stream_df.columns
    aggregations = [(name, "sum") for name in columns if name not in keys]
    output_cols = [name if name in keys else f"{name}_sum" for name in columns]

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _MAX_CONCURRENT_BATCHES):
            totals = (
                pa.Table.from_batches(chunk)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from pa.table(
                totals.select(output_cols).columns, schema=chunk[0].schema
            ).to_batches()

    return stream_df.mapInArrow(sum_batches, stream_df.schema)


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's directory and trigger. Reusing `folder` resumes from its checkpoints.

    Without an `interval` such as "1 minute", the job processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    def path(self, table: str) -> str:
        """Return the path of an output table."""
        return f"{self.folder}/{table}"

    def file_sink(self, stream_df: DataFrame, table: str) -> DataStreamWriter:
        """Return a writer that appends to a Parquet table with exactly-once semantics."""
        return stream_df.writeStream.format("parquet").option("path", self.path(table))

    def process(self, spark: SparkSession, **writers: DataStreamWriter) -> None:
        """Run writers concurrently, each with its own checkpoint, until all finish or one fails."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            with unless_chosen(spark, _STATE_SETTINGS | get_local_settings(spark)):
                for name, writer in writers.items():
                    checkpoint_dir = self.path(f"checkpoints/{name}")
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=checkpoint_dir
                        )
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def append(self, stream_df: DataFrame, table: str) -> DataFrame:
        """Write a stream to a `file_sink` and return the resulting table."""
        self.process(
            stream_df.sparkSession, **{table: self.file_sink(stream_df, table)}
        )
        return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            self.path(table)
        )

    def keep_current(self, agg_df: DataFrame, name: str, key: str) -> DataFrame:
        """Upsert a streaming aggregate into a table with one row per key and return the table."""
        spark, path = agg_df.sparkSession, self.path(name)
        bucketed_df = agg_df.withColumn(BUCKET, hash_bucket_column(spark, path, key))
        table = ParquetTable(spark, path, bucketed_df.schema, BUCKET)
        self.process(spark, **{name: upsert_writer(bucketed_df, table, [key])})
        return table.read().drop(BUCKET)


def foreach_batch_writer(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to `process_batch`, which must be idempotent."""
    return stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def upsert_writer(
    agg_df: DataFrame, table: ParquetTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts the changed rows of a streaming aggregate into a table."""
    return foreach_batch_writer(agg_df, lambda batch_df: table.upsert(batch_df, keys))
