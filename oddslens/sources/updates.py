"""Idempotent appends and upserts for plain partitioned Parquet tables.

New rows are identified with an anti-join and appended. Updates use a dynamic partition overwrite
of only the partitions containing the old versions. The table stays readable as ordinary Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddslens.operators.joins import build_bloom_filter, with_keys, without_keys
from oddslens.session import get_shuffle_partitions
from oddslens.sources.storage import glob, materialize, read_marker, write_marker

BUCKET = "bucket"

_MIN_FILE_ROWS = 50_000
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def hash_bucket_column(spark: SparkSession, path: str, *keys: str) -> Column:
    """Return a hash bucket of `keys`, for partitioning a table that has no date column.

    The bucket count is fixed at the session's shuffle partition count when the table is created.
    """
    if not (n_buckets := read_marker(spark, f"{path}/_buckets")):
        n_buckets = str(get_shuffle_partitions(spark))
        write_marker(spark, f"{path}/_buckets", n_buckets)
    return F.pmod(F.xxhash64(*keys), int(n_buckets)).cast("int")


@dataclass
class ParquetTable:
    """A single-writer Parquet table whose `partition` column holds dates or small numbers.

    Opening the table completes any interrupted overwrite, so only the writer should open it.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str | None = None
    order: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)
        self._overwrite_from_staging()

    def exists(self) -> bool:
        """Return True if a write has completed, even one with no rows."""
        return bool(glob(self.spark, f"{self.path}/_SUCCESS"))

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan(self.path, glob(self.spark, self.path))

    def lookup(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `df` on `keys`, scanning only its partitions."""
        return with_keys(self._near(df, keys), df.select(*keys).distinct(), keys)

    def unknown(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose keys are not yet stored in the corresponding partitions."""
        df = materialize(df)
        return without_keys(df, self._near(df, keys), keys)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. A failure may commit only some files, but no partial file."""
        self._write(df, self.path, "append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose keys are not yet stored (see `unknown`)."""
        self.append(self.unknown(df, keys))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], removed: DataFrame | None = None
    ) -> None:
        """Insert `df`, replacing all rows with matching keys, and delete the keys in `removed`.

        Each key is looked up only in the partition specified by its row.
        """
        df = materialize(df.select(self.schema.names))
        key_cols = [*keys, self.partition]
        changed_keys_df = df.select(key_cols)
        if removed is not None:
            changed_keys_df = changed_keys_df.union(
                materialize(removed.select(key_cols))
            )
        affected_partitions = (
            self._partitions_of(self.lookup(changed_keys_df, keys))
            if self._folders()
            else []
        )
        is_affected = F.col(self.partition).cast("string").isin(affected_partitions)
        # Append before deleting so that a failure between the two steps loses no data.
        self.append(df.filter(~is_affected))
        if affected_partitions:
            unchanged_df = without_keys(
                self._scan(self.path, self._folders(affected_partitions)),
                changed_keys_df,
                keys,
            )
            # Overwrites are not atomic, so stage the new data first to allow recovery on failure.
            self._write(
                unchanged_df.union(df.filter(is_affected)), self._staging, "overwrite"
            )
            write_marker(self.spark, self._unfinished, " ".join(affected_partitions))
            self._overwrite_from_staging()

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging/rows"

    @property
    def _unfinished(self) -> str:
        return f"{self.path}/_staging/unfinished"

    def _overwrite_from_staging(self) -> None:
        if pending_partitions := read_marker(self.spark, self._unfinished).split():
            staged_df = self._scan(self._staging, [self._staging])
            self._write(staged_df, self.path, "overwrite", partitions="dynamic")
            # A dynamic overwrite skips partitions with no incoming rows, so clear them explicitly.
            for empty_partition in set(pending_partitions) - set(
                self._partitions_of(staged_df)
            ):
                empty_df = staged_df.drop(self.partition).limit(0)
                empty_df.write.parquet(
                    f"{self.path}/{self.partition}={empty_partition}", "overwrite"
                )
            write_marker(self.spark, self._unfinished, "")

    def _near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Approximate `lookup` with a Bloom filter: no table shuffle, but a few false positives."""
        paths = self._folders()
        if paths and self.partition:
            paths = self._folders(self._partitions_of(df))
        existing_df = self._scan(self.path, paths)
        return build_bloom_filter(df, keys)(existing_df) if paths else existing_df

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values, bounded by the number of dates or buckets."""
        values_df = df.select(F.col(self.partition).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def _folders(self, partitions: Sequence[str] = ("*",)) -> list[str]:
        """Return the given partitions' directories, so scans avoid listing all other files."""
        if not self.partition:
            return glob(self.spark, self.path)
        return glob(
            self.spark, f"{self.path}/{self.partition}={{{','.join(partitions)}}}"
        )

    def _scan(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*paths).select(self.schema.names)

    def _write(
        self, df: DataFrame, path: str, mode: str, partitions: str = "static"
    ) -> None:
        df = df.select(self.schema.names)
        partition_cols = [self.partition] if self.partition else []
        if partition_cols:
            df = self._spread(df).sortWithinPartitions(*partition_cols, *self.order)
        writer = df.write.options(**_WRITE_OPTIONS, partitionOverwriteMode=partitions)
        writer.parquet(path, mode, partitionBy=partition_cols)

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition to write one file per small partition and salt large ones across tasks."""
        partition_col = self.partition
        n_tasks = get_shuffle_partitions(self.spark)
        rows_per_task = F.sum("count").over(Window.partitionBy()) / n_tasks
        n_files = F.ceil(
            F.col("count") / F.greatest(rows_per_task / 2, F.lit(_MIN_FILE_ROWS))
        )
        # One row per partition, so this is small enough to broadcast.
        file_counts_df = F.broadcast(
            df.groupBy(partition_col)
            .count()
            .select(partition_col, n_files.alias("_n_files"))
        )
        salt = F.pmod(F.hash(*df.columns), F.col("_n_files"))
        return (
            df.join(file_counts_df, partition_col, "left")
            .repartition(n_tasks, partition_col, salt)
            .select(df.columns)
        )
