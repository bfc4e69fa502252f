"""Shared file system utilities for checkpoints, scratch directories and marker files."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from oddslens.session import SHUFFLE_CLEANUP_SETTINGS, is_local, unless_chosen

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _create_temp_dir(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and return it with its row count."""
    # An `Observation` would avoid the extra count, but in Spark 4.1 it leaves the session unable
    # to apply fitted ML models.
    checkpointed_df = materialize(df)
    return checkpointed_df, checkpointed_df.count()


def materialize_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet so the planner has accurate size statistics.

    A checkpoint retains the size estimate of its original plan. An iterative self-join squares
    that estimate on every iteration, until planning takes longer than execution.
    Upstream shuffle files are released as soon as the table is written. With `partition_by`,
    filters on that column benefit from partition pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    with unless_chosen(df.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return _create_temp_dir(spark, get_shared_dir(spark))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if provided, otherwise a new scratch directory."""
    return output_dir.rstrip("/") if output_dir else create_scratch_dir(spark)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is not a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def read_head(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to `n_bytes` from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file, returning an empty string if it is missing or fails its checksum."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "ChecksumException":
            raise
        return ""
    finally:
        stream.close()


def _create_temp_dir(spark: SparkSession, parent_dir: str) -> str:
    """Create a uniquely named directory that is deleted on application exit."""
    temp_dir = f"{parent_dir}/oddslens-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
