"""SparkSession setup and configuration helpers. The tuned defaults do not affect correctness."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CONF_OVERRIDE_LOCK = threading.RLock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Push top-k window limits down into each task for k up to this value (the default is 1,000).
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Start limit queries by scanning several partitions in parallel instead of just one.
    "spark.sql.limit.initialNumPartitions": "16",
    # A full page of trades is 300 kB, so the default batch of 4,096 rows can exceed 1 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Unlike the default INT96 encoding, this supports row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Delete shuffle files as soon as a query finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("oddslens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, get_local_settings(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings tuned for local mode, or an empty dict on a cluster."""
    if not is_local(spark):
        return {}
    return {_SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not explicitly set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def unless_chosen(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults with `apply_default_settings` and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings a block needs for correctness and restore the previous values on exit.

    Holds a lock for the whole block so that threads cannot revert each other's overrides.
    """
    with _CONF_OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimate_num_partitions(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return the shuffle partition count, reduced for small inputs to limit task overhead."""
    return max(1, min(get_shuffle_partitions(spark), n_rows // rows_per_task))
