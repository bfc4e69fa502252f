"""Helpers for measuring a job's shuffle size."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from hashlib import sha1
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from oddslens.session import SHUFFLE_CLEANUP_SETTINGS, overriding
from tests.comparing import to_sorted_rows


def long_id(number: int) -> str:
    """Return a synthetic ID with the same length and compressibility as a real one."""
    return f"0x{sha1(str(number).encode()).hexdigest()}"


def collect_with_shuffle_bytes(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list, int]:
    """Run a job and return its sorted rows and the total size of its shuffle files in bytes.

    Automatic broadcast joins are disabled so that joins are planned as they would be for large tables.
    """
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    settings = dict.fromkeys(SHUFFLE_CLEANUP_SETTINGS, "false")
    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    with overriding(spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job()
        rows = to_sorted_rows(result_df)
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes
