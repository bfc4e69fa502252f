"""CSV I/O between pipeline stages. Values round-trip, except that empty strings become null."""

from __future__ import annotations

import bz2
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddslens.sources.csv_splitting import read_in_splits
from oddslens.sources.storage import read_head, materialize_as_parquet

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxx"
# About 30 MB of trades.
_ROWS_PER_FILE = 100_000

# Spark's default lower and upper bounds on the input split size.
_MIN_TASK_BYTES = 4 << 20
_MAX_TASK_BYTES = 128 << 20
# A split read scans the file twice, so it only pays off above this many tasks.
_FEW_TASKS = 3
# Extensions of compression formats that, unlike bzip2, are not splittable.
_UNSPLITTABLE = (".deflate", ".gz", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")
_BZIP2_BLOCK_BYTES = 1 << 20
_HEADER_BYTES = 1 << 16
_HEADER = re.compile(rb'(?:"[^"]*"|[^\r\n])*+(?P<end>\r?\n?)')

# Maps the API's field names, used as headers by other tools' exports, to our column names.
SERVICE_HEADERS = {
    "proxyWallet": "proxy_wallet",
    "conditionId": "condition_id",
    "transactionHash": "transaction_hash",
    "size": "trade_size",
}


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files with headers, quotes escaped by doubling, and UTC timestamps.

    Rows per file are capped because each file is normally read by a single task.
    """
    writer = rows.write.mode(mode).options(**_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.options(emptyValue="", timeZone="UTC", timestampFormat=_TIME_FORMAT).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    renames: Mapping[str, str] | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Read CSV files or directories, matching columns by header name.

    If a schema is given, its columns are selected and cast. Otherwise all columns are strings, so
    IDs are never inferred as numbers and labels such as `NA` never become null. Column order may
    differ between paths, but the read fails if headers differ within one directory.

    Each file is read by a single task, unless one is large enough to cause a straggler, in which
    case the path is read in splits (see `csv_splitting`). Set `split` to override this choice.
    """
    dfs = [
        _read_path(spark, path, split).withColumnsRenamed(dict(renames or {}))
        for path in ([paths] if isinstance(paths, str) else paths)
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    if schema is None:
        return combined_df
    return combined_df.select(
        [F.col(field.name).cast(field.dataType) for field in schema]
    )


def read_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a `trades_data` or `market_info` file as strings, normalizing API-style headers."""
    return read_csv(spark, path, renames=SERVICE_HEADERS)


def import_stage_csv(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_stage_csv`, but materialize as Parquet so later scans can prune columns."""
    split = _LargestFileInfo.under(spark, path).calls_for_splits
    df = read_csv(spark, path, renames=SERVICE_HEADERS, split=split)
    return df if split else materialize_as_parquet(df)


def _read_path(spark: SparkSession, path: str, split: bool | None) -> DataFrame:
    unsplit_df = spark.read.options(
        **_DIALECT, multiLine=True, enforceSchema=False
    ).csv(path)
    if split is False or not unsplit_df.columns:
        return unsplit_df
    largest_file = _LargestFileInfo.under(spark, path)
    if split or largest_file.calls_for_splits:
        line_end = "\r" if largest_file.line_end == "\r" else "\n"
        return read_in_splits(spark, path, unsplit_df.columns, _DIALECT, line_end)
    return unsplit_df


class _LargestFileInfo(NamedTuple):
    """Header line ending (if known) and estimated task count of the largest file under a path."""

    line_end: str = ""
    n_tasks: float = 0
    is_alone: bool = True

    @classmethod
    def under(cls, spark: SparkSession, path: str) -> _LargestFileInfo:
        files_df = spark.read.format("binaryFile").load(path)
        stats_df = files_df.agg(
            F.max_by("path", "length"), F.max("length"), F.sum("length")
        )
        file_path, file_bytes, total_bytes = stats_df.first()
        if file_path is None or file_path.lower().endswith(_UNSPLITTABLE):
            return cls()
        if file_path.endswith(".bz2"):
            compressed = read_head(spark, file_path, _BZIP2_BLOCK_BYTES)
            head = bz2.BZ2Decompressor().decompress(compressed, _HEADER_BYTES)
        else:
            head = read_head(spark, file_path, _HEADER_BYTES)
        bytes_per_core = total_bytes / spark.sparkContext.defaultParallelism
        split_bytes = min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
        return cls(
            _HEADER.match(head)["end"].decode(),
            file_bytes / split_bytes,
            file_bytes == total_bytes,
        )

    @property
    def calls_for_splits(self) -> bool:
        """True if the file spans enough tasks and its line ending is safe to use for all files.

        Always true for CRLF, because Spark's built-in reader also strips CR inside quoted fields.
        """
        is_splittable = self.line_end == "\n" or self.line_end == "\r" and self.is_alone
        return self.line_end == "\r\n" or is_splittable and self.n_tasks > _FEW_TASKS
