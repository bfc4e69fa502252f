"""Resumable fetching of API responses for a table of keys, run on the executors.

The caller supplies `connect`, which is called once per task and returns a function that makes one
request. Keys are processed in batches, and each batch is appended to a table before the next one
starts. Batches start small and grow, so an interruption loses only a small fraction of the
responses. A rerun sends only the requests that are missing from that table or that failed. A
retried task repeats its requests, but its responses are still stored exactly once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from oddslens.operators.joins import without_keys
from oddslens.operators.selection import first_per_key
from oddslens.session import estimate_num_partitions
from oddslens.sources.replay import (
    RECORDED_COLUMN,
    Response,
    make_replay_fetcher,
    with_recorded_responses,
)
from oddslens.sources.responses import HTTP_OK
from oddslens.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_as_parquet,
)
from oddslens.sources.updates import ParquetTable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = """
    request_key string, response_id bigint, fetched_at timestamp_ltz, body string, error string
"""
# Placeholder HTTP status for failed requests, since fetchers do not report a status code.
NO_RESPONSE_STATUS = 0
KEYS_PER_TASK = 250

# Response bodies can be large, so keep the Arrow batches returned to Spark small.
_RESPONSES_PER_BATCH = 128
_MIN_KEYS_PER_TASK = 100
_INITIAL_BATCH_KEYS = 100

# Takes a key and a page offset (None for unpaginated feeds), and raises if the request fails.
Fetcher = Callable[[str, int | None], Response]
Connect = Callable[[], Fetcher]
# A live service, or a table of recorded responses to replay.
Service = Connect | DataFrame
# Takes a fetcher and a request's column values, and returns the rows to store.
RequestHandler = Callable[..., Iterable[dict]]


class FetchLimits(NamedTuple):
    """Limits on concurrent tasks (None: up to one per partition) and keys per task per batch."""

    concurrency: int | None = None
    keys_per_task: int = KEYS_PER_TASK


def fetch_by_key(
    keys_df: DataFrame, service: Service, path: str, limits: FetchLimits = FetchLimits()
) -> DataFrame:
    """Fetch each distinct key once and return one row per key with its response or `error`."""

    def handle_request(fetch: Fetcher, request_key: str) -> Iterator[dict]:
        try:
            yield {"request_key": request_key, **fetch(request_key, None)._asdict()}
        except Exception as error:
            yield {"request_key": request_key, "error": repr(error)}

    return fetch_missing(
        keys_df.toDF("request_key").distinct(),
        handle_request,
        service,
        path,
        FETCHED_SCHEMA,
        limits,
    )


def fetch_missing(
    requests_df: DataFrame,
    handler: RequestHandler,
    service: Service,
    path: str,
    schema: str,
    limits: FetchLimits,
) -> DataFrame:
    """Run the requests that have not yet succeeded, and return the results of all requests.

    The rows of `requests_df` must be distinct.
    """
    table = ParquetTable(requests_df.sparkSession, path, schema)
    keys_df = materialize(requests_df)
    succeeded_df = table.read().where(F.isnull("error"))
    run_requests(
        keys_df.join(succeeded_df, keys_df.columns, "left_anti"),
        handler,
        service,
        table,
        limits,
    )
    return get_latest_attempts(table, keys_df.columns).join(
        keys_df, keys_df.columns, "left_semi"
    )


def get_latest_attempts(table: ParquetTable, key_columns: Sequence[str]) -> DataFrame:
    """Return each request's successful response (at most one exists), or its latest failure."""
    attempts_df = table.read()
    succeeded_df = attempts_df.where(F.isnull("error"))
    failed_df = without_keys(
        attempts_df.where(F.isnotnull("error")), succeeded_df, key_columns
    )
    return succeeded_df.union(
        first_per_key(failed_df, key_columns, [F.desc("fetched_at")])
    )


def run_requests(
    pending_df: DataFrame,
    handler: RequestHandler,
    service: Service,
    table: ParquetTable,
    limits: FetchLimits,
) -> None:
    """Call `handler(fetch, **row)` for each pending row and append the results in batches."""
    arrow_schema = to_arrow_schema(table.schema)
    key_columns = pending_df.columns
    connect = None if isinstance(service, DataFrame) else service

    def iter_responses(rows: Iterator[dict]) -> Iterator[dict]:
        live_fetcher = connect and connect()
        for request, group in groupby(
            rows, lambda row: {name: row[name] for name in key_columns}
        ):
            yield from handler(
                live_fetcher
                or make_replay_fetcher(row[RECORDED_COLUMN] for row in group),
                **request,
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_responses(row for batch in batches for row in batch.to_pylist())
        timestamped_rows = ({**row, "fetched_at": datetime.now(UTC)} for row in rows)
        for chunk in batched(timestamped_rows, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    pending_df, n_pending = materialize_with_count(pending_df)
    sort_columns = (
        key_columns if connect else [*key_columns, f"{RECORDED_COLUMN}.page_offset"]
    )
    if not connect:
        pending_df = with_recorded_responses(pending_df, service)
    # Store rows sorted by key hash, scaled to [0, 1), so that each batch scans only its own keys.
    key_hash = F.shiftrightunsigned(F.xxhash64("request_key"), 11) / 2**53
    pending_df = materialize_as_parquet(
        pending_df.withColumn("draw", key_hash).sortWithinPartitions("draw")
    )
    n_tasks = limits.concurrency or estimate_num_partitions(
        pending_df.sparkSession, n_pending, _MIN_KEYS_PER_TASK
    )
    for start, end in pairwise(
        _iter_batch_boundaries(n_pending, n_tasks * limits.keys_per_task)
    ):
        batch_df = pending_df.where(
            (F.col("draw") >= start) & (F.col("draw") < end)
        ).drop("draw")
        sorted_df = batch_df.repartition(n_tasks, "request_key").sortWithinPartitions(
            sort_columns
        )
        table.append(sorted_df.mapInArrow(fetch_partition, table.schema))


def _iter_batch_boundaries(n_keys: int, max_batch_size: int) -> Iterator[float]:
    """Yield batch boundaries as fractions of all keys.

    Each batch is half the number of keys processed so far, clamped to the batch size limits.
    """
    n_processed = 0
    while n_processed < n_keys:
        yield n_processed / n_keys
        n_processed += min(max(n_processed // 2, _INITIAL_BATCH_KEYS), max_batch_size)
    yield 1.0


def to_stored_responses(fetched_df: DataFrame) -> DataFrame:
    """Convert fetched rows to the stored response schema that all ingestion code reads."""
    return fetched_df.select(
        F.monotonically_increasing_id().alias("response_id"),
        "request_key",
        *[name for name in ("page_offset", "page_limit") if name in fetched_df.columns],
        "fetched_at",
        F.when(F.isnull("error"), HTTP_OK)
        .otherwise(NO_RESPONSE_STATUS)
        .alias("http_status"),
        "body",
    ).fillna(0)
