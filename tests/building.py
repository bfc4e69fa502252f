"""Helpers for building small test input tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddslens.sources.tables import SCHEMAS

NEW_YEAR_2024 = 1_704_067_200

_ids = count(1)


def at(epoch_s: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(epoch_s, timezone.utc)


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row)) for row in rows])
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema; missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], rows))


def deliver(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table and return the folder path."""
    for name, rows in tables.items():
        path = folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def trade(
    wallet, market="m", time="2024-01-01 00:00:00", size="1", **overrides
) -> dict:
    """Build a trade archive row. A numeric `time` is in seconds since the start of 2024."""
    if isinstance(time, int | float):
        time = at(NEW_YEAR_2024 + time).isoformat()
    return {
        "row_id": next(_ids),
        "proxy_wallet": wallet,
        "condition_id": market,
        "datetime_utc": time,
        "trade_size": size,
        "loaded_at": at(NEW_YEAR_2024),
        **overrides,
    }


def make_response(
    key: str, body, offset: int = 0, status: int = 200, **overrides
) -> dict:
    """Build a response row with an increasing ID. A list or dict body is serialized to JSON."""
    return {
        "response_id": next(_ids),
        "request_key": key,
        "page_offset": offset,
        "page_limit": 3,
        "fetched_at": at(NEW_YEAR_2024),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, list | dict) else body,
        **overrides,
    }


def make_trade_page(
    hashes: Iterable[str | None], timestamp=NEW_YEAR_2024
) -> list[dict]:
    """Build a trade page body with one record per transaction hash."""
    return [{"transactionHash": tx_hash, "timestamp": timestamp} for tx_hash in hashes]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. It is unset on exit; any previous value is not restored."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
