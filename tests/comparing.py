"""Comparing results, whichever engine they come from."""

from __future__ import annotations

import importlib
import importlib.util
import io
import json
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from oddslens.jobs import Job

# Columns of JSON text, in which spacing, member order and the spelling of numbers are free.
_JSON_COLUMNS = ("record", "extra_fields")


def sql_of(job: Job) -> str | None:
    """The SQL that stands beside a job, if there is any."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over whichever input tables a folder has."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact = [(v is None, repr(v) if isinstance(v, list) else v) for v in row]
    return tuple(exact)


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows as sorted tuples, nulls last, with times as zoneless UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(
        *[
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        ]
    )
    # Floats may differ in their last digits, so they only order rows that are otherwise equal.
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    order = sorted(range(table.num_columns), key=is_float.__getitem__)
    return sorted(rows, key=lambda row: _sort_key(tuple(row[i] for i in order)))


def _same(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _normalize_json_columns(table: pa.Table) -> pa.Table:
    for name in set(_JSON_COLUMNS) & set(table.column_names):
        texts = [
            t and json.dumps(json.loads(t), sort_keys=True)
            for t in table[name].to_pylist()
        ]
        table = table.set_column(
            table.column_names.index(name), name, pa.array(texts, pa.string())
        )
    return table


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Both have the same columns and the same rows, in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(
        to_sorted_rows(_normalize_json_columns(actual)),
        to_sorted_rows(_normalize_json_columns(expected)),
    ):
        assert all(map(_same, got, wanted)), f"{got} != {wanted}"


def check_jobs_in_parallel(jobs: Iterable[Job], check: Callable[[Job], None]) -> None:
    """Check several jobs at a time, since one alone leaves most cores idle; report all failures."""
    with ThreadPoolExecutor(5) as pool:
        checks = {job.__name__: pool.submit(check, job) for job in jobs}
    failures = {
        name: done.exception() for name, done in checks.items() if done.exception()
    }
    if failures:
        raise ExceptionGroup(", ".join(failures), list(failures.values()))


def get_query_plan(rows: DataFrame, mode: str = "formatted") -> str:
    """What `explain` prints."""
    with redirect_stdout(io.StringIO()) as text:
        rows.explain(mode)
    return text.getvalue()
