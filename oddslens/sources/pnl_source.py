"""Fetch PnL series per wallet, period and frequency using a caller-supplied fetcher.

`fetch_series` processes a wallet table of any size and resumes after an interruption.
`read_series_source` is a data source for ad hoc queries, where pushed-down filters determine which
requests are sent.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import product

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    Not,
)

from oddslens.analytics.pnl_series import FREQUENCIES, PERIODS
from oddslens.sources.fetching import FETCHED_SCHEMA, FetchLimits, fetch_missing
from oddslens.sources.replay import Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a wallet, a period and a frequency, and raises if the request fails.
SeriesFetcher = Callable[[str, str, str], Response]
SeriesFetcherFactory = Callable[[], SeriesFetcher]

SERIES_KEY_COLUMNS = ("trader", "time_period", "frequency")

_SERIES_RESPONSE_SCHEMA = """
    trader string, time_period string, frequency string, fetched_at timestamp_ltz, body string,
    error string
"""


def fetch_series(
    wallets_df: DataFrame,
    service: SeriesFetcherFactory | DataFrame,
    path: str,
    periods: Sequence[str] = tuple(PERIODS),
    frequencies: Sequence[str] = tuple(FREQUENCIES),
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Fetch each distinct, non-empty wallet once per combination of period and frequency.

    Returns one row per request with its response `body` or its `error`. Stored responses are not
    refetched, and are reused only for the same period and frequency.
    """
    requests_df = build_series_requests(wallets_df, periods, frequencies)
    schema = f"{FETCHED_SCHEMA}, time_period string, frequency string"
    keyed_df = requests_df.withColumnRenamed("trader", "request_key")
    if isinstance(service, DataFrame):
        service = service.withColumnRenamed("trader", "request_key")
    responses_df = fetch_missing(
        keyed_df, _request_series, service, path, schema, limits
    )
    return responses_df.withColumnRenamed("request_key", "trader")


def build_series_requests(
    wallets_df: DataFrame, periods: Sequence[str], frequencies: Sequence[str]
) -> DataFrame:
    """Return all `(trader, time_period, frequency)` combinations of distinct, non-empty wallets."""
    requests_df = wallets_df.toDF("trader").filter(F.col("trader") != "").distinct()
    for column, requested, supported in zip(
        SERIES_KEY_COLUMNS[1:], (periods, frequencies), (PERIODS, FREQUENCIES)
    ):
        if unsupported := set(requested) - set(supported):
            raise ValueError(f"{sorted(unsupported)} is not among {list(supported)}")
        values = F.lit(sorted(set(requested))).cast("array<string>")
        requests_df = requests_df.withColumn(column, F.explode(values))
    return requests_df


def read_series_source(
    spark: SparkSession,
    connect: SeriesFetcherFactory,
    wallets: Iterable[str] | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Expose the service as a DataFrame with one row per request, like `fetch_series`.

    Equality and IN filters on `trader`, `time_period` and `frequency`, and their negations, are
    pushed down so that only matching requests are sent, from at most `concurrency` tasks. The
    service cannot list wallets, so a query must filter to specific ones unless `wallets` is given.

    Results are not cached, so every action refetches them. Spark keeps one set of filters per
    loaded source, so call this twice if a query reads the service with two different filters.
    """
    allowed_values = dict(
        zip(
            SERIES_KEY_COLUMNS,
            (wallets and set(wallets), set(PERIODS), set(FREQUENCIES)),
        )
    )
    source_name = f"oddslens_pnl_{uuid.uuid4().hex}"

    class SeriesSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return _SERIES_RESPONSE_SCHEMA

        def reader(self, schema: object) -> DataSourceReader:
            return _SeriesReader(connect, dict(allowed_values), concurrency)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SeriesSource)
    # Always apply a filter so that a query never inherits the previous query's pushed filters.
    return spark.read.format(source_name).load().filter(F.col("trader") != "")


class _SeriesReader(DataSourceReader):
    """Reader that narrows each key column's values using pushed filters. None means any value."""

    def __init__(
        self,
        connect: SeriesFetcherFactory,
        allowed_values: dict[str, set | None],
        concurrency: int,
    ):
        self._connect = connect
        self._wanted = allowed_values
        self._concurrency = concurrency
        self._unwanted = {column: {None} for column in allowed_values}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for pushed_filter in filters:
            predicate = (
                pushed_filter.child if isinstance(pushed_filter, Not) else pushed_filter
            )
            if (
                isinstance(predicate, EqualTo | EqualNullSafe | In)
                and predicate.attribute[0] in self._wanted
            ):
                column = predicate.attribute[0]
                values = (
                    set(predicate.value)
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                if predicate is not pushed_filter:
                    self._unwanted[column] |= values
                elif self._wanted[column] is None:
                    self._wanted[column] = values
                else:
                    self._wanted[column] = values.intersection(self._wanted[column])
        # Return all filters so that Spark reapplies them with the correct null semantics.
        return filters

    def partitions(self) -> list[InputPartition]:
        if self._wanted["trader"] is None:
            raise ValueError("name the wallets, with a filter such as trader IN (...)")
        wallets = self._values("trader")
        n_tasks = max(1, min(self._concurrency, len(wallets)))
        return [InputPartition(wallets[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        fetch = self._connect()
        for request in product(
            partition.value, *map(self._values, SERIES_KEY_COLUMNS[1:])
        ):
            (result,) = _request_series(fetch, *request)
            yield *request, datetime.now(UTC), result.get("body"), result.get("error")

    def _values(self, column: str) -> list[str]:
        return sorted(set(self._wanted[column]) - self._unwanted[column])


def _request_series(
    fetch: SeriesFetcher, request_key: str, time_period: str, frequency: str
) -> Iterator[dict]:
    """Send one request. A body that is not a JSON array, such as a truncated one, is a failure."""
    request = {
        "request_key": request_key,
        "time_period": time_period,
        "frequency": frequency,
    }
    try:
        response = fetch(*request.values())
        if not isinstance(json.loads(response.body), list):
            raise ValueError("the body is not a JSON array")
    except Exception as error:
        yield {**request, "error": repr(error)}
    else:
        yield {**request, **response._asdict()}
