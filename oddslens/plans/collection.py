"""Resumable jobs that fetch data from the API.

To call a live API, pass `service`: a factory that is called once per task with a feed name, such
as `trade_pages`, and returns a function that makes one request (see `sources.fetching`).
Without it, stored responses are replayed with no network access. Rerunning with the same
`output_dir` resumes the job. `concurrency` limits the concurrent requests per feed, and
`keys_per_task` limits how many keys each task fetches before the responses are committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics.pnl_series import FREQUENCIES, PERIODS
from oddslens.analytics.rankings import rank_wallets_by_pnl
from oddslens.collector import Collector, get_fetch_limits
from oddslens.functions.labels import first_event_id
from oddslens.functions.times import iso_to_epoch
from oddslens.ingest.leaderboards import DEFAULT_LEADERBOARD, LeaderboardSelection
from oddslens.ingest.paging import MAX_POSITION_OFFSET, MAX_TRADE_OFFSET, PagingRules
from oddslens.ingest.series import (
    simulate_series_responses,
    summarize_series,
    extract_series_points,
)
from oddslens.operators.selection import stack
from oddslens.plans import inputs
from oddslens.sources.feeds import EVENTS, MARKETS, POSITIONS, TRADES, Feed
from oddslens.sources.fetching import (
    KEYS_PER_TASK,
    Connect,
    Fetcher,
    FetchLimits,
    Response,
)
from oddslens.sources.pnl_source import (
    SERIES_KEY_COLUMNS,
    SeriesFetcherFactory,
    SeriesFetcher,
    fetch_series,
    read_series_source,
    build_series_requests,
)
from oddslens.sources.responses import HTTP_OK, request_columns, filter_usable_responses
from oddslens.sources.storage import materialize, resolve_output_dir
from oddslens.sources.tables import read_table, write_report, write_table

FetcherFactory = Callable[[str], Fetcher]


def fetch_markets_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    service: FetcherFactory | None = None,
) -> DataFrame:
    """Fetch every traded market, once per distinct ID, and report the IDs that fail."""
    market_ids = read_table(spark, data_dir, "trades").select("condition_id")
    collector = _create_collector(
        spark, data_dir, output_dir, service, FetchLimits(concurrency, keys_per_task)
    )
    return _fetch_by_key(collector, MARKETS, market_ids)


def fetch_events_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    service: FetcherFactory | None = None,
) -> DataFrame:
    """Fetch the event of every catalog market, once per distinct event ID."""
    event_id = first_event_id(F.col("event_refs")).alias("event_id")
    event_ids = read_table(spark, data_dir, "markets").select(event_id)
    collector = _create_collector(
        spark, data_dir, output_dir, service, FetchLimits(concurrency, keys_per_task)
    )
    return _fetch_by_key(collector, EVENTS, event_ids)


def fetch_trade_pages_by_wallet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_TRADE_OFFSET,
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    service: FetcherFactory | None = None,
) -> DataFrame:
    """Paginate through each known wallet's trades, and report wallets whose pagination failed."""
    collector = _create_collector(
        spark, data_dir, output_dir, service, FetchLimits(concurrency, keys_per_task)
    )
    return _fetch_wallet_pages(
        collector, data_dir, TRADES, PagingRules(cutoff_year, max_offset)
    )


def fetch_position_pages_by_wallet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_year: int = 2024,
    max_offset: int | None = MAX_POSITION_OFFSET,
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    service: FetcherFactory | None = None,
) -> DataFrame:
    """Paginate through each known wallet's closed positions, using the same rules as for trades."""
    collector = _create_collector(
        spark, data_dir, output_dir, service, FetchLimits(concurrency, keys_per_task)
    )
    return _fetch_wallet_pages(
        collector, data_dir, POSITIONS, PagingRules(cutoff_year, max_offset)
    )


def fetch_study_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    board: str = DEFAULT_LEADERBOARD,
    n_wallets: int = 100,
    cutoff_year: int = 2022,
    max_offset: int | None = MAX_TRADE_OFFSET,
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    service: FetcherFactory | None = None,
) -> DataFrame:
    """Fetch all inputs for the top trader study and return the requests made.

    The responses are written to `tables`, which `top_trader_study` takes as its input directory.
    """
    collector = _create_collector(
        spark, data_dir, output_dir, service, FetchLimits(concurrency, keys_per_task)
    )
    rules = PagingRules(cutoff_year, max_offset)
    tables = collector.study_inputs(LeaderboardSelection.parse(board), n_wallets, rules)
    is_fetched = (F.col("http_status") == HTTP_OK).alias("fetched")
    return stack(
        [df.select(*request_columns(feed), is_fetched) for feed, df in tables.items()]
    )


def fetch_pnl_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wallets: str | Sequence[str] | None = None,
    periods: str | Sequence[str] = ",".join(PERIODS),
    frequencies: str | Sequence[str] = ",".join(FREQUENCIES),
    concurrency: int | None = None,
    keys_per_task: int = KEYS_PER_TASK,
    connect: SeriesFetcherFactory | None = None,
) -> DataFrame:
    """Fetch each wallet's PnL series for every period and frequency, and summarize each response.

    All points are written to `pnl_series`, and failed requests to `pnl_answers_failed`. `wallets`
    defaults to all wallets in `pnl_points`. List arguments also accept comma-separated strings.
    `connect` returns a fetcher that takes a wallet, period and frequency. Without it, responses
    are simulated from the stored PnL points.
    """
    output_path = resolve_output_dir(spark, output_dir)
    series_options = (_parse_list(periods), _parse_list(frequencies))
    if wallets is None:
        wallets_df = read_table(spark, data_dir, "pnl_points").select("trader")
    else:
        wallets_df = spark.createDataFrame(zip(_parse_list(wallets)), "trader string")
    source = connect or _build_stub_responses(
        spark, data_dir, build_series_requests(wallets_df, *series_options)
    )
    limits = FetchLimits(concurrency, keys_per_task)
    responses = fetch_series(
        wallets_df, source, f"{output_path}/pnl_answers", *series_options, limits
    )
    failed_requests = responses.filter(F.isnotnull("error")).select(
        *SERIES_KEY_COLUMNS, "error"
    )
    write_report(failed_requests, f"{output_path}/pnl_answers_failed")
    return summarize_series(
        responses,
        write_table(extract_series_points(responses), f"{output_path}/pnl_series"),
    )


def leader_pnl_on_demand(
    spark: SparkSession,
    data_dir: str,
    n_wallets: int = 100,
    period: str = "1m",
    frequency: str = "1d",
    connect: SeriesFetcherFactory | None = None,
) -> DataFrame:
    """Read the PnL series of the most profitable wallets directly from the API.

    The period and frequency filter is pushed down to `read_series_source`, so only one request is
    made per wallet. Responses are not persisted.
    """
    top_wallets = rank_wallets_by_pnl(
        inputs.results(spark, data_dir), n_wallets
    ).select("proxy_wallet")
    # Safe to collect: the requests and the stub responses both have one row per top wallet.
    requests = materialize(build_series_requests(top_wallets, [period], [frequency]))
    wallets = [row.trader for row in requests.collect()]
    if connect is None:
        bodies = {
            row[:3]: row.body
            for row in _build_stub_responses(spark, data_dir, requests).collect()
        }

        def connect() -> SeriesFetcher:
            return lambda *request: Response(None, bodies[request])

    responses = read_series_source(spark, connect, wallets)
    filtered = responses.filter(
        (F.col("time_period") == period) & (F.col("frequency") == frequency)
    )
    return extract_series_points(filtered, strict=True)


def _parse_list(values: str | Sequence[str]) -> list[str]:
    return values.split(",") if isinstance(values, str) else list(values)


def _build_stub_responses(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    pnl_points = inputs.readings(spark, data_dir)
    return simulate_series_responses(
        requests, pnl_points, iso_to_epoch(inputs.DEFAULT_AS_OF)
    )


def _create_collector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    service: FetcherFactory | None,
    limits: FetchLimits,
) -> Collector:
    def get_source(feed: Feed) -> Connect | DataFrame:
        if service:
            return partial(service, feed.table)
        ok_responses = read_table(spark, data_dir, feed.table).filter(
            F.col("http_status") == HTTP_OK
        )
        return (
            filter_usable_responses(ok_responses, feed) if feed.paged else ok_responses
        )

    return Collector(spark, resolve_output_dir(spark, output_dir), get_source, limits)


def _fetch_by_key(collector: Collector, feed: Feed, ids: DataFrame) -> DataFrame:
    return collector.fetch(feed, ids).select(
        F.col("request_key").alias(ids.columns[0]),
        F.isnull("error").alias("fetched"),
        "response_id",
        "body",
    )


def _fetch_wallet_pages(
    collector: Collector, data_dir: str, feed: Feed, rules: PagingRules
) -> DataFrame:
    wallets = read_table(collector.spark, data_dir, feed.table).select("request_key")
    return collector.fetch(feed, wallets, get_fetch_limits(rules)).select(
        F.col("request_key").alias("trader"),
        "page_offset",
        "response_id",
        "n_records",
        "outcome",
    )
