"""Tests for fetching and pagination against a fake service, with no network access."""

import json
import uuid
from collections import Counter

import pytest

from oddslens.ingest.series import extract_series_points
from oddslens.plans import collection, top_traders
from oddslens.sources.crawling import PaginationLimits, fetch_pages
from oddslens.sources.fetching import FetchLimits, Response, fetch_by_key
from oddslens.sources.pnl_source import read_series_source
from tests.building import NEW_YEAR_2024, frame, make_trade_page, make_response, table
from tests.comparing import to_sorted_rows
from tests.interrupting import SimulatedCrash, stop_at_write


class FakeService:
    """Serve response bodies from a dict and log each request to a directory shared with Spark tasks."""

    def __init__(self, log_dir):
        self.folder, self.bodies = log_dir, {}

    @property
    def connect(self):
        log_dir, bodies = self.folder, dict(self.bodies)

        def connect(feed="feed"):
            def fetch(*request):
                (log_dir / uuid.uuid4().hex).write_text(json.dumps(request))
                return Response(None, json.dumps(bodies[feed, *request]), page_limit=2)

            return fetch

        return connect

    def requests(self):
        return Counter(
            tuple(json.loads(log_file.read_text()))
            for log_file in self.folder.iterdir()
        )


@pytest.fixture
def service(tmp_path_factory):
    return FakeService(tmp_path_factory.mktemp("requests"))


def test_resumed_fetch_requests_each_key_once_and_retries_only_failures(
    spark, service, tmp_path
):
    keys_df = frame(spark, "key string", zip("abcdefgh" * 3))
    service.bodies = {("feed", key, None): key for key in "abcdefg"}

    def fetch():
        return fetch_by_key(
            keys_df, service.connect, str(tmp_path), FetchLimits(3, keys_per_task=1)
        )

    with stop_at_write(2, committed=True), pytest.raises(SimulatedCrash):
        fetch()
    assert 0 < len(service.requests()) < 8
    assert to_sorted_rows(fetch().filter("error IS NOT NULL"), "request_key") == [
        ("h",)
    ]
    service.bodies["feed", "h", None] = "h"
    assert to_sorted_rows(fetch(), "body", "error") == [
        (f'"{key}"', None) for key in "abcdefgh"
    ]
    assert {key for (key, _), n in service.requests().items() if n > 1} == {"h"}


def test_crash_with_default_limits_preserves_most_responses(spark, service, tmp_path):
    keys_df = spark.range(1000).selectExpr("string(id)")
    with stop_at_write(4), pytest.raises(SimulatedCrash):
        fetch_by_key(keys_df, service.connect, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert 0.6 * len(service.requests()) < stored_df.count() < len(service.requests())


def test_resumed_leaderboard_fetch_ends_on_same_page_as_uninterrupted_run(
    spark, service, tmp_path
):
    def fetch_page_outcomes(n_pages):
        service.bodies = {
            ("feed", "board", i): [{"proxyWallet": i}, {"proxyWallet": i + 1}]
            for i in range(0, 2 * n_pages, 2)
        }
        keys_df = frame(spark, "key string", [("board",)])
        pages_df = fetch_pages(
            keys_df, service.connect, str(tmp_path), PaginationLimits(n_wallets=6)
        )
        return to_sorted_rows(pages_df, "page_offset", "outcome")

    assert fetch_page_outcomes(2) == [(0, "more"), (2, "more"), (4, "failed")]
    assert fetch_page_outcomes(9) == [(0, "more"), (2, "more"), (4, "cutoff")]


def test_pagination_honors_stop_conditions_and_resumes_at_failed_page(
    spark, service, tmp_path
):
    recent_page = make_trade_page("ab")
    old_page = make_trade_page("c", str(NEW_YEAR_2024 - 1))
    pages_by_key = {
        "ends": [recent_page, []],
        "old": [old_page, recent_page],
        "long": [recent_page] * 9,
        "flaky": [recent_page, {"error": "busy"}],
    }
    service.bodies = {
        ("feed", key, 2 * i): page
        for key, pages in pages_by_key.items()
        for i, page in enumerate(pages)
    }

    def fetch_last_pages():
        limits = PaginationLimits(since_epoch=NEW_YEAR_2024, max_offset=5)
        keys_df = frame(spark, "key string", zip(pages_by_key))
        pages_df = fetch_pages(
            keys_df, service.connect, str(tmp_path), limits, FetchLimits(2)
        )
        return to_sorted_rows(
            pages_df.filter("outcome <> 'more'"),
            "request_key",
            "page_offset",
            "outcome",
        )

    finished = [("ends", 2, "empty"), ("long", 4, "cap"), ("old", 0, "cutoff")]
    assert fetch_last_pages() == sorted([*finished, ("flaky", 2, "failed")])
    service.bodies |= {("feed", "flaky", 2): recent_page, ("feed", "flaky", 4): []}
    assert fetch_last_pages() == sorted([*finished, ("flaky", 4, "empty")])
    assert [request for request, n in service.requests().items() if n > 1] == [
        ("flaky", 2)
    ]


def test_top_trader_study_runs_on_fetched_inputs(spark, service, tmp_path):
    leaderboard_key = "OVERALL/ALL/PNL"
    fills = [
        {**fill, "proxyWallet": "a", "conditionId": "m", "size": 2}
        for fill in make_trade_page("xy")
    ]
    service.bodies = {
        ("leaderboard_pages", leaderboard_key, 0): [
            {"proxyWallet": "a"},
            {"proxyWallet": "a"},
        ],
        ("leaderboard_pages", leaderboard_key, 2): [{"proxyWallet": "b"}],
        ("trade_pages", "a", 0): fills,
        ("trade_pages", "a", 2): [],
        ("trade_pages", "b", 0): [],
        ("pnl_responses", "a", None): [{"t": NEW_YEAR_2024, "pnl_value": 1}],
        ("market_responses", "m", None): [{"events": [{"id": 7}]}],
        ("event_responses", "7", None): {"tags": [{"label": "NA"}, {"label": "007"}]},
    }
    requests_df = collection.fetch_study_inputs(
        spark, "unused", str(tmp_path), n_wallets=2, service=service.connect
    )
    succeeded = {(*request, True) for request in service.bodies}
    assert set(to_sorted_rows(requests_df)) == succeeded | {
        ("pnl_responses", "b", None, False)
    }
    features_df = top_traders.top_trader_study(
        spark, str(tmp_path / "tables"), n_wallets=2
    )
    assert to_sorted_rows(features_df, "proxy_wallet", "n_trades", "top_tag") == [
        ("a", 2, "007")
    ]


def test_replay_returns_latest_recorded_response_per_request(spark, tmp_path):
    pages = [
        make_response(key, make_trade_page("x"), offset)
        for key in "ab"
        for offset in (9, 4, 3, 0)
    ]
    recorded_df = table(spark, "trade_pages", [*pages, make_response("a", [], 3)])
    keys_df = frame(spark, "key string", zip("abc"))
    actual_df = fetch_pages(keys_df, recorded_df, str(tmp_path), PaginationLimits())
    assert to_sorted_rows(actual_df, "request_key", "page_offset", "outcome") == [
        ("a", 0, "more"),
        ("a", 3, "empty"),
        ("b", 0, "more"),
        ("b", 3, "more"),
        ("b", 6, "failed"),
        ("c", 0, "failed"),
    ]


def test_fetches_only_selected_series_and_retries_only_failures(
    spark, service, tmp_path
):
    points = [{"t": 9, "pnl_value": 2}, {"t": "3", "pnl_value": 1}]
    service.bodies = {
        ("feed", "a", "1w", "1h"): points,
        ("feed", "a", "1w", "1d"): [],
        ("feed", "b", "1w", "1h"): points[:1],
        ("feed", "b", "1w", "1d"): {"error": "busy"},
    }

    def fetch(frequencies):
        summary_df = collection.fetch_pnl_series(
            spark,
            "unused",
            str(tmp_path),
            "a,b,a",
            "1w",
            frequencies,
            connect=service.connect,
        )
        return to_sorted_rows(
            summary_df, "trader", "frequency", "n_points", "first_pnl", "last_pnl"
        )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / name))

    with stop_at_write(1, committed=True), pytest.raises(SimulatedCrash):
        fetch("1h")
    hourly = [("a", "1h", 2, 1.0, 2.0), ("b", "1h", 1, 2.0, 2.0)]
    daily = [("a", "1d", 0, None, None), ("b", "1d", None, None, None)]
    assert fetch(["1h", "1d"]) == sorted(hourly + daily)
    assert to_sorted_rows(read_output("pnl_answers_failed"), "trader", "frequency") == [
        ("b", "1d")
    ]
    assert [
        row.epoch_s
        for row in read_output("pnl_series").filter("trader = 'a'").collect()
    ] == [3, 9]
    assert fetch("1d") == daily
    assert service.requests() == Counter(
        [key[1:] for key in service.bodies] + [("b", "1w", "1d")]
    )


def test_wallet_period_and_frequency_filters_are_pushed_down(spark, service):
    expected_requests = [
        (wallet, "1m", frequency) for wallet in "ab" for frequency in ("12h", "1d")
    ]
    service.bodies = {
        ("feed", *request): [{"t": 1, "pnl_value": 5}] for request in expected_requests
    }
    points_df = extract_series_points(read_series_source(spark, service.connect))
    predicate = (
        "trader IN ('a', 'b') AND time_period = '1m' AND frequency NOT IN ('1h', '3h')"
    )
    filtered_df = points_df.filter(predicate).filter("pnl_value > 0")
    assert (
        to_sorted_rows(filtered_df, "trader", "time_period", "frequency")
        == expected_requests
    )
    assert service.requests() == Counter(expected_requests)
    with pytest.raises(Exception, match="name the wallets"):
        points_df.collect()
