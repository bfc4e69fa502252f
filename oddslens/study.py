"""Three-stage pipeline analyzing a leaderboard's top traders, with intermediate CSV outputs.

1. `collect`: writes the top wallets' trades and PnL series to `trades_data` and `pnl_data`.
2. `enrich`: writes metadata for every market they traded to `market_info`.
3. `describe`: writes their `wallet_features`, `activity_histograms` and `tag_histograms`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics.activity import ACTIVITY_FEATURES
from oddslens.analytics.profiles import round_tag_features, wallet_features
from oddslens.concurrency import run_concurrently
from oddslens.ingest import leaderboards
from oddslens.ingest.archives import filter_valid_trades
from oddslens.ingest.catalog import (
    build_market_info,
    get_traded_market_ids,
    extract_wide_market_tags,
)
from oddslens.ingest.leaderboards import LeaderboardSelection
from oddslens.ingest.paging import PagingRules
from oddslens.ingest.profits import pnl_series
from oddslens.ingest.trades import oldest_first, read_paged_history
from oddslens.operators.histograms import histograms_from_materialized
from oddslens.sources.csv_files import read_stage_csv, write_csv
from oddslens.sources.discovery import with_inferred_fields
from oddslens.sources.feeds import PNL, TRADES
from oddslens.sources.responses import IngestResult, write_failed_requests
from oddslens.sources.storage import materialize, read_marker, write_marker
from oddslens.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)

STAGES = ("collect", "enrich", "describe")
_STAGE_OF = {"trades_data": 0, "pnl_data": 0, "market_info": 1}


@dataclass(frozen=True)
class Study:
    """A study pipeline, configured by its input and output paths, wallets and time cutoff."""

    spark: SparkSession = field(repr=False)
    data_dir: str
    folder: str = field(repr=False)
    selection: LeaderboardSelection = LeaderboardSelection()
    n_wallets: int = 100
    rules: PagingRules = PagingRules(cutoff_year=2022)

    def run(self, only: str | None = None) -> None:
        """Run the stages in order, or a single stage whose upstream stages have finished.

        An interrupted study resumes after its last finished stage. If the study is complete or
        its settings have changed, it restarts from the first stage.
        """
        n_finished = self._finished_stages()
        if only is None:
            stage_indices = range(n_finished % len(STAGES), len(STAGES))
        elif only not in STAGES:
            raise ValueError(f"the stages are {STAGES}, not {only!r}")
        elif STAGES.index(only) > n_finished:
            raise RuntimeError(
                f"stage {STAGES[n_finished]!r} has not finished in {self.folder}"
            )
        else:
            stage_indices = [STAGES.index(only)]
        for index in stage_indices:
            logger.info("running stage %s", STAGES[index])
            # Reset progress first: overwriting this stage's output invalidates downstream stages.
            self._record(index)
            getattr(self, STAGES[index])()
            self._record(index + 1)

    def collect(self) -> None:
        """Run stage 1: write the top wallets' trades and PnL series."""
        board = self.board()
        run_concurrently(
            self.spark,
            lambda: self.deliver("trades_data", self.trades(board)),
            lambda: self.deliver("pnl_data", self.pnl(board)),
        )

    def enrich(self) -> None:
        """Run stage 2: write metadata for the traded markets."""
        self.deliver("market_info", self.markets(self.read("trades_data")))

    def describe(self) -> None:
        """Run stage 3: write wallet features and their histograms."""
        required_columns = [
            "proxy_wallet",
            "condition_id",
            "datetime_utc",
            "trade_size",
        ]
        trades = materialize(
            filter_valid_trades(self.read("trades_data").select(required_columns))
        )
        features = wallet_features(
            trades, extract_wide_market_tags(self.read("market_info"))
        )
        features = write_table(features, self.path("wallet_features"))

        def write_histograms(df: DataFrame, name: str) -> None:
            write_table(histograms_from_materialized(df), self.path(name))

        run_concurrently(
            self.spark,
            lambda: write_histograms(
                features.select(*ACTIVITY_FEATURES), "activity_histograms"
            ),
            lambda: write_histograms(round_tag_features(features), "tag_histograms"),
        )

    def board(self) -> IngestResult:
        """Return the leaderboard standings of the selected wallets."""
        pages = self._input("leaderboard_pages")
        entries = leaderboards.read_leaderboards(
            pages, [self.selection], self.n_wallets
        )
        return entries._replace(
            rows=leaderboards.prepare_standings(entries.rows, self.n_wallets)
        )

    def trades(self, board: IngestResult) -> IngestResult:
        """Build `trades_data`: the leaderboard wallets' trades joined with their standings."""
        pages = leaderboards.filter_responses_by_leaderboard(
            self._input("trade_pages"), board.rows
        )
        feed = with_inferred_fields(pages.filter(self.rules.within_cap()), TRADES)
        history = read_paged_history(pages, self.rules, feed)
        sort_fn = _sort_by_wallet if self.rules.bounds_trades else oldest_first
        sorted_trades = sort_fn(
            history.rows.join(board.rows, "trader"), "page_offset", "pos"
        )
        return IngestResult(sorted_trades, board.unanswered.union(history.unanswered))

    def pnl(self, board: IngestResult) -> IngestResult:
        """Build `pnl_data`: the leaderboard wallets' PnL series joined with their standings."""
        responses = leaderboards.filter_responses_by_leaderboard(
            self._input("pnl_responses"), board.rows
        )
        series = pnl_series(responses, with_inferred_fields(responses, PNL))
        sorted_pnl = _sort_by_wallet(series.rows.join(board.rows, "trader"), "seq")
        return IngestResult(
            sorted_pnl.drop("seq"), board.unanswered.union(series.unanswered)
        )

    def markets(self, trades: DataFrame) -> IngestResult:
        """Build `market_info` for the markets referenced in `trades`."""
        return build_market_info(
            get_traded_market_ids(trades),
            self._input("market_responses"),
            self._input("event_responses"),
        )

    def deliver(self, name: str, table: IngestResult) -> None:
        """Write an intermediate CSV output along with its failed requests.

        Its stage and all downstream stages are marked unfinished, even when called outside `run`.
        """
        self._record(min(self._finished_stages(), _STAGE_OF[name]))
        run_concurrently(
            self.spark,
            lambda: write_csv(table.rows, self.path(name)),
            lambda: write_failed_requests(
                self.folder, table, name=f"{name}_unanswered"
            ),
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read an intermediate CSV output with all columns as strings."""
        return read_stage_csv(self.spark, self.path(name))

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _record(self, n_finished: int) -> None:
        if read_marker(self.spark, self._progress_path) != self._progress(n_finished):
            write_marker(self.spark, self._progress_path, self._progress(n_finished))

    @property
    def _progress_path(self) -> str:
        return self.path("_progress")

    def _progress(self, n_finished: int) -> str:
        return f"{self!r}\nfinished stages: {n_finished}\n"

    def _finished_stages(self) -> int:
        """Count finished stages; 0 if the marker is missing, truncated or from another study."""
        marker = read_marker(self.spark, self._progress_path)
        return next(
            (n for n in range(len(STAGES) + 1) if marker == self._progress(n)), 0
        )


def _sort_by_wallet(rows: DataFrame, *tie_breakers: str) -> DataFrame:
    """Partition by wallet and sort each wallet's rows by time.

    Avoids the sampling pass of `oldest_first`. Use only when the rows per wallet are bounded by a
    paging cap or by the size of a single response.
    """
    sort_keys = ["trader", F.asc_nulls_last("datetime_utc"), *tie_breakers]
    return rows.repartition("trader").sortWithinPartitions(*sort_keys)
