"""Wallet profit and loss (PnL): rankings, attribution and risk metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslens.analytics import backtest, ledger, luck, pnl_series, rankings, realized
from oddslens.analytics.markets import compute_daily_prices
from oddslens.functions.times import iso_to_epoch
from oddslens.ingest import archives
from oddslens.ingest.leaderboards import ALL_SELECTIONS, LeaderboardSelection
from oddslens.plans import inputs
from oddslens.sources.storage import resolve_output_dir
from oddslens.sources.tables import read_table, write_report


def top_traders_by_selection(
    spark: SparkSession,
    data_dir: str,
    board: str | None = None,
    as_of: str = inputs.DEFAULT_AS_OF,
    limit: int = 1000,
) -> DataFrame:
    """Compute every leaderboard, or one `board`, from raw history rather than from the API."""
    return rankings.build_leaderboards(
        inputs.trades(spark, data_dir),
        inputs.positions(spark, data_dir),
        read_table(spark, data_dir, "markets"),
        [LeaderboardSelection.parse(board)] if board else ALL_SELECTIONS,
        iso_to_epoch(as_of),
        limit,
    )


def leaderboard_persistence(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return each month's top wallets with their rank and PnL in the following month."""
    return rankings.compute_rank_persistence(inputs.positions(spark, data_dir), limit)


def copy_trading_backtest(
    spark: SparkSession, data_dir: str, n_leaders: int = 100, delay_s: int = 60
) -> DataFrame:
    """Backtest a strategy that copies the buys of the previous month's top wallets."""
    trades = archives.filter_priced_trades(
        archives.deduplicate_raw_trades(inputs.raw_trades(spark, data_dir))
    )
    monthly_leaders = rankings.rank_monthly_leaders(
        inputs.positions(spark, data_dir), n_leaders
    )
    return backtest.run_backtest(
        trades, monthly_leaders, read_table(spark, data_dir, "markets"), delay_s
    )


def skill_or_luck(
    spark: SparkSession,
    data_dir: str,
    n_draws: int = 16_384,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Run a sign-flip test on each wallet's PnL, controlling the false discovery rate.

    P-values are bounded below by about 1 / `n_draws`, so increase `n_draws` to detect a few
    skilled wallets in a very large population.
    """
    test_results = luck.with_q_values(
        luck.run_sign_flip_test(inputs.positions(spark, data_dir), n_draws)
    )
    return test_results.withColumn("skilled", F.col("q_value") <= false_discovery_rate)


def running_realized_pnl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cumulative realized PnL over each wallet's full archive of closed positions.

    Rows with a missing timestamp or a malformed amount are written to `rejected_positions`.
    """
    raw_positions = read_table(spark, data_dir, "closed_positions")
    output_root = resolve_output_dir(spark, output_dir)
    write_report(
        archives.find_invalid_positions(raw_positions),
        f"{output_root}/rejected_positions",
    )
    return realized.with_cumulative_pnl(
        archives.filter_valid_positions(raw_positions), "proxy_wallet", "epoch_s"
    )


def position_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's win and loss counts, profit factor and longest win and loss streaks."""
    return realized.compute_streaks(inputs.positions(spark, data_dir))


def trader_tag_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized PnL, win rate and rank per wallet and topic tag."""
    return realized.aggregate_tag_results(
        inputs.positions(spark, data_dir), inputs.tags(spark, data_dir)
    )


def positions_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each wallet's holdings and realized PnL from its trades, using average cost basis."""
    deduplicated_trades = archives.deduplicate_raw_trades(
        inputs.raw_trades(spark, data_dir)
    )
    return ledger.compute_holdings(archives.filter_priced_trades(deduplicated_trades))


def pnl_series_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each wallet's daily PnL from its trades, marking holdings to the latest close."""
    raw_trades = inputs.raw_trades(spark, data_dir)
    trades = archives.filter_priced_trades(archives.deduplicate_raw_trades(raw_trades))
    return ledger.compute_daily_pnl(
        trades, compute_daily_prices(archives.filter_priced_trades(raw_trades))
    )


def pnl_resample(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    frequency: str | None = None,
    as_of: str = inputs.DEFAULT_AS_OF,
) -> DataFrame:
    """Resample each wallet's PnL series, keeping the last reading in each time bucket.

    `period` is 1d, 1w, 1m or all, and `frequency` is 1h, 3h, 12h or 1d. If either is omitted, all
    of its values are computed.
    """
    return pnl_series.resample(
        inputs.readings(spark, data_dir),
        iso_to_epoch(as_of),
        [period] if period else list(pnl_series.PERIODS),
        [frequency] if frequency else list(pnl_series.FREQUENCIES),
    )


def pnl_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's maximum drawdown with its peak, trough and recovery timestamps."""
    return pnl_series.compute_max_drawdowns(inputs.readings(spark, data_dir))


def daily_pnl_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, volatility, minimum and maximum of each wallet's daily PnL change."""
    return pnl_series.compute_daily_risk(inputs.readings(spark, data_dir))


def trades_with_pnl_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its wallet's latest PnL reading at trade time."""
    trades = inputs.trades(spark, data_dir).select(
        "row_id", "proxy_wallet", "datetime_utc"
    )
    return pnl_series.with_last_known_pnl(trades, inputs.readings(spark, data_dir))
