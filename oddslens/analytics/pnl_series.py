"""Cumulative PnL time series per wallet. `readings` come from `archives.get_latest_readings`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import amount
from oddslens.functions.times import DAY_S, HOUR_S, floor_to, from_epoch
from oddslens.operators.running import max_before, with_running_aggregates
from oddslens.operators.timelines import asof_join

# Lookback periods and sampling intervals supported by the service, in seconds. `all` is unbounded.
PERIODS = {"1d": DAY_S, "1w": 7 * DAY_S, "1m": 30 * DAY_S, "all": None}
FREQUENCIES = {"1h": HOUR_S, "3h": 3 * HOUR_S, "12h": 12 * HOUR_S, "1d": DAY_S}


def _latest() -> list[Column]:
    return [
        F.max("epoch_s").alias("epoch_s"),
        F.max_by("pnl_value", "epoch_s").alias("pnl_value"),
    ]


def _explode_durations(
    durations: dict[str, int | None], names: Sequence[str]
) -> Column:
    """Explode the selected durations into one `(name, seconds)` row each."""
    if unknown := set(names) - set(durations):
        raise ValueError(f"{sorted(unknown)} is not among {list(durations)}")
    selected = {name: F.lit(durations[name]).cast("long") for name in names}
    return F.explode(
        F.map_from_arrays(F.lit(list(selected)), F.array(*selected.values()))
    )


def resample(
    readings: DataFrame,
    as_of: int,
    periods: Sequence[str] = tuple(PERIODS),
    frequencies: Sequence[str] = tuple(FREQUENCIES),
) -> DataFrame:
    """Return the last reading per time bucket for each period ending at `as_of` (epoch seconds).

    Empty buckets are not filled. All periods end at the same time, so a bucket's last reading is
    the same in every period that includes it, and periods can be applied as filters afterwards.
    """
    time = F.col("epoch_s")
    buckets = (
        readings.filter(time <= as_of)
        .select(
            "*", _explode_durations(FREQUENCIES, frequencies).alias("frequency", "step")
        )
        .groupBy("trader", "frequency", floor_to(time, F.col("step")).alias("bucket"))
        .agg(*_latest())
    )
    return (
        buckets.select(
            "*", _explode_durations(PERIODS, periods).alias("time_period", "length")
        )
        .filter(F.isnull("length") | (time > as_of - F.col("length")))
        .select(
            "trader",
            "time_period",
            "frequency",
            from_epoch(F.col("bucket")).alias("bucket_start"),
            "epoch_s",
            "pnl_value",
        )
    )


def compute_max_drawdowns(readings: DataFrame) -> DataFrame:
    """Compute each wallet's maximum drawdown, with its peak, trough and recovery times.

    Readings with the same preceding peak form one drawdown period. If its last reading reaches
    that peak, it is the recovery point and becomes the peak of the next period.
    """
    value, time = F.col("pnl_value"), F.col("epoch_s")
    with_peak = with_running_aggregates(
        readings, ["trader"], [time], peak=max_before(F.struct(value, time))
    )
    peak_value = F.col("peak.pnl_value")
    drawdown_periods = with_peak.groupBy(
        "trader", F.col("peak.epoch_s").alias("peak_s")
    ).agg(
        F.count("*").alias("n_points"),
        F.min(F.struct(amount(value - peak_value).alias("change"), time)).alias("low"),
        F.min(F.when(value >= peak_value, time)).alias("recovered_s"),
        *_latest(),
    )
    drawdown = F.when(F.col("low.change") < 0, F.struct("low", "peak_s", "recovered_s"))
    wallet_stats = drawdown_periods.groupBy("trader").agg(
        F.sum("n_points").alias("n_points"), F.min(drawdown).alias("worst"), *_latest()
    )
    return wallet_stats.select(
        "trader",
        "n_points",
        value.alias("last_pnl"),
        F.coalesce(-F.col("worst.low.change"), F.lit(0.0)).alias("max_drawdown"),
        from_epoch(F.col("worst.peak_s")).alias("peak_at"),
        from_epoch(F.col("worst.low.epoch_s")).alias("trough_at"),
        from_epoch(F.col("worst.recovered_s")).alias("recovered_at"),
    )


def compute_daily_risk(readings: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, max and min of each wallet's daily PnL change.

    Days without a reading count as a change of 0, without generating rows for them.
    """
    day, change = F.col("day"), F.col("change")
    wallet_window = Window.partitionBy("trader").orderBy(day)
    daily_changes = (
        readings.groupBy("trader", F.floor(F.col("epoch_s") / DAY_S).alias("day"))
        .agg(F.max_by("pnl_value", "epoch_s").alias("close"))
        .select(
            "trader",
            (day - F.lag(day).over(wallet_window)).alias("days"),
            amount(F.col("close") - F.lag("close").over(wallet_window)).alias("change"),
        )
        .filter(F.isnotnull("days"))
    )
    n_days, n_observed = F.sum("days"), F.count("*")
    n_missing = n_days - n_observed
    imputed_change = F.when(n_missing > 0, 0.0)
    # Combined sum of squared deviations of the observed changes and the imputed zeros.
    sum_of_squares = n_observed * (
        F.var_pop(change) + F.pow(F.avg(change), 2) * n_missing / n_days
    )
    return daily_changes.groupBy("trader").agg(
        n_days.alias("n_days"),
        (F.sum(change) / n_days).alias("mean_change"),
        F.sqrt(F.try_divide(sum_of_squares, n_days - 1)).alias("sd_change"),
        F.greatest(F.max(change), imputed_change).alias("best_change"),
        F.least(F.min(change), imputed_change).alias("worst_change"),
    )


def with_last_known_pnl(trades: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `pnl_epoch_s` and `pnl_value` from the wallet's latest reading as of each trade."""
    keyed_readings = readings.select(
        F.col("trader").alias("proxy_wallet"),
        F.col("epoch_s").alias("second"),
        F.col("epoch_s").alias("pnl_epoch_s"),
        "pnl_value",
    )
    keyed_trades = trades.withColumn("second", F.unix_seconds("datetime_utc"))
    return asof_join(keyed_trades, keyed_readings, ["proxy_wallet"], "second").drop(
        "second"
    )
