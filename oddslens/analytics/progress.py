"""Running metrics per wallet over consecutive PnL readings and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslens.functions.numbers import amount, from_millionths, to_millionths
from oddslens.functions.times import seconds_between
from oddslens.operators.running import OrderedRows, row_number, running_sum


def compute_pnl_changes(series: DataFrame) -> DataFrame:
    """Compute `change` and drawdown (`below_peak`) for each reading with a timestamp and value.

    A wallet's series comes from a single API response, which bounds the window partition size.
    """
    wallet_window = Window.partitionBy("trader").orderBy("seq")
    value = F.col("pnl_value")
    return series.dropna(subset=["epoch_s", "pnl_value"]).select(
        "trader",
        "seq",
        "datetime_utc",
        "pnl_value",
        amount(value - F.lag(value).over(wallet_window)).alias("change"),
        amount(F.max(value).over(wallet_window) - value).alias("below_peak"),
    )


def compute_running_trade_stats(trades: OrderedRows) -> DataFrame:
    """Compute each trade's sequence number, time since the previous trade and cumulative size.

    Expects valid trades ordered by time.
    """
    running_stats = trades.with_previous("previous").running(
        trade_number=row_number(), so_far=running_sum(to_millionths("trade_size"))
    )
    return running_stats.rows.select(
        "row_id",
        "proxy_wallet",
        "datetime_utc",
        "trade_number",
        seconds_between("previous", "datetime_utc").alias("pause_s"),
        from_millionths("so_far").alias("size_so_far"),
    )
