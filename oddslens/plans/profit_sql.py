"""DuckDB SQL equivalents of the `profit` plans."""

from oddslens.ingest.leaderboards import CATEGORIES
from oddslens.plans import inputs_sql as sql
from oddslens.plans.markets_sql import MARKET_DAILY_PRICES

_AS_OF = "TIMESTAMP '2025-12-01'"
_CLOSE_TIME_ORDER = "ORDER BY epoch_s, condition_id, asset, outcome_index, realized_pnl"


def running_pnl_since(start_epoch: str) -> str:
    """Build a query for archived positions since `start_epoch`, with cumulative PnL per wallet."""
    amount = sql.number("realized_pnl")
    return f"""
    SELECT proxy_wallet, condition_id, asset, outcome_index,
        {sql.at_epoch("epoch_s")} AS datetime_utc, realized_pnl,
        CASE WHEN realized_pnl IS NOT NULL THEN round(sum(realized_pnl) OVER (
            PARTITION BY proxy_wallet {_CLOSE_TIME_ORDER} ROWS UNBOUNDED PRECEDING), 6)
        END AS cum_realized_pnl
    FROM (SELECT * REPLACE ({amount} AS realized_pnl)
          FROM (SELECT DISTINCT * FROM closed_positions WHERE epoch_s >= {start_epoch}
                AND (coalesce(realized_pnl, '') IN ('', 'NaN') OR {amount} IS NOT NULL)))
    """


TOP_TRADERS_BY_SELECTION = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.CLOSED_POSITIONS_CTE}, history AS (
    SELECT proxy_wallet, condition_id, datetime_utc, 0 AS pnl, trade_size AS vol FROM valid
    UNION ALL SELECT proxy_wallet, condition_id, closed_at, realized_pnl, 0 FROM settled
), entries AS (
    SELECT c.category, time_period, proxy_wallet,
        round(sum(pnl), 6) AS pnl, round(sum(vol), 6) AS vol
    FROM history LEFT JOIN markets m USING (condition_id)
    JOIN unnest({list(CATEGORIES)}) c(category) ON c.category IN ('OVERALL', m.category)
    JOIN (VALUES ('DAY', 1), ('WEEK', 7), ('MONTH', 30), ('ALL', NULL)) p(time_period, n_days)
        ON n_days IS NULL OR datetime_utc > {_AS_OF} - to_days(n_days)
    WHERE datetime_utc <= {_AS_OF} GROUP BY ALL
)
SELECT category, time_period, order_by,
    row_number() OVER (PARTITION BY category, time_period, order_by
        ORDER BY if(order_by = 'PNL', pnl, vol) DESC, proxy_wallet) AS board_rank,
    proxy_wallet, pnl, vol
FROM entries, unnest(['PNL', 'VOL']) o(order_by) QUALIFY board_rank <= 1000
"""

LEADERBOARD_PERSISTENCE = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, ranked AS (
    SELECT month_start,
        row_number() OVER (PARTITION BY month_start ORDER BY pnl DESC, proxy_wallet) AS board_rank,
        proxy_wallet, pnl
    FROM (SELECT CAST(date_trunc('month', closed_at) AS DATE) AS month_start, proxy_wallet,
              round(sum(realized_pnl), 6) AS pnl FROM settled GROUP BY ALL)
)
SELECT r.*, n.board_rank AS next_rank, n.pnl AS next_pnl
FROM ranked r LEFT JOIN ranked n
    ON n.proxy_wallet = r.proxy_wallet AND n.month_start = r.month_start + INTERVAL 1 MONTH
WHERE r.board_rank <= 100
"""

RUNNING_REALIZED_PNL = running_pnl_since("'-infinity'::DOUBLE")

POSITION_STREAKS = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, runs AS (
    SELECT *, count(*) OVER (PARTITION BY proxy_wallet, sign(realized_pnl), run) AS run_length
    FROM (SELECT *, place - row_number()
              OVER (PARTITION BY proxy_wallet, sign(realized_pnl) ORDER BY place) AS run
          FROM (SELECT *, row_number() OVER (PARTITION BY proxy_wallet {_CLOSE_TIME_ORDER}) AS place
                FROM settled))
)
SELECT proxy_wallet, count(*) FILTER (realized_pnl > 0) AS n_wins,
    count(*) FILTER (realized_pnl < 0) AS n_losses,
    sum(greatest(realized_pnl, 0)) / sum(-realized_pnl) FILTER (realized_pnl < 0) AS profit_factor,
    max(if(realized_pnl > 0, run_length, 0)) AS longest_win_run,
    max(if(realized_pnl < 0, run_length, 0)) AS longest_loss_run
FROM runs GROUP BY ALL
"""

TRADER_TAG_PNL = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, {sql.MARKET_TAGS_CTE}
SELECT *, rank() OVER (PARTITION BY tag ORDER BY realized_pnl DESC) AS tag_rank FROM (
    SELECT proxy_wallet, tag, count(*) AS n_positions, round(sum(realized_pnl), 6) AS realized_pnl,
        avg(CAST(realized_pnl > 0 AS INT)) AS win_rate
    FROM settled JOIN bridge USING (condition_id) GROUP BY ALL
)
"""

_FILLS_CTE = f"""
WITH RECURSIVE {sql.VALID_TRADES_CTE}, fills AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY proxy_wallet, condition_id, outcome_index
                                 ORDER BY datetime_utc, row_id) - 1 AS n_trades
    FROM valid
    WHERE side IN ('BUY', 'SELL') AND outcome_index IS NOT NULL AND price BETWEEN 0 AND 1
        AND trade_size > 0 AND row_id IN (
            SELECT min(row_id) FROM trades GROUP BY proxy_wallet, condition_id, transaction_hash,
                datetime_utc, trade_size, side, outcome_index, price, title)
)"""

_LEDGER_CTE = f"""{_FILLS_CTE}, ledger AS (
    SELECT proxy_wallet, condition_id, outcome_index, n_trades,
        0::DOUBLE AS open_size, 0::DOUBLE AS avg_cost, 0::DOUBLE AS realized_pnl
    FROM fills WHERE n_trades = 0
    UNION ALL
    SELECT proxy_wallet, condition_id, outcome_index, n_trades + 1,
        round(greatest(open_size + if(side = 'BUY', trade_size, -trade_size), 0), 6),
        if(side = 'BUY',
           (open_size * avg_cost + trade_size * price) / (open_size + trade_size), avg_cost),
        realized_pnl + if(side = 'BUY', 0, least(open_size, trade_size) * (price - avg_cost))
    FROM ledger JOIN fills USING (proxy_wallet, condition_id, outcome_index, n_trades)
)"""

POSITIONS_FROM_TRADES = f"""{_LEDGER_CTE}
SELECT * REPLACE (CASE WHEN open_size > 0 THEN avg_cost END AS avg_cost) FROM ledger
QUALIFY n_trades = max(n_trades) OVER (PARTITION BY proxy_wallet, condition_id, outcome_index)
"""

PNL_SERIES_FROM_TRADES = f"""{_LEDGER_CTE}, closes AS ({MARKET_DAILY_PRICES}), states AS (
    SELECT ledger.*, date_utc
    FROM ledger JOIN (SELECT * REPLACE (n_trades + 1 AS n_trades) FROM fills)
        USING (proxy_wallet, condition_id, outcome_index, n_trades)
    QUALIFY n_trades = max(n_trades)
        OVER (PARTITION BY proxy_wallet, condition_id, outcome_index, date_utc)
), positions AS (
    SELECT DISTINCT proxy_wallet, condition_id, outcome_index FROM states
), days AS (
    SELECT proxy_wallet, date_utc FROM states
    UNION SELECT proxy_wallet, date_utc
    FROM (FROM positions JOIN closes USING (condition_id, outcome_index))
    ASOF JOIN states USING (proxy_wallet, condition_id, outcome_index, date_utc) WHERE open_size > 0
), valued AS (
    FROM (FROM (FROM days JOIN positions USING (proxy_wallet))
          ASOF JOIN states USING (proxy_wallet, condition_id, outcome_index, date_utc))
    ASOF JOIN closes USING (condition_id, outcome_index, date_utc)
)
SELECT proxy_wallet, date_utc, count(*) FILTER (open_size > 0) AS n_open,
    sum(open_size * close_price) AS holdings_value, sum(realized_pnl) AS realized_pnl,
    sum(open_size * (close_price - avg_cost)) AS unrealized_pnl,
    sum(realized_pnl) + unrealized_pnl AS pnl_value
FROM valued GROUP BY proxy_wallet, date_utc
"""

PNL_RESAMPLE = f"""
WITH {sql.PNL_READINGS_CTE}
SELECT trader, time_period, frequency,
    {sql.at_epoch("CAST(floor(epoch_s / step) AS BIGINT) * step")} AS bucket_start,
    max(epoch_s) AS epoch_s, arg_max(pnl_value, epoch_s) AS pnl_value
FROM readings, (VALUES ('1d', 1), ('1w', 7), ('1m', 30), ('all', NULL)) p(time_period, n_days),
    (VALUES ('1h', 3600), ('3h', 10800), ('12h', 43200), ('1d', 86400)) f(frequency, step)
WHERE epoch_s <= epoch({_AS_OF}) AND (n_days IS NULL OR epoch_s > epoch({_AS_OF}) - n_days * 86400)
GROUP BY ALL
"""

PNL_DRAWDOWN = f"""
WITH {sql.PNL_READINGS_CTE}, troughs AS (
    SELECT trader, epoch_s AS trough_s, peak, round(peak - pnl_value, 6) AS max_drawdown
    FROM (SELECT *, max(pnl_value) OVER (PARTITION BY trader ORDER BY epoch_s) AS peak
          FROM readings)
    QUALIFY row_number() OVER (PARTITION BY trader ORDER BY max_drawdown DESC, epoch_s) = 1
), timed AS (
    SELECT *, CASE WHEN max_drawdown > 0 THEN {sql.at_epoch("epoch_s")} END AS moment
    FROM readings JOIN troughs USING (trader)
)
SELECT trader, count(*) AS n_points, arg_max(pnl_value, epoch_s) AS last_pnl, max_drawdown,
    max(moment) FILTER (epoch_s < trough_s AND pnl_value = peak) AS peak_at,
    max(moment) FILTER (epoch_s = trough_s) AS trough_at,
    min(moment) FILTER (epoch_s > trough_s AND pnl_value >= peak) AS recovered_at
FROM timed GROUP BY ALL
"""

DAILY_PNL_RISK = f"""
WITH {sql.PNL_READINGS_CTE}, days AS (
    SELECT trader, unnest(generate_series(min(day), max(day))) * 86400 + 86399 AS day_end
    FROM (SELECT trader, CAST(floor(epoch_s / 86400) AS BIGINT) AS day FROM readings)
    GROUP BY trader
), changes AS (
    SELECT d.trader,
        round(pnl_value - lag(pnl_value) OVER (PARTITION BY d.trader ORDER BY day_end), 6) AS change
    FROM days d ASOF JOIN readings r ON r.trader = d.trader AND day_end >= epoch_s
)
SELECT trader, count(*) AS n_days, avg(change) AS mean_change, stddev_samp(change) AS sd_change,
    max(change) AS best_change, min(change) AS worst_change
FROM changes WHERE change IS NOT NULL GROUP BY ALL
"""

TRADES_WITH_PNL_ASOF = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.PNL_READINGS_CTE}
SELECT row_id, proxy_wallet, datetime_utc, epoch_s AS pnl_epoch_s, pnl_value
FROM valid ASOF LEFT JOIN readings ON trader = proxy_wallet AND epoch(datetime_utc) >= epoch_s
"""

COPY_TRADING_BACKTEST = f"""{_FILLS_CTE}, leaders AS (
    SELECT CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start, proxy_wallet, board_rank
    FROM ({LEADERBOARD_PERSISTENCE})
), signals AS (
    SELECT s.*, date_trunc('month', date_utc) AS month_start,
        CASE WHEN closed AND outcome_index >= 0
            THEN try_cast(outcome_prices AS JSON) ->> outcome_index END AS listed,
        CASE WHEN {sql.number("listed")} BETWEEN 0 AND 1 THEN {sql.number("listed")} END AS payout,
        (SELECT first(o.price ORDER BY o.datetime_utc, o.row_id) FROM fills o
         WHERE o.condition_id = s.condition_id AND o.outcome_index = s.outcome_index
            AND o.proxy_wallet <> s.proxy_wallet
            AND o.datetime_utc >= s.datetime_utc + INTERVAL 60 SECONDS) AS copy_price
    FROM fills s LEFT JOIN markets USING (condition_id) WHERE side = 'BUY'
), judged AS (
    SELECT *, payout IS NOT NULL AND copy_price IS NOT NULL AS copied FROM signals
)
SELECT leaders.month_start, proxy_wallet AS leader, board_rank, count(row_id) AS n_signals,
    count(row_id) - count(payout) AS n_unsettled, count(*) FILTER (copied) AS n_copied,
    count(payout) FILTER (NOT copied) AS n_missed,
    coalesce(sum(trade_size * copy_price) FILTER (copied), 0) AS cost,
    coalesce(sum(trade_size * (payout - copy_price)) FILTER (copied), 0) AS copy_pnl,
    coalesce(sum(trade_size * (payout - price)) FILTER (copied), 0) AS leader_pnl
FROM leaders LEFT JOIN judged USING (month_start, proxy_wallet) GROUP BY ALL
"""
