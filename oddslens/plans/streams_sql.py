"""DuckDB reference queries for the `streams` output tables after all input is processed."""

from oddslens.plans import inputs_sql as sql

STREAM_TRADE_PAGE_INGEST = f"""
SELECT response_id, pos, trader, transaction_hash, proxy_wallet, condition_id, datetime_utc,
    trade_size
FROM ({sql.trade_records(sql.usable_responses("trade_pages"))}) WHERE datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trader, transaction_hash ORDER BY response_id, pos) = 1
"""

STREAM_TRADE_DEDUP = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT DISTINCT proxy_wallet, transaction_hash, condition_id, datetime_utc, trade_size FROM valid
"""

STREAM_WALLET_ACTIVITY = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.ACTIVITY_CTE}
SELECT * EXCLUDE (trades_per_active_day, median_intertrade_s, trades_per_market) FROM activity
"""

STREAM_TAG_VOLUME = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.MARKET_TAGS_CTE}
SELECT tag, time_bucket(INTERVAL 6 HOUR, datetime_utc) - to_hours(6 * back) AS window_start,
    count(*) AS n_trades, round(sum(trade_size), 6) AS tag_size
FROM valid JOIN bridge USING (condition_id), range(4) steps(back) GROUP BY ALL
"""

STREAM_TRADING_SESSIONS = f"""
WITH {sql.VALID_TRADES_CTE}, numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND)
        OVER (PARTITION BY proxy_wallet ORDER BY datetime_utc) AS session
    FROM (SELECT *, datetime_utc - lag(datetime_utc)
              OVER (PARTITION BY proxy_wallet ORDER BY datetime_utc) AS gap FROM valid)
)
SELECT proxy_wallet, min(datetime_utc) AS session_start, max(datetime_utc) AS session_end,
    count(*) AS n_trades, round(sum(trade_size), 6) AS total_size
FROM numbered GROUP BY proxy_wallet, session
"""

STREAM_PNL_LEADERBOARD = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, {sql.WALLET_PNL_CTE}
SELECT row_number() OVER (ORDER BY realized_pnl DESC, proxy_wallet) AS board_rank, proxy_wallet,
    realized_pnl AS pnl, n_positions
FROM leaders
"""

STREAM_LATEST_PNL = f"""
WITH {sql.PNL_READINGS_CTE}
SELECT trader, point_id, {sql.at_epoch("epoch_s")} AS datetime_utc, pnl_value FROM readings
QUALIFY epoch_s = max(epoch_s) OVER (PARTITION BY trader)
"""

STREAM_POSITION_TRADE_MATCH = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.CLOSED_POSITIONS_CTE}
SELECT proxy_wallet, condition_id, outcome_index, closed_at, realized_pnl, row_id,
    datetime_utc AS traded_at
FROM settled JOIN valid USING (proxy_wallet, condition_id, outcome_index)
WHERE datetime_utc BETWEEN closed_at - INTERVAL 1 DAY AND closed_at
"""
