"""DuckDB reference queries for the `collection` jobs when replaying stored responses."""

from oddslens.plans import inputs_sql as sql
from oddslens.plans.profit_sql import PNL_RESAMPLE


def _fetch_by_key_sql(key: str, keys_query: str, table: str) -> str:
    return f"""
    SELECT {key}, response_id IS NOT NULL AS fetched, response_id, body
    FROM (SELECT DISTINCT {key} FROM ({keys_query}) WHERE {key} <> '')
    LEFT JOIN (SELECT * FROM {table} WHERE http_status = 200
               QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key))
        ON request_key = {key}
    """


def _fetch_pages_sql(table: str, max_offset: int) -> str:
    return f"""
    WITH RECURSIVE answers AS MATERIALIZED (
        SELECT request_key AS trader, page_offset, page_limit, response_id,
            CAST(json_array_length(body) AS INT) AS n_records,
            CASE WHEN n_records = 0 THEN 'empty' WHEN is_last THEN 'cutoff'
                WHEN page_limit < 1 OR page_offset + page_limit > {max_offset} THEN 'cap'
                ELSE 'more' END AS outcome
        FROM ({sql.latest_pages(table)})
        LEFT JOIN (SELECT *, true AS is_last FROM ({sql.terminal_pages(table, 2024)}))
            USING (request_key, page_offset)
    ), requests AS (
        SELECT DISTINCT request_key AS trader, 0::BIGINT AS page_offset
        FROM {table} WHERE request_key <> ''
        UNION ALL
        SELECT trader, page_offset + page_limit
        FROM requests JOIN answers USING (trader, page_offset) WHERE outcome = 'more'
    )
    SELECT trader, page_offset, response_id, n_records, coalesce(outcome, 'failed') AS outcome
    FROM requests LEFT JOIN answers USING (trader, page_offset)
    """


FETCH_MARKETS_BY_KEY = _fetch_by_key_sql(
    "condition_id", "SELECT * FROM trades", "market_responses"
)

FETCH_EVENTS_BY_KEY = _fetch_by_key_sql(
    "event_id", "SELECT event_refs[1].id AS event_id FROM markets", "event_responses"
)

FETCH_TRADE_PAGES_BY_WALLET = _fetch_pages_sql("trade_pages", 10_000)

FETCH_POSITION_PAGES_BY_WALLET = _fetch_pages_sql("position_pages", 100_000)

FETCH_PNL_SERIES = f"""
SELECT trader, time_period, frequency, count(epoch_s) AS n_points,
    {sql.at_epoch("min(epoch_s)")} AS first_dt, {sql.at_epoch("max(epoch_s)")} AS last_dt,
    arg_min(pnl_value, epoch_s) AS first_pnl, arg_max(pnl_value, epoch_s) AS last_pnl
FROM (
    FROM (SELECT DISTINCT trader FROM pnl_points WHERE trader <> ''),
        (SELECT unnest(['all', '1m', '1w', '1d']) AS time_period),
        (SELECT unnest(['1h', '3h', '12h', '1d']) AS frequency)
) LEFT JOIN ({PNL_RESAMPLE}) USING (trader, time_period, frequency)
GROUP BY trader, time_period, frequency
"""

LEADER_PNL_ON_DEMAND = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, {sql.WALLET_PNL_CTE}
SELECT trader, time_period, frequency, epoch_s, {sql.at_epoch("epoch_s")} AS datetime_utc, pnl_value
FROM ({PNL_RESAMPLE}) SEMI JOIN leaders ON trader = proxy_wallet
WHERE time_period = '1m' AND frequency = '1d' AND trader <> ''
"""
