"""DuckDB reference queries for the jobs in `layouts`."""

from oddslens.plans import ingestion_sql
from oddslens.plans import inputs_sql as sql
from oddslens.sources.feeds import PROFILE_FIELDS

_LATEST_RESPONSES = {
    "trade_pages": sql.latest_pages("trade_pages"),
    "position_pages": sql.latest_pages("position_pages"),
    "pnl_responses": sql.latest_responses("pnl_responses"),
}
_JSON_OBJECTS = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, response_id, pos, record FROM ({sql.elements(responses)})
    WHERE json_type(record) = 'OBJECT'"""
    for feed, responses in _LATEST_RESPONSES.items()
)

TYPED_FEED_TABLES = f"""
WITH objects AS MATERIALIZED ({_JSON_OBJECTS}), members AS (
    SELECT feed, key AS field, nullif(type, 'NULL') AS kind, value ->> '$' AS text
    FROM objects, json_each(record)
    WHERE feed <> 'trade_pages' OR key NOT IN {PROFILE_FIELDS}
    QUALIFY id = max(id) OVER (PARTITION BY feed, response_id, pos, key)
), types AS (
    SELECT feed, field, CASE
        WHEN field IN ('timestamp', 't', 'outcomeIndex') THEN 'bigint'
        WHEN field IN ('size', 'price', 'realizedPnl', 'pnl_value') THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind LIKE '%BIGINT') AND count(try_cast(text AS BIGINT)) = count(kind)
            THEN 'bigint'
        WHEN bool_and(kind LIKE '%INT' OR kind = 'DOUBLE') THEN 'double'
        ELSE 'string' END AS data_type
    FROM members GROUP BY feed, field
), numbers AS (
    SELECT *, {sql.number("text")} AS number, data_type IN ('bigint', 'double') AS is_numeric,
        CASE WHEN data_type = 'double' OR data_type = 'bigint' AND number = floor(number)
            AND try_cast(text AS BIGINT) IS NOT NULL THEN number END AS fitting
    FROM members JOIN types USING (feed, field)
)
SELECT feed, field, data_type, n_rows,
    count_if(CASE WHEN is_numeric THEN fitting IS NOT NULL ELSE kind IS NOT NULL END)::BIGINT
        AS n_filled,
    min(fitting) AS min_value, max(fitting) AS max_value, avg(fitting) AS mean_value
FROM numbers JOIN (SELECT feed, count(*) AS n_rows FROM objects GROUP BY feed) USING (feed)
GROUP BY ALL
"""

PNL_SERIES_CHANGES = f"""
SELECT trader, seq, datetime_utc, pnl_value,
    round(pnl_value - lag(pnl_value) OVER so_far, 6) AS change,
    round(max(pnl_value) OVER so_far - pnl_value, 6) AS below_peak
FROM ({ingestion_sql.PNL_SERIES_INGEST}) WHERE epoch_s IS NOT NULL AND pnl_value IS NOT NULL
WINDOW so_far AS (PARTITION BY trader ORDER BY seq)
"""

WALLET_TRADE_TIMELINE = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT row_id, proxy_wallet, datetime_utc, row_number() OVER so_far AS trade_number,
    (epoch_us(datetime_utc) - lag(epoch_us(datetime_utc)) OVER so_far) / 1e6 AS pause_s,
    round(sum(trade_size) OVER so_far, 6) AS size_so_far
FROM valid WINDOW so_far AS (PARTITION BY proxy_wallet ORDER BY datetime_utc, row_id)
"""
