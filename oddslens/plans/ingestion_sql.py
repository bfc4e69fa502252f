"""DuckDB reference queries for the jobs in `ingestion`."""

from oddslens.ingest.leaderboards import CATEGORIES, ORDERINGS, TIME_PERIODS
from oddslens.plans import inputs_sql as sql

_TRADE_COLUMNS = (
    "transaction_hash, proxy_wallet, condition_id, datetime_utc, trade_size"
)

LEADERBOARD_INGEST = f"""
SELECT parts[1] AS category, parts[2] AS time_period, parts[3] AS order_by,
    * EXCLUDE (request_key, parts)
FROM (SELECT *, string_split(request_key, '/') AS parts FROM ({sql.leaderboard_entries(1000)}))
WHERE len(parts) = 3 AND parts[1] IN {CATEGORIES} AND parts[2] IN {TIME_PERIODS}
    AND parts[3] IN {ORDERINGS}
"""

TRADER_BASIC_INFO = f"""
SELECT board_rank, proxy_wallet, pnl FROM ({sql.leaderboard_entries(None)})
WHERE request_key = 'OVERALL/ALL/PNL'
"""

TRADE_PAGE_RECORDS = sql.trade_records(sql.usable_responses("trade_pages"))

TRADE_HISTORY_INGEST = f"""
SELECT trader, page_offset, pos, {_TRADE_COLUMNS}
FROM ({sql.trade_records(sql.latest_pages("trade_pages"))})
WHERE trader <> '' AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trader, transaction_hash ORDER BY page_offset, pos) = 1
"""

TRADE_HISTORY_PAGE_BREAK = f"""
WITH RECURSIVE {sql.pagination_cte(2024)}
SELECT trader, page_offset, pos, {_TRADE_COLUMNS} FROM walked
WHERE trader <> '' AND (break_pos IS NULL OR pos < break_pos)
"""

PNL_SERIES_INGEST = f"""
SELECT trader, row_number() OVER (PARTITION BY trader ORDER BY epoch_s NULLS LAST, pos) AS seq,
    epoch_s, datetime_utc, pnl_value
FROM ({sql.PNL_RECORDS})
"""

REALIZED_PNL_SERIES = f"""
WITH recent AS (
    SELECT * EXCLUDE (page_offset, pos)
    FROM ({sql.position_records(sql.paginated_pages("position_pages", 2024, 100_000))})
    WHERE year(datetime_utc) >= 2024
), accepted AS (
    SELECT DISTINCT * EXCLUDE (as_sent) FROM recent WHERE trader NOT IN (
        SELECT trader FROM recent WHERE realized_pnl IS NULL AND as_sent NOT IN ('', 'NaN'))
)
SELECT *, CASE WHEN realized_pnl IS NOT NULL THEN round(sum(realized_pnl) OVER (
    PARTITION BY trader ORDER BY datetime_utc, condition_id, asset, outcome_index, realized_pnl
    ROWS UNBOUNDED PRECEDING), 6) END AS cum_realized_pnl
FROM accepted
"""

EVENT_TAG_LABELS = f"""
SELECT request_key AS event_id, found, {sql.text_field("category")} AS category,
    {sql.text_field("subcategory")} AS subcategory, {sql.extract_tag_labels(5)} AS labels
FROM ({sql.first_records(sql.latest_responses("event_responses", True))})
"""

TRADES_CSV_ROUND_TRIP = f"""
SELECT row_id, nullif(proxy_wallet, '') AS proxy_wallet, nullif(condition_id, '') AS condition_id,
    nullif(transaction_hash, '') AS transaction_hash, nullif(datetime_utc, '') AS datetime_utc,
    nullif(trade_size, '') AS trade_size, nullif(side, '') AS side, outcome_index, price,
    nullif(title, '') AS title, {sql.utc("loaded_at")} AS loaded_at
FROM trades
"""

UNION_TRADE_BATCHES = f"""
SELECT batch, row_id, response_id, pos, {_TRADE_COLUMNS}, asset FROM (
    SELECT 'archive' AS batch, * FROM ({sql.TYPED_TRADES})
    UNION ALL BY NAME SELECT 'crawl' AS batch, * FROM ({TRADE_PAGE_RECORDS})
)
"""
