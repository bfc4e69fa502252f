"""DuckDB reference queries for the `top_traders` jobs."""

from oddslens.plans import inputs_sql as sql

_LEADERBOARD = f"""SELECT proxy_wallet AS trader, board_rank, pnl, vol FROM ({sql.leaderboard_entries(100)})
    WHERE request_key = 'OVERALL/ALL/PNL'"""

_EVENTS = f"""SELECT request_key AS event_id, {sql.text_field("category")} AS event_category,
    {sql.text_field("subcategory")} AS event_subcategory,
    {sql.truncate_at_blank(sql.extract_tag_labels(6))} AS labels
    FROM ({sql.first_records(sql.latest_responses("event_responses", True))}) WHERE found"""

TOP_TRADER_TRADES = f"""
WITH RECURSIVE {sql.pagination_cte(2022)}
SELECT trader, page_offset, pos, transaction_hash, proxy_wallet, condition_id, datetime_utc,
    trade_size, board_rank, pnl, vol
FROM walked JOIN ({_LEADERBOARD}) USING (trader) WHERE break_pos IS NULL OR pos < break_pos
"""

TOP_TRADER_PNL = f"""
SELECT * EXCLUDE (pos) FROM ({sql.PNL_RECORDS}) JOIN ({_LEADERBOARD}) USING (trader)
"""

MARKET_INFO = f"""
SELECT * EXCLUDE (event_id, updated_at, labels), labels[1] AS tag_1, labels[2] AS tag_2,
    labels[3] AS tag_3, labels[4] AS tag_4, labels[5] AS tag_5, labels[6] AS tag_6,
    updated_at IS NULL AS missing
FROM (SELECT DISTINCT condition_id FROM trades WHERE condition_id <> '')
LEFT JOIN ({sql.MARKET_RECORDS}) USING (condition_id) LEFT JOIN ({_EVENTS}) USING (event_id)
"""

TOP_TRADER_STUDY = f"""
WITH valid AS (
    SELECT * REPLACE (coalesce(trade_size, 0) AS trade_size), CAST(datetime_utc AS DATE) AS date_utc
    FROM ({TOP_TRADER_TRADES}) WHERE proxy_wallet <> '' AND condition_id <> ''
), bridge AS (
    SELECT DISTINCT condition_id, unnest(labels) AS tag
    FROM ({sql.MARKET_RECORDS}) JOIN ({_EVENTS}) USING (event_id)
), {sql.ACTIVITY_CTE}, {sql.TAG_CONCENTRATION_CTE}
SELECT * FROM activity LEFT JOIN concentration USING (proxy_wallet)
"""
