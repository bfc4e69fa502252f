"""DuckDB reference queries for the initial run of each `stored_tables` job."""

from oddslens.plans import inputs_sql as sql

TRADE_ARCHIVE_MERGE = f"""
SELECT proxy_wallet, transaction_hash, condition_id, datetime_utc, trade_size, origin FROM (
    SELECT 'archive' AS origin, * FROM ({sql.TYPED_TRADES})
    UNION ALL BY NAME
    SELECT 'crawl' AS origin, * FROM ({sql.trade_records(sql.usable_responses("trade_pages"))})
)
WHERE proxy_wallet <> '' AND transaction_hash <> '' AND condition_id <> ''
    AND datetime_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY proxy_wallet, transaction_hash
                           ORDER BY origin, row_id, response_id, pos) = 1
"""

MARKET_CATALOG_UPSERT = f"""
WITH versions AS (
    SELECT * EXCLUDE (event_refs, updated_at), nullif(event_refs[1].id, '') AS event_id,
        {sql.utc("updated_at")} AS updated_at, true AS is_saved FROM markets
    UNION ALL BY NAME
    SELECT * EXCLUDE (reported_condition_id), false AS is_saved FROM ({sql.MARKET_RECORDS})
)
SELECT * EXCLUDE (is_saved),
    CASE WHEN is_saved THEN 'kept' WHEN count(*) OVER (PARTITION BY condition_id) = 1
        THEN 'inserted' ELSE 'updated' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY updated_at DESC, is_saved DESC) = 1
"""

EVENT_TAG_HISTORY = f"""
WITH changes AS (
    SELECT * FROM (
        SELECT request_key AS event_id, {sql.text_field("category")} AS category,
            {sql.text_field("subcategory")} AS subcategory,
            {sql.truncate_at_blank(sql.extract_tag_labels(6))} AS labels,
            {sql.utc("fetched_at")} AS valid_from, response_id,
            json_array(category, subcategory, labels)::VARCHAR AS state
        FROM ({sql.first_records(sql.usable_responses("event_responses", True))}) WHERE found)
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY event_id ORDER BY valid_from, response_id)
)
SELECT event_id, row_number() OVER event AS version, category, subcategory, labels, valid_from,
    lead(valid_from) OVER event AS valid_to
FROM changes WINDOW event AS (PARTITION BY event_id ORDER BY valid_from, response_id)
"""

TRADES_WITH_TAGS_ASOF = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT row_id, condition_id, datetime_utc, linked.event_id, version, category, labels, valid_from,
    datetime_utc < valid_from AS back_filled
FROM valid
LEFT JOIN (SELECT condition_id, nullif(event_refs[1].id, '') AS event_id FROM markets) linked
    USING (condition_id)
LEFT JOIN ({EVENT_TAG_HISTORY}) history ON history.event_id = linked.event_id
    AND datetime_utc >= if(version = 1, '-infinity', valid_from)
    AND datetime_utc < coalesce(valid_to, 'infinity')
"""

TRADES_BY_DAY_TABLE = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT date_utc, count(*) AS n_trades, count(DISTINCT proxy_wallet) AS n_wallets,
    round(sum(trade_size), 6) AS total_size,
    count(*) FILTER (CAST({sql.utc("loaded_at")} AS DATE) > date_utc) AS n_late
FROM valid GROUP BY ALL
"""

ACTIVITY_INCREMENTAL_REFRESH = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.ACTIVITY_CTE}
SELECT * FROM activity JOIN (
    SELECT proxy_wallet, CASE WHEN {sql.utc("max(loaded_at)")} < '2025-11-01' THEN 'kept'
        WHEN {sql.utc("min(loaded_at)")} < '2025-11-01' THEN 'updated' ELSE 'inserted' END AS action
    FROM valid GROUP BY ALL
) USING (proxy_wallet)
"""
