"""DuckDB SQL equivalents of the `quality` plans."""

from oddslens.ingest.audits import PAGING_FATES
from oddslens.plans import inputs_sql as sql
from oddslens.sources.feeds import ALL_FEEDS

_RESPONSES = " UNION ALL BY NAME ".join(
    f"SELECT '{feed.table}' AS feed, *, try_cast(body AS JSON) AS parsed FROM {feed.table}"
    for feed in ALL_FEEDS
)
_PAGES = sql.latest_pages("trade_pages")

RESPONSE_QUARANTINE = f"""
SELECT feed, response_id, request_key, page_offset,
    CASE WHEN http_status <> 200 THEN 'http_error'
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN parsed IS NULL THEN 'malformed'
        WHEN json_type(parsed) = 'ARRAY' THEN NULL
        WHEN json_type(parsed) = 'OBJECT' AND feed IN ('market_responses', 'event_responses')
            THEN NULL
        ELSE 'wrong_shape' END AS reason,
    bool_or(reason IS NULL) OVER (PARTITION BY feed, request_key, page_offset) AS recovered
FROM ({_RESPONSES}) QUALIFY reason IS NOT NULL
"""

TRADE_VALIDATION = f"""
SELECT row_id, coalesce(proxy_wallet, '') = '' AS no_wallet,
    coalesce(condition_id, '') = '' AS no_market, datetime_utc IS NULL AS bad_time,
    trade_size IS NULL AS bad_size, no_wallet OR no_market OR bad_time AS dropped
FROM ({sql.TYPED_TRADES}) WHERE dropped OR bad_size
"""

PAGE_ORDER_AUDIT = f"""
WITH sized AS (
    SELECT request_key AS trader, page_offset, json_array_length(body) AS n,
        page_offset <> lag(page_offset + page_limit, 1, 0) OVER wallet AS is_gap,
        page_offset > min(page_offset) FILTER (n = 0) OVER wallet AS follows_empty
    FROM ({_PAGES}) WINDOW wallet AS (PARTITION BY request_key ORDER BY page_offset)
), rises AS (
    SELECT trader FROM ({sql.trade_records(_PAGES)}) WHERE datetime_utc IS NOT NULL
    QUALIFY datetime_utc > lag(datetime_utc) OVER (PARTITION BY trader ORDER BY page_offset, pos)
)
SELECT trader, count(*) AS n_pages, CAST(sum(n) AS BIGINT) AS n_records,
    count(*) FILTER (is_gap) AS offset_gaps,
    (SELECT count(*) FROM rises WHERE rises.trader = sized.trader) AS order_breaks,
    count(*) FILTER (follows_empty) AS pages_after_empty, arg_max(n, page_offset) = 0 AS ended
FROM sized GROUP BY trader
"""

PAGING_LOSS_AUDIT = f"""
WITH RECURSIVE {sql.pagination_cte(2022)}, stops AS (
    SELECT request_key AS trader, min(page_offset) AS stop
    FROM ({sql.terminal_pages("trade_pages", 2022)}) GROUP BY ALL
), fates AS (
    SELECT trader, CASE WHEN page_offset > 10000 THEN 'over_cap'
        WHEN page_offset > stop THEN 'after_stop' WHEN r.datetime_utc IS NULL THEN 'no_time'
        WHEN year(r.datetime_utc) < 2022 THEN 'too_old' WHEN pos > break_pos THEN 'abandoned'
        WHEN pos = break_pos THEN 'repeated' ELSE 'kept' END AS fate
    FROM ({sql.trade_records(_PAGES)}) r
    LEFT JOIN stops USING (trader) LEFT JOIN walked USING (trader, page_offset, pos)
)
SELECT trader, count(fate) AS n_records,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in PAGING_FATES)}
FROM (SELECT DISTINCT request_key AS trader FROM ({_PAGES})) LEFT JOIN fates USING (trader)
GROUP BY trader
"""

PAYLOAD_FIELD_CENSUS = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_records
    FROM (SELECT feed, unnest(CASE WHEN json_type(parsed) = 'ARRAY'
              THEN json_extract(parsed, '$[*]') ELSE [parsed] END) AS record
          FROM ({_RESPONSES}) WHERE http_status = 200)
    WHERE json_type(record) = 'OBJECT'
), typed AS (
    SELECT *, json_type(record, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM records)
)
SELECT feed, field,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS n_records, count(*) / max(feed_records) AS share
FROM typed GROUP BY ALL
"""

UNTAGGED_MARKETS = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT v.condition_id,
    CASE WHEN m.condition_id IS NULL THEN 'unknown_market'
        WHEN coalesce(event_refs[1].id, '') = '' THEN 'no_event_ref'
        WHEN event_id IS NULL THEN 'unknown_event'
        WHEN coalesce(tags[1].label, '') = '' THEN 'no_tags' END AS reason,
    count(*) AS n_trades, count(DISTINCT proxy_wallet) AS n_wallets
FROM valid v LEFT JOIN markets m ON m.condition_id = v.condition_id
LEFT JOIN market_events ON event_id = event_refs[1].id
WHERE reason IS NOT NULL GROUP BY ALL
"""
