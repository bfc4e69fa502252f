"""DuckDB reference queries for the jobs in `markets`."""

from oddslens.plans import inputs_sql as sql

MARKET_ACTIVITY = f"""
WITH {sql.VALID_TRADES_CTE}, holders AS (
    SELECT *, size / sum(size) OVER (PARTITION BY condition_id) AS share
    FROM (SELECT condition_id, proxy_wallet, round(sum(trade_size), 6) AS size
          FROM valid GROUP BY ALL)
    WHERE size > 0
)
SELECT * FROM (
    SELECT condition_id, count(*) AS n_trades, count(DISTINCT proxy_wallet) AS n_wallets,
        count(DISTINCT date_utc) AS active_days, min(datetime_utc) AS first_trade_dt,
        max(datetime_utc) AS last_trade_dt, round(sum(trade_size), 6) AS total_size
    FROM valid GROUP BY ALL
) LEFT JOIN (
    SELECT condition_id, sum(share * share) AS wallet_hhi,
        first(proxy_wallet ORDER BY size DESC, proxy_wallet) AS top_wallet, max(share) AS top_share
    FROM holders GROUP BY ALL
) USING (condition_id)
"""

MARKET_DAILY_PRICES = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT condition_id, outcome_index, date_utc,
    first(price ORDER BY datetime_utc, row_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY datetime_utc, row_id) AS close_price,
    sum(price * trade_size) / sum(trade_size) AS vwap, sum(trade_size) AS total_size,
    count(*) AS n_trades
FROM valid WHERE outcome_index IS NOT NULL AND price BETWEEN 0 AND 1 AND trade_size > 0
GROUP BY ALL
"""

TRADER_MARKOUTS = f"""
WITH {sql.VALID_TRADES_CTE}, closes AS ({MARKET_DAILY_PRICES}), marked AS (
    SELECT *, (SELECT arg_max(close_price, c.date_utc) FROM closes c
               WHERE c.condition_id = valid.condition_id AND c.outcome_index = valid.outcome_index
                   AND c.date_utc - valid.date_utc BETWEEN 1 AND 7
                   AND valid.date_utc + 7 < (SELECT max(date_utc) FROM closes)) AS mark
    FROM valid WHERE side IN ('BUY', 'SELL') AND outcome_index IS NOT NULL
        AND price BETWEEN 0 AND 1 AND trade_size > 0
)
SELECT proxy_wallet, count(mark) AS n_trades, count(*) - count(mark) AS n_unmarked,
    round(sum(trade_size) FILTER (mark IS NOT NULL), 6) AS total_size,
    sum(if(side = 'BUY', 1, -1) * trade_size * (mark - price)) AS markout,
    markout / total_size AS markout_per_share
FROM marked GROUP BY proxy_wallet
"""

_FINAL_PRICE = (
    "json_extract_string(try_cast(outcome_prices AS JSON), '$[*]')[outcome_index + 1]"
)

MARKET_PRICE_CALIBRATION = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT category, CAST(least(floor(price * 10), 9) AS INT) AS band,
    count(DISTINCT (condition_id, outcome_index)) AS n_outcomes, count(*) AS n_trades,
    avg(price) AS mean_price, avg(CAST(final_price > 0.5 AS INT)) AS win_rate
FROM (SELECT *, {sql.number(_FINAL_PRICE)} AS final_price
      FROM valid JOIN markets USING (condition_id))
WHERE resolved AND final_price IS NOT NULL AND price BETWEEN 0 AND 1 AND trade_size > 0
GROUP BY ALL
"""

CATEGORY_VOLUME_ROLLUP = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT CASE grouping(e.category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category'
        ELSE 'total' END AS grain,
    e.category AS event_category, subcategory AS event_subcategory, count(*) AS n_trades,
    count(DISTINCT proxy_wallet) AS n_wallets, count(DISTINCT condition_id) AS n_markets,
    round(sum(trade_size), 6) AS total_size
FROM valid LEFT JOIN markets USING (condition_id)
LEFT JOIN market_events e ON event_id = nullif(event_refs[1].id, '')
GROUP BY ROLLUP (e.category, subcategory) HAVING count(*) > 0
"""

TAG_COOCCURRENCE = f"""
WITH {sql.MARKET_TAGS_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY tag) AS size FROM bridge)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_markets,
    count(*) / (a.size + b.size - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT condition_id) FROM bridge) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.condition_id = b.condition_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.size, b.size
"""
