"""DuckDB reference queries for the `topics` jobs."""

from oddslens.plans import inputs_sql as sql

_TAGGED_TRADES_CTE = f"""{sql.VALID_TRADES_CTE}, {sql.MARKET_TAGS_CTE},
    tagged AS (SELECT * FROM valid JOIN bridge USING (condition_id))"""
_ROUNDED_FEATURE_VALUES = f"""SELECT feature, round(value, 9) AS value
    FROM ({sql.unpivot_features("concentration", sql.TAG_FEATURE_COLUMNS)})"""

MARKET_TAG_PAIRS = f"WITH {sql.MARKET_TAGS_CTE} SELECT * FROM bridge"

TRADER_TAG_SHARES = (
    f"WITH {_TAGGED_TRADES_CTE}, {sql.TAG_CONCENTRATION_CTE} SELECT * FROM shares"
)

TRADER_TAG_FEATURES = f"WITH {_TAGGED_TRADES_CTE}, {sql.TAG_CONCENTRATION_CTE} SELECT * FROM concentration"

TAG_FEATURE_HISTOGRAMS = f"WITH {_TAGGED_TRADES_CTE}, {sql.TAG_CONCENTRATION_CTE} {sql.histogram(_ROUNDED_FEATURE_VALUES)}"

TAG_WEEKLY_TRENDS = f"""
WITH {_TAGGED_TRADES_CTE}, weeks AS (
    SELECT tag, week_start, round(sum(trade_size), 6) AS tag_size,
        count(DISTINCT proxy_wallet) AS n_wallets,
        count(DISTINCT proxy_wallet) FILTER (week_start = first_week) AS new_wallets
    FROM (SELECT *, CAST(date_trunc('week', date_utc) AS DATE) AS week_start,
              min(week_start) OVER (PARTITION BY tag, proxy_wallet) AS first_week FROM tagged)
    GROUP BY ALL
)
SELECT w.*, w.tag_size / nullif(b.tag_size, 0) AS size_ratio
FROM weeks w LEFT JOIN weeks b ON b.tag = w.tag AND b.week_start = w.week_start - 7
"""

TRADER_TAG_DRIFT = f"""
WITH {_TAGGED_TRADES_CTE}, mixes AS (
    SELECT *, size / sum(size) OVER (PARTITION BY proxy_wallet, month_start) AS share,
        max(month_start) OVER (PARTITION BY proxy_wallet ORDER BY month_start
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prev_month
    FROM (SELECT proxy_wallet, CAST(date_trunc('month', date_utc) AS DATE) AS month_start, tag,
              sum(trade_size) AS size FROM tagged WHERE trade_size > 0 GROUP BY ALL)
)
SELECT m.proxy_wallet, m.month_start, count(*) AS n_tags, sum(m.share * m.share) AS tag_hhi,
    m.prev_month,
    sum(least(m.share, coalesce(p.share, 0))) FILTER (m.prev_month IS NOT NULL) AS overlap
FROM mixes m LEFT JOIN mixes p
    ON p.proxy_wallet = m.proxy_wallet AND p.month_start = m.prev_month AND p.tag = m.tag
GROUP BY ALL
"""

TAG_AUDIENCE_OVERLAP = f"""
WITH {_TAGGED_TRADES_CTE}, audiences AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS size
    FROM (SELECT DISTINCT tag, proxy_wallet FROM tagged)
)
SELECT tag,
    CAST(row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, other_tag) AS INT)
        AS overlap_rank,
    other_tag, n_shared, jaccard
FROM (SELECT a.tag, b.tag AS other_tag, count(*) AS n_shared,
          count(*) / (max(a.size + b.size) - count(*)) AS jaccard
      FROM audiences a JOIN audiences b ON a.proxy_wallet = b.proxy_wallet AND a.tag <> b.tag
      GROUP BY ALL)
QUALIFY overlap_rank <= 10
"""
