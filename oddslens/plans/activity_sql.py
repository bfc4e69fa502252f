"""DuckDB reference queries for the `activity` jobs."""

from oddslens.plans import inputs_sql as sql

TRADER_ACTIVITY = (
    f"WITH {sql.VALID_TRADES_CTE}, {sql.ACTIVITY_CTE} SELECT * FROM activity"
)

ACTIVITY_HISTOGRAMS = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.ACTIVITY_CTE}
{sql.histogram(sql.unpivot_features("activity", sql.ACTIVITY_FEATURE_COLUMNS))}
"""

TOTAL_MARKETS_TRADED = """
SELECT proxy_wallet, count(DISTINCT condition_id) FILTER (condition_id <> '') AS traded
FROM trades WHERE proxy_wallet <> '' GROUP BY ALL
"""

NEWEST_TRADES_PER_WALLET = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT row_id, proxy_wallet, condition_id, datetime_utc,
    row_number() OVER (PARTITION BY proxy_wallet ORDER BY datetime_utc DESC, row_id) AS recency
FROM valid QUALIFY recency <= 10500
"""

INTERTRADE_GAPS = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT row_id, proxy_wallet, datetime_utc,
    lag(datetime_utc) OVER (PARTITION BY proxy_wallet ORDER BY datetime_utc, row_id) AS dt_prev,
    (epoch_us(datetime_utc) - epoch_us(dt_prev)) / 1e6 AS intertrade_s
FROM valid
"""

ROLLING_WALLET_ACTIVITY = f"""
WITH {sql.VALID_TRADES_CTE}
SELECT d.proxy_wallet, d.date_utc, count(*) AS n_trades, count(DISTINCT condition_id) AS n_markets,
    count(DISTINCT v.date_utc) AS active_days, n_trades / active_days AS trades_per_active_day
FROM (SELECT DISTINCT proxy_wallet, date_utc FROM valid) d
JOIN valid v ON v.proxy_wallet = d.proxy_wallet
    AND v.date_utc BETWEEN d.date_utc - 29 AND d.date_utc
GROUP BY d.proxy_wallet, d.date_utc
"""

WALLET_COHORT_RETENTION = f"""
WITH {sql.VALID_TRADES_CTE}, members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT proxy_wallet, CAST(date_trunc('month', min(date_utc)) AS DATE) AS cohort_month
          FROM valid GROUP BY ALL)
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date_utc) AS INT) AS months_since,
    count(DISTINCT proxy_wallet) AS n_wallets, cohort_size, n_wallets / cohort_size AS retention
FROM valid JOIN members USING (proxy_wallet) GROUP BY cohort_month, months_since, cohort_size
"""
