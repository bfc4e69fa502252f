"""DuckDB SQL equivalents of the `network` plans."""

from oddslens.plans import inputs_sql as sql

_SHARED_TRANSACTIONS_CTE = f"""{sql.VALID_TRADES_CTE}, parties AS (
    SELECT *, count(*) OVER (PARTITION BY proxy_wallet) AS total
    FROM (SELECT DISTINCT proxy_wallet, transaction_hash FROM valid WHERE transaction_hash <> '')
), shared AS MATERIALIZED (
    SELECT a.proxy_wallet AS wallet_a, b.proxy_wallet AS wallet_b, count(*) AS n_shared,
        count(*) / max(a.total) AS share_a, count(*) / max(b.total) AS share_b
    FROM parties a JOIN parties b
        ON a.transaction_hash = b.transaction_hash AND a.proxy_wallet <> b.proxy_wallet
    GROUP BY ALL
)"""

COUNTERPARTY_PAIRS = (
    f"WITH {_SHARED_TRANSACTIONS_CTE} SELECT * FROM shared WHERE wallet_a < wallet_b"
)

COPY_TRADING_PAIRS = f"""
WITH {sql.VALID_TRADES_CTE},
    counted AS (SELECT *, count(*) OVER (PARTITION BY proxy_wallet) AS total FROM valid)
SELECT l.proxy_wallet AS leader, f.proxy_wallet AS follower, count(DISTINCT f.row_id) AS n_copied,
    count(DISTINCT condition_id) AS n_markets, count(DISTINCT f.row_id) / max(total) AS copied_share
FROM valid l JOIN counted f USING (condition_id, outcome_index, side)
WHERE l.proxy_wallet <> f.proxy_wallet AND f.datetime_utc > l.datetime_utc
    AND f.datetime_utc <= l.datetime_utc + INTERVAL 60 SECOND
GROUP BY ALL HAVING n_copied >= 5 AND n_markets >= 3
"""

SHARED_PORTFOLIO_PAIRS = f"""
WITH {sql.VALID_TRADES_CTE}, portfolios AS (
    SELECT *, count(*) OVER (PARTITION BY proxy_wallet) AS size
    FROM (SELECT DISTINCT proxy_wallet, condition_id FROM valid) QUALIFY size >= 5
)
SELECT a.proxy_wallet AS wallet_a, b.proxy_wallet AS wallet_b, count(*) AS n_shared,
    count(*) / (max(a.size + b.size) - count(*)) AS jaccard
FROM portfolios a JOIN portfolios b
    ON a.condition_id = b.condition_id AND a.proxy_wallet < b.proxy_wallet
GROUP BY ALL HAVING jaccard >= 0.8
"""

WALLET_CLUSTERS = f"""
WITH RECURSIVE {_SHARED_TRANSACTIONS_CTE}, reached AS (
    SELECT DISTINCT proxy_wallet, proxy_wallet AS origin FROM valid
    UNION
    SELECT wallet_b, origin FROM reached JOIN shared ON wallet_a = proxy_wallet
    WHERE n_shared >= 3 AND origin < wallet_b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT proxy_wallet, min(origin) AS cluster_id FROM reached GROUP BY ALL)
"""
