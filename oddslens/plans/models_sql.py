"""DuckDB reference queries for the jobs in `models` that have an exact SQL equivalent."""

WALLET_REVIEW_VERDICTS = """
SELECT proxy_wallet, count(*) AS n_reviews,
    count(*) FILTER (said = 'automated') AS n_automated,
    count(*) FILTER (said = 'human') AS n_human,
    arg_max(said = 'automated', label_id) FILTER (said IN ('human', 'automated')) AS is_automated,
    n_automated > 0 AND n_human > 0 AS is_disputed
FROM (SELECT *, lower(trim(label, ' ')) AS said FROM wallet_labels WHERE proxy_wallet <> '')
GROUP BY proxy_wallet
"""
