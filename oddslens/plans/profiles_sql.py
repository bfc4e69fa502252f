"""DuckDB SQL equivalents of the `profiles` plans."""

from oddslens.analytics.profiles import WALLET_FEATURES
from oddslens.plans import inputs_sql as sql

_FEATURES_CTE = f"""{sql.VALID_TRADES_CTE}, {sql.MARKET_TAGS_CTE}, {sql.ACTIVITY_CTE}, {sql.TAG_CONCENTRATION_CTE}, {sql.CLOSED_POSITIONS_CTE},
    {sql.WALLET_PNL_CTE},
    features AS (SELECT * FROM activity LEFT JOIN concentration USING (proxy_wallet)),
    feature_values AS ({sql.unpivot_features("features", ", ".join(WALLET_FEATURES))})"""

TRADER_PROFILES = f"""
WITH {_FEATURES_CTE}
SELECT * FROM features
FULL JOIN (SELECT *, cume_dist() OVER (ORDER BY realized_pnl) AS pnl_percentile FROM results)
    USING (proxy_wallet)
"""

FEATURE_PNL_CORRELATION = f"""
WITH {_FEATURES_CTE}, ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY feature ORDER BY x)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY feature ORDER BY y)
            + (count(*) OVER (PARTITION BY feature, y) - 1) / 2 AS y_rank
    FROM (SELECT feature, round(value, 9) AS x, realized_pnl AS y
          FROM feature_values JOIN results USING (proxy_wallet))
)
SELECT feature, count(x) AS n_wallets,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM unnest({list(WALLET_FEATURES)}) names(feature) LEFT JOIN ranked USING (feature) GROUP BY ALL
"""

TOP_TRADERS_VERSUS_REST = f"""
WITH {_FEATURES_CTE}
SELECT if(proxy_wallet IN (SELECT proxy_wallet FROM leaders), 'top', 'rest') AS cohort, feature,
    count(*) AS n_wallets, avg(value) AS mean_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75
FROM feature_values GROUP BY cohort, feature
"""
