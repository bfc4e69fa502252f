"""DuckDB reference queries for the `wallet_steps` jobs."""

from oddslens.plans import inputs_sql as sql
from oddslens.plans.activity_sql import (
    ACTIVITY_HISTOGRAMS,
    INTERTRADE_GAPS,
    TRADER_ACTIVITY,
)
from oddslens.plans.profit_sql import running_pnl_since
from oddslens.plans.topics_sql import (
    TAG_FEATURE_HISTOGRAMS,
    TRADER_TAG_FEATURES,
    TRADER_TAG_SHARES,
)

_VALID_TRADES = f"WITH {sql.VALID_TRADES_CTE} SELECT * FROM valid"


def _select(columns: str, subquery: str) -> str:
    return f"SELECT {columns} FROM ({subquery})"


PARSE_TIMESTAMP = _select("row_id, datetime_utc", sql.TYPED_TRADES)
DROP_INCOMPLETE_TRADES = _select(
    "row_id, proxy_wallet, condition_id, datetime_utc", _VALID_TRADES
)
SIZE_OR_ZERO = _select("row_id, trade_size", _VALID_TRADES)
UTC_DAY = _select("row_id, date_utc", _VALID_TRADES)
SORT_BY_WALLET = f"{DROP_INCOMPLETE_TRADES} ORDER BY proxy_wallet, datetime_utc, row_id"
PREVIOUS_TRADE_TIME = _select("row_id, dt_prev", INTERTRADE_GAPS)
INTERTRADE_S = _select("row_id, intertrade_s", INTERTRADE_GAPS)

YEAR_START_EPOCH = f"""
SELECT CAST(year(date_utc) AS INT) AS year, count(*) AS n_trades,
    CAST(epoch(date_trunc('year', min(date_utc))) AS BIGINT) AS start_epoch_s
FROM ({_VALID_TRADES}) GROUP BY ALL
"""

N_TRADES = _select("proxy_wallet, n_trades", TRADER_ACTIVITY)
N_MARKETS = _select("proxy_wallet, n_markets", TRADER_ACTIVITY)
ACTIVE_DAYS = _select("proxy_wallet, active_days", TRADER_ACTIVITY)
FIRST_LAST_TRADE = _select(
    "proxy_wallet, first_trade_dt, last_trade_dt", TRADER_ACTIVITY
)
MEDIAN_INTERTRADE_S = _select("proxy_wallet, median_intertrade_s", TRADER_ACTIVITY)
TRADES_PER_ACTIVE_DAY = _select("proxy_wallet, trades_per_active_day", TRADER_ACTIVITY)
PCT_DAYS_ACTIVE = _select("proxy_wallet, pct_days_active", TRADER_ACTIVITY)
TRADES_PER_MARKET = _select("proxy_wallet, trades_per_market", TRADER_ACTIVITY)

SPAN_DAYS = f"""
SELECT proxy_wallet, CAST(max(date_utc) - min(date_utc) + 1 AS INT) AS span_days
FROM ({_VALID_TRADES}) GROUP BY ALL
"""

TRADES_WITH_TAGS = f"""
WITH {sql.VALID_TRADES_CTE}, {sql.MARKET_TAGS_CTE}
SELECT row_id, proxy_wallet, tag, trade_size FROM valid JOIN bridge USING (condition_id)
"""

TAG_SIZE = _select("proxy_wallet, tag, tag_size", TRADER_TAG_SHARES)
TOTAL_SIZE = _select("DISTINCT proxy_wallet, total_size", TRADER_TAG_SHARES)
ATTACH_WALLET_TOTAL = _select(
    "proxy_wallet, tag, tag_size, total_size", TRADER_TAG_SHARES
)
TAG_FRAC = _select("proxy_wallet, tag, tag_frac", TRADER_TAG_SHARES)
N_TAGS = _select("proxy_wallet, n_tags", TRADER_TAG_FEATURES)
FAVOURITE_TAG = _select("proxy_wallet, favourite_tag, top_tag", TRADER_TAG_FEATURES)
TAG_ENTROPY = _select("proxy_wallet, tag_entropy", TRADER_TAG_FEATURES)
TAG_HHI = _select("proxy_wallet, tag_hhi", TRADER_TAG_FEATURES)

ALIGN_FEATURES = f"""
SELECT * FROM ({TRADER_ACTIVITY}) LEFT JOIN ({TRADER_TAG_FEATURES}) USING (proxy_wallet)
"""

NUMERIC_COLUMNS = f"""
SELECT proxy_wallet, {sql.ACTIVITY_FEATURE_COLUMNS}, {sql.TAG_FEATURE_COLUMNS} FROM ({ALIGN_FEATURES})
"""

FEATURE_HISTOGRAMS = f"({ACTIVITY_HISTOGRAMS}) UNION ALL ({TAG_FEATURE_HISTOGRAMS})"

EPOCH_TO_UTC = f"""
SELECT point_id, epoch_s, {sql.at_epoch("epoch_s")} AS datetime_utc FROM pnl_points
"""

STRICT_NUMBER = f"""
SELECT * REPLACE ({sql.number("realized_pnl")} AS realized_pnl),
    CASE WHEN realized_pnl NOT IN ('', 'NaN') AND {sql.number("realized_pnl")} IS NULL
        THEN realized_pnl END AS bad_amount
FROM closed_positions
"""

CUM_REALIZED_PNL = running_pnl_since("epoch(DATE '2024-01-01')")

TOP_TRADERS = f"""
WITH {sql.CLOSED_POSITIONS_CTE}, {sql.WALLET_PNL_CTE}
SELECT *, row_number() OVER (ORDER BY realized_pnl DESC, proxy_wallet) AS board_rank FROM leaders
"""
