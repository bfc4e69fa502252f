"""DuckDB SQL equivalents of the `response_steps` plans."""

from oddslens.ingest.leaderboards import ALL_SELECTIONS
from oddslens.plans import ingestion_sql
from oddslens.plans import inputs_sql as sql
from oddslens.sources.feeds import LEADERBOARD, POSITIONS, TRADES, Feed

_TRADE_COLUMNS = """trader, page_offset, pos, transaction_hash, proxy_wallet, condition_id, datetime_utc,
    trade_size"""
_TRADES = f"SELECT {_TRADE_COLUMNS} FROM ({sql.trade_records(sql.latest_pages('trade_pages'))})"
_DEDUP_TRADES_CLAUSE = """QUALIFY row_number()
    OVER (PARTITION BY trader, transaction_hash ORDER BY page_offset, pos) = 1"""
_PAGE_SIZE_COLUMNS = "request_key AS trader, page_offset, CAST(json_array_length(body) AS INT) AS n_records"
_IS_VALID_SELECTION = (
    f"request_key IN {tuple(selection.key for selection in ALL_SELECTIONS)}"
)
_SELECTION_COLUMNS = """split_part(request_key, '/', 1) AS category,
    split_part(request_key, '/', 2) AS time_period, split_part(request_key, '/', 3) AS order_by"""
_ALL_TRADE_COLUMNS = f"{_TRADE_COLUMNS}, side, asset, outcome_index, price, title"
_OVERALL_LEADERBOARD_KEY = "'OVERALL/ALL/PNL'"


def _with_extra_fields(query: str, feed: Feed, key: str = "trader") -> str:
    with_raw_records = sql.with_records(query, feed.table, key)
    return (
        f"SELECT * EXCLUDE (record), {sql.extra_fields(feed)} FROM ({with_raw_records})"
    )


def _overall_leaderboard(max_entries: int | None) -> str:
    entries = sql.leaderboard_entries(max_entries)
    return f"SELECT * EXCLUDE (request_key) FROM ({entries}) WHERE request_key = {_OVERALL_LEADERBOARD_KEY}"


SCAN_PAGES = " UNION ALL ".join(
    f"""SELECT '{feed.table}' AS feed, request_key, page_offset, pos, record::VARCHAR AS record
    FROM ({sql.elements(sql.latest_pages(feed.table))})"""
    for feed in (LEADERBOARD, TRADES, POSITIONS)
)

SCAN_LEADERBOARD = _with_extra_fields(
    _overall_leaderboard(1000), LEADERBOARD, _OVERALL_LEADERBOARD_KEY
)
_LEADERBOARD_RANKS = f"SELECT proxy_wallet AS trader, board_rank, pnl, vol FROM ({_overall_leaderboard(None)})"

DEDUP_LEADERBOARD = (
    f"SELECT * FROM ({sql.leaderboard_entries(None)}) WHERE {_IS_VALID_SELECTION}"
)

LEADERBOARD_SELECTION = f"""
SELECT {_SELECTION_COLUMNS}, count(*) AS n_entries FROM ({DEDUP_LEADERBOARD}) GROUP BY ALL
"""

LIMIT_BY_PAGE = f"""
SELECT {_SELECTION_COLUMNS}, count(*) AS n_entries, max(page_offset) AS last_offset
FROM ({sql.leaderboard_entries(100)}) WHERE {_IS_VALID_SELECTION} GROUP BY ALL
"""

CAP_HISTORY = f"""
SELECT {_PAGE_SIZE_COLUMNS} FROM ({sql.latest_pages("trade_pages")}) WHERE page_offset <= 10000
"""

STOP_AT_PAGE = f"SELECT {_PAGE_SIZE_COLUMNS} FROM ({sql.paginated_pages('trade_pages', 2024, 2**63 - 1)})"

SINCE_YEAR = f"{_TRADES} WHERE year(datetime_utc) >= 2024"

DEDUP_TRADES = f"{_TRADES} {_DEDUP_TRADES_CLAUSE}"

DEDUP_TRADES_PAGE_BREAK = f"""
WITH RECURSIVE {sql.pagination_cte(None)}
SELECT {_TRADE_COLUMNS} FROM walked WHERE break_pos IS NULL OR pos < break_pos
"""

# `drop_profile_columns` also infers one column per undeclared field, which static SQL cannot do.
LISTED_TRADE_FIELDS = f"""
SELECT {_ALL_TRADE_COLUMNS} FROM ({sql.trade_records(sql.latest_pages("trade_pages"))})
"""

_PAGINATED_TRADES = f"""
SELECT {_ALL_TRADE_COLUMNS} FROM ({sql.trade_records(sql.paginated_pages("trade_pages", 2024, 10_000))})
WHERE trader <> '' AND year(datetime_utc) >= 2024 {_DEDUP_TRADES_CLAUSE}
"""
SCAN_TRADES = _with_extra_fields(_PAGINATED_TRADES, TRADES)

DEDUP_CLOSED_POSITIONS = f"""
SELECT * EXCLUDE (as_sent) FROM ({sql.position_records(sql.latest_pages("position_pages"))})
QUALIFY row_number() OVER (PARTITION BY trader, condition_id, asset, outcome_index, datetime_utc,
                           realized_pnl ORDER BY page_offset, pos) = 1
"""

_PAGINATED_POSITIONS = sql.position_records(
    sql.paginated_pages("position_pages", 2024, 100_000)
)
_POSITION_COLUMNS = (
    "trader, condition_id, asset, outcome_index, datetime_utc, realized_pnl"
)
SCAN_CLOSED_POSITIONS = f"""
SELECT {_POSITION_COLUMNS}, extra_fields FROM ({_with_extra_fields(_PAGINATED_POSITIONS, POSITIONS)})
WHERE year(datetime_utc) >= 2024
    AND trader IN (SELECT trader FROM ({ingestion_sql.REALIZED_PNL_SERIES}))
QUALIFY row_number() OVER (PARTITION BY {_POSITION_COLUMNS} ORDER BY page_offset, pos) = 1
"""

UNION_BATCHES = f"""
SELECT * REPLACE ({sql.number("realized_pnl")} AS realized_pnl),
    {sql.at_epoch("epoch_s")} AS datetime_utc FROM closed_positions
UNION ALL BY NAME SELECT * RENAME (trader AS proxy_wallet) FROM ({DEDUP_CLOSED_POSITIONS})
"""

SCAN_PNL_POINTS = f"SELECT * EXCLUDE (datetime_utc) FROM ({sql.PNL_RECORDS})"

SORT_SERIES = f"{ingestion_sql.PNL_SERIES_INGEST} ORDER BY trader, seq"

TRADES_WITH_LEADERBOARD = (
    f"SELECT * FROM ({_TRADES}) JOIN ({_LEADERBOARD_RANKS}) USING (trader)"
)

PNL_WITH_LEADERBOARD = (
    f"SELECT * FROM ({SCAN_PNL_POINTS}) JOIN ({_LEADERBOARD_RANKS}) USING (trader)"
)
