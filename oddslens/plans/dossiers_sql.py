"""DuckDB reference queries for the `dossiers` jobs."""

from oddslens.plans import inputs_sql as sql
from oddslens.plans.ingestion_sql import TRADE_HISTORY_INGEST
from oddslens.plans.response_steps_sql import DEDUP_CLOSED_POSITIONS
from oddslens.sources.feeds import PROFILE_FIELDS

_OVERALL_LEADERBOARD = f"""SELECT * FROM ({sql.leaderboard_entries(None)})
    WHERE request_key = 'OVERALL/ALL/PNL' AND proxy_wallet <> ''"""

WALLET_DOSSIER = f"""
SELECT trader, feed, page_offset, pos, record::VARCHAR AS record,
    CAST(len(list_distinct(json_keys(record))) AS INT) AS n_fields
FROM (
    SELECT proxy_wallet AS trader, 'leaderboard_pages' AS feed, page_offset, pos, record
    FROM ({sql.with_records(_OVERALL_LEADERBOARD, "leaderboard_pages", "placed.request_key")})
    UNION ALL SELECT trader, 'trade_pages', page_offset, pos, {sql.record_without(PROFILE_FIELDS)}
    FROM ({sql.with_records(TRADE_HISTORY_INGEST, "trade_pages")})
    UNION ALL SELECT trader, 'position_pages', page_offset, pos, record
    FROM ({sql.with_records(DEDUP_CLOSED_POSITIONS, "position_pages")})
    UNION ALL SELECT request_key, 'pnl_responses', NULL, pos, record
    FROM ({sql.elements(sql.latest_responses("pnl_responses"))})
)
WHERE trader <> '' AND json_type(record) = 'OBJECT'
"""

LEADERBOARD_RECONCILIATION = f"""
SELECT proxy_wallet, board_rank, pnl AS board_pnl, vol AS board_vol,
    series_pnl, positions_pnl, trades_vol, series_pnl - pnl AS series_gap,
    positions_pnl - pnl AS positions_gap, trades_vol / nullif(vol, 0) AS vol_coverage
FROM (SELECT *, proxy_wallet AS trader FROM ({_OVERALL_LEADERBOARD}))
LEFT JOIN (
    SELECT trader, last(pnl_value ORDER BY epoch_s, pos) AS series_pnl FROM ({sql.PNL_RECORDS})
    WHERE epoch_s IS NOT NULL AND pnl_value IS NOT NULL GROUP BY ALL
) USING (trader)
LEFT JOIN (
    SELECT trader, round(sum(realized_pnl), 6) AS positions_pnl
    FROM ({DEDUP_CLOSED_POSITIONS}) GROUP BY ALL
) USING (trader)
LEFT JOIN (
    SELECT trader, round(sum(trade_size), 6) AS trades_vol
    FROM ({TRADE_HISTORY_INGEST}) GROUP BY ALL
) USING (trader)
"""
