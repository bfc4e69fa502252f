"""DuckDB reference queries for the `cutoffs` jobs."""

from oddslens.plans import inputs_sql as sql


def _collected_records_sql(year: int) -> str:
    positions = sql.position_records(
        sql.paginated_pages("position_pages", year, 100_000)
    )
    return f"""(
    WITH RECURSIVE {sql.pagination_cte(year)}, closed AS MATERIALIZED (
        SELECT * EXCLUDE (page_offset, pos) FROM ({positions}) WHERE year(datetime_utc) >= {year}
    )
    SELECT {year} AS cutoff_year, trader, kind, trade_size, realized_pnl FROM (
        SELECT 'trade' AS kind, * FROM walked
        WHERE trader <> '' AND (break_pos IS NULL OR pos < break_pos)
        UNION ALL BY NAME SELECT DISTINCT 'position' AS kind, * EXCLUDE (as_sent) FROM closed
        UNION ALL BY NAME SELECT 'garbled' AS kind, trader FROM closed
        WHERE realized_pnl IS NULL AND as_sent NOT IN ('', 'NaN')
    ))"""


CUTOFF_SENSITIVITY = f"""
SELECT cutoff_year, trader, count_if(kind = 'trade')::BIGINT AS n_trades,
    round(coalesce(sum(trade_size), 0), 6) AS total_size,
    CASE WHEN bool_and(kind <> 'garbled') THEN count_if(kind = 'position')::BIGINT END
        AS n_positions,
    CASE WHEN bool_and(kind <> 'garbled') THEN round(coalesce(sum(realized_pnl), 0), 6) END
        AS realized_pnl
FROM ({" UNION ALL ".join(map(_collected_records_sql, range(2022, 2026)))})
GROUP BY cutoff_year, trader
"""
