"""Shared DuckDB expressions, subqueries and CTEs for the `*_sql` modules.

These define expected results and favor clarity over scalability. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from oddslens.functions.numbers import parse_number
from oddslens.functions.text import parse_flag
from oddslens.functions.times import year_start_epoch
from oddslens.sources.feeds import MARKET_FIELDS, Feed


def number(expr: str) -> str:
    """Parse a string expression as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def iso_time(expr: str) -> str:
    """Parse an ISO 8601 string expression as a timestamp."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    with_tz = rf"""CASE WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {expr}
        WHEN regexp_full_match({expr}, '{pattern}') THEN {expr} || 'Z' END"""
    return utc(f"try_cast({with_tz} AS TIMESTAMPTZ)")


def utc(expr: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def at_epoch(seconds: str) -> str:
    """Convert epoch seconds to a timestamp."""
    return f"make_timestamp(CAST(({seconds}) * 1000000 AS BIGINT))"


def text_field(name: str) -> str:
    """Extract a field from the JSON column `record` as a string."""
    return f"json_extract_string(record, '$.{name}')"


def number_field(name: str) -> str:
    """Extract a field from the JSON column `record` as a number."""
    return number(text_field(name))


def record_without(names: Iterable[str]) -> str:
    """Serialize the JSON column `record` without the given fields; null if it is not an object."""
    remaining = f"json_merge_patch(record, '{json.dumps(dict.fromkeys(names))}')"
    return f"CASE WHEN json_type(record) = 'OBJECT' THEN {remaining}::VARCHAR END"


def extra_fields(feed: Feed) -> str:
    """Collect the fields of the JSON column `record` that the feed does not declare."""
    known_fields = [*[field.json_name for field in feed.fields], *feed.discarded]
    return f"nullif({record_without(known_fields)}, '{{}}') AS extra_fields"


def usable_responses(table: str, allow_objects: bool = False) -> str:
    """Select successful responses whose body is a JSON array or, optionally, an object."""
    json_types = "'ARRAY', 'OBJECT'" if allow_objects else "'ARRAY'"
    return f"""SELECT * FROM {table}
        WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) IN ({json_types})"""


def latest_pages(table: str) -> str:
    """Select the latest usable response per request key and page offset."""
    return f"""{usable_responses(table)}
        QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key, page_offset)"""


def latest_responses(table: str, allow_objects: bool = False) -> str:
    """Select the latest usable response per request key."""
    return f"""{usable_responses(table, allow_objects)}
        QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)"""


def elements(responses: str) -> str:
    """Explode each response body into one row per array element, as `record` at index `pos`."""
    items = "json_extract(try_cast(body AS JSON), '$[*]')"
    return f"""SELECT * EXCLUDE (body), unnest({items}) AS record,
        CAST(generate_subscripts({items}, 1) - 1 AS INT) AS pos FROM ({responses})"""


def with_records(query: str, table: str, key: str = "trader") -> str:
    """Join each row to its `record` in a table's latest pages on key, page offset and position."""
    return f"""SELECT placed.*, record FROM ({query}) placed JOIN ({elements(latest_pages(table))}) e
        ON e.request_key = {key} AND e.page_offset = placed.page_offset AND e.pos = placed.pos"""


def first_records(responses: str) -> str:
    """Add each response's first value as `record`, and a `found` flag set if it is non-empty."""
    return f"""SELECT *, coalesce(len(json_keys(record)) > 0, false) AS found
        FROM (SELECT *, try_cast(body AS JSON) AS parsed,
              CASE WHEN json_type(parsed) = 'ARRAY' THEN parsed -> '$[0]' ELSE parsed END AS record
              FROM ({responses}))"""


def trade_records(responses: str) -> str:
    """Parse response pages into typed trade rows."""
    return f"""SELECT response_id, pos, request_key AS trader, page_offset,
        {text_field("transactionHash")} AS transaction_hash,
        {text_field("proxyWallet")} AS proxy_wallet, {text_field("conditionId")} AS condition_id,
        {at_epoch(number_field("timestamp"))} AS datetime_utc, {number_field("size")} AS trade_size,
        {text_field("side")} AS side, {text_field("asset")} AS asset,
        CAST({number_field("outcomeIndex")} AS INT) AS outcome_index,
        {number_field("price")} AS price, {text_field("title")} AS title
        FROM ({elements(responses)})"""


def position_records(responses: str) -> str:
    """Parse response pages into typed closed positions, keeping the raw amount in `as_sent`."""
    return f"""SELECT request_key AS trader, page_offset, pos,
        {text_field("conditionId")} AS condition_id, {text_field("asset")} AS asset,
        CAST({number_field("outcomeIndex")} AS INT) AS outcome_index,
        {at_epoch(number_field("timestamp"))} AS datetime_utc,
        {number_field("realizedPnl")} AS realized_pnl, {text_field("realizedPnl")} AS as_sent
        FROM ({elements(responses)})"""


def terminal_pages(table: str, cutoff_year: int) -> str:
    """Select the pages that are empty or contain a record from before `cutoff_year`."""
    return f"""SELECT request_key, page_offset FROM ({latest_pages(table)})
        WHERE json_array_length(try_cast(body AS JSON)) = 0
        UNION SELECT request_key, page_offset FROM ({elements(latest_pages(table))})
        WHERE {number_field("timestamp")} < {year_start_epoch(cutoff_year)}"""


def paginated_pages(table: str, cutoff_year: int, max_offset: int) -> str:
    """Select each key's pages up to and including its first terminal page or `max_offset`."""
    return f"""SELECT p.* FROM ({latest_pages(table)}) p ANTI JOIN ({terminal_pages(table, cutoff_year)}) s
        ON s.request_key = p.request_key AND s.page_offset < p.page_offset
        WHERE p.page_offset <= {max_offset}"""


def pagination_cte(cutoff_year: int | None) -> str:
    """Build the `walked` CTE: trades with `break_pos`, the index of their page's first duplicate.

    Without a cutoff year, no pagination limits apply and all records are read.
    """
    source = f"({trade_records(latest_pages('trade_pages'))})"
    if cutoff_year:
        pages = paginated_pages("trade_pages", cutoff_year, 10_000)
        source = f"({trade_records(pages)}) WHERE year(datetime_utc) >= {cutoff_year}"
    return f"""recent AS MATERIALIZED (
        SELECT *, dense_rank() OVER (PARTITION BY trader ORDER BY page_offset) AS page,
            coalesce('#' || transaction_hash, '') AS hash,
            row_number() OVER (PARTITION BY trader, page_offset, transaction_hash
                               ORDER BY pos) AS nth
        FROM {source}
    ), listed AS MATERIALIZED (
        SELECT trader, page, list({{'pos': pos, 'hash': hash, 'nth': nth}}) AS items
        FROM recent GROUP BY ALL
    ), walk AS (
        SELECT DISTINCT trader, 0::BIGINT AS page, NULL::INT AS break_pos, []::VARCHAR[] AS seen
        FROM listed
        UNION ALL
        SELECT trader, page, cut, seen || [i.hash FOR i IN items IF cut IS NULL OR i.pos < cut]
        FROM (SELECT l.*, w.seen,
                  list_min([i.pos FOR i IN items
                            IF i.nth > 1 OR list_contains(seen, i.hash)]) AS cut
              FROM walk w JOIN listed l ON l.trader = w.trader AND l.page = w.page + 1)
    ), walked AS (SELECT recent.*, break_pos FROM recent JOIN walk USING (trader, page))"""


def leaderboard_entries(max_entries: int | None) -> str:
    """Select the first entry per leaderboard and wallet, in whole pages until `max_entries`."""
    pages = f"""SELECT * FROM ({latest_pages("leaderboard_pages")})
        QUALIFY NOT bool_or(json_array_length(try_cast(body AS JSON)) = 0)
            OVER (PARTITION BY request_key ORDER BY page_offset)"""
    entries = f"""SELECT * FROM (SELECT request_key, page_offset, pos,
        CAST({number_field("rank")} AS BIGINT) AS board_rank,
        {text_field("proxyWallet")} AS proxy_wallet,
        {number_field("pnl")} AS pnl, {number_field("vol")} AS vol FROM ({elements(pages)}))
        QUALIFY row_number() OVER (PARTITION BY request_key, proxy_wallet
                                   ORDER BY page_offset, pos) = 1"""
    if max_entries is None:
        return entries
    return f"""SELECT * FROM ({entries})
        QUALIFY rank() OVER (PARTITION BY request_key ORDER BY page_offset) <= {max_entries}"""


def extract_tag_labels(n_tags: int) -> str:
    """Extract the first `n_tags` tag labels from the JSON event in `record`."""
    labels = (
        "[json_extract_string(t, '$.label') FOR t IN json_extract(record, '$.tags[*]')]"
    )
    return f"coalesce(({labels})[1:{n_tags}], [])"


def truncate_at_blank(labels: str) -> str:
    """Truncate a label list at its first null or empty label."""
    blank_index = f"list_position([coalesce(l, '') FOR l IN {labels}] || [''], '')"
    return f"({labels})[1:{blank_index} - 1]"


def _market_field(json_name: str, converter: object) -> str:
    if converter is parse_number:
        return number_field(json_name)
    if converter is parse_flag:
        return f"CASE {text_field(json_name)} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return text_field(json_name)


MARKET_RECORDS = f"""SELECT request_key AS condition_id,
    {", ".join(f"{_market_field(f.json_name, f.convert)} AS {f.column}" for f in MARKET_FIELDS)},
    nullif({text_field("events[0].id")}, '') AS event_id, {utc("fetched_at")} AS updated_at
    FROM ({first_records(latest_responses("market_responses", True))}) WHERE found"""

PNL_RECORDS = f"""SELECT request_key AS trader, pos, CAST({number_field("t")} AS BIGINT) AS epoch_s,
    {at_epoch("epoch_s")} AS datetime_utc, {number_field("pnl_value")} AS pnl_value
    FROM ({elements(latest_responses("pnl_responses"))})"""

TYPED_TRADES = f"""SELECT * REPLACE ({iso_time("datetime_utc")} AS datetime_utc,
    {number("trade_size")} AS trade_size) FROM trades"""

VALID_TRADES_CTE = f"""valid AS (
    SELECT * REPLACE (coalesce(trade_size, 0) AS trade_size), CAST(datetime_utc AS DATE) AS date_utc
    FROM ({TYPED_TRADES})
    WHERE proxy_wallet <> '' AND condition_id <> '' AND datetime_utc IS NOT NULL
)"""

CLOSED_POSITIONS_CTE = f"""settled AS (
    SELECT * REPLACE ({number("realized_pnl")} AS realized_pnl), {at_epoch("epoch_s")} AS closed_at
    FROM (SELECT DISTINCT * FROM closed_positions
          WHERE epoch_s IS NOT NULL AND {number("realized_pnl")} IS NOT NULL)
)"""

WALLET_PNL_CTE = """results AS (
    SELECT proxy_wallet, count(*) AS n_positions, round(sum(realized_pnl), 6) AS realized_pnl,
        avg(CAST(realized_pnl > 0 AS INT)) AS win_rate
    FROM settled GROUP BY ALL
), leaders AS (SELECT * FROM results ORDER BY realized_pnl DESC, proxy_wallet LIMIT 100)"""

PNL_READINGS_CTE = """readings AS (
    SELECT * FROM pnl_points WHERE epoch_s IS NOT NULL AND isfinite(pnl_value)
    QUALIFY row_number() OVER (PARTITION BY trader, epoch_s ORDER BY point_id DESC) = 1
)"""

MARKET_TAGS_CTE = f"""bridge AS (
    SELECT DISTINCT condition_id, tag, list_position(labels, tag) AS tag_position
    FROM (SELECT *, unnest(labels) AS tag
          FROM (SELECT condition_id, {truncate_at_blank("[t.label FOR t IN tags[1:6]]")} AS labels
                FROM markets JOIN market_events ON event_id = nullif(event_refs[1].id, '')))
)"""

ACTIVITY_CTE = """activity AS (
    SELECT proxy_wallet, count(*) AS n_trades, count(DISTINCT condition_id) AS n_markets,
        count(DISTINCT date_utc) AS active_days,
        min(datetime_utc) AS first_trade_dt, max(datetime_utc) AS last_trade_dt,
        n_trades / active_days AS trades_per_active_day, median(gap) AS median_intertrade_s,
        active_days / (max(date_utc) - min(date_utc) + 1) AS pct_days_active,
        n_trades / n_markets AS trades_per_market
    FROM (SELECT *, (epoch_us(datetime_utc) - lag(epoch_us(datetime_utc))
              OVER (PARTITION BY proxy_wallet ORDER BY datetime_utc)) / 1e6 AS gap FROM valid)
    GROUP BY proxy_wallet
)"""

TAG_CONCENTRATION_CTE = """shares AS (
    SELECT *, round(sum(tag_size) OVER (PARTITION BY proxy_wallet), 6) AS total_size,
        tag_size / nullif(total_size, 0) AS tag_frac
    FROM (SELECT proxy_wallet, tag, round(sum(trade_size), 6) AS tag_size
          FROM valid JOIN bridge USING (condition_id) GROUP BY ALL)
), concentration AS (
    SELECT proxy_wallet, count(*) AS n_tags, min(tag) AS favourite_tag,
        first(tag ORDER BY tag_size DESC, tag) AS top_tag,
        0 - coalesce(sum(CASE WHEN tag_frac > 0 THEN tag_frac * ln(tag_frac) END), 0)
            AS tag_entropy,
        coalesce(sum(tag_frac * tag_frac), 0) AS tag_hhi
    FROM shares GROUP BY proxy_wallet
)"""

ACTIVITY_FEATURE_COLUMNS = """n_trades, n_markets, active_days, trades_per_active_day,
    median_intertrade_s, pct_days_active, trades_per_market"""
TAG_FEATURE_COLUMNS = "n_tags, tag_entropy, tag_hhi"


def unpivot_features(table: str, columns: str) -> str:
    """Unpivot the given columns into one `(..., feature, value)` row per non-null value."""
    return f"SELECT * FROM (UNPIVOT {table} ON {columns} INTO NAME feature VALUE value)"


def histogram(query: str) -> str:
    """Compute a 50-bin histogram per feature from a query of `(feature, value)` rows."""
    return f"""SELECT b.feature, bin, lo, hi, count(value) AS n FROM (
        SELECT feature, CAST(i AS INT) AS bin, low + i * ((high - low) / 50) AS lo,
            CASE WHEN i = 49 THEN high ELSE low + (i + 1) * ((high - low) / 50) END AS hi
        FROM (SELECT feature, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS padding,
                  min(value) - padding AS low, max(value) + padding AS high
              FROM ({query}) GROUP BY feature), range(50) bins(i)
    ) b LEFT JOIN ({query}) v ON v.feature = b.feature AND value >= lo AND (value < hi OR bin = 49)
    GROUP BY ALL"""
