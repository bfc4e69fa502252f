"""DuckDB reference queries for the jobs in `market_steps`."""

from oddslens.plans import inputs_sql as sql

_LABELS = sql.truncate_at_blank("coalesce([t.label FOR t IN tags[1:6]], [])")
_TAG_COLUMNS = ", ".join(f"labels[{i}] AS tag_{i}" for i in range(1, 7))

DISTINCT_MARKETS = "SELECT DISTINCT condition_id FROM trades WHERE condition_id <> ''"

FIRST_RECORD = f"""
SELECT request_key AS condition_id, response_id, found, {sql.text_field("id")} AS market_id
FROM ({sql.first_records(sql.usable_responses("market_responses", True))})
"""

SCAN_MARKETS = f"SELECT * EXCLUDE (updated_at) FROM ({sql.MARKET_RECORDS})"

MARKET_FIELDS = f"SELECT * EXCLUDE (condition_id, event_id) FROM ({SCAN_MARKETS})"

SCAN_EVENTS = f"""
SELECT request_key AS event_id, {sql.text_field("category")} AS category,
    {sql.text_field("subcategory")} AS subcategory, {sql.extract_tag_labels(-1)} AS labels
FROM ({sql.first_records(sql.latest_responses("event_responses", True))}) WHERE found
"""

LOOKUP_MARKETS = f"""
SELECT * EXCLUDE (updated_at), updated_at IS NULL AS missing
FROM ({DISTINCT_MARKETS}) LEFT JOIN ({sql.MARKET_RECORDS}) USING (condition_id)
"""

FIRST_EVENT_ID = (
    "SELECT condition_id, nullif(event_refs[1].id, '') AS event_id FROM markets"
)

LABELS_UNTIL_BLANK = f"SELECT event_id, {_LABELS} AS labels FROM market_events"

LOOKUP_EVENTS = f"""
SELECT event_id, condition_id, category AS event_category, subcategory AS event_subcategory, labels
FROM ({FIRST_EVENT_ID})
LEFT JOIN (SELECT *, {_LABELS} AS labels FROM market_events) USING (event_id)
"""

TAGS_WIDE = f"SELECT * EXCLUDE (labels), {_TAG_COLUMNS} FROM ({LOOKUP_EVENTS})"

TAG_COLUMNS = f"SELECT condition_id, {_TAG_COLUMNS} FROM ({LOOKUP_EVENTS})"

TAGS_LONG = f"""
SELECT condition_id, labels[i] AS tag, CAST(i AS INT) AS tag_position
FROM ({LOOKUP_EVENTS}), range(1, 7) positions(i)
"""

NONBLANK_TAGS = f"SELECT * FROM ({TAGS_LONG}) WHERE tag <> ''"

DISTINCT_MARKET_TAGS = f"WITH {sql.MARKET_TAGS_CTE} SELECT * FROM bridge"

WRITE_CSV = TAG_COLUMNS
