"""Schema inference for undeclared payload fields, so that each can become a typed column.

Bodies are parsed as VARIANT, which unlike a declared schema retains every field and distinguishes
`1` from `"1"`. Each response is reduced to its distinct field names and types before any shuffle.
The result is a `Feed`, so downstream code reads inferred fields the same way as declared ones: from
their raw text, which preserves the precision of a 70-digit ID.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.json_text import parse_variant_array
from oddslens.functions.numbers import parse_long, parse_number
from oddslens.functions.text import parse_flag
from oddslens.operators.selection import first_per_key, with_pushdown_barrier
from oddslens.session import overriding
from oddslens.sources.feeds import Feed, Field
from oddslens.sources.responses import HTTP_OK

# Maximum distinct fields per feed. More implies data values used as keys, which is not tabular.
MAX_FIELDS = 2_000

# Parser that converts a field's raw text to each type.
CONVERTERS = {
    "boolean": parse_flag,
    "bigint": parse_long,
    "double": parse_number,
    "string": None,
}

# Makes the VARIANT parser keep the last value of a duplicate key instead of failing.
LAST_OF_REPEATED_NAMES = {"spark.sql.variant.allowDuplicateKeys": "true"}

# VARIANT types each column type can hold, narrowest first. A string holds any value as JSON text.
_HELD = {
    "boolean": {"BOOLEAN"},
    "bigint": {"BIGINT"},
    "double": {"BIGINT", "DECIMAL", "DOUBLE"},
}
# Metadata columns that ingestion adds alongside a record's own fields.
_BOOKKEEPING = """
    request_key response_id trader page_offset pos seq break_pos datetime_utc board_rank pnl vol
""".split()


def infer_field_types(responses_df: DataFrame, feed: Feed) -> dict[str, str]:
    """Infer the types of top-level fields from each request's latest valid response.

    Each field gets the first of boolean, bigint, double and string that fits all its values, or
    string if all are null. Quoted numbers count as strings, and discarded fields are excluded.
    Names are case-sensitive, and a duplicate key within a record takes its last value.
    """
    # The parser reads this setting when the plan is built, not when it is executed.
    with overriding(responses_df.sparkSession, LAST_OF_REPEATED_NAMES):
        response_types_df = _get_field_types_per_response(
            responses_df.filter(F.col("http_status") == HTTP_OK), feed
        )
        latest_df = first_per_key(
            response_types_df, feed.request, [F.desc("response_id")]
        )
        field_types_df = (
            latest_df.select(F.inline("kinds"))
            .groupBy("name")
            .agg(F.collect_set("kind"))
        )
        field_rows = field_types_df.orderBy("name").take(MAX_FIELDS + 1)
    if len(field_rows) > MAX_FIELDS:
        raise ValueError(
            f"the records of {feed.table} have over {MAX_FIELDS} different fields"
        )
    return {
        name: find_common_type(types)
        for name, types in field_rows
        if name not in feed.discarded
    }


def with_inferred_fields(responses_df: DataFrame, feed: Feed) -> Feed:
    """Extend the feed with a typed, snake_case column for each undeclared response field."""
    declared_names = {field.json_name for field in feed.fields}
    types = infer_field_types(responses_df, feed)
    new_names = [name for name in types if name not in declared_names]
    reserved_names = [*_BOOKKEEPING, *(field.column for field in feed.fields)]
    columns = column_names(new_names, reserved_names)
    inferred_fields = [
        Field(name, column, CONVERTERS[types[name]])
        for name, column in zip(new_names, columns)
    ]
    return replace(feed, fields=(*feed.fields, *inferred_fields), keeps_unlisted=False)


def column_names(
    json_names: Iterable[str], reserved_names: Iterable[str]
) -> Iterator[str]:
    """Convert JSON field names to snake_case column names, applying `make_unique_names`."""
    return make_unique_names(map(_to_snake_case, json_names), reserved_names)


def make_unique_names(
    names: Iterable[str], reserved_names: Iterable[str]
) -> Iterator[str]:
    """Yield the names, adding a numeric suffix on collision. Case-insensitive, like Spark."""
    used_names = {_normalize_case(name) for name in reserved_names}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            c for c in candidates if c and _normalize_case(c) not in used_names
        )
        used_names.add(_normalize_case(unique_name))
        yield unique_name


def get_variant_type(value: Column) -> Column:
    """Return a VARIANT value's type name, such as `BIGINT`, `OBJECT`, or `VOID` for JSON null."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def find_common_type(variant_types: Iterable[str]) -> str:
    """Return the first of boolean, bigint, double and string that fits all the VARIANT types."""
    observed = set(variant_types) - {"VOID"}
    return next(
        (name for name, allowed in _HELD.items() if observed and observed <= allowed),
        "string",
    )


def _get_field_types_per_response(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct `(name, kind)` field pairs of each response whose body is an array."""

    def get_field_types(schema: Column) -> Column:
        sample_record = F.get("elements", F.array_position("shapes", schema) - 1)
        return F.transform(
            F.map_entries(sample_record.cast("map<string,variant>")), describe_field
        )

    def describe_field(field: Column) -> Column:
        return F.struct(
            field["key"].alias("name"), get_variant_type(field["value"]).alias("kind")
        )

    arrays_df = with_pushdown_barrier(
        responses_df, "elements", parse_variant_array(F.col("body"))
    )
    schemas = F.transform("elements", F.schema_of_variant)
    schemas_df = with_pushdown_barrier(
        arrays_df.filter(F.isnotnull("elements")), "shapes", schemas
    )
    # Most records in a response share a schema, so inspect only one record per distinct schema.
    object_schemas = F.filter(
        F.array_distinct("shapes"), lambda schema: schema.startswith("OBJECT")
    )
    field_types = F.array_distinct(
        F.flatten(F.transform(object_schemas, get_field_types))
    )
    return schemas_df.select(*feed.request, "response_id", field_types.alias("kinds"))


def _to_snake_case(name: str) -> str:
    words = re.findall(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])", name)
    return "_".join(words).lower() or "field"


def _normalize_case(name: str) -> str:
    return name.upper().casefold()
