"""Parse stored API responses and select the latest usable response for each request."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslens.functions.json_text import (
    STRING_MAP_TYPE,
    split_json_array,
    is_json,
    parse_first_object,
    parse_objects,
    drop_json_keys,
)
from oddslens.functions.text import is_blank
from oddslens.operators.selection import first_per_key, stack, with_pushdown_barrier
from oddslens.sources.feeds import Feed
from oddslens.sources.tables import write_report

HTTP_OK = 200
EXTRA_FIELDS_COLUMN = "extra_fields"
RECORD_COLUMN = "record"


class IngestResult(NamedTuple):
    """Decoded rows, along with the required requests that have no usable response."""

    rows: DataFrame
    unanswered: DataFrame


def decode(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse `body` into a `records` array of string-field structs, null for unusable responses.

    `body` is retained only for unusable responses.
    """
    decoded_df = with_pushdown_barrier(responses, "records", _parse_body(feed))
    return decoded_df.withColumn("body", F.when(F.isnull("records"), F.col("body")))


def filter_usable_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return successful responses whose body matches the feed's structure, unmodified."""
    return responses.filter(F.isnotnull(_parse_body(feed.outline())))


def filter_by_wallet(
    df: DataFrame, wallet: str | None, column: str = "request_key"
) -> DataFrame:
    """Filter to one wallet, or return all rows if `wallet` is None. Reject an empty string."""
    if wallet == "":
        raise ValueError("the wallet must not be empty")
    return df if wallet is None else df.filter(F.col(column) == wallet)


def _parse_body(feed: Feed) -> Column:
    body = F.col("body")
    if feed.keeps_unlisted:
        records = _parse_with_extra_fields(body, feed)
    else:
        parse = parse_first_object if feed.single_record else parse_objects
        records = parse(body, _record_schema(feed))
    # Rename fields to their column names to disambiguate JSON keys that differ only in case.
    columns = [field.column for field in feed.fields] + [
        EXTRA_FIELDS_COLUMN
    ] * feed.keeps_unlisted
    records = records.cast(f"array<{_string_struct_ddl(columns)}>")
    if feed.keeps_text:
        records = F.zip_with(
            records,
            F.from_json(body, "array<string>"),
            lambda record, raw_json: record.withField(
                RECORD_COLUMN, drop_json_keys(raw_json, feed.discarded)
            ),
        )
    return F.when(F.col("http_status") == HTTP_OK, records)


def _record_schema(feed: Feed) -> str:
    return _string_struct_ddl([field.json_name for field in feed.fields])


def _string_struct_ddl(names: Sequence[str]) -> str:
    escaped = (name.replace("`", "``") for name in names)
    return f"struct<{','.join(f'`{name}`:string' for name in escaped)}>"


def _parse_with_extra_fields(body: Column, feed: Feed) -> Column:
    """Parse records as maps to extract declared fields and detect extra fields in one pass.

    Only records with extra fields are reparsed, since a string map loses the JSON value types.
    """
    declared_keys = [field.json_name for field in feed.fields]
    known_keys = [*declared_keys, *feed.discarded]
    known_keys_col = F.lit(known_keys)

    def needs_reparse(fields: Column) -> Column:
        return F.size(F.array_intersect(F.map_keys(fields), known_keys_col)) < F.size(
            fields
        )

    def build_record(fields: Column, raw_json: Column) -> Column:
        extra_json = F.when(
            F.size(F.array_except(F.map_keys(fields), known_keys_col)) > 0, raw_json
        )
        reparsed = F.from_json(raw_json, _record_schema(feed))
        declared_cols = [fields[name].alias(name) for name in declared_keys]
        return F.when(
            needs_reparse(fields),
            reparsed.withField(
                EXTRA_FIELDS_COLUMN, drop_json_keys(extra_json, known_keys)
            ),
        ).when(
            F.isnotnull(fields),
            F.struct(*declared_cols, F.lit(None).alias(EXTRA_FIELDS_COLUMN)),
        )

    def build_records(maps: Column) -> Column:
        raw_records = F.when(
            F.exists(maps, needs_reparse), F.from_json(body, "array<string>")
        )
        return F.zip_with(maps, raw_records.otherwise(F.array()), build_record)

    return F.get(
        F.transform(F.array(parse_objects(body, STRING_MAP_TYPE)), build_records), 0
    )


def get_latest_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return each request's latest usable response, or else its last attempt with null `records`.

    Bodies are parsed once, before the shuffle, so only the feed's fields are shuffled.
    """
    return _select_latest_usable(decode(responses, feed), feed)


def get_latest_raw_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Explode the latest usable responses into request keys, `pos` and the raw JSON `record`."""
    elements = F.when(F.col("http_status") == HTTP_OK, split_json_array(F.col("body")))
    latest_df = _select_latest_usable(
        with_pushdown_barrier(responses, "records", elements), feed
    )
    return latest_df.select(
        *feed.request, F.posexplode("records").alias("pos", RECORD_COLUMN)
    )


def _select_latest_usable(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    order_by = [F.isnull("records"), F.desc("response_id")]
    return first_per_key(decoded_df.drop("body"), feed.request, order_by)


def record_columns(record: Column, feed: Feed) -> list[Column]:
    """Return the typed columns of a decoded record."""
    passthrough_flags = {
        EXTRA_FIELDS_COLUMN: feed.keeps_unlisted,
        RECORD_COLUMN: feed.keeps_text,
    }
    return [
        *[field.read(record).alias(field.column) for field in feed.fields],
        *[
            record[name].alias(name)
            for name, enabled in passthrough_flags.items()
            if enabled
        ],
    ]


def explode_records(
    decoded_df: DataFrame, feed: Feed, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record with `keep_cols`, its index `pos` in the body, and its fields."""
    records_df = decoded_df.select(
        *keep_cols, F.posexplode("records").alias("pos", "record")
    )
    return records_df.select(*keep_cols, "pos", *record_columns(F.col("record"), feed))


def request_columns(feed: Feed) -> list[Column]:
    """Return `(feed, request_key, page_offset)`, which identifies a request across all feeds."""
    offset = F.col("page_offset") if feed.paged else F.lit(None).cast("long")
    return [
        F.lit(feed.table).alias("feed"),
        F.col("request_key"),
        offset.alias("page_offset"),
    ]


def unanswered(latest_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the requests from `get_latest_responses` with only failed or malformed attempts."""
    return latest_df.filter(F.isnull("records")).select(
        *request_columns(feed),
        F.col("response_id").alias("last_response_id"),
        F.col("http_status").alias("last_http_status"),
    )


def write_failed_requests(
    output_dir: str, *results: IngestResult, name: str = "unanswered_requests"
) -> None:
    """Write a report of the requests with no usable response so they can be retried."""
    write_report(
        stack([result.unanswered for result in results]), f"{output_dir}/{name}"
    )


def validate_responses(decoded_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each decoded response with its failure `reason` and `body`, both null if usable."""
    body = F.col("body")
    reason = (
        F.when(F.col("http_status") != HTTP_OK, "http_error")
        .when(is_blank(body), "no_body")
        .when(is_json(body), "wrong_shape")
        .otherwise("malformed")
    )
    return decoded_df.select(
        *request_columns(feed),
        "response_id",
        "fetched_at",
        "http_status",
        F.when(F.isnull("records"), reason).alias("reason"),
        "body",
    )
