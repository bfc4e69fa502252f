"""Flatten a feed into a table with one typed column per payload field, using the API's names."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from oddslens.sources.discovery import CONVERTERS, make_unique_names, infer_field_types
from oddslens.sources.feeds import Feed, Field
from oddslens.sources.responses import IngestResult, get_latest_responses, unanswered
from oddslens.sources.storage import materialize

# Fields that are always parsed as numbers, even when the API returns them as strings.
NUMERIC_FIELDS = {
    "timestamp": "bigint",
    "t": "bigint",
    "outcomeIndex": "bigint",
    "size": "double",
    "price": "double",
    "realizedPnl": "double",
    "pnl_value": "double",
}

ORIGIN_COLUMN = "_origin"
# Column metadata key that stores the original JSON field name.
_JSON_NAME_KEY = "json_name"
_FIELD_STATS_SCHEMA = """array<struct<field: string, data_type: string, n_rows: bigint, n_filled: bigint,
    min_value: double, max_value: double, mean_value: double>>"""


def build_feed_table(responses: DataFrame, feed: Feed) -> IngestResult:
    """Return one row per object in each request's latest valid response, including duplicates.

    `_origin` holds the requested wallet, the `response_id` and the array index `pos`. All other
    columns are payload fields. Names that differ only in case are numbered, and the column metadata
    always stores the original name. Missing values and type mismatches become null.
    """
    field_types = infer_field_types(responses, feed)
    fields = tuple(
        Field(name, column, CONVERTERS[NUMERIC_FIELDS.get(name, field_types[name])])
        for name, column in zip(
            field_types, make_unique_names(field_types, [ORIGIN_COLUMN])
        )
    )
    latest_responses = materialize(
        get_latest_responses(responses, replace(feed.only(), fields=fields))
    )
    records = latest_responses.select(
        "*", F.posexplode("records").alias("pos", "record")
    )
    origin = F.struct(F.col("request_key").alias("trader"), "response_id", "pos").alias(
        ORIGIN_COLUMN
    )
    field_columns = [
        field.read(F.col("record")).alias(
            field.column, metadata={_JSON_NAME_KEY: field.json_name}
        )
        for field in fields
    ]
    rows = records.filter(F.isnotnull("record")).select(origin, *field_columns)
    return IngestResult(rows, unanswered(latest_responses, feed))


def describe_fields(table: DataFrame) -> DataFrame:
    """Profile each field from `build_feed_table`: type, row and non-null counts, min, max and mean."""

    def build_field_stats(field: StructField, values: Column) -> Column:
        numeric_values = (
            values
            if isinstance(field.dataType, NumericType)
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(field.metadata[_JSON_NAME_KEY]),
            F.lit(field.dataType.simpleString()),
            F.count("*"),
            F.count(values),
            *[
                agg_func(numeric_values).cast("double")
                for agg_func in (F.min, F.max, F.avg)
            ],
        )

    aliases = [f"column_{i}" for i in range(len(table.columns))]
    field_stats = [
        build_field_stats(field, F.col(alias))
        for field, alias in zip(table.schema, aliases)
        if _JSON_NAME_KEY in field.metadata
    ]
    aggregated = table.toDF(*aliases).agg(
        F.array(*field_stats).cast(_FIELD_STATS_SCHEMA).alias("fields")
    )
    return aggregated.select(F.inline("fields"))
