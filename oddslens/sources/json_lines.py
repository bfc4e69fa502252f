"""Reader for JSON Lines response logs, in which a crash or a full disk may have corrupted lines.

An invalid line does not affect the others: it is quarantined unchanged, along with its source file
and the rejection reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddslens.functions.json_text import is_json, parse_object
from oddslens.functions.numbers import parse_int, parse_long, parse_number
from oddslens.functions.times import from_epoch, parse_time
from oddslens.operators.selection import with_pushdown_barrier
from oddslens.sources.storage import materialize_as_parquet
from oddslens.sources.tables import SCHEMAS, write_report

_PARSERS_BY_TYPE = {
    "string": lambda text: text,
    "int": parse_int,
    "bigint": parse_long,
    "timestamp": lambda text: F.coalesce(
        parse_time(text), from_epoch(parse_number(text))
    ),
}
# Needed to order a response, match it to its request and check whether it succeeded.
_REQUIRED_FIELDS = ("response_id", "request_key", "page_offset", "http_status")


class ResponseLog(NamedTuple):
    """Valid lines parsed into an input table, and `(file, reason, line)` for each invalid line."""

    responses: DataFrame
    broken: DataFrame


def read_log(spark: SparkSession, path: str, table_name: str) -> ResponseLog:
    """Parse and materialize the logs for `table_name`, ignoring blank lines and unknown fields.

    A line is rejected as `malformed` unless it is exactly one JSON value; Spark's built-in reader
    would keep only the first of two responses that are missing the newline between them. The other
    reasons are `wrong_shape` if the value is not an object, `bad_value` if a field cannot be parsed
    as its column type, and `incomplete` if the ID, request or status is missing. The body may be
    either a string or raw JSON.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    lines_df = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )
    string_schema = (
        f"struct<{', '.join(f'{column}: string' for column in schema.names)}>"
    )
    parsed_df = with_pushdown_barrier(
        lines_df, "sent", parse_object(F.col("line"), string_schema)
    )

    raw = F.col("sent")
    typed = {
        c.name: _PARSERS_BY_TYPE[c.dataType.simpleString()](raw[c.name]) for c in schema
    }
    reason = (
        F.when(
            F.isnull(raw),
            F.when(is_json(F.col("line")), "wrong_shape").otherwise("malformed"),
        )
        .when(
            _any_true([F.isnotnull(raw[c]) & F.isnull(typed[c]) for c in typed]),
            "bad_value",
        )
        .when(
            _any_true([F.isnull(raw[c]) for c in typed if c in _REQUIRED_FIELDS]),
            "incomplete",
        )
    )
    error_details = F.when(
        F.isnotnull("reason"), F.struct("file", "reason", "line")
    ).alias("fault")
    values = [value.alias(column) for column, value in typed.items()]
    validated_df = materialize_as_parquet(
        parsed_df.withColumn("reason", reason).select(*values, error_details)
    )
    return ResponseLog(
        validated_df.filter(F.isnull("fault")).drop("fault"),
        validated_df.filter(F.isnotnull("fault")).select("fault.*"),
    )


def load_log(
    spark: SparkSession, path: str, table_name: str, report_dir: str
) -> DataFrame:
    """Return the valid responses from `read_log`.

    Invalid lines are written to `<table_name>_broken_lines` under `report_dir`.
    """
    log = read_log(spark, path, table_name)
    write_report(log.broken, f"{report_dir}/{table_name}_broken_lines")
    return log.responses


def _any_true(conditions: list[Column]) -> Column:
    return F.greatest(*conditions)
