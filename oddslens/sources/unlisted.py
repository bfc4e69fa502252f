"""Expand the `extra_fields` JSON object into typed columns, including nested objects and arrays.

Long-lived append tables need a fixed schema, so undeclared fields are stored as JSON. This module
expands them into columns at read time, without reprocessing the raw responses.

The JSON is parsed as VARIANT and its schema is inferred one nesting level at a time. Only the
distinct keys and types of each level are shuffled. `schema_of_variant_agg` would need just one
pass, but it holds the whole schema in a single task, and that schema grows without bound for
objects keyed by wallet or date.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from oddslens.operators.selection import with_pushdown_barrier
from oddslens.session import overriding
from oddslens.sources.discovery import (
    LAST_OF_REPEATED_NAMES,
    MAX_FIELDS,
    column_names,
    get_variant_type,
    find_common_type,
)
from oddslens.sources.responses import EXTRA_FIELDS_COLUMN
from oddslens.sources.storage import materialize, materialize_as_parquet

# A nested object with more distinct keys than this is inferred as a map instead of a struct.
MAX_MEMBERS = 200
# Values nested deeper than this remain JSON strings.
MAX_DEPTH = 6

# Placeholder key for array elements during schema inference.
_ELEMENT = ""


@dataclass
class _InferredSchema:
    """The value types observed at one JSON path, and the child schemas inferred so far."""

    kinds: frozenset[str]
    inner: dict[str, _InferredSchema] = field(default_factory=dict)
    is_map: bool = False

    @property
    def is_container(self) -> bool:
        return self.kinds in ({"OBJECT"}, {"ARRAY"})

    def members(self) -> StructType:
        return StructType(
            [StructField(name, child.data_type()) for name, child in self.inner.items()]
        )

    def data_type(self) -> DataType:
        if self.is_map:
            return MapType(StringType(), StringType())
        if not self.inner:
            return DataType.fromDDL(find_common_type(self.kinds))
        if self.kinds == {"ARRAY"}:
            return ArrayType(self.inner[_ELEMENT].data_type())
        return self.members()


def format_unlisted_fields(rows: DataFrame, unlisted: str) -> DataFrame:
    """Apply the `unlisted` option: `json` leaves `extra_fields` as is, `columns` expands it."""
    if unlisted not in ("json", "columns"):
        raise ValueError(f"unlisted is 'json' or 'columns', not {unlisted!r}")
    return (
        expand_extra_fields(materialize_as_parquet(rows))
        if unlisted == "columns"
        else rows
    )


def expand_extra_fields(rows: DataFrame) -> DataFrame:
    """Replace `extra_fields` with one column per field, appended after the existing columns.

    Each field gets the first of boolean, bigint, double and string that fits all values at its
    path. If the values are all objects or all arrays, it becomes a struct or an array, typed
    recursively. Mixed values remain JSON strings. Names are converted to snake case and numbered
    on collision.

    The input is scanned once per nesting level and once for the result, so materialize it first.
    """
    raw_schema = _infer_schema(
        rows.select(F.col(EXTRA_FIELDS_COLUMN).alias("text")).dropna()
    ).members()
    base_df = rows.drop(EXTRA_FIELDS_COLUMN)
    if not raw_schema.fields:
        return base_df
    output_schema = _deduplicate_field_names(raw_schema, base_df.columns)
    parsed_df = with_pushdown_barrier(
        rows,
        EXTRA_FIELDS_COLUMN,
        F.from_json(EXTRA_FIELDS_COLUMN, raw_schema).cast(output_schema),
    )
    return parsed_df.select("*", f"{EXTRA_FIELDS_COLUMN}.*").drop(
        parsed_df[EXTRA_FIELDS_COLUMN]
    )


def _infer_schema(texts: DataFrame) -> _InferredSchema:
    """Infer the schema of JSON objects. The `parent` column is an index into `containers`."""
    spark = texts.sparkSession
    root = _InferredSchema(frozenset({"OBJECT"}))
    n_fields = 0
    with overriding(spark, LAST_OF_REPEATED_NAMES):
        containers = [root]
        values_df = texts.select(
            F.lit(0).alias("parent"), F.try_parse_json("text").alias("value")
        )
        for depth in range(MAX_DEPTH):
            entries_df = _explode_json(values_df)
            distinct_types = F.collect_set(get_variant_type(F.col("value")))
            field_types_df = entries_df.groupBy("parent", "key").agg(distinct_types)
            if depth:
                field_types_df = materialize(field_types_df)
                map_parents = _find_map_parents(field_types_df)
                for parent in map_parents:
                    containers[parent].is_map = True
                field_types_df = field_types_df.filter(
                    ~F.col("parent").isin(map_parents)
                )
            field_rows = field_types_df.orderBy("key").take(MAX_FIELDS + 1)
            if (n_fields := n_fields + len(field_rows)) > MAX_FIELDS:
                raise ValueError(
                    f"the records have over {MAX_FIELDS} different unlisted fields"
                )

            next_level = {}
            for parent, key, observed_types in field_rows:
                child = containers[parent].inner[key] = _InferredSchema(
                    frozenset(observed_types) - {"VOID"}
                )
                if child.is_container:
                    next_level[parent, key] = child
            if not next_level:
                break
            containers, values_df = list(next_level.values()), _select_values_at_paths(
                entries_df, next_level
            )
    return root


def _explode_json(values_df: DataFrame) -> DataFrame:
    """Return a `(parent, key, value)` row for each object member and array element."""
    members = F.map_entries(F.try_variant_get("value", "$", "map<string,variant>"))
    elements = F.transform(
        F.try_variant_get("value", "$", "array<variant>"),
        lambda value: F.struct(F.lit(_ELEMENT).alias("key"), value.alias("value")),
    )
    return values_df.select("parent", F.inline(F.coalesce(members, elements)))


def _find_map_parents(field_types_df: DataFrame) -> list[int]:
    """Return the IDs of parents with enough keys to be typed as maps (at most `MAX_FIELDS` IDs)."""
    high_cardinality_df = (
        field_types_df.groupBy("parent").count().filter(F.col("count") > MAX_MEMBERS)
    )
    return [row.parent for row in high_cardinality_df.collect()]


def _select_values_at_paths(
    entries_df: DataFrame, paths: Iterable[tuple[int, str]]
) -> DataFrame:
    """Select the values at up to `MAX_FIELDS` paths, using each path's index as `parent`."""
    paths_df = entries_df.sparkSession.createDataFrame(
        [(*path, index) for index, path in enumerate(paths)],
        "parent int, key string, number int",
    )
    matched_df = entries_df.join(F.broadcast(paths_df), ["parent", "key"])
    return matched_df.select(F.col("number").alias("parent"), "value")


def _deduplicate_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    named_fields = zip(column_names(data_type.names, reserved_names), data_type)
    return StructType(
        [
            StructField(name, _deduplicate_field_names(member.dataType))
            for name, member in named_fields
        ]
    )
