"""Strict JSON parsing with Spark's built-in parser.

`from_json` stops after the first value, so it accepts input with trailing content. To detect
this, the input is wrapped in a frame, `[<text>,null]`, before parsing. If the input is one
complete value, the frame has exactly two elements and the second is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MAP_TYPE = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_MARKER = "s"


def _parse_framed_json(text: Column, data_type: str) -> Column:
    """Return `[frame]` if the text is one complete value of `data_type`, else an empty array."""
    framed = F.concat(F.lit("["), text, F.lit(",null]"))
    return F.filter(
        F.array(F.from_json(framed, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        lambda frame: (F.array_size(frame) == 2) & F.isnull(F.get(frame, 1)),
    )


def _parse_complete_value(text: Column, data_type: str) -> Column:
    return F.get(F.flatten(_parse_framed_json(text, data_type)), 0)


def is_json(text: Column) -> Column:
    """Return true if the entire text is one valid JSON value."""
    return F.array_size(_parse_framed_json(text, "string")) == 1


def parse_string_array(text: Column) -> Column:
    """Parse a JSON array as `array<string>`, unquoting string elements; null for other input."""
    return _parse_complete_value(text, "array<string>")


def parse_object(text: Column, object_type: str) -> Column:
    """Parse a single JSON object as `object_type`, a struct of strings; null for other input."""
    return F.when(text.rlike(r"^\s*\{"), _parse_complete_value(text, object_type))


def parse_variant_array(text: Column) -> Column:
    """Parse a JSON array as an array of VARIANT values; null for other input."""
    frames = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",null]"))))

    def extract_elements(frame: Column) -> Column:
        second, third = (F.variant_get(frame, f"$[{i}]", "variant") for i in (1, 2))
        is_valid_frame = F.is_variant_null(second) & F.isnull(third)
        return F.when(
            is_valid_frame, F.try_variant_get(frame, "$[0]", "array<variant>")
        )

    return F.get(F.transform(frames, extract_elements), 0)


def parse_objects(text: Column, object_type: str) -> Column:
    """Parse a JSON array of `object_type`, a struct or map of strings; null for other input.

    Non-object elements become null, so positions are preserved.
    """
    # A single non-object element fails the direct parse, so fall back to parsing each element.
    # The space inserted before each brace is preserved only inside strings, which distinguishes
    # an object from a string that looks like one.
    parsed_elements = F.zip_with(
        _parse_complete_value(text, "array<string>"),
        F.from_json(F.replace(text, F.lit("{"), F.lit(" {")), "array<string>"),
        lambda element, padded: F.when(
            padded.startswith("{"), F.from_json(element, object_type)
        ),
    )
    return F.coalesce(
        _parse_complete_value(text, f"array<{object_type}>"), parsed_elements
    )


def parse_first_object(text: Column, object_type: str) -> Column:
    """Parse a JSON object, or an array's first element, into an array of at most one `object_type`.

    The result is empty unless that value is an object with at least one field, and null if the
    text is neither an object nor an array.
    """
    objects = F.when(
        text.rlike(r"^\s*\{"), F.get(_parse_framed_json(text, object_type), 0)
    ).otherwise(parse_objects(text, object_type))
    starts_with_field = text.rlike(r'^\s*(?:\[\s*)?\{\s*"')
    return F.slice(objects, 1, starts_with_field.cast("int"))


def _add_string_markers(text: Column) -> Column:
    """Prefix every JSON string with a marker, since Spark parses `"1"` and `1` as the same string."""
    return F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')


def _remove_string_markers(value: Column) -> Column:
    """Restore the original JSON of a value that was parsed as a string from marked JSON."""
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    serialized = F.when(~value.startswith(_STRING_MARKER), value).otherwise(quoted)
    return F.regexp_replace(
        serialized, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1'
    )


def split_json_array(text: Column) -> Column:
    """Split a JSON array into one JSON string per element; null for other input."""
    return F.transform(
        _parse_complete_value(_add_string_markers(text), "array<string>"),
        _remove_string_markers,
    )


def drop_json_keys(text: Column, keys: Sequence[str]) -> Column:
    """Drop top-level keys from a JSON object, preserving the types and nesting of other values."""
    if not keys:
        return text
    entries = F.map_entries(F.from_json(_add_string_markers(text), STRING_MAP_TYPE))
    excluded_keys = [_STRING_MARKER + key for key in keys]
    serialized = F.transform(
        F.filter(entries, lambda entry: ~entry["key"].isin(excluded_keys)),
        lambda entry: F.concat_ws(
            ":",
            _remove_string_markers(entry["key"]),
            _remove_string_markers(entry["value"]),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(serialized, ","), F.lit("}"))


def extract_marked_elements(text: Column) -> Column:
    """Return a JSON array's elements, or a single value, as marked strings for `infer_field_types`."""
    marked = _add_string_markers(text)
    return F.when(
        text.rlike(r"^\s*\["), _parse_complete_value(marked, "array<string>")
    ).otherwise(F.array(_parse_complete_value(marked, "string")))


def infer_field_types(marked_element: Column) -> Column:
    """Return `(field, json_type)` for each top-level field, in order; null for non-objects."""

    def infer_entry_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == _STRING_MARKER, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(len(_STRING_MARKER) + 1))
        return F.struct(name.alias("field"), json_type.alias("json_type"))

    entries = F.map_entries(F.from_json(marked_element, STRING_MAP_TYPE))
    return F.when(
        marked_element.startswith("{"), F.transform(entries, infer_entry_type)
    )
