"""String helpers for ids and labels. No trimming or case folding: a single space is not blank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Return true for a null or empty string. The result is never null."""
    return text.isNull() | (text == "")


def blank_to_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def parse_flag(text: Column) -> Column:
    """Parse `true` or `false` as a boolean; null for other input."""
    return F.when(text == "true", True).when(text == "false", False)
