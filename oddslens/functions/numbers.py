"""Numeric parsing and fixed-point sums. Results are the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sizes and monetary amounts have at most six decimal places.
_MILLIONTHS_PER_UNIT = 1e6

# Spark's built-in cast would also accept NaN, Infinity, hexadecimal and suffixes such as `1d`.
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"^-?\d+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and surrounding spaces; null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_long(text: Column) -> Column:
    """Parse an integer in any decimal notation (`7`, `7.0`, `7e0`); null if invalid."""
    number = parse_number(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        number % 1 == 0, number.try_cast("long")
    )


def parse_int(text: Column) -> Column:
    """Parse like `parse_long`, returning null on 32-bit overflow."""
    return parse_long(text).try_cast("int")


def or_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def is_garbled_number(text: Column) -> Column:
    """Return true if the text is neither a number nor a missing value (null, empty, NaN)."""
    return text.isNotNull() & ~text.isin("", "NaN") & parse_number(text).isNull()


def parse_number_strict(text: Column, location: Column) -> Column:
    """Parse like `parse_number`, but fail the query on malformed input, reporting its `location`."""
    error_message = F.format_string("'%s' is not a number: %s", text, location)
    return F.when(is_garbled_number(text), F.raise_error(error_message)).otherwise(
        parse_number(text)
    )


def should_fail_on_malformed(mode: str) -> bool:
    """Validate the `on_garbled` job option (`report` or `fail`) and return whether it is `fail`."""
    if mode not in ("report", "fail"):
        raise ValueError(f"on_garbled is 'report' or 'fail', not {mode!r}")
    return mode == "fail"


def to_millionths(value: Column | str) -> Column:
    """Scale an amount to whole millionths, so sums of doubles are exact and order-independent.

    This holds for sums up to a few billion; larger sums have the usual 16 digits of precision.
    """
    return (F.col(value) if isinstance(value, str) else value) * _MILLIONTHS_PER_UNIT


def from_millionths(millionths: Column | str) -> Column:
    """Convert millionths to an amount with six decimal places, normalizing negative zero."""
    return F.rint(millionths) / _MILLIONTHS_PER_UNIT + 0.0


def amount(value: Column | str) -> Column:
    """Round to six decimal places to remove floating-point error."""
    return from_millionths(to_millionths(value))


def sum_amounts(value: Column | str) -> Column:
    """Sum amounts to six decimal places. The aggregate does not depend on partitioning."""
    return from_millionths(F.sum(to_millionths(value)))
