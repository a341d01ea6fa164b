"""Numeric parsing and rate calculations. Non-numeric text yields null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1e6

_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NON_FINITE_PATTERN = r"(?i)\A *+[+-]?+(?:nan|inf) *+\z"


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def looks_numeric(text: Column) -> Column:
    """Check whether `text` is a decimal number, `nan` or `inf`."""
    return text.rlike(_DECIMAL_PATTERN) | text.rlike(_NON_FINITE_PATTERN)


def parse_integer(text: Column, as_type: str = "bigint") -> Column:
    """Parse an integer, ignoring surrounding spaces; null if invalid or it overflows `as_type`."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(as_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces.

    A plain cast would also accept `12d`, `0x1p3` and `Infinity`.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def parse_grouped_number(text: Column) -> Column:
    """Like `parse_number`, but allow thousands separators, as in `1,234,567.5`."""
    return parse_number(F.replace(text, F.lit(",")))


def rate_per(
    events: Column | str, exposure: Column | str, scale: float = MILLION
) -> Column:
    """Compute events per `scale` units of exposure, or null if exposure is zero or null.

    The division must come first: operation order determines rounding at an outlier threshold.
    """
    return F.try_divide(events, exposure) * scale


def percent(part: Column, total: Column | str, truncate: bool = False) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0. `truncate` rounds down."""
    percentage = F.try_divide(part * 100, total)
    return F.floor(percentage).cast("double") if truncate else percentage


def rescale(value: Column, unit: float = MILLION) -> Column:
    """Express a total in multiples of `unit`."""
    return value / unit


def sum_or_zero(value: Column | str) -> Column:
    """Sum doubles, returning zero instead of null for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0.0))
