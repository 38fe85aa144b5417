"""Numeric, string and timestamp expressions that do not depend on session settings."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    explode,
    lit,
    lower,
    nullif,
    pmod,
    sequence,
    signum,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)

MICROS_PER_HOUR = 3_600_000_000


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key, for use in `select`, `groupBy` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def is_finite(value: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide by a positive divisor using exact integer arithmetic, rounding towards positive infinity."""
    return -floor_div(-dividend, divisor)


def explode_range(first: Column | int, last: Column | int, step: int = 1) -> Column:
    """Generate one row per integer from `first` to `last` inclusive, by `step`; no rows if `last` < `first`."""
    first, last = lit(first), lit(last)
    return explode(when(first <= last, sequence(first, last, lit(step))))


def to_millimetres(metres: Column) -> Column:
    """Convert metres to the nearest whole millimetre, rounding half away from zero."""
    return (metres * 1000 + signum(metres) * 0.5).cast("long")


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a free-text label, returning `unknown` if it is null or blank."""
    return coalesce(nullif(lower(trim(label)), lit("")), lit("unknown"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), 24 * MICROS_PER_HOUR).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
