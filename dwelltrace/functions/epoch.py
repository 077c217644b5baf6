"""Epoch-millisecond arithmetic that is correct before 1970 and in any session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType, TimestampType

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
# Any signed 64-bit value is a valid event timestamp.
FIRST_MS, LAST_MS = -(2**63), 2**63 - 1

# Within this many days of the epoch, neither dates nor date differences overflow their types.
_MAX_EPOCH_DAYS = 1_000_000_000


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, width: int) -> Column:
    """Round `value` down to a multiple of `width`, returning `FIRST_MS` on underflow."""
    value = as_column(value)
    min_multiple = FIRST_MS + -FIRST_MS % width
    return F.when(value < min_multiple, FIRST_MS).otherwise(
        value - F.pmod(value, F.lit(width))
    )


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round toward negative infinity, using only integer arithmetic."""
    value = as_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def saturating_add(ms: Column | str, delta_ms: int) -> Column:
    """Add `delta_ms` to a timestamp, clamping to the 64-bit range instead of overflowing."""
    ms = as_column(ms)
    if delta_ms < 0:
        return F.when(ms < FIRST_MS - delta_ms, FIRST_MS).otherwise(ms + delta_ms)
    return F.when(ms > LAST_MS - delta_ms, LAST_MS).otherwise(ms + delta_ms)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the inclusive range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def to_utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null if out of range (e.g. nanosecond input)."""
    epoch_day = floor_div(ms, DAY_MS)
    return F.date_from_unix_date(
        F.when(F.abs(epoch_day) <= _MAX_EPOCH_DAYS, epoch_day.cast("int"))
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def epoch_ms(value: Column | str, data_type: DataType) -> Column:
    """Convert a timestamp to integer epoch milliseconds, treating TIMESTAMP_NTZ as UTC."""
    if isinstance(data_type, TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return floor_div(F.timestamp_diff("MICROSECOND", epoch, value), 1_000)
    if isinstance(data_type, TimestampType):
        return F.unix_millis(value)
    if isinstance(data_type, IntegralType):
        return as_column(value).cast("long")
    raise TypeError(
        f"expected a timestamp or epoch milliseconds, got {data_type.simpleString()}"
    )
