"""Time arithmetic on Unix epoch milliseconds.

All operations use 64-bit integers, so results are exact and independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    pmod,
    try_subtract,
    when,
)

from windowaudit.functions.columns import MAX_LONG, MIN_LONG, ColumnOrName, as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the SQL timestamp range (years 1 to 9999).
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def floor_to(value: ColumnOrName, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``, giving the start of its window.

    Values that would round below the 64-bit minimum are clamped to the first representable window.
    """
    value = as_column(value)
    min_start = (
        MIN_LONG + (-MIN_LONG) % step
        if isinstance(step, int)
        else lit(MIN_LONG) - lit(MIN_LONG) % step
    )
    return when(value < min_start, min_start).otherwise(value - pmod(value, lit(step)))


def window_start(window_ms: int = MINUTE_MS) -> Column:
    """Return the start of the tumbling window containing ``time_ms``, aliased as ``window_start_ms``."""
    return floor_to("time_ms", window_ms).alias("window_start_ms")


def integer_divide(value: ColumnOrName, divisor: int | Column) -> Column:
    """Divide ``value`` by ``divisor``, truncating toward zero."""
    return call_function("div", as_column(value), lit(divisor))


def time_bucket(time_ms: ColumnOrName, size_ms: int = MINUTE_MS) -> Column:
    """Return the bucket index of ``time_ms``. Unlike a window, bucket 0 spans both sides of the epoch."""
    return integer_divide(time_ms, size_ms)


def utc_date(time_ms: ColumnOrName) -> Column:
    return date_from_unix_date(
        integer_divide(floor_to(time_ms, DAY_MS), DAY_MS).cast("int")
    )


def saturating_subtract(left: ColumnOrName, right: ColumnOrName | int) -> Column:
    """Return ``left - right`` clamped to the 64-bit range, so an extreme event time cannot overflow and fail a job."""
    left = as_column(left)
    right = lit(right) if isinstance(right, int) else as_column(right)
    return coalesce(
        try_subtract(left, right),
        when(left > right, MAX_LONG).when(left < right, MIN_LONG),
    )


def window_end(start_ms: ColumnOrName, window_ms: int) -> Column:
    return saturating_subtract(start_ms, -window_ms)


def arrival_lag() -> Column:
    """Return arrival time minus event time. The lag is negative when the producer's clock runs ahead."""
    return saturating_subtract("clock_ms", "time_ms")
