"""Event-time encoding for Structured Streaming.

Spark's watermark is a timestamp that starts at the Unix epoch, but an event time can be any 64-bit millisecond value.
A clock reset can put it at or before the epoch, and a producer that sends nanoseconds far beyond the maximum timestamp.
Streams therefore use synthetic timestamps called *ticks*, two per window, which can represent every minute of the
64-bit range.

The first tick of a window ends, and the second begins, at the event time whose watermark falls on a window boundary.
Spark therefore closes each window exactly when the actual watermark reaches its end. Results are always reported in
the original event time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    pmod,
    raise_error,
    timestamp_millis,
    when,
    window,
)

from windowaudit.functions.columns import ColumnOrName, as_column
from windowaudit.functions.time import floor_to, integer_divide

TICK_PREFIX = "tick_of_"

# Each tick is encoded as one timestamp millisecond. Window 0 lies midway between the epoch and the maximum timestamp.
_TICKS_PER_WINDOW = 2
_TICK_OFFSET = 4 * 10**15
_MAX_WINDOW_INDEX = 19 * 10**14


def tick_column_name(window_ms: int) -> str:
    """Return the tick column name. It includes the window duration because ticks are valid only for that duration."""
    return f"{TICK_PREFIX}{window_ms}"


def to_tick(
    time_ms: ColumnOrName,
    window_ms: int,
    delay_ms: int,
    window_offset: Column | int = 0,
) -> Column:
    """Convert an event time to its tick, shifted by ``window_offset`` windows.

    With windows under five seconds, extreme times are out of range and fail the job with an error that gives the value.
    """
    time_ms = as_column(time_ms)
    window_index = integer_divide(floor_to(time_ms, window_ms), window_ms)
    if _MAX_WINDOW_INDEX * window_ms < 2**63:
        message = format_string(
            f"event time %d is too far from 1970 for windows of {window_ms} ms", time_ms
        )
        window_index = when(
            window_index.between(-_MAX_WINDOW_INDEX, _MAX_WINDOW_INDEX), window_index
        ).otherwise(raise_error(message))
    in_second_tick = (pmod(time_ms, window_ms) >= delay_ms % window_ms).cast("int")
    return timestamp_millis(
        (window_index + window_offset) * _TICKS_PER_WINDOW
        + in_second_tick
        + _TICK_OFFSET
    )


def tick_watermark_delay(window_ms: int, delay_ms: int) -> str:
    """Return the watermark delay in ticks, as an interval string."""
    return f"{delay_ms // window_ms * _TICKS_PER_WINDOW + 1} milliseconds"


def stream_window(window_ms: int) -> Column:
    """Return a tumbling ``window`` over the tick column."""
    return window(tick_column_name(window_ms), f"{_TICKS_PER_WINDOW} milliseconds")
