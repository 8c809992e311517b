"""Count events per key and window, and keys per window.

The window operators accept batch and streaming DataFrames. Pass a stream through ``with_event_time_watermark`` first;
its results then include Spark's ``window`` column, which lets the watermark finalize each aggregation level.

Both levels are plain aggregations, so partial aggregation reduces hot keys and large windows within each task before
the shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from windowaudit.functions.columns import MIN_LONG
from windowaudit.functions.stream_time import (
    TICK_PREFIX,
    stream_window,
    to_tick,
    tick_column_name,
    tick_watermark_delay,
)
from windowaudit.functions.time import MINUTE_MS, floor_to, integer_divide, time_bucket
from windowaudit.rules import DEFAULT_RULES, AuditRules

KEY_COLS = ("user_id",)
KEY_WINDOW_COLS = ["user_id", "window_start_ms"]


def with_event_time_watermark(
    events: DataFrame,
    rules: AuditRules = DEFAULT_RULES,
    time_col: str = "time_ms",
    windows_later: Column | int = 0,
) -> DataFrame:
    """Set a stream's watermark to ``max event time - delay_ms``, for the window size in ``rules``.

    Rows with a null event time are dropped. Each row is shifted forward by ``windows_later`` windows.
    """
    tick_col = tick_column_name(rules.window_ms)
    ticks = to_tick(time_col, rules.window_ms, rules.delay_ms, windows_later)
    timestamped = events.filter(col(time_col).isNotNull()).withColumn(tick_col, ticks)
    return timestamped.withWatermark(
        tick_col, tick_watermark_delay(rules.window_ms, rules.delay_ms)
    )


def keyed_window_stats(
    events: DataFrame,
    keys: Sequence[str] = KEY_COLS,
    window_ms: int = MINUTE_MS,
    time_col: str = "time_ms",
) -> DataFrame:
    """Compute ``event_count``, ``first_time_ms`` and ``last_time_ms`` per key and tumbling window.

    Duplicates are counted, null keys form their own group, and rows with a null event time are dropped.
    """
    stream_window_cols = (
        [stream_window(window_ms)]
        if any(name.startswith(TICK_PREFIX) for name in events.columns)
        else []
    )
    return (
        events.filter(col(time_col).isNotNull())
        .withColumn("window_start_ms", floor_to(time_col, window_ms))
        .groupBy(*keys, "window_start_ms", *stream_window_cols)
        .agg(
            F.count("*").alias("event_count"),
            F.min(time_col).alias("first_time_ms"),
            F.max(time_col).alias("last_time_ms"),
        )
    )


def sliding_window_counts(
    events: DataFrame,
    span: int,
    rules: AuditRules = DEFAULT_RULES,
    keys: Sequence[str] = KEY_COLS,
) -> DataFrame:
    """Compute ``event_count`` per key and sliding window of ``span`` tumbling windows. Sets its own watermark.

    Each sliding window is aggregated under its last tumbling window: every event is replicated into the next
    ``span - 1`` windows, and the watermark delay is extended by the same amount.
    """
    overlap_ms = (span - 1) * rules.window_ms
    earliest_ms = MIN_LONG + span * rules.window_ms
    clamped_time = when(col("time_ms") < earliest_ms, earliest_ms).otherwise(
        col("time_ms")
    )
    exploded = events.select(
        *keys,
        clamped_time.alias("time_ms"),
        explode(lit(list(range(span)))).alias("later"),
    )
    start = (
        floor_to("time_ms", rules.window_ms)
        - overlap_ms
        + col("later").cast("bigint") * rules.window_ms
    )
    return (
        with_event_time_watermark(
            exploded,
            replace(rules, delay_ms=rules.delay_ms + overlap_ms),
            windows_later=col("later"),
        )
        .groupBy(*keys, start.alias("window_start_ms"), stream_window(rules.window_ms))
        .agg(F.count("*").alias("event_count"))
    )


def keys_per_window(stats: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per-key stats into each window's exact ``key_count``, ``event_count`` and any ``extra_aggs``."""
    stream_window_cols = ["window"] if "window" in stats.columns else []
    return (
        stats.groupBy("window_start_ms", *stream_window_cols)
        .agg(
            F.count("*").alias("key_count"),
            F.sum("event_count").alias("event_count"),
            *extra_aggs,
        )
        .drop("window")
    )


def count_violation_aggs(expected: int | Column) -> list[Column]:
    """Return the ``keys_under`` and ``keys_over`` aggregate expressions."""
    count = col("event_count")
    return [
        count_if(count < expected).alias("keys_under"),
        count_if(count > expected).alias("keys_over"),
    ]


def bad_keys(expected: int) -> Column:
    """Return the ``bad_keys`` aggregate, which counts observed keys whose event count differs from ``expected``."""
    return count_if(col("event_count") != expected).alias("bad_keys")


def audit_at_window_sizes(
    stats: DataFrame, sizes_ms: Sequence[int], rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count keys under, at and over the expected count per window of each size, without rescanning the events.

    An event shifted into the next minute fails two small windows but not a larger one that contains both. A lost
    event fails at every size.
    """
    if any(size % rules.window_ms for size in sizes_ms):
        raise ValueError(
            f"every size must be a multiple of {rules.window_ms} ms, got {list(sizes_ms)}"
        )
    size = col("window_ms")
    expected_count = integer_divide(size, rules.window_ms) * rules.expected
    keys_under, keys_over = count_violation_aggs(expected_count)
    return (
        stats.withColumn(
            "window_ms", explode(lit(list(sizes_ms)).cast("array<bigint>"))
        )
        .groupBy(
            "window_ms",
            floor_to("window_start_ms", size).alias("window_start_ms"),
            "user_id",
        )
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy("window_ms", "window_start_ms")
        .agg(
            F.count("*").alias("key_count"),
            F.sum("event_count").alias("event_count"),
            keys_under,
            count_if(col("event_count") == expected_count).alias("keys_ok"),
            keys_over,
        )
    )


def bucket_counts(
    events: DataFrame,
    keys: Sequence[str] = KEY_COLS,
    size_ms: int = MINUTE_MS,
    time_col: str = "time_ms",
) -> DataFrame:
    """Compute ``event_count`` per key and ``bucket``. No watermark is set, so all rows with an event time count."""
    return (
        events.filter(col(time_col).isNotNull())
        .groupBy(*keys, time_bucket(time_col, size_ms).alias("bucket"))
        .agg(F.count("*").alias("event_count"))
    )


def windows_per_key(counts: DataFrame, keys: Sequence[str] = KEY_COLS) -> DataFrame:
    """Count each key's non-empty buckets or windows as ``window_count``."""
    return counts.groupBy(*keys).agg(F.count("*").alias("window_count"))


def with_window_count(counts: DataFrame, keys: Sequence[str] = KEY_COLS) -> DataFrame:
    """Add each key's ``window_count`` to its rows. The input has one row per key and window, even for hot keys."""
    return counts.withColumn(
        "window_count", F.count("*").over(Window.partitionBy(*keys))
    )
