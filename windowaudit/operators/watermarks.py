"""Replay the watermark of a multi-source job from its arrival log.

The log is first aggregated to one row per source and period, and all later steps use those rows. A source's watermark
is non-decreasing, so the slowest source at any time can be computed as a running minimum over later periods.
This avoids a cross join of sources and timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    when,
)

from windowaudit.functions.columns import MAX_LONG, MIN_LONG, sum_if
from windowaudit.functions.time import (
    MINUTE_MS,
    floor_to,
    saturating_subtract,
    window_end,
    window_start,
)
from windowaudit.operators.joins import is_broadcastable
from windowaudit.operators.lateness import is_too_late
from windowaudit.operators.ordered import (
    aggregate_as_of,
    with_running_aggregates,
    running_max,
    running_min,
    block_id_for_value,
)
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import checkpoint

POLL_MS = 8_000
NEVER = MAX_LONG


def watermark_timeline(
    arrivals: DataFrame, delay_ms: int = MINUTE_MS, poll_ms: int = POLL_MS
) -> DataFrame:
    """Return the minimum and maximum source watermarks and the slowest source at each poll that has new rows."""
    source_watermarks = _source_watermarks(
        checkpoint(_aggregate_source_periods(arrivals, poll_ms)), delay_ms, poll_ms
    )
    return _global_watermarks(
        source_watermarks, poll_ms, at=col("period_ms") + poll_ms
    ).select(
        col("at_ms").alias("poll_ms"),
        "slowest_ms",
        "fastest_ms",
        "slowest_source_id",
        (col("at_ms") - col("slowest_ms")).alias("trail_ms"),
    )


def compare_watermark_policies(
    arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES, poll_ms: int = POLL_MS
) -> DataFrame:
    """Count each source's dropped rows under the global minimum, per-source and global maximum watermark policies."""
    window = window_start(rules.window_ms)
    arrival_stats = checkpoint(_aggregate_source_periods(arrivals, poll_ms, window))
    periods = arrival_stats.groupBy("source_id", "period_ms").agg(
        F.max("newest_ms").alias("newest_ms")
    )
    source_watermarks = _source_watermarks(periods, rules.delay_ms, poll_ms)
    global_watermarks = _global_watermarks(
        source_watermarks, poll_ms, at=col("period_ms")
    ).withColumnRenamed("at_ms", "period_ms")

    def count_dropped_rows(watermark_col: str) -> Column:
        return sum_if(
            is_too_late(col(watermark_col), rules.window_ms, "window_start_ms"),
            "timed_rows",
        )

    return (
        arrival_stats.join(source_watermarks, ["source_id", "period_ms"])
        .join(global_watermarks, "period_ms")
        .groupBy("source_id")
        .agg(
            F.sum("timed_rows").alias("event_count"),
            count_dropped_rows("slowest_ms").alias("dropped_slowest"),
            count_dropped_rows("before_ms").alias("dropped_own"),
            count_dropped_rows("fastest_ms").alias("dropped_fastest"),
        )
    )


def window_close_times(
    arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Return each window's close time, the last source whose watermark reached its end, and its late row count.

    All are null if some source's watermark never reaches the end of the window.
    """
    close_times = checkpoint(_window_close_times(arrivals, rules))
    arrival_times = arrivals.select(window_start(rules.window_ms), "clock_ms")
    if is_broadcastable(close_times):
        joined = arrival_times.withColumn("count", lit(1)).join(
            broadcast(close_times), "window_start_ms"
        )
    else:
        joined = (
            arrival_times.groupBy(*arrival_times.columns)
            .count()
            .join(close_times, "window_start_ms")
        )
    wait_ms = saturating_subtract(
        col("closed_ms") - rules.window_ms, "window_start_ms"
    ).alias("wait_ms")
    late_row_count = (col("clock_ms") > col("closed_ms")).cast("bigint") * col("count")
    return joined.groupBy(*close_times.columns, wait_ms).agg(
        F.sum(late_row_count).alias("rows_after_close")
    )


def _aggregate_source_periods(
    arrivals: DataFrame, period_ms: int, *extra_group_cols: Column
) -> DataFrame:
    return arrivals.groupBy(
        "source_id",
        floor_to("clock_ms", period_ms).alias("period_ms"),
        *extra_group_cols,
    ).agg(F.max("time_ms").alias("newest_ms"), count("time_ms").alias("timed_rows"))


def _source_watermarks(periods: DataFrame, delay_ms: int, period_ms: int) -> DataFrame:
    """Return each source's watermark before and after each period. A ``NEVER`` sentinel row holds its final value."""
    sentinels = periods.select("source_id", lit(NEVER).alias("period_ms")).distinct()
    max_event_times = with_running_aggregates(
        periods.unionByName(sentinels, allowMissingColumns=True),
        by=["source_id"],
        order=["period_ms"],
        block=block_id_for_value("period_ms", period_ms),
        high_mark_ms=running_max("newest_ms"),
    )
    return checkpoint(
        max_event_times.select(
            "source_id",
            "period_ms",
            (greatest("high_mark_ms", lit(0)) - delay_ms).alias("before_ms"),
            (greatest("high_mark_ms", "newest_ms", lit(0)) - delay_ms).alias(
                "after_ms"
            ),
        )
    )


def _global_watermarks(
    source_watermarks: DataFrame, period_ms: int, at: Column
) -> DataFrame:
    """Return the minimum and maximum watermarks as of time ``at`` for each period, using only earlier arrivals."""
    periods = checkpoint(
        source_watermarks.groupBy("period_ms").agg(
            F.min(struct("before_ms", "source_id")).alias("lowest"),
            F.max("after_ms").alias("highest"),
        )
    )
    timeline = periods.filter(col("period_ms") != NEVER).select(at.alias("at_ms"))
    watermark_bounds = periods.withColumnRenamed("period_ms", "at_ms")
    timeline = aggregate_as_of(
        timeline,
        watermark_bounds,
        on="at_ms",
        spacing=period_ms,
        fastest_ms=running_max("highest"),
    )
    timeline = aggregate_as_of(
        timeline,
        watermark_bounds,
        on="at_ms",
        spacing=period_ms,
        onward=True,
        slowest=running_min("lowest"),
    )
    # Before the first row the maximum is null and all sources have the same watermark, so fall back to the minimum.
    return timeline.select(
        "at_ms",
        col("slowest.before_ms").alias("slowest_ms"),
        coalesce("fastest_ms", "slowest.before_ms").alias("fastest_ms"),
        col("slowest.source_id").alias("slowest_source_id"),
    )


def _window_close_times(arrivals: DataFrame, rules: AuditRules) -> DataFrame:
    """Return ``closed_ms`` and ``last_source_id`` for each window, from the source it waits on the longest."""
    # ``reach`` is a row's watermark floored to a window boundary: windows ending at or before it can close.
    # A row with a null event time closes no windows.
    aligned_watermark = coalesce(
        floor_to(saturating_subtract("time_ms", rules.delay_ms), rules.window_ms),
        lit(MIN_LONG),
    ).alias("reach")
    first_arrivals = checkpoint(
        arrivals.groupBy(
            "source_id", aligned_watermark, window_start(rules.window_ms)
        ).agg(F.min("clock_ms").alias("clock_ms"))
    )
    end = window_end("window_start_ms", rules.window_ms).alias("reach")
    windows = first_arrivals.select("window_start_ms", end).dropna().distinct()
    wait_times = checkpoint(_source_wait_times(first_arrivals, rules.window_ms))
    longest_wait = when(col("longest.until") != NEVER, col("longest"))
    return aggregate_as_of(
        windows,
        wait_times,
        on="reach",
        spacing=rules.window_ms,
        longest=running_max("wait"),
    ).select(
        "window_start_ms",
        longest_wait["until"].alias("closed_ms"),
        bitwise_not(longest_wait["inverted_source_id"]).alias("last_source_id"),
    )


def _source_wait_times(first_arrivals: DataFrame, window_ms: int) -> DataFrame:
    """Return the longest ``wait`` for a source to advance past each window-aligned watermark (``reach``).

    Windows ending after that watermark cannot close until then. Ties go to the smaller source id.
    """
    initial_watermarks = first_arrivals.select(
        "source_id", lit(MIN_LONG).alias("reach")
    )
    aligned_watermarks = (
        first_arrivals.unionByName(initial_watermarks, allowMissingColumns=True)
        .groupBy("source_id", "reach")
        .agg(F.min("clock_ms").alias("clock_ms"))
    )
    block = block_id_for_value("reach", window_ms)
    wait_times = with_running_aggregates(
        aligned_watermarks,
        by=["source_id"],
        order=["reach"],
        block=block,
        descending=True,
        until=running_min("clock_ms"),
    )
    wait = struct(
        coalesce("until", lit(NEVER)).alias("until"),
        bitwise_not("source_id").alias("inverted_source_id"),
    )
    return wait_times.groupBy("reach").agg(F.max(wait).alias("wait"))
