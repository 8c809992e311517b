"""Classify stored arrivals by lateness against a per-source watermark.

Arrivals are ordered by ``clock_ms``, then ``arrival_id``. A row's *high-water mark* is the maximum event time among
earlier arrivals from the same source, with a lower bound of 0. Its watermark is the high-water mark minus the delay.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from windowaudit.functions.time import (
    MINUTE_MS,
    floor_to,
    saturating_subtract,
    window_start,
)
from windowaudit.functions.wire import is_complete
from windowaudit.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    running_max,
    with_balanced_blocks,
)
from windowaudit.operators.percentiles import histogram, percentiles
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import materialize

ARRIVAL_ORDER = ("clock_ms", "arrival_id")


def with_running_arrival_totals(
    arrivals: DataFrame, **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over earlier arrivals from the same source, using balanced blocks to handle skew."""
    blocked = with_balanced_blocks(arrivals, ["source_id"], ARRIVAL_ORDER)
    return with_running_aggregates(
        blocked, by=["source_id"], order=ARRIVAL_ORDER, block="block", **aggs
    ).drop("block")


def with_high_water_mark(arrivals: DataFrame) -> DataFrame:
    """Add each row's high-water mark as ``high_mark_ms``."""
    with_max_time = with_running_arrival_totals(
        arrivals, high_mark_ms=running_max("time_ms")
    )
    return with_max_time.withColumn("high_mark_ms", greatest("high_mark_ms", lit(0)))


def is_too_late(
    watermark_ms: Column, window_ms: int, time_col: str = "time_ms"
) -> Column:
    """Return whether the watermark has already closed the row's window."""
    return floor_to(time_col, window_ms) <= watermark_ms - window_ms


def label_lateness(arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Add ``watermark_ms`` and a ``status`` of ``no_time``, ``too_late``, ``late`` or ``on_time``.

    A late row is behind the watermark but still counts, because its window is open. A too-late row is one that the
    watermark would drop.
    """
    watermark = col("high_mark_ms") - rules.delay_ms
    status = (
        when(col("time_ms").isNull(), "no_time")
        .when(is_too_late(watermark, rules.window_ms), "too_late")
        .when(col("time_ms") <= watermark, "late")
        .otherwise("on_time")
    )
    return (
        with_high_water_mark(arrivals)
        .withColumns({"watermark_ms": watermark, "status": status})
        .drop("high_mark_ms")
    )


def late_drop_impact(
    arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each key-window with rows dropped by the watermark as a false alarm, a hidden excess or neither."""
    effect = (
        when(col("full_count") == rules.expected, "false_alarm")
        .when(col("live_count") == rules.expected, "hidden_excess")
        .otherwise("bad_anyway")
    )
    return (
        label_lateness(arrivals, rules)
        .filter(is_complete())
        .withColumn("window_start_ms", window_start(rules.window_ms))
        .groupBy(*KEY_WINDOW_COLS)
        .agg(
            count("*").alias("full_count"),
            count_if(col("status") != "too_late").alias("live_count"),
        )
        .filter(col("live_count") < col("full_count"))
        .withColumn("effect", effect)
    )


def evaluate_watermark_delays(
    arrivals: DataFrame, delays_ms: Sequence[int], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Count the late rows, dropped rows and affected key-windows for each candidate watermark delay.

    High-water marks do not depend on the delay, so all candidates are evaluated in one ordered pass.
    """
    delays = sorted(set(delays_ms))
    high_water_mark = col("high_mark_ms")
    is_dropped = {
        delay: is_too_late(high_water_mark - delay, window_ms) for delay in delays
    }
    # Null out the key of rows that no candidate drops, so they collapse to one group per window before the shuffle.
    key_windows = (
        with_high_water_mark(arrivals.filter(col("time_ms").isNotNull()))
        .groupBy(
            when(is_dropped[delays[0]], col("user_id")).alias("user_id"),
            window_start(window_ms),
        )
        .agg(
            count("*").alias("rows"),
            *[
                count_if(is_dropped[delay]).alias(f"dropped_{delay}")
                for delay in delays
            ],
            *[
                count_if(col("time_ms") <= high_water_mark - delay).alias(
                    f"behind_{delay}"
                )
                for delay in delays
            ],
        )
    )

    def delay_metrics(delay: int) -> Column:
        dropped_count = col(f"dropped_{delay}")
        behind_count = col(f"behind_{delay}")
        return struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            zeroifnull(F.sum(behind_count - dropped_count)).alias("late_rows"),
            zeroifnull(F.sum(dropped_count)).alias("dropped_rows"),
            count_if(col("user_id").isNotNull() & (dropped_count > 0)).alias(
                "damaged_key_windows"
            ),
            (F.sum(dropped_count) / F.sum("rows")).alias("dropped_share"),
        )

    return key_windows.agg(array(*map(delay_metrics, delays)).alias("costs")).select(
        inline("costs")
    )


def required_delays(
    arrivals: DataFrame, percents: Mapping[str, int], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute, per source, the minimum watermark delay that retains each percentage of rows in ``percents``."""
    events = with_high_water_mark(arrivals.filter(col("time_ms").isNotNull()))
    required_delay = saturating_subtract(
        col("high_mark_ms") - (window_ms - 1), window_start(window_ms)
    )
    delay_histogram = materialize(
        histogram(events, ["source_id"], greatest(required_delay, lit(0)))
    )
    return percentiles(delay_histogram, ["source_id"], percents).withColumnRenamed(
        "value_count", "event_count"
    )


def resend_delays(
    events: DataFrame, percents: Mapping[str, int], window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute per-window percentiles of the time between the first and last arrival of each duplicated event."""
    arrival_spans = (
        events.groupBy("user_id", "time_ms")
        .agg(
            when(count("*") > 1, F.max("clock_ms") - F.min("clock_ms")).alias("span_ms")
        )
        .withColumn("window_start_ms", window_start(window_ms))
    )
    span_counts = materialize(histogram(arrival_spans, ["window_start_ms"], "span_ms"))
    return percentiles(span_counts, ["window_start_ms"], percents).withColumnRenamed(
        "value_count", "repeated_events"
    )


def find_clock_ahead_keys(arrivals: DataFrame) -> DataFrame:
    """Find keys with event times after their arrival times, and count how often they advanced a source's watermark."""
    # Filtering first is safe: an earlier row that is not future-dated has an event time no later than this row's
    # arrival time, so it cannot stop this row from advancing the watermark.
    future_dated = with_high_water_mark(
        arrivals.filter(col("time_ms") > col("clock_ms"))
    )
    return (
        future_dated.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("ahead_rows"),
            F.max(saturating_subtract("time_ms", "clock_ms")).alias("max_ahead_ms"),
            F.min("clock_ms").alias("first_clock_ms"),
            F.max("clock_ms").alias("last_clock_ms"),
            count_if(col("time_ms") > col("high_mark_ms")).alias("pushes"),
        )
    )
