"""Compute how much keyed state a streaming audit of an arrival log would hold over time.

Each key-window, key and window is open for a wall-clock interval ``[opens, closes)``. A sweep line converts the
interval endpoints to deltas and takes their running sum over time, so each key-window is processed once regardless
of how long it stays open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from windowaudit.functions.columns import sum_if
from windowaudit.functions.time import MINUTE_MS, floor_to, window_start
from windowaudit.functions.wire import is_complete
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.ordered import aggregate_as_of, running_min, running_sum
from windowaudit.operators.watermarks import NEVER, watermark_timeline
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import checkpoint

_GAUGES = ("open_entries", "open_keys", "open_windows")


def open_state_size(
    arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES, period_ms: int = MINUTE_MS
) -> DataFrame:
    """Count the key-windows, keys and windows held open by the slowest source at the end of each wall-clock period."""
    timeline = watermark_timeline(arrivals, rules.delay_ms, period_ms)
    watermarks = checkpoint(
        timeline.select("poll_ms", "slowest_ms").toDF("at_ms", "watermark_ms")
    )
    open_time = (floor_to("clock_ms", period_ms) + period_ms).alias("opens")
    events = arrivals.filter(is_complete()).select(
        "user_id", window_start(rules.window_ms), open_time
    )

    windows = _open_window_intervals(events, watermarks, rules.window_ms)
    entry_deltas = _intervals_to_deltas(
        _open_entry_intervals(events, windows),
        col("count"),
        open_entries="opens",
        open_keys="key_opens",
    )
    # Shift each delta back by 1 ms so that the as-of aggregate at the same timestamp includes it.
    net_deltas = (
        entry_deltas.union(_intervals_to_deltas(windows, lit(1), open_windows="opens"))
        .groupBy((col("at_ms") - 1).alias("at_ms"))
        .agg(
            *[
                sum_if(col("gauge") == name, "step").alias(f"{name}_step")
                for name in _GAUGES
            ]
        )
    )
    running_totals = {name: running_sum(f"{name}_step") for name in _GAUGES}
    return aggregate_as_of(
        watermarks,
        checkpoint(net_deltas),
        on="at_ms",
        spacing=period_ms,
        **running_totals,
    )


def _open_window_intervals(
    events: DataFrame, watermarks: DataFrame, window_ms: int
) -> DataFrame:
    """Return the interval in which each window is open, from its first row until the watermark reaches its end."""
    windows = checkpoint(
        events.groupBy("window_start_ms").agg(F.min("opens").alias("opens"))
    )
    latest_closed_start = (col("watermark_ms") - window_ms).alias("window_start_ms")
    close_times = watermarks.groupBy(latest_closed_start).agg(
        F.min("at_ms").alias("at_ms")
    )
    intervals = aggregate_as_of(
        windows,
        close_times,
        on="window_start_ms",
        spacing=window_ms,
        onward=True,
        closes=running_min("at_ms"),
    )
    return checkpoint(
        intervals.withColumn("closes", coalesce("closes", lit(NEVER))).filter(
            "opens < closes"
        )
    )


def _open_entry_intervals(events: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the ``count`` of key-windows per interval.

    A key is open while any of its windows is. To avoid double counting, an entry counts toward its key only from
    ``key_opens``, when the key's earlier entries have all closed.
    """
    preceding_spec = (
        Window.partitionBy("user_id")
        .orderBy("opens")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy(*KEY_WINDOW_COLS)
        .agg(F.min("opens").alias("opens"))
        .join(broadcast_if_small(windows.drop("opens")), "window_start_ms")
        .filter("opens < closes")
        .withColumn(
            "key_opens",
            least(greatest("opens", F.max("closes").over(preceding_spec)), "closes"),
        )
        .groupBy("opens", "key_opens", "closes")
        .count()
    )


def _intervals_to_deltas(
    intervals: DataFrame, weight: Column, **start_cols: str
) -> DataFrame:
    """Convert intervals to deltas for each named gauge: ``+weight`` at the start and ``-weight`` at the end."""
    deltas = [
        struct(
            lit(gauge).alias("gauge"),
            col(time_col).alias("at_ms"),
            (weight * sign).cast("bigint").alias("step"),
        )
        for gauge, start_col in start_cols.items()
        for time_col, sign in ((start_col, 1), ("closes", -1))
    ]
    return intervals.select(inline(array(*deltas)))
