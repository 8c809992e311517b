"""Diagnostics for key-window count violations and for data quality issues that the count checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, when

from windowaudit.functions.columns import sum_if
from windowaudit.functions.time import (
    MINUTE_MS,
    floor_to,
    saturating_subtract,
    integer_divide,
    window_end,
    window_start,
)
from windowaudit.functions.verdicts import Mode
from windowaudit.operators.checks import check_count_cap, check_key_counts
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    block_id_for_value,
)
from windowaudit.operators.percentiles import histogram, percentiles
from windowaudit.operators.windows import KEY_WINDOW_COLS, keyed_window_stats
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import checkpoint, materialize


def find_count_violations(
    stats: DataFrame, rules: AuditRules = DEFAULT_RULES, on_violation: Mode = "report"
) -> DataFrame:
    """Return the key-windows whose event count differs from the expected count, with the ``difference``."""
    checked = check_count_cap(
        check_key_counts(stats, rules.expected, on_violation), rules.cap
    )
    difference = (col("event_count") - rules.expected).alias("difference")
    return checked.filter(col("status") != "ok").select(
        *KEY_WINDOW_COLS, "event_count", "status", difference, "over_cap"
    )


def group_violation_episodes(
    stats: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each key's consecutive windows with the same violation status into one row (gaps and islands)."""
    row_number = F.row_number().over(
        Window.partitionBy("user_id", "status").orderBy("window_start_ms")
    )
    return (
        find_count_violations(stats, rules)
        .withColumn(
            "run", integer_divide("window_start_ms", rules.window_ms) - row_number
        )
        .groupBy("user_id", "status", "run")
        .agg(
            F.min("window_start_ms").alias("start_ms"),
            window_end(F.max("window_start_ms"), rules.window_ms).alias("end_ms"),
            count("*").alias("window_count"),
            F.sum("difference").alias("difference"),
        )
        .select("user_id", "start_ms", "end_ms", "status", "window_count", "difference")
    )


def hot_keys(stats: DataFrame, cap: int, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` highest-volume keys above ``cap`` per window, with their share of the window's events."""
    totals = stats.groupBy("window_start_ms").agg(
        F.sum("event_count").alias("window_events")
    )
    rank_spec = Window.partitionBy("window_start_ms").orderBy(
        desc("event_count"), "user_id"
    )
    share = (col("event_count") / col("window_events")).alias("share")
    return (
        stats.filter(col("event_count") > cap)
        .withColumn("place", F.row_number().over(rank_spec))
        .filter(col("place") <= top_n)
        .join(totals, "window_start_ms")
        .select("window_start_ms", "place", "user_id", "event_count", share)
    )


def cap_breaches(events: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Return the first arrival that exceeded the cap in each key-window, with the final ``excess`` count."""
    excess = (col("event_count") - rules.cap).alias("excess")
    over_cap_stats = keyed_window_stats(events, window_ms=rules.window_ms).filter(
        col("event_count") > rules.cap
    )
    return (
        _first_n_per_key_window(
            events, rules.cap + 1, ["clock_ms", "arrival_id"], rules.window_ms
        )
        .filter(col("place") > rules.cap)
        .join(over_cap_stats, KEY_WINDOW_COLS)
        .select(*KEY_WINDOW_COLS, "arrival_id", "source_id", "clock_ms", excess)
    )


def time_to_complete(events: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Summarize how long after each window's end its keys reached the expected count. Wait times can be negative."""
    completed_at = when(count("*") == rules.expected, F.max("clock_ms"))
    key_wait_times = (
        _first_n_per_key_window(events, rules.expected, ["clock_ms"], rules.window_ms)
        .groupBy(*KEY_WINDOW_COLS)
        .agg(
            saturating_subtract(
                completed_at - rules.window_ms, "window_start_ms"
            ).alias("wait_ms")
        )
    )
    wait_histogram = materialize(
        histogram(key_wait_times, ["window_start_ms"], "wait_ms")
    )
    counts = wait_histogram.groupBy("window_start_ms").agg(
        F.sum("weight").alias("key_count"),
        sum_if(col("value").isNotNull(), "weight").alias("complete_keys"),
        sum_if(col("value") <= rules.delay_ms, "weight").alias("within_delay"),
    )
    wait_percentiles = percentiles(
        wait_histogram,
        ["window_start_ms"],
        {"p50_wait_ms": 50, "p99_wait_ms": 99, "max_wait_ms": 100},
    )
    return counts.join(wait_percentiles.drop("value_count"), "window_start_ms", "left")


def find_masked_losses(
    events: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Find key-windows that reach the expected count only because duplicates mask a missing event."""
    most_copies_then_earliest = struct(-col("copies"), "time_ms")
    return (
        events.groupBy("user_id", "time_ms")
        .agg(count("*").alias("copies"))
        .groupBy("user_id", window_start(rules.window_ms))
        .agg(
            F.sum("copies").alias("event_count"),
            count("*").alias("distinct_count"),
            (F.sum("copies") == rules.expected).alias("passes_check"),
            min_by("time_ms", most_copies_then_earliest).alias("repeated_time_ms"),
        )
        .filter(
            (col("event_count") >= rules.expected)
            & (col("distinct_count") < rules.expected)
        )
    )


def find_empty_window_gaps(events: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Find gaps with no events between two non-empty windows, which per-window audits do not report."""
    windows = checkpoint(
        events.filter(col("time_ms").isNotNull())
        .groupBy(floor_to("time_ms", window_ms).alias("start"))
        .count()
    )
    windows_with_previous = with_running_aggregates(
        windows,
        order=["start"],
        block=block_id_for_value("start", window_ms),
        previous=running_max(struct("start", "count")),
    )
    gap_start = col("previous.start") + window_ms
    return windows_with_previous.filter(gap_start < col("start")).select(
        gap_start.alias("gap_start_ms"),
        col("start").alias("gap_end_ms"),
        (
            integer_divide("start", window_ms) - integer_divide(gap_start, window_ms)
        ).alias("empty_windows"),
        col("previous.count").alias("events_before"),
        col("count").alias("events_after"),
    )


def _first_n_per_key_window(
    events: DataFrame, limit: int, order_cols: list[str], window_ms: int
) -> DataFrame:
    """Return the first ``limit`` rows of each key-window, with their row number as ``place``.

    Spark applies the window group limit in each task before the shuffle, so a hot key does not overload one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_WINDOW_COLS).orderBy(*order_cols)
    )
    windowed = events.withColumn("window_start_ms", window_start(window_ms))
    return windowed.withColumn("place", row_number).filter(col("place") <= limit)
