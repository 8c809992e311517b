"""Roster-based audits that identify missing keys and unknown keys.

The count checks only cover keys that have events. Missing windows are derived here from the gaps between the windows
in which a key appears, which avoids a cross join of all keys and all windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    greatest,
    grouping,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from windowaudit.functions.columns import sum_if
from windowaudit.functions.time import MINUTE_MS, window_start
from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators.checks import check_window_keys
from windowaudit.operators.joins import broadcast_if_small, prefilter_by_keys
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_sum,
    block_id_for_value,
    explode_range,
)
from windowaudit.operators.windows import keys_per_window
from windowaudit.storage import checkpoint, materialize


def audited_windows(arrivals: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Return the windows in which events are expected, with a 1-based ``window_no``.

    These are the non-empty windows that end after the log's first arrival. Earlier windows are caused by clock skew.
    """
    window = when(is_complete(), window_start(window_ms)).alias("window_start_ms")
    windows = checkpoint(
        arrivals.groupBy(window).agg(F.min("clock_ms").alias("clock_ms"))
    )
    log_start = windows.agg(F.min("clock_ms")).scalar()
    return number_windows(
        windows.filter(col("window_start_ms") > log_start - window_ms), window_ms
    )


def number_windows(windows: DataFrame, window_ms: int) -> DataFrame:
    """Assign a 1-based ``window_no`` to distinct ``window_start_ms`` values in time order."""
    numbered = with_running_aggregates(
        windows,
        order=["window_start_ms"],
        block=block_id_for_value("window_start_ms", window_ms),
        earlier=running_sum(lit(1)),
    )
    return checkpoint(
        numbered.select("window_start_ms", (col("earlier") + 1).alias("window_no"))
    )


def join_roster_stats(
    stats: DataFrame, roster: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the stats of roster keys, enriched with the roster columns and ``absent_after``.

    ``absent_after`` counts the numbered ``windows`` that the key misses before it next appears. Every key also gets
    an initial row with a null window, which holds the count of its leading missed windows. Rows outside the numbered
    windows have ``window_no`` 0.
    """
    roster_cols = [name for name in roster.columns if name != "user_id"]
    key_spec = Window.partitionBy("user_id").orderBy(asc_nulls_first("window_start_ms"))
    running_spec = key_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_window_no = windows.agg(count("*") + 1).scalar()
    return (
        stats.join(broadcast_if_small(windows), "window_start_ms", "left")
        .unionByName(roster.withColumn("_listed", lit(True)), allowMissingColumns=True)
        .fillna({"window_no": 0})
        .withColumns(
            {
                **{
                    name: first(name).over(running_spec)
                    for name in ("_listed", *roster_cols)
                },
                "_next_no": lead("window_no").over(key_spec),
            }
        )
        .filter("_listed")
        .withColumn(
            "absent_after",
            greatest(
                coalesce("_next_no", end_window_no) - col("window_no") - 1, lit(0)
            ),
        )
        .drop("_listed", "_next_no")
    )


def explode_missed_windows(roster_stats: DataFrame, windows: DataFrame) -> DataFrame:
    """Explode each ``join_roster_stats`` row into one row per window missed after it, as ``window_start_ms``."""
    window_no = col("window_no")
    missed = explode_range(
        roster_stats, "_missed_no", window_no + 1, window_no + col("absent_after")
    )
    return (
        missed.drop("window_no", "window_start_ms")
        .withColumnRenamed("_missed_no", "window_no")
        .join(broadcast_if_small(windows), "window_no")
    )


def missing_key_windows(
    stats: DataFrame, roster: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return one row per roster key and audited window in which it has no events, with its last-seen time."""
    return explode_missed_windows(
        join_roster_stats(stats, roster, windows), windows
    ).select(
        "user_id",
        "window_start_ms",
        "source_id",
        col("last_time_ms").alias("last_seen_ms"),
    )


def key_scorecard(
    stats: DataFrame, roster: DataFrame, windows: DataFrame, expected: int
) -> DataFrame:
    """Return each roster key's audited window counts by status, longest gap and rank (least reliable first)."""
    audited_count = when(col("window_no") > 0, col("event_count"))
    scorecards = materialize(
        join_roster_stats(stats, roster.select("user_id"), windows)
        .groupBy("user_id")
        .agg(
            count(audited_count).alias("window_count"),
            count_if(audited_count == expected).alias("ok_windows"),
            count_if(audited_count < expected).alias("under_windows"),
            count_if(audited_count > expected).alias("over_windows"),
            F.sum("absent_after").alias("missing_windows"),
            F.max("absent_after").alias("longest_silence"),
        )
    )
    score_counts = scorecards.groupBy("ok_windows").count()
    ranks = with_running_aggregates(
        score_counts,
        order=["ok_windows"],
        block=block_id_for_value("ok_windows"),
        worse=running_sum("count"),
    )
    ranked = scorecards.join(broadcast_if_small(checkpoint(ranks)), "ok_windows")
    return ranked.select(*scorecards.columns, (col("worse") + 1).alias("worst_rank"))


def completeness(
    stats: DataFrame,
    roster: DataFrame,
    sources: DataFrame,
    windows: DataFrame,
    expected: int,
) -> DataFrame:
    """Return the fraction of expected events delivered by source, site and overall. Excess never offsets losses."""
    delivered = (
        stats.join(broadcast_if_small(windows), "window_start_ms", "left_semi")
        .groupBy("user_id")
        .agg(F.sum(least("event_count", lit(expected))).alias("delivered"))
    )
    by_source = (
        roster.join(delivered, "user_id", "left")
        .groupBy("source_id")
        .agg(
            count("*").alias("key_count"),
            zeroifnull(F.sum("delivered")).alias("delivered"),
        )
    )
    level = (
        when(grouping("site") == 1, "total")
        .when(grouping("source_id") == 1, "site")
        .otherwise("source")
    )
    expected_total = col("key_count") * windows.agg(count("*") * expected).scalar()
    return (
        by_source.join(sources.select("source_id", "site"), "source_id", "left")
        .toDF("source_id", "key_count", "delivered", "site")
        .rollup("site", "source_id")
        .agg(
            level.alias("level_name"),
            F.sum("key_count").alias("key_count"),
            F.sum("delivered").alias("delivered"),
        )
        .select(
            "level_name",
            "site",
            "source_id",
            "key_count",
            expected_total.alias("owed"),
            "delivered",
        )
        .withColumn("completeness", try_divide("delivered", "owed"))
    )


def compare_with_roster(
    stats: DataFrame, roster: DataFrame, on_violation: Mode = "report"
) -> DataFrame:
    """Check each window's key count and count its missing and unknown keys, which can cancel out in that check."""
    roster_size = roster.agg(count("*")).scalar()
    flagged_stats = stats.join(
        roster.select("user_id", lit(True).alias("listed")), "user_id", "left"
    )
    windows = keys_per_window(flagged_stats, count("listed").alias("listed_keys"))
    missing_count = roster_size - col("listed_keys")
    return check_window_keys(windows, roster_size, on_violation).select(
        "window_start_ms",
        "key_count",
        col("key_status").alias("status"),
        missing_count.alias("missing_keys"),
        (col("key_count") - col("listed_keys")).alias("unknown_keys"),
        ((col("key_status") == "ok") & (missing_count > 0)).alias("swapped"),
    )


def unknown_keys(
    events: DataFrame, roster: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return the counts, event-time range and first source of each key that is not on the roster.

    Unknown keys are identified from the key column alone, so only their rows go through the more expensive aggregation.
    """
    unmatched_keys = materialize(
        events.select("user_id").distinct().join(roster, "user_id", "left_anti")
    )
    return (
        prefilter_by_keys(events, unmatched_keys, ["user_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct(window_start(window_ms)).alias("window_count"),
            F.min("time_ms").alias("first_time_ms"),
            F.max("time_ms").alias("last_time_ms"),
            min_by("source_id", struct("clock_ms", "arrival_id")).alias(
                "first_source_id"
            ),
        )
        .join(unmatched_keys, "user_id", "left_semi")
    )


def misassigned_keys(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return roster keys with more events from another source than from their assigned one, with their top source."""
    assignments = roster.select("user_id", col("source_id").alias("roster_source_id"))
    return (
        events.groupBy("user_id", "source_id")
        .count()
        .join(assignments, "user_id")
        .groupBy(*assignments.columns)
        .agg(
            min_by("source_id", struct(-col("count"), "source_id")).alias(
                "main_source_id"
            ),
            F.sum("count").alias("event_count"),
            sum_if(col("source_id") == col("roster_source_id"), "count").alias(
                "roster_source_events"
            ),
            F.max("count").alias("main_source_events"),
        )
        .filter(col("main_source_events") > col("roster_source_events"))
    )
