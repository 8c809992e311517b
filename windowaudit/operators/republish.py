"""Operators for repairing a topic by republishing events from other copies of the feed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from windowaudit.functions.time import window_start
from windowaudit.functions.wire import is_complete
from windowaudit.rules import DEFAULT_RULES, AuditRules

_EVENT_COLS = ["user_id", "time_ms"]


def count_event_occurrences(
    existing_counts: DataFrame | None = None, **datasets: DataFrame
) -> DataFrame:
    """Count each distinct event's rows in each of the named ``datasets``, merged with any ``existing_counts``.

    The inputs are unioned and aggregated instead of joined, so duplicate events cannot cause join fan-out.
    """
    tagged = [
        df.filter(is_complete()).select(*_EVENT_COLS, lit(1).alias(name))
        for name, df in datasets.items()
    ]
    inputs = tagged if existing_counts is None else [existing_counts, *tagged]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), inputs
    )
    totals = [
        zeroifnull(F.sum(name)).alias(name)
        for name in unioned.drop(*_EVENT_COLS).columns
    ]
    return unioned.groupBy(*_EVENT_COLS).agg(*totals)


def repair_effect(
    occurrences: DataFrame, roster: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count, per window, the republished events and the roster keys below the expected count before and after repair.

    ``occurrences`` holds each event's row counts in the ``held``, ``arrived`` and ``republished`` datasets.
    """
    in_topic = col("held") > 0
    republished = col("republished")
    on_roster = col("on_roster").isNotNull()
    num_keys = roster.agg(count("*")).scalar()
    key_windows = occurrences.groupBy("user_id", window_start(rules.window_ms)).agg(
        count_if(in_topic).alias("events_before"),
        F.sum(when(in_topic, 0).otherwise(republished)).alias("republished"),
        F.sum(when(in_topic | (col("arrived") > 0), 0).otherwise(republished)).alias(
            "backfill_only"
        ),
        count_if(in_topic | (republished > 0)).alias("events_after"),
    )
    sum_cols = ["events_before", "republished", "backfill_only"]
    phases = ("before", "after")
    return (
        key_windows.join(
            roster.select("user_id", lit(True).alias("on_roster")), "user_id", "left"
        )
        .groupBy("window_start_ms")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            *[
                count_if(on_roster & (col(f"events_{phase}") >= rules.expected)).alias(
                    phase
                )
                for phase in phases
            ],
        )
        .select(
            "window_start_ms",
            *sum_cols,
            *[(num_keys - col(phase)).alias(f"short_{phase}") for phase in phases],
        )
    )
