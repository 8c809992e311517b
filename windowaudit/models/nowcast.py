"""Prediction of a window's final count at window end, before late events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
)

from windowaudit.functions.time import window_start
from windowaudit.rules import DEFAULT_RULES, AuditRules


def early_and_final_counts(
    events: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``early_count``, ``final_count`` and ``early_flood`` per source and window.

    Early rows are those that arrived before the window ended; source-windows with none are excluded.
    ``early_flood`` is the number of early rows in excess of the per-key cap.
    """
    window = window_start(rules.window_ms)
    return (
        events.groupBy("source_id", window.alias("window_start_ms"), "user_id")
        .agg(
            count_if(col("clock_ms") - rules.window_ms < window).alias("early"),
            count("*").alias("final"),
        )
        .groupBy("source_id", "window_start_ms")
        .agg(
            F.sum("early").alias("early_count"),
            F.sum("final").alias("final_count"),
            F.sum(greatest(col("early") - rules.cap, lit(0))).alias("early_flood"),
        )
        .filter(col("early_count") > 0)
    )


def nowcast(history: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``predicted_count`` to ``current``, using only its early counts and the completed windows in ``history``.

    Each source's baseline is its median volume and median ratio of late to early rows. A low early count can mean
    lower volume (few late events to come) or higher lag (the rest of the usual volume still to come), so the
    prediction averages the two estimates. Rows over the cap have no baseline volume and are extrapolated by the ratio
    alone. Sources without history fall back to the global ratio.
    """
    early_count = col("early_count")
    over_cap_count = col("early_flood")
    capped_count = early_count - over_cap_count
    late_ratio = percentile_approx(
        (col("final_count") - early_count) / early_count, 0.5
    )
    baselines = history.groupBy("source_id").agg(
        late_ratio.alias("late_ratio"),
        percentile_approx(capped_count, 0.5).alias("usual_steady"),
    )
    ratio = coalesce("late_ratio", history.agg(late_ratio).scalar(), lit(0.0))
    late_if_low_volume = capped_count * ratio
    late_if_delayed = greatest(
        coalesce("usual_steady", capped_count) * (1 + ratio) - capped_count, lit(0.0)
    )
    predicted = (
        early_count
        + (late_if_low_volume + late_if_delayed) / 2
        + over_cap_count * ratio
    )
    return current.join(baselines, "source_id", "left").select(
        *current.columns, predicted.alias("predicted_count")
    )
