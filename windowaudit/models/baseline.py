"""Count anomaly detection against per-key baselines, for feeds with no configured expected count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from windowaudit.functions.time import DAY_MS
from windowaudit.functions.verdicts import count_status
from windowaudit.operators.roster import (
    explode_missed_windows,
    join_roster_stats,
    number_windows,
)
from windowaudit.operators.windows import KEY_WINDOW_COLS, keyed_window_stats
from windowaudit.storage import materialize


def detect_count_anomalies(
    events: DataFrame, window_ms: int = DAY_MS, mad_threshold: int = 3
) -> DataFrame:
    """Return key-windows whose count differs from the key's median by at least ``mad_threshold * spread``.

    ``expected_count`` is the key's median over all non-empty windows of the feed, and ``spread`` is the median
    absolute deviation (MAD), with a minimum of 1. A key has a count of 0 in windows where it is missing. Consecutive
    missing windows are run-length encoded as one weighted row, which is exploded only if it is anomalous.
    """
    stats = materialize(
        keyed_window_stats(events, window_ms=window_ms).select(
            *KEY_WINDOW_COLS, "event_count"
        )
    )
    windows = number_windows(stats.select("window_start_ms").distinct(), window_ms)
    count = col("event_count")
    weighted_counts = array(
        struct(count.alias("value"), count.isNotNull().cast("bigint").alias("weight")),
        struct(
            lit(0).cast("bigint").alias("value"), col("absent_after").alias("weight")
        ),
    )
    abs_deviation = F.abs(count - col("expected_count"))
    anomalies = materialize(
        join_roster_stats(stats, stats.select("user_id").distinct(), windows)
        .select(
            *KEY_WINDOW_COLS,
            "window_no",
            "absent_after",
            inline(weighted_counts).alias("event_count", "weight")
        )
        .filter(col("weight") > 0)
        .transform(_with_key_median, "expected_count", count)
        .transform(_with_key_median, "spread", greatest(abs_deviation, lit(1)))
        .filter(abs_deviation >= mad_threshold * col("spread"))
        .withColumn("status", count_status(count, col("expected_count")))
    )
    output_cols = [
        *KEY_WINDOW_COLS,
        "event_count",
        "expected_count",
        "spread",
        "status",
    ]
    missed_windows = explode_missed_windows(anomalies.filter(count == 0), windows)
    return (
        anomalies.filter(count > 0)
        .select(*output_cols)
        .union(missed_windows.select(*output_cols))
    )


def _with_key_median(rows: DataFrame, name: str, value: Column) -> DataFrame:
    key_spec = Window.partitionBy("user_id")
    cumulative_weight = F.sum("weight").over(key_spec.orderBy(value))
    median_candidates = rows.withColumn(
        name, when(2 * cumulative_weight >= F.sum("weight").over(key_spec), value)
    )
    return median_candidates.withColumn(name, F.min(name).over(key_spec))
