"""Per-source throughput, stalls and failovers from the arrival log. Rows with a null event time are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from windowaudit.functions.time import MINUTE_MS, floor_to, integer_divide
from windowaudit.operators.joins import is_broadcastable
from windowaudit.operators.lateness import with_running_arrival_totals
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    sum_in_ranges,
    running_sum,
    block_id_for_value,
)
from windowaudit.operators.percentiles import histogram
from windowaudit.storage import checkpoint, materialize

# Assumed event size when the actual size is unknown.
EVENT_BYTES = 32
MIB = 2**20
GIB = 2**30


def throughput_samples(
    arrivals: DataFrame, sample_intervals: Sequence[int], event_bytes: int = EVENT_BYTES
) -> DataFrame:
    """Compute each source's throughput between samples taken every N rows, for each N in ``sample_intervals``.

    The first sample only sets the baseline. Rates are null when no time elapsed between two samples.
    """
    numbered = with_running_arrival_totals(arrivals, rows_before=running_sum(lit(1)))
    interval_rows = col("mark_every")
    row_number = col("rows_before") + 1
    rows_per_s = try_divide(interval_rows * 1000, "elapsed_ms")
    # Each sample ends one interval and starts the next, so grouping pairs consecutive samples without another sort.
    return (
        numbered.withColumn(
            "mark_every",
            explode(lit(sorted(set(sample_intervals))).cast("array<bigint>")),
        )
        .filter(row_number % interval_rows == 0)
        .withColumn(
            "total_rows", explode(array(row_number, row_number + interval_rows))
        )
        .groupBy("mark_every", "source_id", "total_rows")
        .agg(
            count("*").alias("marks"),
            (F.max("clock_ms") - F.min("clock_ms")).alias("elapsed_ms"),
        )
        .filter(col("marks") == 2)
        .drop("marks")
        .withColumns(
            {
                "rows_per_s": rows_per_s,
                "mib_per_s": rows_per_s * event_bytes / MIB,
                "total_gib": integer_divide(col("total_rows") * event_bytes, GIB),
            }
        )
    )


def source_stalls(
    arrivals: DataFrame, threshold_ms: int = MINUTE_MS, burst_ms: int = MINUTE_MS
) -> DataFrame:
    """Find each source's stalls, with row counts for the subsequent burst and for other sources during the stall."""
    # A stall is longer than one period, so the first and last arrival time of each period are enough to detect it.
    period = floor_to("clock_ms", threshold_ms).alias("period_ms")
    periods = arrivals.groupBy("source_id", period).agg(
        F.min("clock_ms").alias("resumed_ms"), F.max("clock_ms").alias("last_ms")
    )
    gaps = with_running_aggregates(
        checkpoint(periods),
        by=["source_id"],
        order=["period_ms"],
        block=block_id_for_value("period_ms", threshold_ms),
        stalled_ms=running_max("last_ms"),
    )
    stall_start = col("stalled_ms")
    stall_end = col("resumed_ms")
    stalls = checkpoint(
        gaps.filter(stall_end - stall_start > threshold_ms).select(
            "source_id", stall_start, stall_end
        )
    )
    arrival_times = _coarsen_clocks(arrivals, stalls, threshold_ms, burst_ms)
    arrival_counts = materialize(histogram(arrival_times, ["source_id"], "clock_ms"))
    burst_counts = sum_in_ranges(
        stalls,
        arrival_counts,
        stall_end,
        stall_end + burst_ms,
        "burst_rows",
        by=["source_id"],
    )
    other_source_counts = sum_in_ranges(
        stalls, arrival_counts, stall_start + 1, stall_end, "others_rows"
    )
    return burst_counts.join(other_source_counts, stalls.columns)


def source_failovers(arrivals: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Find consecutive wall-clock periods in which keys arrived through a failover source instead of their main one.

    A key's main source is the one with the most rows for it. ``peak_keys`` is the maximum number of keys rerouted in
    one period.
    """
    key_source_spec = Window.partitionBy("user_id", "source_id")
    key_spec = Window.partitionBy("user_id")
    source_pair_cols = ["main_source_id", "stand_in_source_id"]
    periods = (
        arrivals.filter(col("user_id").isNotNull())
        .groupBy(
            "user_id", "source_id", floor_to("clock_ms", period_ms).alias("period_ms")
        )
        .count()
        .repartition("user_id")
        .withColumn(
            "precedence", struct(-F.sum("count").over(key_source_spec), "source_id")
        )
        .withColumn("main_source_id", F.min("precedence").over(key_spec)["source_id"])
        .filter(col("source_id") != col("main_source_id"))
        .withColumnRenamed("source_id", "stand_in_source_id")
        .groupBy(*source_pair_cols, "period_ms")
        .agg(count("*").alias("keys"), F.sum("count").alias("rows"))
    )
    run_id = integer_divide("period_ms", period_ms) - F.row_number().over(
        Window.partitionBy(*source_pair_cols).orderBy("period_ms")
    )
    return (
        periods.withColumn("run", run_id)
        .groupBy(*source_pair_cols, "run")
        .agg(
            F.min("period_ms").alias("start_ms"),
            (F.max("period_ms") + period_ms).alias("end_ms"),
            F.sum("rows").alias("row_count"),
            F.max("keys").alias("peak_keys"),
        )
        .drop("run")
    )


def _coarsen_clocks(
    arrivals: DataFrame, stalls: DataFrame, period_ms: int, burst_ms: int
) -> DataFrame:
    """Floor arrival times to their period, except in periods with a stall or burst boundary, which need exact times."""
    if not is_broadcastable(stalls):
        return arrivals
    bounds = (col("stalled_ms") + 1, col("resumed_ms"), col("resumed_ms") + burst_ms)
    boundary_periods = stalls.select(
        explode(array(*[floor_to(bound, period_ms) for bound in bounds])).alias("edge")
    ).distinct()
    period = floor_to("clock_ms", period_ms)
    return arrivals.join(
        broadcast(boundary_periods), period == col("edge"), "left"
    ).select(
        "source_id",
        when(col("edge").isNull(), period).otherwise(col("clock_ms")).alias("clock_ms"),
    )
