"""Route a stream of events by lateness, retaining both accepted and late rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from windowaudit.functions.columns import MIN_LONG
from windowaudit.functions.wire import is_complete
from windowaudit.operators.lateness import is_too_late, with_high_water_mark
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import CarriedState
from windowaudit.sources.files import read_parquet_or_empty, overwrite_partitions
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob


def start_late_routing(
    arrivals: DataFrame,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Write each row once under ``routes``, to ``route=accepted``, ``route=too_late`` or ``route=invalid``.

    Each row is checked against its source's watermark just before it arrived, so the result is independent of
    micro-batch boundaries as long as batches follow arrival order. Keyed state would process an entire source in one
    task. Instead, each batch is scanned in parallel and only the per-source high-water marks are checkpointed.
    """
    job = StreamJob(arrivals.sparkSession, job_dir, options)
    state = CarriedState(
        job.spark,
        job.checkpoint_path("high_marks"),
        arrivals.select("source_id", "time_ms").schema,
    )
    watermark = col("high_mark_ms") - rules.delay_ms
    route = (
        when(~is_complete(), "invalid")
        .when(is_too_late(watermark, rules.window_ms), "too_late")
        .otherwise("accepted")
        .alias("route")
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        # Seed each source with its checkpointed high-water mark, as a row that sorts before all real arrivals.
        seed_cols = {
            "clock_ms": lit(MIN_LONG),
            "arrival_id": lit(MIN_LONG),
            "is_carried": lit(True),
        }
        seeded = batch.unionByName(
            state.received_by(batch_id).withColumns(seed_cols), allowMissingColumns=True
        )
        with_marks = with_high_water_mark(seeded).filter(col("is_carried").isNull())
        routed = with_marks.select(
            *arrivals.columns, route, lit(batch_id).alias("batch_id")
        )
        overwrite_partitions(routed, job.path("routes"), ["route", "batch_id"])
        state.hand_on(
            seeded.groupBy("source_id").agg(F.max("time_ms").alias("time_ms")), batch_id
        )

    schema = arrivals.withColumn("route", lit("")).schema
    job.offer(
        "routes", lambda: read_parquet_or_empty(job.spark, job.path("routes"), schema)
    )
    return job.for_each_batch("routes", arrivals, route_batch)
