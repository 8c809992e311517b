"""Soak tests that generate a fault-free event stream and audit it in the same job.

Any violation fails the run, because it means the platform dropped, duplicated or misassigned an event.
"""

from statistics import median_low

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from windowaudit import storage
from windowaudit.operators.windows import bad_keys
from windowaudit.session import session_settings
from windowaudit.sources.generator import GeneratorConfig, Pace, generate_event_stream
from windowaudit.streaming.audit import closed_window_verdicts
from windowaudit.streaming.job import (
    COUNT_ON_DISK_ENTRIES,
    DEFAULT_OPTIONS,
    RunOptions,
    StreamJob,
)
from windowaudit.streaming.meter import observe_throughput

_METRICS_SCHEMA = pa.schema(
    {
        "state_store": pa.string(),
        "key_count": pa.int64(),
        "event_count": pa.int64(),
        "closed_windows": pa.int64(),
        "passed_windows": pa.int64(),
        "rows_per_s": pa.float64(),
        "median_verdict_ms": pa.int64(),
        "max_verdict_ms": pa.int64(),
        "peak_state_rows": pa.int64(),
        "peak_memory_bytes": pa.int64(),
        "checkpoint_bytes": pa.int64(),
    }
)


def start_generated_audit(
    keys: DataFrame,
    config: GeneratorConfig,
    schedule: Pace,
    job_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Generate and audit events until the last slice is processed or the job is stopped.

    The ``report`` output also includes ``bad_keys`` and each window's ``first_time_ms`` and ``last_time_ms``.
    """
    extra_aggs = (
        bad_keys(config.rules.expected),
        F.min("first_time_ms").alias("first_time_ms"),
        F.max("last_time_ms").alias("last_time_ms"),
    )
    events = generate_event_stream(keys, config, schedule, job_dir)
    verdicts = closed_window_verdicts(
        observe_throughput(events), keys.count(), config.rules, "fail", extra_aggs
    )
    return StreamJob(keys.sparkSession, job_dir, options.for_pace(schedule)).append(
        "report", verdicts
    )


def compare_state_stores(
    keys: DataFrame, config: GeneratorConfig, num_slices: int, job_dir: str
) -> DataFrame:
    """Run the same soak test with in-memory and on-disk state stores, and return one row of metrics for each.

    Verdict latency is measured from the start of the batch whose events close a window to the end of the batch that
    writes its verdict.
    """
    spark, metrics = keys.sparkSession, []
    metrics_conf = {
        "spark.sql.streaming.numRecentProgressUpdates": str(num_slices + 10),
        COUNT_ON_DISK_ENTRIES: "true",
    }
    for store, on_disk in (("in_memory", False), ("on_disk", True)):
        options = RunOptions(on_disk_state=on_disk)
        with session_settings(spark, metrics_conf):
            job = start_generated_audit(
                keys, config, Pace(num_slices), f"{job_dir}/{store}", options
            )
        job.wait()
        metrics.append(
            {
                "state_store": store,
                **_collect_audit_metrics(job),
                **_collect_state_metrics(job),
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(metrics, _METRICS_SCHEMA))


def _collect_audit_metrics(job: StreamJob) -> dict:
    summary = job.read("report").agg(
        zeroifnull(F.max("key_count")).alias("key_count"),
        count("*").alias("closed_windows"),
        count_if("passed").alias("passed_windows"),
    )
    totals = job.meter.totals().first()
    return {
        **summary.first().asDict(),
        "event_count": totals.total_rows,
        "rows_per_s": totals.rows_per_s,
    }


def _collect_state_metrics(job: StreamJob) -> dict:
    progress_updates = job.queries["report"].recentProgress

    def get_peak(metric_fn) -> int:
        return max(
            sum(map(metric_fn, progress.stateOperators))
            for progress in progress_updates
        )

    latencies = [
        closing_batch.batchDuration + output_batch.batchDuration
        for closing_batch, output_batch in zip(progress_updates, progress_updates[1:])
        if any(state.numRowsRemoved for state in output_batch.stateOperators)
    ]
    return {
        "median_verdict_ms": median_low(latencies) if latencies else None,
        "max_verdict_ms": max(latencies, default=None),
        "peak_state_rows": get_peak(lambda state: state.numRowsTotal),
        "peak_memory_bytes": get_peak(lambda state: state.memoryUsedBytes),
        "checkpoint_bytes": storage.size_bytes(
            job.spark, job.checkpoint_path("report")
        ),
    }
