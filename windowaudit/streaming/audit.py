"""Streaming audit jobs. Each audit writes one row per closed window to ``report`` with exactly-once semantics.

A window closes, and its state is evicted, when the watermark reaches its end. Late rows are dropped, and each
batch's metrics count the key-windows affected. ``streaming.live`` and ``streaming.routing`` retain all late rows,
and ``streaming.slowest_source`` waits for a lagging input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    hll_sketch_estimate,
    lit,
    octet_length,
    size,
    try_divide,
)

from windowaudit import storage
from windowaudit.functions.columns import sum_if
from windowaudit.functions.stream_time import stream_window
from windowaudit.functions.time import window_start
from windowaudit.functions.verdicts import Mode, is_fail_mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators.checks import check_count_cap, window_verdicts
from windowaudit.operators.parse import parse_events, rejected_messages
from windowaudit.operators.sketches import key_sketch_agg
from windowaudit.operators.windows import (
    keyed_window_stats,
    count_violation_aggs,
    keys_per_window,
    sliding_window_counts,
    with_event_time_watermark,
)
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import empty_dataframe
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.meter import observe_throughput


def closed_window_counts(
    events: DataFrame, rules: AuditRules = DEFAULT_RULES, *extra: Column
) -> DataFrame:
    """Compute ``keys_per_window`` over an event stream. Use this when there is no expected key count to check."""
    return keys_per_window(
        keyed_window_stats(
            _watermark_complete_events(events, rules), window_ms=rules.window_ms
        ),
        *extra,
    )


def closed_window_verdicts(
    events: DataFrame,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    on_violation: Mode = "report",
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Compute ``window_verdicts`` over an event stream. The result can be written to any sink in append mode.

    Each batch reports its closed and failed window counts in the ``verdicts`` observed metrics.
    """
    stats = keyed_window_stats(
        _watermark_complete_events(events, rules), window_ms=rules.window_ms
    )
    return window_verdicts(stats, num_keys, rules, on_violation, extra).observe(
        "verdicts",
        F.count("*").alias("closed_windows"),
        count_if(~col("passed")).alias("failed_windows"),
        F.max("window_start_ms").alias("newest_window_ms"),
    )


def start_event_audit(
    events: DataFrame,
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
    extra: tuple[Column, ...] = (),
) -> StreamJob:
    """Audit typed events and record throughput metrics.

    In ``fail`` mode a violation fails the job. A key that exceeds the cap fails it before the window closes.
    """
    verdicts = closed_window_verdicts(
        observe_throughput(events), num_keys, rules, mode, extra
    )
    job = StreamJob(events.sparkSession, job_dir, options).append("report", verdicts)
    return _start_cap_check(job, events, rules) if is_fail_mode(mode) else job


def start_topic_audit(
    messages: DataFrame,
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
    extra: tuple[Column, ...] = (),
) -> StreamJob:
    """Parse and audit a topic's messages and record throughput metrics.

    Invalid messages go to ``quarantine`` with their partition, offset and reason. In ``fail`` mode, an invalid
    message or a violation fails the job; a key that exceeds the cap fails it in the same batch.
    """
    events = parse_events(
        observe_throughput(messages, octet_length("payload")), on_error=mode
    )
    job = (
        StreamJob(messages.sparkSession, job_dir, options)
        .append("report", closed_window_verdicts(events, num_keys, rules, mode, extra))
        .append("quarantine", rejected_messages(messages))
    )
    return (
        _start_cap_check(job, parse_events(messages), rules)
        if is_fail_mode(mode)
        else job
    )


def start_dedup_audit(
    events: DataFrame,
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Audit an at-least-once stream, deduplicating events by key and timestamp.

    Each key-window keeps its distinct timestamps (at most one per millisecond) in state until it closes.
    """
    stats = (
        _watermark_complete_events(events, rules)
        .groupBy(
            "user_id", window_start(rules.window_ms), stream_window(rules.window_ms)
        )
        .agg(size(collect_set("time_ms")).alias("event_count"))
    )
    return StreamJob(events.sparkSession, job_dir, options).append(
        "report", window_verdicts(stats, num_keys, rules)
    )


def start_sliding_audit(
    events: DataFrame,
    job_dir: str,
    span: int = 5,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Audit each key over a sliding range of ``span`` windows to detect sustained undercounts and overcounts."""
    expected = span * rules.expected
    count = col("event_count")
    counts = sliding_window_counts(events.filter(is_complete()), span, rules)
    report = keys_per_window(
        counts,
        *count_violation_aggs(expected),
        sum_if(count < expected, expected - count).alias("shortfall"),
    )
    return StreamJob(events.sparkSession, job_dir, options).append("report", report)


def start_approx_key_check(
    events: DataFrame,
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Estimate distinct keys per window with a fixed-size HLL sketch, for when per-key state would be too large."""
    report = (
        _watermark_complete_events(events, rules)
        .groupBy(window_start(rules.window_ms), stream_window(rules.window_ms))
        .agg(
            F.count("*").alias("event_count"),
            hll_sketch_estimate(key_sketch_agg()).alias("approx_keys"),
        )
        .drop("window")
        .withColumn("expected_keys", lit(num_keys).cast("bigint"))
        .withColumn("coverage", try_divide("approx_keys", "expected_keys"))
    )
    return StreamJob(events.sparkSession, job_dir, options).append("report", report)


def start_window_stats(
    events: DataFrame,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append ``keyed_window_stats`` to ``stats`` as each window closes. Null keys form their own group."""
    stats = keyed_window_stats(
        with_event_time_watermark(events, rules), window_ms=rules.window_ms
    )
    return StreamJob(events.sparkSession, job_dir, options).append(
        "stats", stats.drop("window")
    )


def open_window_stats(job: StreamJob) -> DataFrame:
    """Read the stats of open windows from the latest checkpoint of a ``start_window_stats`` job."""
    checkpoint_dir = job.checkpoint_path("stats")
    schema = job.read("stats").schema
    if not any(
        name.isdigit()
        for name in storage.list_names(job.spark, f"{checkpoint_dir}/commits")
    ):
        return empty_dataframe(job.spark, schema)
    state = job.spark.read.format("statestore").load(checkpoint_dir)
    return state.select("key.user_id", "key.window_start_ms", "value.*").toDF(
        *schema.names
    )


def _start_cap_check(job: StreamJob, events: DataFrame, rules: AuditRules) -> StreamJob:
    """Enforce the count cap on open windows.

    This needs a separate query because verdicts are only emitted when a window closes.
    """
    stats = keyed_window_stats(
        _watermark_complete_events(events, rules), window_ms=rules.window_ms
    )
    return job.start(
        "cap",
        check_count_cap(stats, rules.cap, "fail")
        .writeStream.outputMode("update")
        .format("noop"),
    )


def _watermark_complete_events(events: DataFrame, rules: AuditRules) -> DataFrame:
    return with_event_time_watermark(events.filter(is_complete()), rules)
