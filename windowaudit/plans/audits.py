"""Streaming audit jobs. By default, a stored table is processed as a single backlog, so none of its rows is late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from windowaudit.functions.time import floor_to
from windowaudit.functions.verdicts import Mode
from windowaudit.models.split import clock_midpoint
from windowaudit.operators.parse import valid_messages
from windowaudit.operators.windows import bad_keys
from windowaudit.plans import sql
from windowaudit.plans.publishing import DEFAULT_GENERATOR_CONFIG, TEN_SLICE_SCHEDULE
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.generator import GeneratorConfig, Pace
from windowaudit.sources.replay import Inbox, replay_in_order
from windowaudit.sources.tables import (
    read_arrivals,
    read_events,
    read_messages,
    read_roster,
    stream_table,
)
from windowaudit.sources.topics import Topic
from windowaudit.storage import new_job_dir
from windowaudit.streaming import audit
from windowaudit.streaming.gate import QualityGateError, run_quality_gate
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.live import POLL_MS, start_live_audit
from windowaudit.streaming.slowest_source import start_slowest_source_audit
from windowaudit.streaming.soak import start_generated_audit


def audit_topic_stream(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
    topic: Topic | None = None,
) -> DataFrame:
    """Verify that each closed window of a topic contains every key with the expected event count.

    Writes ``report``, ``quarantine`` and ``meter``. Pass ``topic`` to read a broker instead of the stored messages.
    """
    messages = (
        topic.stream(spark)
        if topic
        else stream_table(spark, data_dir, "topic_messages")
    )
    job_dir = job_dir or new_job_dir(spark, "audit_topic_stream")
    num_keys = read_roster(spark, data_dir).count()
    return (
        audit.start_topic_audit(messages, job_dir, num_keys, rules, options, mode)
        .wait()
        .read("report")
    )


def audit_live_topic(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
    topic: Topic | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Audit the topic in append order: close windows per poll, detect cap violations early, and retain all late rows.

    Writes ``report``, ``late``, ``quarantine`` and ``counts``. Stored messages are replayed in about ``num_batches``
    batches without splitting a poll; pass ``topic`` to consume from a broker instead.
    """
    job_dir = job_dir or new_job_dir(spark, "audit_live_topic")
    if topic:
        messages = topic.stream(spark)
    else:
        poll_start_ms = floor_to(unix_millis("appended_at"), POLL_MS)
        messages = replay_in_order(
            read_messages(spark, data_dir),
            poll_start_ms,
            num_batches,
            f"{job_dir}/schedule",
        )
    num_keys = read_roster(spark, data_dir).count()
    job = start_live_audit(
        messages, job_dir, num_keys, rules, options, mode, whole_polls=topic is None
    )
    return job.wait().read("windows")


def audit_generated_stream(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
    config: GeneratorConfig = DEFAULT_GENERATOR_CONFIG,
    schedule: Pace = TEN_SLICE_SCHEDULE,
) -> DataFrame:
    """Generate out-of-order events for the roster and audit them in the same job, which fails on any violation."""
    job_dir = job_dir or new_job_dir(spark, "audit_generated_stream")
    report = (
        start_generated_audit(
            read_roster(spark, data_dir), config, schedule, job_dir, options
        )
        .wait()
        .read("report")
    )
    return report.select(
        "window_start_ms",
        "key_count",
        "event_count",
        "bad_keys",
        "passed",
        "first_time_ms",
        "last_time_ms",
    )


def audit_fail_fast(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the audit as a quality gate that stops at the first failing window, and return the verdicts up to it.

    Windows that ended before the log's first arrival are caused by clock skew and are skipped.
    """
    job_dir = job_dir or new_job_dir(spark, "audit_fail_fast")
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    num_keys = read_roster(spark, data_dir).count()
    log_start_ms = read_arrivals(spark, data_dir).agg(F.min("clock_ms")).first()[0]
    try:
        verdicts = run_quality_gate(
            arrivals, job_dir, num_keys, log_start_ms, rules, options
        )
    except QualityGateError as exc:
        verdicts = exc.judged
    return verdicts.drop("reason")


def audit_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Test checkpoint recovery: audit the first half of the log, stop, and resume with the second half.

    ``run_no`` identifies the run that closed a window. Open windows keep their state across the restart.
    """
    job_dir = job_dir or new_job_dir(spark, "audit_resume_after_stop")
    arrivals = read_arrivals(spark, data_dir).select("clock_ms", "user_id", "time_ms")
    in_first_half = col("clock_ms") <= clock_midpoint(arrivals)
    inbox = Inbox(spark, f"{job_dir}/inbox", arrivals.schema)
    for run_no, run_filter in enumerate((in_first_half, ~in_first_half), start=1):
        inbox.deliver(arrivals.filter(run_filter), f"half-{run_no}")
        windows = audit.closed_window_counts(
            inbox.stream(), rules, bad_keys(rules.expected)
        )
        report = windows.withColumn("run_no", lit(run_no))
        job = StreamJob(spark, job_dir).append("report", report).wait()
    return job.read("report").select(
        "window_start_ms", "run_no", "key_count", "event_count", "bad_keys"
    )


def audit_slowest_source(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
) -> DataFrame:
    """Audit arrivals using the slowest source's watermark, so that a stalled source causes no false positives."""
    job_dir = job_dir or new_job_dir(spark, "audit_slowest_source")
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    num_keys = read_roster(spark, data_dir).count()
    source_ids = [
        row.source_id
        for row in read_events(spark, data_dir).select("source_id").distinct().collect()
    ]
    return (
        start_slowest_source_audit(
            arrivals, source_ids, job_dir, num_keys, rules, options, mode
        )
        .wait()
        .read("report")
    )


def stream_dedup_audit(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Audit the topic after deduplicating events, so that retries and redeliveries cause no false positives."""
    job_dir = job_dir or new_job_dir(spark, "stream_dedup_audit")
    messages = stream_table(spark, data_dir, "topic_messages")
    num_keys = read_roster(spark, data_dir).count()
    job = audit.start_dedup_audit(
        valid_messages(messages), job_dir, num_keys, rules, options
    ).wait()
    return job.read("report").select(
        "window_start_ms",
        "event_count",
        "key_count",
        "keys_under",
        "keys_over",
        "passed",
    )


def stream_sliding_audit(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    span: int = 5,
) -> DataFrame:
    """Count each key's events over a sliding range of ``span`` windows to detect sustained under- or over-delivery."""
    job_dir = job_dir or new_job_dir(spark, "stream_sliding_audit")
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    return (
        audit.start_sliding_audit(arrivals, job_dir, span, rules, options)
        .wait()
        .read("report")
    )


def stream_approx_key_check(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Monitor each window's approximate distinct key count when cardinality is too high for per-key state."""
    job_dir = job_dir or new_job_dir(spark, "stream_approx_key_check")
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    num_keys = read_roster(spark, data_dir).count()
    return (
        audit.start_approx_key_check(arrivals, job_dir, num_keys, rules, options)
        .wait()
        .read("report")
    )


AUDIT_TOPIC_STREAM_SQL = f"""
WITH {sql.MESSAGES}, {sql.counts_cte('valid')}, {sql.VERDICTS}
SELECT * FROM verdicts WHERE {sql.window_closed_predicate('valid')}"""

AUDIT_LIVE_TOPIC_SQL = f"""
WITH {sql.MESSAGES},
polled AS (SELECT *, {sql.floor('appended_ms', 8000)} AS poll_ms FROM valid),
judged AS (
    SELECT *, window_start_ms + 120000 <= greatest(0, max(time_ms) OVER earlier_polls) AS dropped
    FROM polled WINDOW earlier_polls AS (ORDER BY poll_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
counts AS (
    SELECT window_start_ms, count(*) FILTER (dropped) AS lost, count(*) FILTER (NOT dropped) AS n,
           (list(poll_ms ORDER BY poll_ms) FILTER (NOT dropped))[5] AS fifth
    FROM judged GROUP BY window_start_ms, user_id)
SELECT window_start_ms, sum(lost)::BIGINT AS dropped_rows, sum(n)::BIGINT AS event_count,
       count(*) FILTER (n > 0) AS key_count, count(*) FILTER (n NOT IN (0, 3)) AS bad_keys, min(fifth) AS cap_poll_ms,
       CASE WHEN window_start_ms + 120000 > (SELECT greatest(0, max(time_ms)) FROM valid) THEN 'open'
            WHEN bad_keys = 0 AND key_count = {sql.ROSTER_SIZE} THEN 'passed' ELSE 'failed' END AS verdict
FROM counts GROUP BY 1"""

AUDIT_FAIL_FAST_SQL = f"""
WITH {sql.COUNTS},
judged AS (
    SELECT window_start_ms, count(*) AS key_count,
           CASE WHEN max(n) > 4 THEN 'over_cap' WHEN bool_or(n <> 3) THEN 'wrong_count'
                WHEN count(*) <> {sql.ROSTER_SIZE} THEN 'wrong_keys' ELSE 'ok' END AS verdict,
           coalesce(min(user_id) FILTER (n > 4), min(user_id) FILTER (n <> 3)) AS bad_user_id
    FROM counts
    WHERE {sql.window_closed_predicate('counted')} AND window_start_ms + 60000 > (SELECT min(clock_ms) FROM event_arrivals)
    GROUP BY 1)
SELECT * FROM judged WHERE window_start_ms <= ALL (SELECT window_start_ms FROM judged WHERE verdict <> 'ok')"""

AUDIT_RESUME_AFTER_STOP_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
halves AS (SELECT *, 2 * clock_ms <= (SELECT min(clock_ms) + max(clock_ms) FROM event_arrivals) AS early FROM counted),
runs AS (SELECT *, if({sql.window_closed_predicate('halves WHERE early')}, 1, 2) AS run_no FROM halves),
counts AS (SELECT window_start_ms, run_no, user_id, count(*) AS n FROM runs WHERE early OR run_no = 2 GROUP BY 1, 2, 3)
SELECT window_start_ms, run_no, count(*) AS key_count, sum(n)::BIGINT AS event_count,
       count(*) FILTER (n <> 3) AS bad_keys
FROM counts WHERE {sql.window_closed_predicate('counted')} GROUP BY 1, 2"""

AUDIT_SLOWEST_SOURCE_SQL = f"""
WITH {sql.COUNTS}, {sql.VERDICTS}
SELECT * FROM verdicts
WHERE window_start_ms + 60000 <= ALL (SELECT max(time_ms) - 60000 FROM counted GROUP BY source_id)"""

STREAM_DEDUP_AUDIT_SQL = f"""
WITH {sql.MESSAGES}, {sql.counts_cte('(SELECT DISTINCT user_id, time_ms, window_start_ms FROM valid)')}, {sql.VERDICTS}
SELECT window_start_ms, event_count, key_count, keys_under, keys_over, passed FROM verdicts
WHERE {sql.window_closed_predicate('valid')}"""

STREAM_SLIDING_AUDIT_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
slides AS (SELECT user_id, window_start_ms - 60000 * unnest([0, 1, 2, 3, 4]) AS window_start_ms FROM counted),
{sql.counts_cte('slides')}
SELECT window_start_ms, count(*) AS key_count, sum(n)::BIGINT AS event_count, count(*) FILTER (n < 15) AS keys_under,
       count(*) FILTER (n > 15) AS keys_over, sum(greatest(15 - n, 0))::BIGINT AS shortfall
FROM counts WHERE {sql.window_closed_predicate('counted', 300000)} GROUP BY 1"""
