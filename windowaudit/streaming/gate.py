"""A streaming data quality gate that stops permanently at the first window that fails the audit."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, format_string, struct, when

from windowaudit.functions.wire import is_complete
from windowaudit.operators.windows import (
    keyed_window_stats,
    keys_per_window,
    with_event_time_watermark,
)
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import BatchLog
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob


class QualityGateError(Exception):
    """Raised when a window fails the audit. ``judged`` holds every window up to and including the failed one."""

    def __init__(self, reason: str, verdicts: DataFrame):
        super().__init__(reason)
        self.judged = verdicts


def run_quality_gate(
    events: DataFrame,
    job_dir: str,
    num_keys: int,
    since_ms: int | None = None,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Validate closed windows oldest first, persist the verdicts, and return them if the stream ends with no failure.

    Windows that end at or before ``since_ms`` are skipped. ``verdict`` is the first match among ``over_cap``,
    ``wrong_count``, ``wrong_keys`` and ``ok``.

    Raises:
        QualityGateError: at the first window that is not ``ok``. Later calls with the same ``job_dir`` raise it again
            without starting the stream.
    """
    stats = keyed_window_stats(
        with_event_time_watermark(events.filter(is_complete()), rules),
        window_ms=rules.window_ms,
    )
    if since_ms is not None:
        stats = stats.filter(col("window_start_ms") > since_ms - rules.window_ms)
    verdicts = _verdicts(stats, num_keys, rules)
    job = StreamJob(events.sparkSession, job_dir, options)
    verdict_log = BatchLog(job.spark, job.path("judged"), verdicts.schema)

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        failed_window = _first_failed_window(batch)
        verdict_log.write(
            (
                batch.filter(col("window_start_ms") <= failed_window.window_start_ms)
                if failed_window
                else batch
            ),
            batch_id,
        )
        if failed_window:
            raise QualityGateError(failed_window.reason, verdict_log.read())

    if failed_window := _first_failed_window(verdict_log.read()):
        raise QualityGateError(failed_window.reason, verdict_log.read())
    try:
        job.for_each_batch("judged", verdicts, validate_batch).wait()
    except StreamingQueryException as exc:
        if failed_window := _first_failed_window(verdict_log.read()):
            raise QualityGateError(failed_window.reason, verdict_log.read()) from exc
        raise
    return verdict_log.read()


def _verdicts(stats: DataFrame, num_keys: int, rules: AuditRules) -> DataFrame:
    count = col("event_count")
    key_stats = struct("user_id", "event_count")
    windows = keys_per_window(
        stats,
        F.min(when(count > rules.cap, key_stats)).alias("flooding"),
        F.min(when(count != rules.expected, key_stats)).alias("miscounted"),
    )
    violating_key = coalesce("flooding", "miscounted")
    verdict = (
        when(col("flooding").isNotNull(), "over_cap")
        .when(col("miscounted").isNotNull(), "wrong_count")
        .when(col("key_count") != num_keys, "wrong_keys")
        .otherwise("ok")
    )
    return windows.select(
        "window_start_ms",
        "key_count",
        verdict.alias("verdict"),
        violating_key["user_id"].alias("bad_user_id"),
        when(
            verdict != "ok",
            _format_failure_reason(verdict, violating_key, num_keys, rules),
        ).alias("reason"),
    )


def _format_failure_reason(
    verdict: Column, violating_key: Column, num_keys: int, rules: AuditRules
) -> Column:
    key_message = format_string(
        f"key %s has %d events, expected {rules.expected}",
        violating_key["user_id"],
        violating_key["event_count"],
    )
    window_message = format_string(f"found %d keys, expected {num_keys}", "key_count")
    detail = when(violating_key.isNotNull(), key_message).otherwise(window_message)
    return format_string("%s in window %d: %s", verdict, "window_start_ms", detail)


def _first_failed_window(verdicts: DataFrame):
    return verdicts.filter(col("verdict") != "ok").orderBy("window_start_ms").first()
