"""Batch audit jobs that compute and validate event counts per key and window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from windowaudit.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, utc_date
from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators import checks, violations, windows
from windowaudit.operators.parse import key_by_field
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import write_report, write_table
from windowaudit.sources.tables import (
    validate_table_schema,
    read_activity,
    read_arrivals,
    read_events,
    read_stats,
    roster_size,
)
from windowaudit.storage import new_job_dir

WINDOW_SIZES_MS = (MINUTE_MS, 5 * MINUTE_MS, 15 * MINUTE_MS, HOUR_MS)


def audit_stored_log(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    mode: Mode = "report",
) -> DataFrame:
    """Audit every window of a stored log, including all late rows.

    Writes the verdicts to ``report`` and the rows without a key or time to ``quarantine``; a rerun overwrites both.
    """
    validate_table_schema(spark, data_dir, "event_arrivals")
    job_dir = job_dir or new_job_dir(spark, "audit_stored_log")
    write_table(
        read_arrivals(spark, data_dir).filter(~is_complete()), f"{job_dir}/quarantine"
    )
    verdicts = checks.window_verdicts(
        read_stats(spark, data_dir, rules), roster_size(spark, data_dir), rules, mode
    )
    return write_table(verdicts, f"{job_dir}/report")


def daily_activity_audit(
    spark: SparkSession, data_dir: str, expected_count: int = DEFAULT_RULES.expected
) -> DataFrame:
    """Report per day of the ``events`` table whether all users were active and how many had an unexpected count."""
    activity = read_activity(spark, data_dir)
    daily_counts = windows.keys_per_window(
        windows.keyed_window_stats(activity, window_ms=DAY_MS),
        *windows.count_violation_aggs(expected_count),
    )
    num_keys = activity.select("user_id").distinct().agg(count("*")).scalar()
    return (
        daily_counts.select(
            utc_date("window_start_ms").alias("event_date"),
            "*",
            num_keys.alias("expected_keys"),
        )
        .withColumn("all_active", col("key_count") == col("expected_keys"))
        .drop("window_start_ms")
    )


def keyed_window_stats(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the event count and first and last event time per key and window. Null keys form their own group."""
    return windows.keyed_window_stats(
        read_arrivals(spark, data_dir), window_ms=rules.window_ms
    )


def composite_key_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stats for the ``events`` table, keyed by ``event_type`` and the integer JSON field ``props.k``."""
    keyed_events = key_by_field(
        read_activity(spark, data_dir), "props", "k"
    ).withColumn("k", col("key.integer"))
    return windows.keyed_window_stats(
        keyed_events, keys=["event_type", "k"], window_ms=DAY_MS
    )


def keys_per_window(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Return the exact number of keys and events in each window."""
    return windows.keys_per_window(read_stats(spark, data_dir, rules))


def bucket_counts(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count events per key and bucket index in the arrival log. A recount of an error-free dump should match."""
    return windows.bucket_counts(read_events(spark, data_dir), size_ms=rules.window_ms)


def windows_per_key(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count the buckets in which each key has events."""
    return windows.windows_per_key(bucket_counts(spark, data_dir, rules))


def check_key_counts(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    mode: Mode = "report",
) -> DataFrame:
    """Write a CSV ``report`` of every key-window whose event count differs from the expected count."""
    count_violations = violations.find_count_violations(
        read_stats(spark, data_dir, rules), rules, mode
    )
    return write_report(
        count_violations, f"{job_dir or new_job_dir(spark, 'check_key_counts')}/report"
    )


def check_count_cap(
    spark: SparkSession,
    data_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    mode: Mode = "report",
) -> DataFrame:
    """Return the key-windows whose event count exceeds the cap, with their first and last event times."""
    checked_stats = checks.check_count_cap(
        read_stats(spark, data_dir, rules), rules.cap, mode
    )
    return checked_stats.filter("over_cap").drop("over_cap")


def multi_size_window_audit(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Audit 1, 5, 15 and 60 minute windows to distinguish events shifted into another window from lost events."""
    return windows.audit_at_window_sizes(
        read_stats(spark, data_dir, rules), WINDOW_SIZES_MS, rules
    )


AUDIT_STORED_LOG_SQL = f"WITH {sql.COUNTS}, {sql.VERDICTS} SELECT * FROM verdicts"

KEYED_WINDOW_STATS_SQL = f"""
WITH {sql.TIMED_ARRIVALS}
SELECT user_id, window_start_ms, count(*) AS event_count, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM timed GROUP BY 1, 2"""

DAILY_ACTIVITY_AUDIT_SQL = """
WITH counts AS (SELECT ts::DATE AS event_date, user_id, count(*) AS n FROM events WHERE ts IS NOT NULL GROUP BY 1, 2),
days AS (
    SELECT event_date, count(*) AS key_count, sum(n)::BIGINT AS event_count,
           count(*) FILTER (n < 3) AS keys_under, count(*) FILTER (n > 3) AS keys_over,
           (SELECT count(*) FROM (SELECT DISTINCT user_id FROM counts)) AS expected_keys
    FROM counts GROUP BY 1)
SELECT *, key_count = expected_keys AS all_active FROM days"""

COMPOSITE_KEY_WINDOW_STATS_SQL = f"""
WITH timed AS (
    SELECT event_type, {sql.json_object('props')} AS doc, {sql.floor('epoch_us(ts)', 1000)} // 1000 AS time_ms
    FROM events WHERE ts IS NOT NULL)
SELECT event_type, {sql.json_integer('k')} AS k, {sql.floor('time_ms', 86400000)} AS window_start_ms,
       count(*) AS event_count, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM timed GROUP BY 1, 2, 3"""

KEYS_PER_WINDOW_SQL = f"""
WITH {sql.COMPLETE_EVENTS}
SELECT window_start_ms, count(DISTINCT user_id) AS key_count, count(*) AS event_count FROM counted GROUP BY 1"""

BUCKET_COUNTS_SQL = f"""
WITH {sql.COMPLETE_EVENTS} SELECT user_id, time_ms // 60000 AS bucket, count(*) AS event_count FROM counted GROUP BY 1, 2"""

WINDOWS_PER_KEY_SQL = f"""
WITH {sql.COMPLETE_EVENTS} SELECT user_id, count(DISTINCT time_ms // 60000) AS window_count FROM counted GROUP BY 1"""

CHECK_KEY_COUNTS_SQL = f"""
WITH {sql.COUNTS}
SELECT user_id, window_start_ms, n AS event_count, {sql.status('n')} AS status, n - 3 AS difference, n > 4 AS over_cap
FROM counts WHERE n <> 3"""

CHECK_COUNT_CAP_SQL = f"SELECT * FROM ({KEYED_WINDOW_STATS_SQL}) WHERE user_id IS NOT NULL AND event_count > 4"

MULTI_SIZE_WINDOW_AUDIT_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
sized AS (SELECT *, unnest([60000, 300000, 900000, 3600000])::BIGINT AS window_ms FROM counted),
counts AS (
    SELECT window_ms, {sql.floor('time_ms', 'window_ms')} AS start_ms, user_id, count(*) AS n,
           3 * window_ms // 60000 AS owed
    FROM sized GROUP BY 1, 2, 3)
SELECT window_ms, start_ms AS window_start_ms, count(*) AS key_count, sum(n)::BIGINT AS event_count,
       count(*) FILTER (n < owed) AS keys_under, count(*) FILTER (n = owed) AS keys_ok,
       count(*) FILTER (n > owed) AS keys_over
FROM counts GROUP BY 1, 2"""
