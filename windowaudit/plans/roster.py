"""Roster checks: missing keys, unknown keys and per-key reliability.

*Audited* windows are the non-empty ones that end after the log's first arrival.
"""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.functions.verdicts import Mode
from windowaudit.operators import roster
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import (
    read_arrivals,
    read_events,
    read_roster,
    read_stats,
    read_table,
)


def check_window_keys(
    spark: SparkSession,
    data_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    mode: Mode = "report",
) -> DataFrame:
    """Check each window's keys against the roster, and flag windows where an unknown key masks a missing one."""
    return roster.compare_with_roster(
        read_stats(spark, data_dir, rules), read_roster(spark, data_dir), mode
    )


def missing_key_windows(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """List the roster keys that have no events in an audited window."""
    windows = roster.audited_windows(read_arrivals(spark, data_dir), rules.window_ms)
    return roster.missing_key_windows(
        read_stats(spark, data_dir, rules), read_roster(spark, data_dir), windows
    )


def unknown_keys(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """List the keys that have events but are not on the roster, with the source of each key's first arrival."""
    return roster.unknown_keys(
        read_events(spark, data_dir), read_roster(spark, data_dir), rules.window_ms
    )


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster keys with a missing or stale source assignment, which attributes losses to the wrong site."""
    return roster.misassigned_keys(
        read_events(spark, data_dir), read_roster(spark, data_dir)
    )


def key_scorecard(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count each roster key's correct, incorrect and missing windows, and rank the least reliable keys first."""
    windows = roster.audited_windows(read_arrivals(spark, data_dir), rules.window_ms)
    stats = read_stats(spark, data_dir, rules)
    return roster.key_scorecard(
        stats, read_roster(spark, data_dir), windows, rules.expected
    )


def completeness_rollup(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of expected events that were delivered, by assigned source, by site and in total."""
    return roster.completeness(
        read_stats(spark, data_dir, rules),
        read_roster(spark, data_dir),
        read_table(spark, data_dir, "event_sources"),
        roster.audited_windows(read_arrivals(spark, data_dir), rules.window_ms),
        rules.expected,
    )


_OWED = f"""{sql.COUNTS},
audited AS (
    SELECT DISTINCT window_start_ms FROM counts
    WHERE window_start_ms + 60000 > (SELECT min(clock_ms) FROM event_arrivals)),
slots AS (SELECT *, unnest((SELECT list(window_start_ms) FROM audited)) AS window_start_ms FROM key_roster),
owed AS (SELECT slots.*, coalesce(n, 0) AS n FROM slots LEFT JOIN counts USING (user_id, window_start_ms))"""

CHECK_WINDOW_KEYS_SQL = f"""
WITH {sql.COUNTS},
windows AS (
    SELECT window_start_ms, count(*) AS key_count, {sql.status('count(*)', sql.ROSTER_SIZE)} AS status,
           {sql.ROSTER_SIZE} - count(r.user_id) AS missing_keys, count(*) - count(r.user_id) AS unknown_keys
    FROM counts c LEFT JOIN key_roster r ON r.user_id = c.user_id GROUP BY 1)
SELECT *, status = 'ok' AND missing_keys > 0 AS swapped FROM windows"""

MISSING_KEY_WINDOWS_SQL = f"""
WITH {_OWED}
SELECT user_id, window_start_ms, source_id,
       (SELECT max(time_ms) FROM counted c WHERE c.user_id = o.user_id AND time_ms < o.window_start_ms) AS last_seen_ms
FROM owed o WHERE n = 0"""

UNKNOWN_KEYS_SQL = f"""
WITH {sql.COMPLETE_EVENTS}
SELECT user_id, count(*) AS event_count, count(DISTINCT window_start_ms) AS window_count,
       min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms,
       first(source_id ORDER BY clock_ms, arrival_id) AS first_source_id
FROM counted ANTI JOIN key_roster USING (user_id) GROUP BY 1"""

ROSTER_DRIFT_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, routes AS (SELECT user_id, source_id AS via, count(*) AS n FROM counted GROUP BY 1, 2)
SELECT user_id, source_id AS roster_source_id, first(via ORDER BY n DESC, via) AS main_source_id,
       sum(n)::BIGINT AS event_count, sum(if(via = source_id, n, 0))::BIGINT AS roster_source_events,
       max(n) AS main_source_events
FROM routes JOIN key_roster USING (user_id) GROUP BY 1, 2 HAVING main_source_events > roster_source_events"""

KEY_SCORECARD_SQL = f"""
WITH {_OWED},
runs AS (SELECT *, count(*) FILTER (n > 0) OVER (PARTITION BY user_id ORDER BY window_start_ms) AS run FROM owed),
silences AS (SELECT *, count(*) FILTER (n = 0) OVER (PARTITION BY user_id, run) AS silence FROM runs),
cards AS (
    SELECT user_id, count(*) FILTER (n > 0) AS window_count, count(*) FILTER (n = 3) AS ok_windows,
           count(*) FILTER (n IN (1, 2)) AS under_windows, count(*) FILTER (n > 3) AS over_windows,
           count(*) FILTER (n = 0) AS missing_windows, coalesce(max(silence), 0) AS longest_silence
    FROM key_roster LEFT JOIN silences USING (user_id) GROUP BY 1)
SELECT *, rank() OVER (ORDER BY ok_windows) AS worst_rank FROM cards"""

COMPLETENESS_ROLLUP_SQL = f"""
WITH {_OWED},
per_key AS (
    SELECT user_id, r.source_id, 3 * count(n) AS due, coalesce(sum(if(n > 3, 3, n)), 0) AS got
    FROM key_roster r LEFT JOIN owed USING (user_id) GROUP BY 1, 2)
SELECT CASE grouping(site, source_id) WHEN 0 THEN 'source' WHEN 1 THEN 'site' ELSE 'total' END AS level_name,
       site, source_id, count(*) AS key_count, sum(due)::BIGINT AS owed, sum(got)::BIGINT AS delivered,
       sum(got) / nullif(sum(due), 0) AS completeness
FROM per_key LEFT JOIN event_sources USING (source_id) GROUP BY ROLLUP (site, source_id) HAVING count(*) > 0"""
