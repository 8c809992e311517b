"""Reports that classify the violations in an event log and group related ones."""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.operators import violations
from windowaudit.operators.incidents import group_incidents
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import read_arrivals, read_events, read_stats


def count_cap_breaches(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Find the arrival at which a key first exceeds the count cap in a window."""
    return violations.cap_breaches(read_events(spark, data_dir), rules)


def hot_keys_per_window(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top five keys over the count cap in each window, with their share of its events."""
    return violations.hot_keys(read_stats(spark, data_dir, rules), rules.cap)


def masked_losses(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Find key-windows where duplicates mask a lost event, so the count check detects no shortfall."""
    return violations.find_masked_losses(read_events(spark, data_dir), rules)


def empty_window_gaps(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Find ranges of consecutive empty windows, which a windowed audit cannot detect."""
    return violations.find_empty_window_gaps(
        read_arrivals(spark, data_dir), rules.window_ms
    )


def time_to_complete(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how long after a window ends its keys reach their expected event count."""
    return violations.time_to_complete(read_events(spark, data_dir), rules)


def violation_episodes(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Group a key's consecutive violating windows into episodes, so that one fault raises one alert."""
    return violations.group_violation_episodes(
        read_stats(spark, data_dir, rules), rules
    )


def incident_groups(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Group violations linked by shared sources and consecutive windows into incidents."""
    return group_incidents(read_events(spark, data_dir), rules)


COUNT_CAP_BREACHES_SQL = f"""
WITH {sql.COMPLETE_EVENTS}
SELECT user_id, window_start_ms, arrival_id, source_id, clock_ms, count(*) OVER cell - 4 AS excess
FROM counted WINDOW cell AS (PARTITION BY user_id, window_start_ms)
QUALIFY row_number() OVER (cell ORDER BY clock_ms, arrival_id) = 5"""

HOT_KEYS_PER_WINDOW_SQL = f"""
WITH {sql.COUNTS}
SELECT window_start_ms, (row_number() OVER (PARTITION BY window_start_ms ORDER BY n DESC, user_id))::INT AS place,
       user_id, n AS event_count, n / sum(n) OVER (PARTITION BY window_start_ms) AS share
FROM counts QUALIFY place <= 5 AND n > 4"""

MASKED_LOSSES_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, copies AS (SELECT user_id, window_start_ms, time_ms, count(*) AS n FROM counted GROUP BY 1, 2, 3)
SELECT user_id, window_start_ms, sum(n)::BIGINT AS event_count, count(*) AS distinct_count, sum(n) = 3 AS passes_check,
       first(time_ms ORDER BY n DESC, time_ms) AS repeated_time_ms
FROM copies GROUP BY 1, 2 HAVING sum(n) >= 3 AND count(*) < 3"""

EMPTY_WINDOW_GAPS_SQL = f"""
WITH {sql.TIMED_ARRIVALS}, windows AS (SELECT window_start_ms AS w, count(*) AS n FROM timed GROUP BY 1)
SELECT w + 60000 AS gap_start_ms, lead(w) OVER (ORDER BY w) AS gap_end_ms,
       (gap_end_ms - gap_start_ms) // 60000 AS empty_windows, n AS events_before,
       lead(n) OVER (ORDER BY w) AS events_after
FROM windows QUALIFY gap_end_ms > gap_start_ms"""

TIME_TO_COMPLETE_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
waits AS (
    SELECT window_start_ms, user_id, list_sort(list(clock_ms))[3] - window_start_ms - 60000 AS wait
    FROM counted GROUP BY 1, 2)
SELECT window_start_ms, count(*) AS key_count, count(wait) AS complete_keys,
       count(*) FILTER (wait <= 60000) AS within_delay, {sql.percentile('wait', 50)} AS p50_wait_ms,
       {sql.percentile('wait', 99)} AS p99_wait_ms, max(wait) AS max_wait_ms
FROM waits GROUP BY 1"""

VIOLATION_EPISODES_SQL = f"""
WITH {sql.COUNTS},
wrong AS (
    SELECT *, {sql.status('n')} AS status,
           lag(window_start_ms) OVER same IS DISTINCT FROM window_start_ms - 60000 AS opens
    FROM counts WHERE n <> 3 WINDOW same AS (PARTITION BY user_id, n < 3 ORDER BY window_start_ms)),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY window_start_ms) AS run FROM wrong)
SELECT user_id, min(window_start_ms) AS start_ms, max(window_start_ms) + 60000 AS end_ms, status,
       count(*) AS window_count, sum(n - 3)::BIGINT AS difference
FROM runs GROUP BY user_id, run, status"""
