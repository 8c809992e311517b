"""Watermark and state behavior of a streaming job over all sources, simulated by replaying the arrival log."""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.operators import state_size, watermarks
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import read_arrivals


def watermark_timeline(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Replay the watermark at eight-second polls, reporting its lag behind wall-clock time and the slowest source."""
    return watermarks.watermark_timeline(read_arrivals(spark, data_dir), rules.delay_ms)


def watermark_policy_compare(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count late events dropped when the watermark follows the slowest source, their own source, or the fastest."""
    return watermarks.compare_watermark_policies(read_arrivals(spark, data_dir), rules)


def window_close_times(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Report when each window closes and which source's watermark was the last to reach the window's end."""
    return watermarks.window_close_times(read_arrivals(spark, data_dir), rules)


def open_state_size(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the audit's keyed state as the number of open key-windows at the end of each wall-clock minute."""
    return state_size.open_state_size(read_arrivals(spark, data_dir), rules)


def _source_watermarks(time_expr: str) -> str:
    """Return CTEs that compute each source's watermark at every distinct value of ``time_expr``."""
    return f"""highs AS (
    SELECT DISTINCT source_id, clock_ms, max(time_ms) OVER (PARTITION BY source_id ORDER BY clock_ms) AS high_mark
    FROM event_arrivals),
grid AS (
    SELECT at_ms, unnest((SELECT list(DISTINCT source_id) FROM event_arrivals)) AS source_id
    FROM (SELECT DISTINCT {time_expr} AS at_ms FROM event_arrivals)),
marks AS (
    SELECT at_ms, g.source_id, greatest(high_mark, 0) - 60000 AS mark
    FROM grid g ASOF LEFT JOIN highs h ON g.source_id = h.source_id AND at_ms > clock_ms)"""


WATERMARK_TIMELINE_SQL = f"""
WITH {_source_watermarks(sql.floor('clock_ms', 8000) + ' + 8000')}
SELECT at_ms AS poll_ms, min(mark) AS slowest_ms, max(mark) AS fastest_ms,
       first(source_id ORDER BY mark, source_id) AS slowest_source_id, at_ms - min(mark) AS trail_ms
FROM marks GROUP BY 1"""

WATERMARK_POLICY_COMPARE_SQL = f"""
WITH {_source_watermarks(sql.floor('clock_ms', 8000))},
policies AS (SELECT *, min(mark) OVER poll AS slowest, max(mark) OVER poll AS fastest FROM marks
             WINDOW poll AS (PARTITION BY at_ms)),
polled AS (SELECT source_id, {sql.floor('clock_ms', 8000)} AS at_ms, {sql.floor('time_ms')} + 60000 AS end_ms
           FROM event_arrivals)
SELECT source_id, count(end_ms) AS event_count, count(*) FILTER (end_ms <= slowest) AS dropped_slowest,
       count(*) FILTER (end_ms <= mark) AS dropped_own, count(*) FILTER (end_ms <= fastest) AS dropped_fastest
FROM polled JOIN policies USING (source_id, at_ms) GROUP BY 1"""

WINDOW_CLOSE_TIMES_SQL = f"""
WITH {sql.TIMED_ARRIVALS},
releases AS (
    SELECT w.window_start_ms, source_id, min(clock_ms) AS released
    FROM (SELECT DISTINCT window_start_ms FROM timed) w JOIN event_arrivals ON time_ms >= w.window_start_ms + 120000
    GROUP BY 1, 2),
closes AS (
    SELECT window_start_ms, max(released) AS closed_ms,
           first(source_id ORDER BY released DESC, source_id) AS last_source_id
    FROM releases GROUP BY 1 HAVING count(*) = (SELECT count(DISTINCT source_id) FROM event_arrivals))
SELECT window_start_ms, closed_ms, last_source_id, closed_ms - window_start_ms - 60000 AS wait_ms,
       sum((clock_ms > closed_ms)::INT)::BIGINT AS rows_after_close
FROM timed LEFT JOIN closes USING (window_start_ms) GROUP BY 1, 2, 3"""

OPEN_STATE_SIZE_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {_source_watermarks(sql.floor('clock_ms') + ' + 60000')},
instants AS (SELECT at_ms, min(mark) AS watermark_ms FROM marks GROUP BY 1),
entries AS (SELECT user_id, window_start_ms, min(clock_ms) AS since FROM counted GROUP BY 1, 2)
SELECT at_ms, watermark_ms, count(user_id) AS open_entries, count(DISTINCT user_id) AS open_keys,
       count(DISTINCT window_start_ms) AS open_windows
FROM instants LEFT JOIN entries ON since < at_ms AND window_start_ms + 60000 > watermark_ms GROUP BY 1, 2"""
