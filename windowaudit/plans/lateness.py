"""Jobs that measure late and out-of-order events per source and evaluate the impact of watermarks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windowaudit.operators import disorder, lateness
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import read_arrivals, read_events

CANDIDATE_DELAYS_MS = (0, 8_000, 15_000, 30_000, 60_000, 120_000, 300_000, 600_000)


def lateness_audit(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Label every stored arrival as on time, late or too late under its source's watermark."""
    return lateness.label_lateness(read_arrivals(spark, data_dir), rules).select(
        "arrival_id", "watermark_ms", "status"
    )


def late_drop_impact(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compare verdicts with and without dropped late events to distinguish false alarms from data loss."""
    return lateness.late_drop_impact(read_arrivals(spark, data_dir), rules)


def delay_sweep(
    spark: SparkSession,
    data_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS,
) -> DataFrame:
    """Count the events that would be late or dropped under each candidate watermark delay."""
    return lateness.evaluate_watermark_delays(
        read_arrivals(spark, data_dir), delays_ms, rules.window_ms
    )


def required_delay(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the minimum watermark delay needed to retain 95%, 99% and 100% of each source's events."""
    percentiles = {"keep_95_ms": 95, "keep_99_ms": 99, "keep_all_ms": 100}
    return lateness.required_delays(
        read_arrivals(spark, data_dir), percentiles, rules.window_ms
    )


def resend_horizon(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the time from an event's first arrival to its last duplicate, to size deduplication state retention."""
    percentiles = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return lateness.resend_delays(
        read_events(spark, data_dir), percentiles, rules.window_ms
    )


def clock_ahead_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producers whose clocks run ahead and advance the watermark, making other keys' events late."""
    return lateness.find_clock_ahead_keys(read_arrivals(spark, data_dir))


def disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of how far events lag behind their source's running maximum event time."""
    return disorder.profile_disorder(read_arrivals(spark, data_dir))


def disorder_inversions(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the inversion rate per source and window: the fraction of event pairs that arrived out of order."""
    return disorder.count_inversions(read_arrivals(spark, data_dir), rules.window_ms)


LATENESS_AUDIT_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS}
SELECT arrival_id, high_mark - 60000 AS watermark_ms,
       CASE WHEN time_ms IS NULL THEN 'no_time' WHEN window_start_ms + 60000 <= watermark_ms THEN 'too_late'
            WHEN time_ms <= watermark_ms THEN 'late' ELSE 'on_time' END AS status
FROM marked"""

LATE_DROP_IMPACT_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS},
cells AS (
    SELECT user_id, window_start_ms, count(*) AS full_count,
           count(*) FILTER (window_start_ms + 60000 > high_mark - 60000) AS live_count
    FROM marked WHERE user_id IS NOT NULL AND time_ms IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE 3 WHEN full_count THEN 'false_alarm' WHEN live_count THEN 'hidden_excess' ELSE 'bad_anyway' END AS effect
FROM cells WHERE live_count < full_count"""

DELAY_SWEEP_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS},
delays AS (SELECT unnest({list(CANDIDATE_DELAYS_MS)})::BIGINT AS delay_ms),
tried AS (
    SELECT *, window_start_ms + 60000 <= high_mark - delay_ms AS dropped
    FROM delays LEFT JOIN marked ON time_ms IS NOT NULL)
SELECT delay_ms, count(*) FILTER (NOT dropped AND time_ms <= high_mark - delay_ms) AS late_rows,
       count(*) FILTER (dropped) AS dropped_rows,
       count(DISTINCT (user_id, window_start_ms)) FILTER (dropped AND user_id IS NOT NULL) AS damaged_key_windows,
       dropped_rows / nullif(count(time_ms), 0) AS dropped_share
FROM tried GROUP BY 1"""

REQUIRED_DELAY_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS},
needs AS (
    SELECT source_id, greatest(high_mark - window_start_ms - 59999, 0) AS delay FROM marked WHERE time_ms IS NOT NULL)
SELECT source_id, count(*) AS event_count, {sql.percentile('delay', 95)} AS keep_95_ms,
       {sql.percentile('delay', 99)} AS keep_99_ms, max(delay) AS keep_all_ms
FROM needs GROUP BY 1"""

RESEND_HORIZON_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
spans AS (
    SELECT window_start_ms, max(clock_ms) - min(clock_ms) AS span
    FROM counted GROUP BY window_start_ms, user_id, time_ms HAVING count(*) > 1)
SELECT window_start_ms, count(*) AS repeated_events, {sql.percentile('span', 50)} AS p50_ms,
       {sql.percentile('span', 99)} AS p99_ms, max(span) AS max_ms
FROM spans GROUP BY 1"""

CLOCK_AHEAD_KEYS_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS}
SELECT user_id, count(*) AS ahead_rows, max(time_ms - clock_ms) AS max_ahead_ms, min(clock_ms) AS first_clock_ms,
       max(clock_ms) AS last_clock_ms, count(*) FILTER (time_ms > high_mark) AS pushes
FROM marked WHERE time_ms > clock_ms AND user_id IS NOT NULL GROUP BY 1"""

DISORDER_PROFILE_SQL = f"""
WITH {sql.WATERMARKED_ARRIVALS},
gaps AS (SELECT source_id, greatest(high_mark - time_ms, 0) AS behind FROM marked WHERE time_ms IS NOT NULL)
SELECT source_id, count(*) AS event_count, count(*) FILTER (behind > 0) AS out_of_order,
       {sql.percentile('behind', 50)} AS p50_ms, {sql.percentile('behind', 95)} AS p95_ms,
       {sql.percentile('behind', 99)} AS p99_ms, max(behind) AS max_ms
FROM gaps GROUP BY 1"""

DISORDER_INVERSIONS_SQL = f"""
WITH {sql.TIMED_ARRIVALS}
SELECT source_id, window_start_ms, count(DISTINCT a.arrival_id) AS event_count,
       count(*) FILTER ((a.clock_ms, a.arrival_id) < (b.clock_ms, b.arrival_id) AND a.time_ms > b.time_ms)
           AS inversions,
       inversions / nullif(event_count * (event_count - 1) / 2, 0) AS inversion_share
FROM timed a JOIN timed b USING (source_id, window_start_ms) GROUP BY 1, 2"""
