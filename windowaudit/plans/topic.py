"""Topic diagnostics: partitions, offsets, and reconciliation with the upstream sources and the downstream dump."""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.operators import offsets, reconcile
from windowaudit.operators.parse import valid_lines, valid_messages
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import read_events, read_messages, read_table


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges that the consumer skipped in each partition."""
    return offsets.offset_gaps(read_messages(spark, data_dir))


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partition by minute: payload bytes, redeliveries, invalid messages and share of the load."""
    return offsets.partition_health(read_messages(spark, data_dir))


def replay_offset_ranges(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """For each failed window, return the offset range to replay per partition and the number of messages to scan."""
    return offsets.replay_ranges(read_messages(spark, data_dir), rules)


def reconcile_source_topic(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile source events with topic messages, and count lost and surplus copies per window."""
    published = offsets.published_events(read_messages(spark, data_dir))
    return reconcile.reconcile_events(
        read_events(spark, data_dir), published, rules.window_ms
    )


def reconcile_topic_dump(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """List the key-windows whose event counts differ between the topic and the dump."""
    dumped = valid_lines(read_table(spark, data_dir, "dump_lines"))
    return reconcile.find_count_mismatches(
        valid_messages(read_messages(spark, data_dir)), dumped, rules.window_ms
    )


def delivery_funnel(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Trace each event from its source through the topic to the dump, and count losses at each stage per window."""
    published = valid_messages(read_messages(spark, data_dir))
    dumped = valid_lines(read_table(spark, data_dir, "dump_lines"))
    return reconcile.delivery_funnel(
        read_events(spark, data_dir), published, dumped, rules.window_ms
    )


def publish_latency(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Measure the latency from each event's first arrival to its first appearance in the topic."""
    published = valid_messages(read_messages(spark, data_dir))
    return reconcile.publish_latency(
        read_events(spark, data_dir), published, rules.window_ms
    )


OFFSET_GAPS_SQL = f"""
WITH {sql.MESSAGES}
SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - first_missing AS missing_count, lag(appended_ms) OVER log AS before_ms, appended_ms AS after_ms
FROM parsed WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY missing_count > 0"""

PARTITION_HEALTH_SQL = f"""
WITH {sql.MESSAGES},
messages AS (
    SELECT partition_id, msg_offset, {sql.floor('appended_ms')} AS minute_ms, coalesce(strlen(payload), 0) AS bytes,
           user_id IS NULL OR time_ms IS NULL AS invalid, count(*) AS fetches
    FROM parsed GROUP BY 1, 2, 3, 4, 5)
SELECT partition_id, minute_ms, count(*) AS message_count, sum(fetches - 1)::BIGINT AS redelivered,
       count(*) FILTER (invalid) AS invalid_count, sum(bytes)::BIGINT AS payload_bytes, max(bytes) AS max_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY minute_ms) AS load_share
FROM messages GROUP BY 1, 2"""

REPLAY_OFFSET_RANGES_SQL = f"""
WITH {sql.MESSAGES}, {sql.counts_cte('published')},
ranges AS (
    SELECT window_start_ms, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) AS window_messages
    FROM published WHERE window_start_ms IN (SELECT window_start_ms FROM counts WHERE n <> 3) GROUP BY 1, 2)
SELECT *, (SELECT count(DISTINCT msg_offset) FROM topic_messages m
           WHERE m.partition_id = r.partition_id AND msg_offset BETWEEN first_offset AND last_offset) AS scan_messages
FROM ranges r"""

RECONCILE_SOURCE_TOPIC_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES},
copies AS (
    SELECT window_start_ms, coalesce(s, 0) AS s, coalesce(p, 0) AS p
    FROM (SELECT window_start_ms, user_id, time_ms, count(*) AS s FROM counted GROUP BY 1, 2, 3)
    FULL JOIN (SELECT window_start_ms, user_id, time_ms, count(*) AS p FROM published GROUP BY 1, 2, 3)
    USING (window_start_ms, user_id, time_ms))
SELECT window_start_ms, sum(s)::BIGINT AS sent, sum(p)::BIGINT AS published, sum(least(s, p))::BIGINT AS matched,
       sum(greatest(s - p, 0))::BIGINT AS lost, sum(greatest(p - s, 0))::BIGINT AS surplus
FROM copies GROUP BY 1"""

RECONCILE_TOPIC_DUMP_SQL = f"""
WITH {sql.MESSAGES}, {sql.LINES}
SELECT user_id, window_start_ms, coalesce(t, 0) AS topic_count, coalesce(d, 0) AS dump_count,
       CASE WHEN d IS NULL THEN 'only_topic' WHEN t IS NULL THEN 'only_dump' ELSE 'differs' END AS status
FROM (SELECT user_id, window_start_ms, count(*) AS t FROM valid GROUP BY 1, 2)
FULL JOIN (SELECT user_id, window_start_ms, count(*) AS d FROM dumped GROUP BY 1, 2) USING (user_id, window_start_ms)
WHERE t IS DISTINCT FROM d"""

DELIVERY_FUNNEL_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES}, {sql.LINES},
sightings AS (
    SELECT window_start_ms, user_id, time_ms, 1 AS hop FROM counted
    UNION SELECT window_start_ms, user_id, time_ms, 2 FROM valid
    UNION SELECT window_start_ms, user_id, time_ms, 3 FROM dumped),
journeys AS (
    SELECT window_start_ms, if(min(hop) = 1, max(hop), NULL) AS reached
    FROM sightings GROUP BY window_start_ms, user_id, time_ms)
SELECT window_start_ms, count(reached) AS arrived, count(*) FILTER (reached = 3) AS reached_dump,
       count(*) FILTER (reached = 1) AS lost_before_topic, count(*) FILTER (reached = 2) AS lost_after_topic,
       count(*) - count(reached) AS unexplained
FROM journeys GROUP BY 1"""

PUBLISH_LATENCY_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES},
latencies AS (
    SELECT window_start_ms, min(appended_ms) - min(clock_ms) AS latency
    FROM counted JOIN valid USING (window_start_ms, user_id, time_ms) GROUP BY window_start_ms, user_id, time_ms)
SELECT window_start_ms, count(*) AS event_count, {sql.percentile('latency', 50)} AS p50_ms,
       {sql.percentile('latency', 99)} AS p99_ms, max(latency) AS max_ms
FROM latencies GROUP BY 1"""
