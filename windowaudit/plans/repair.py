"""Jobs that repair a stored feed: deduplication, quarantine recovery, backfill and republishing."""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.functions.wire import is_complete
from windowaudit.operators import repair, republish
from windowaudit.operators.parse import valid_messages
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import (
    overwrite_partitions,
    serialize_events,
    write_table,
)
from windowaudit.sources.tables import (
    read_arrivals,
    read_events,
    read_messages,
    read_roster,
    read_table,
)
from windowaudit.sources.topics import FolderTopic, Topic
from windowaudit.storage import materialize, new_job_dir


def compact_event_log(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Deduplicate the arrival log, keeping each event's first arrival.

    Writes ``events``, partitioned by event hour, and ``quarantine``. A rerun overwrites only the partitions it writes.
    """
    job_dir = job_dir or new_job_dir(spark, "compact_event_log")
    write_table(
        read_arrivals(spark, data_dir).filter(~is_complete()), f"{job_dir}/quarantine"
    )
    compacted = repair.deduplicate_arrivals(read_events(spark, data_dir))
    return overwrite_partitions(compacted, f"{job_dir}/events", ["hour_start_ms"])


def recover_quarantine(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Leniently reparse messages that failed strict parsing, and report which key-windows this repairs.

    Writes the parsed events to ``recovered`` and the rest to ``quarantine``; a rerun overwrites both.
    """
    job_dir = job_dir or new_job_dir(spark, "recover_quarantine")
    messages = read_messages(spark, data_dir)
    reparsed = materialize(repair.reparse_rejected_messages(messages))
    write_table(
        reparsed.filter(~is_complete()).drop("user_id", "time_ms"),
        f"{job_dir}/quarantine",
    )
    recovered = write_table(
        reparsed.filter(is_complete()).drop("payload", "error"), f"{job_dir}/recovered"
    )
    return repair.recovery_effect(messages, recovered, rules)


def merge_backfill(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert backfilled events into a stored counts table and return the resulting changes."""
    counts = repair.BackfilledCounts(
        spark, job_dir or new_job_dir(spark, "merge_backfill"), rules
    )
    counts.merge(
        read_events(spark, data_dir), read_table(spark, data_dir, "backfill_events")
    )
    return counts.changes()


def republish_lost_events(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish one copy of each source or backfill event missing from the topic, and report the remaining shortfall.

    Messages are appended to ``topic``, which defaults to the directory of that name. The target is read first, so a
    rerun, even after an interrupted run, publishes only what is still missing. Rows without a key or event time are
    written to ``quarantine``.
    """
    job_dir = job_dir or new_job_dir(spark, "republish_lost_events")
    topic = topic or FolderTopic(f"{job_dir}/topic")
    arrivals = read_arrivals(spark, data_dir)
    backfill = read_table(spark, data_dir, "backfill_events")
    candidates = arrivals.unionByName(backfill, allowMissingColumns=True)
    write_table(candidates.filter(~is_complete()), f"{job_dir}/quarantine")

    published = valid_messages(read_messages(spark, data_dir))
    counts = materialize(
        republish.count_event_occurrences(
            held=published, arrived=arrivals, backfilled=backfill
        )
    )
    missing = counts.filter("held = 0").join(
        valid_messages(topic.read(spark)), ["user_id", "time_ms"], "left_anti"
    )
    topic.append(serialize_events(missing))
    updated_counts = republish.count_event_occurrences(
        counts, republished=valid_messages(topic.read(spark))
    )
    return republish.repair_effect(updated_counts, read_roster(spark, data_dir), rules)


REPUBLISH_LOST_EVENTS_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES},
sightings AS (
    SELECT user_id, time_ms, 1 AS place FROM valid UNION ALL SELECT user_id, time_ms, 2 FROM counted
    UNION ALL SELECT user_id, time_ms, 3 FROM backfill_events WHERE user_id IS NOT NULL AND time_ms IS NOT NULL),
placed AS (SELECT user_id, time_ms, min(place) AS place FROM sightings GROUP BY 1, 2),
counts AS (
    SELECT user_id, {sql.floor('time_ms')} AS window_start_ms, count(*) FILTER (place = 1) AS held, count(*) AS n,
           count(*) FILTER (place = 3) AS backfilled, user_id IN (SELECT user_id FROM key_roster) AS owes
    FROM placed GROUP BY 1, 2)
SELECT window_start_ms, sum(held)::BIGINT AS events_before, sum(n - held)::BIGINT AS republished,
       sum(backfilled)::BIGINT AS backfill_only,
       {sql.ROSTER_SIZE} - count(*) FILTER (owes AND held >= 3) AS short_before,
       {sql.ROSTER_SIZE} - count(*) FILTER (owes AND n >= 3) AS short_after
FROM counts GROUP BY 1"""

COMPACT_EVENT_LOG_SQL = f"""
WITH {sql.COMPLETE_EVENTS}
SELECT user_id, time_ms, arrival_id, source_id, clock_ms, count(*) OVER event AS copies,
       {sql.floor('time_ms', 3600000)} AS hour_start_ms
FROM counted WINDOW event AS (PARTITION BY user_id, time_ms)
QUALIFY row_number() OVER (event ORDER BY clock_ms, arrival_id) = 1"""

RECOVER_QUARANTINE_SQL = f"""
WITH {sql.MESSAGES},
reread AS (
    SELECT DISTINCT partition_id, msg_offset, user_id IS NOT NULL AND time_ms IS NOT NULL AS was_valid,
           {sql.lenient_json_integer('userId')} AS u, {sql.lenient_json_integer('time')} AS t
    FROM parsed)
SELECT u AS user_id, {sql.floor('t')} AS window_start_ms, count(*) FILTER (was_valid) AS count_before,
       count(*) FILTER (NOT was_valid) AS recovered, {sql.status('count(*)')} AS status_after
FROM reread WHERE u IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2 HAVING NOT bool_and(was_valid)"""

MERGE_BACKFILL_SQL = f"""
WITH offers AS (
    SELECT user_id, time_ms, NULL AS batch_no FROM event_arrivals
    UNION ALL SELECT user_id, time_ms, batch_no FROM backfill_events),
firsts AS (
    SELECT user_id, time_ms, if(bool_or(batch_no IS NULL), NULL, min(batch_no)) AS added_by
    FROM offers WHERE user_id IS NOT NULL AND time_ms IS NOT NULL GROUP BY 1, 2)
SELECT user_id, {sql.floor('time_ms')} AS window_start_ms, count(*) - count(added_by) AS count_before,
       count(*) AS count_after, if(count_before = 0, 'insert', 'update') AS change_type,
       max(added_by) AS last_batch_no, {sql.status('count(*)')} AS status_after
FROM firsts GROUP BY 1, 2 HAVING count(added_by) > 0"""
