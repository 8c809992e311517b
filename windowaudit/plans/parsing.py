"""Jobs that parse raw messages and dump lines into typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import KEY_FIELD
from windowaudit.operators.parse import (
    coerce_events,
    key_by_field,
    parse_events,
    with_event_time,
)
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.tables import read_arrivals, read_messages, read_table


def parse_events_strict(
    spark: SparkSession, data_dir: str, mode: Mode = "report"
) -> DataFrame:
    """Parse each fetched message into a typed event, or report why it fails strict validation."""
    parsed = parse_events(read_messages(spark, data_dir), on_error=mode)
    return parsed.select("partition_id", "msg_offset", "user_id", "time_ms", "error")


def coerce_events_lenient(
    spark: SparkSession, data_dir: str, mode: Mode = "report"
) -> DataFrame:
    """Parse each dump line into a typed event using the lenient rules, which accept quoted integers."""
    coerced = coerce_events(read_table(spark, data_dir, "dump_lines"), on_error=mode)
    return coerced.select("file_name", "line_no", "user_id", "time_ms", "status")


def assign_event_time(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Derive each arrival's timestamp, bucket index and window bounds, flagging rows with no valid event time."""
    event_times = read_arrivals(spark, data_dir).select("arrival_id", "time_ms")
    return with_event_time(event_times, window_ms=rules.window_ms).drop("time_ms")


def count_by_json_field(
    spark: SparkSession, data_dir: str, field: str = KEY_FIELD
) -> DataFrame:
    """Count JSON object messages grouped by ``field``, which may be of any type."""
    keyed_messages = key_by_field(
        read_messages(spark, data_dir), "payload", field
    ).filter(col("key").isNotNull())
    key_text = coalesce(col("key.integer").cast("string"), "key.string").alias(
        "key_text"
    )
    return keyed_messages.groupBy(col("key.kind").alias("key_type"), key_text).agg(
        count("*").alias("message_count")
    )


PARSE_EVENTS_STRICT_SQL = rf"""
WITH {sql.MESSAGES},
judged AS (
    SELECT *, CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
                   WHEN doc IS NULL THEN 'not_object'
                   WHEN coalesce(json_type(doc, '$.time'), 'NULL') = 'NULL'
                     OR coalesce(json_type(doc, '$.userId'), 'NULL') = 'NULL' THEN 'missing_field'
                   WHEN user_id IS NULL OR time_ms IS NULL THEN 'wrong_type' END AS error
    FROM parsed)
SELECT partition_id, msg_offset, if(error IS NULL, user_id, NULL) AS user_id,
       if(error IS NULL, time_ms, NULL) AS time_ms, error
FROM judged"""

COERCE_EVENTS_LENIENT_SQL = f"""
WITH {sql.LINES}
SELECT file_name, line_no, if(sound, user_id, NULL) AS user_id, if(sound, time_ms, NULL) AS time_ms,
       CASE WHEN NOT sound THEN 'invalid'
            WHEN 'VARCHAR' IN (json_type(doc, '$.time'), json_type(doc, '$.userId')) THEN 'coerced'
            ELSE 'clean' END AS status
FROM coerced"""

ASSIGN_EVENT_TIME_SQL = f"""
WITH usable AS (
    SELECT arrival_id, if(time_ms BETWEEN -62135596800000 AND 253402300799999, time_ms, NULL) AS t FROM event_arrivals)
SELECT arrival_id, t IS NOT NULL AS usable, make_timestamp(t * 1000) AS event_time, t // 60000 AS bucket,
       {sql.floor('t')} AS window_start_ms, {sql.floor('t')} + 60000 AS window_end_ms
FROM usable"""

COUNT_BY_JSON_FIELD_SQL = f"""
WITH {sql.MESSAGES},
typed AS (
    SELECT *, CASE WHEN user_id IS NOT NULL THEN 'integer'
                   WHEN json_type(doc, '$.userId') = 'VARCHAR' THEN 'string'
                   WHEN json_type(doc, '$.userId') <> 'NULL' THEN 'other' ELSE 'none' END AS key_type
    FROM parsed WHERE doc IS NOT NULL)
SELECT key_type, if(key_type = 'string', json_extract_string(doc, '$.userId'), user_id::VARCHAR) AS key_text,
       count(*) AS message_count
FROM typed GROUP BY 1, 2"""
