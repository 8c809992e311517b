"""Jobs that publish events as JSON and verify that they are delivered unchanged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from windowaudit.functions.time import saturating_subtract, integer_divide, window_start
from windowaudit.operators.parse import parse_events
from windowaudit.operators.windows import bad_keys
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import read_json_lines, write_json_lines
from windowaudit.sources.generator import GeneratorConfig, Pace
from windowaudit.sources.tables import (
    read_arrivals,
    read_events,
    read_roster,
    stream_table,
)
from windowaudit.sources.topics import FolderTopic, Topic
from windowaudit.storage import new_job_dir
from windowaudit.streaming.audit import start_topic_audit
from windowaudit.streaming.publish import start_generator, start_publisher

DEFAULT_GENERATOR_CONFIG = GeneratorConfig()
TEN_SLICE_SCHEDULE = Pace(slices=10, slices_per_batch=5)


def publish_event_log(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Export the events as JSON lines to ``lines``, overwriting any previous export, and count each distinct line."""
    output_dir = f"{job_dir or new_job_dir(spark, 'publish_event_log')}/lines"
    write_json_lines(read_arrivals(spark, data_dir), output_dir)
    return (
        read_json_lines(spark, output_dir)
        .groupBy("line_text")
        .agg(count("*").alias("copies"))
    )


def publish_generated_events(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    config: GeneratorConfig = DEFAULT_GENERATOR_CONFIG,
    pace: Pace = TEN_SLICE_SCHEDULE,
) -> DataFrame:
    """Publish out-of-order events for the roster to the ``topic`` directory, then read them back and return them."""
    job_dir = job_dir or new_job_dir(spark, "publish_generated_events")
    topic = FolderTopic(f"{job_dir}/topic")
    start_generator(read_roster(spark, data_dir), config, pace, topic, job_dir).wait()
    event_no = row_number().over(
        Window.partitionBy("user_id", "slice_no").orderBy("time_ms")
    )
    return (
        parse_events(topic.read(spark), on_error="fail")
        .withColumn(
            "slice_no",
            integer_divide(col("time_ms") - config.start_ms, config.slice_ms).cast(
                "int"
            ),
        )
        .select("user_id", "slice_no", event_no.alias("event_no"), "time_ms")
    )


def publish_audit_round_trip(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the recorded events, audit the topic, and reconcile sent and received counts for each closed window.

    Windows are derived from the producer side, so a window lost entirely in transit appears with null counts.
    """
    job_dir = job_dir or new_job_dir(spark, "publish_audit_round_trip")
    topic = topic or FolderTopic(f"{job_dir}/topic")
    arrivals = stream_table(spark, data_dir, "event_arrivals")
    start_publisher(arrivals, topic, f"{job_dir}/publisher").wait()
    extra_aggs = (bad_keys(rules.expected), F.max("user_id").alias("max_user_id"))
    num_keys = read_roster(spark, data_dir).count()
    audit_job = start_topic_audit(
        topic.stream(spark), f"{job_dir}/audit", num_keys, rules, extra=extra_aggs
    ).wait()

    events = read_events(spark, data_dir)
    watermark = events.agg(
        saturating_subtract(F.max("time_ms"), rules.delay_ms)
    ).scalar()
    return (
        events.groupBy(window_start(rules.window_ms))
        .agg(count("*").alias("sent_count"))
        .filter(
            col("window_start_ms") <= saturating_subtract(watermark, rules.window_ms)
        )
        .join(audit_job.read("report"), "window_start_ms", "full")
        .select(
            "window_start_ms",
            "sent_count",
            "event_count",
            "key_count",
            "bad_keys",
            "max_user_id",
            "passed",
        )
    )


PUBLISH_EVENT_LOG_SQL = f"""
WITH {sql.COMPLETE_EVENTS}
SELECT json_object('time', time_ms, 'userId', user_id)::VARCHAR AS line_text, count(*) AS copies
FROM counted GROUP BY 1"""

PUBLISH_AUDIT_ROUND_TRIP_SQL = f"""
WITH {sql.COUNTS}
SELECT window_start_ms, sum(n)::BIGINT AS sent_count, sum(n)::BIGINT AS event_count, count(*) AS key_count,
       count(*) FILTER (n <> 3) AS bad_keys, max(user_id) AS max_user_id,
       bool_and(n = 3) AND count(*) = {sql.ROSTER_SIZE} AS passed
FROM counts WHERE {sql.window_closed_predicate('counted')} GROUP BY 1"""
