"""Jobs configured by a settings file, and runners that execute them for each profile in ``audit_settings``."""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull
from pyspark.sql.types import StructType

from windowaudit.functions.verdicts import Mode
from windowaudit.plans import sql
from windowaudit.plans.audits import audit_live_topic
from windowaudit.settings import Settings, SettingsError, load_settings, save_settings
from windowaudit.sources import generator
from windowaudit.sources.files import empty_dataframe
from windowaudit.sources.tables import read_roster, read_table, stream_table
from windowaudit.storage import new_job_dir
from windowaudit.streaming.audit import start_event_audit, start_topic_audit
from windowaudit.streaming.job import StreamJob
from windowaudit.streaming.live import start_live_audit
from windowaudit.streaming.publish import start_generator

_MAX_CONCURRENT_AUDITS = 4
_OUTCOME_SCHEMA = (
    "profile string, outcome string, input_name string, closed_windows bigint, bad_key_windows bigint, "
    "bad_windows bigint"
)
_GENERATED_SCHEMA = "profile string, producer_no int, slice_no int, user_id bigint, event_no int, time_ms bigint"


def run_audit(
    spark: SparkSession,
    settings_file: str,
    data_dir: str | None = None,
    job_dir: str | None = None,
    mode: Mode = "report",
    trigger_ms: int | None = None,
    pace: generator.Pace = generator.UNBOUNDED_SCHEDULE,
) -> StreamJob:
    """Run the streaming audit configured by a settings file and return the job once it terminates.

    With ``data_dir``, the input is its arrival log if ``in_place`` is set and its stored topic otherwise, and the key
    count comes from the roster. Without it, the input is the generator or the configured topic, and ``num_keys`` is
    required. A new ``job_dir`` replays the input from the beginning. If a stored input is too large for
    ``parallelism`` state partitions, a multiple of that number is used.

    Raises:
        SettingsError: if a required setting is missing or invalid. Raised before any event is read.
    """
    settings = load_settings(spark, settings_file)
    rules = settings.audit_rules()
    if data_dir:
        settings.refuse_own_generators()
    job_dir = job_dir or new_job_dir(spark, "audit")
    options = settings.run_options(job_dir, trigger_ms)
    keys = _load_keys(spark, settings, data_dir)

    in_place = settings.in_place is not None
    if data_dir:
        table_name = "event_arrivals" if in_place else "topic_messages"
        input_stream = stream_table(spark, data_dir, table_name)
        options = options.split_for(
            spark, read_table(spark, data_dir, table_name).count()
        )
    elif in_place:
        input_stream = generator.generate_event_stream(
            keys, settings.in_place_shape(), pace, job_dir
        )
        options = options.for_pace(pace)
    else:
        input_stream = settings.open_topic().stream(spark)
    start_audit = start_event_audit if in_place else start_topic_audit
    return start_audit(input_stream, job_dir, keys.count(), rules, options, mode).wait()


def run_live_audit(
    spark: SparkSession,
    settings_file: str,
    data_dir: str | None = None,
    job_dir: str | None = None,
    mode: Mode = "report",
    trigger_ms: int | None = None,
) -> DataFrame:
    """Run ``audit_live_topic`` from a settings file, using its broker if set and the topic in ``data_dir`` otherwise.

    Raises:
        SettingsError: if a required setting is missing or invalid, or the file requests generated events.
    """
    settings = load_settings(spark, settings_file)
    rules = settings.audit_rules()
    if settings.in_place is not None:
        raise SettingsError(
            "in_place and its generators (genPar) are refused: the live audit reads only a topic"
        )
    job_dir = job_dir or new_job_dir(spark, "live")
    options = settings.run_options(job_dir, trigger_ms)
    if data_dir and not settings.servers:
        return audit_live_topic(spark, data_dir, job_dir, rules, options, mode)
    messages = settings.open_topic().stream(spark)
    num_keys = _load_keys(spark, settings, data_dir).count()
    return (
        start_live_audit(messages, job_dir, num_keys, rules, options, mode)
        .wait()
        .read("windows")
    )


def run_publisher(
    spark: SparkSession,
    settings_file: str,
    data_dir: str | None = None,
    job_dir: str | None = None,
    trigger_ms: int | None = None,
    pace: generator.Pace = generator.UNBOUNDED_SCHEDULE,
) -> StreamJob:
    """Publish generated events to the configured topic, for the roster in ``data_dir`` or for ``num_keys`` keys."""
    settings = load_settings(spark, settings_file)
    config = settings.feed_shape()
    topic = settings.open_topic()
    keys = _load_keys(spark, settings, data_dir)
    job_dir = job_dir or new_job_dir(spark, "publish")
    options = settings.run_options(job_dir, trigger_ms)
    return start_generator(keys, config, pace, topic, job_dir, options).wait()


def audit_from_settings(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Save each profile as a settings file, run the audit from it, and report one outcome per profile."""
    job_dir = job_dir or new_job_dir(spark, "audit_from_settings")

    def audit_profile(profile: str, settings: Settings) -> DataFrame:
        profile_dir = f"{job_dir}/profile-{uuid.uuid5(uuid.NAMESPACE_OID, profile).hex}"
        save_settings(spark, f"{profile_dir}/audit.properties", settings)
        report = run_audit(
            spark, f"{profile_dir}/audit.properties", data_dir, profile_dir
        ).read("report")
        return report.agg(
            when(count_if(~col("passed")) == 0, "passed")
            .otherwise("failed")
            .alias("outcome"),
            lit("topic" if settings.in_place is None else "in_place").alias(
                "input_name"
            ),
            count("*").alias("closed_windows"),
            zeroifnull(F.sum(col("keys_under") + col("keys_over"))).alias(
                "bad_key_windows"
            ),
            count_if(col("key_status") != "ok").alias("bad_windows"),
        )

    rejected_result = spark.range(0, 1, numPartitions=1).select(
        lit("rejected").alias("outcome")
    )
    return _for_each_profile(
        spark, data_dir, audit_profile, _OUTCOME_SCHEMA, rejected_result
    )


def generate_events(
    spark: SparkSession, data_dir: str, slices: int = 3, seed: int = 0
) -> DataFrame:
    """Generate slices of events with known counts for the roster, for each profile with valid generator settings."""
    keys = read_roster(spark, data_dir)

    def generate_for_profile(profile: str, settings: Settings) -> DataFrame:
        return generator.generate_events(
            keys, settings.feed_shape(f"{seed}:{profile}"), slices
        )

    return _for_each_profile(spark, data_dir, generate_for_profile, _GENERATED_SCHEMA)


def _load_keys(
    spark: SparkSession, settings: Settings, data_dir: str | None
) -> DataFrame:
    if data_dir:
        return read_roster(spark, data_dir)
    settings.require("num_keys")
    return generator.generate_keys(spark, settings.num_keys)


def _for_each_profile(
    spark: SparkSession,
    data_dir: str,
    run_job: Callable[[str, Settings], DataFrame],
    schema: str,
    rejected_result: DataFrame | None = None,
) -> DataFrame:
    """Call ``run_job`` for each profile and union the results, adding a ``profile`` column."""
    profiles = read_table(spark, data_dir, "audit_settings").collect()
    empty_df = empty_dataframe(spark, StructType.fromDDL(schema))

    def run_profile(values: dict) -> DataFrame:
        profile = values.pop("profile")
        try:
            result = run_job(profile, Settings(**values))
        except SettingsError:
            result = empty_df if rejected_result is None else rejected_result
        return result.withColumn("profile", lit(profile))

    with ThreadPoolExecutor(_MAX_CONCURRENT_AUDITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_profile), row.asDict())
            for row in profiles
        ]
    return reduce(
        lambda acc, future: acc.unionByName(future.result(), allowMissingColumns=True),
        futures,
        empty_df,
    )


AUDIT_FROM_SETTINGS_SQL = f"""
WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES},
inputs AS (
    SELECT 'in_place' AS input_name, user_id, time_ms, window_start_ms FROM counted
    UNION ALL SELECT 'topic', user_id, time_ms, window_start_ms FROM valid),
counts AS (
    SELECT input_name, user_id, window_start_ms, count(*) AS n,
           max(max(time_ms)) OVER (PARTITION BY input_name) AS newest
    FROM inputs GROUP BY 1, 2, 3),
accepted AS (
    SELECT *, if(in_place IS NULL, 'topic', 'in_place') AS input_name FROM audit_settings
    WHERE producers >= 1 AND events_per_key >= 1 AND slice_ms >= 1),
windows AS (
    SELECT profile, window_start_ms, count(*) AS keys, count(*) FILTER (n <> producers * events_per_key) AS bad
    FROM accepted JOIN counts USING (input_name) WHERE window_start_ms + 60000 <= newest - slice_ms GROUP BY 1, 2),
runs AS (
    SELECT profile, input_name, count(keys) AS closed_windows, coalesce(sum(bad), 0)::BIGINT AS bad_key_windows,
           count(*) FILTER (keys <> {sql.ROSTER_SIZE}) AS bad_windows
    FROM accepted LEFT JOIN windows USING (profile) GROUP BY 1, 2)
SELECT profile, CASE WHEN input_name IS NULL THEN 'rejected' WHEN bad_key_windows + bad_windows = 0 THEN 'passed'
                     ELSE 'failed' END AS outcome, input_name, closed_windows, bad_key_windows, bad_windows
FROM audit_settings LEFT JOIN runs USING (profile)"""
