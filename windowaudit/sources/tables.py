"""Schemas and readers for the feed's Parquet tables. Table ``name`` is stored at ``data_dir/name.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_millis
from pyspark.sql.types import StructType

from windowaudit import storage
from windowaudit.functions.wire import is_complete
from windowaudit.operators.windows import keyed_window_stats
from windowaudit.rules import DEFAULT_RULES, AuditRules

SCHEMAS = {
    "event_arrivals": "arrival_id bigint, source_id bigint, clock_ms bigint, user_id bigint, time_ms bigint",
    "topic_messages": "partition_id bigint, msg_offset bigint, appended_at timestamp, payload string",
    "dump_lines": "file_name string, line_no bigint, line_text string",
    "backfill_events": "batch_no bigint, user_id bigint, time_ms bigint",
    "key_roster": "user_id bigint, source_id bigint",
    "triage_labels": "label_id bigint, user_id bigint, window_start_ms bigint, cause string, remark string",
    "event_sources": "source_id bigint, host_name string, site string",
    "audit_settings": (
        "profile string, in_place string, producers bigint, events_per_key bigint, slice_ms bigint, "
        "state_dir string, parallelism bigint"
    ),
    # ``ts`` is stored without a time zone. Declaring it as ``timestamp`` interprets it as UTC in every session.
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Existing data arrives in a single micro-batch, so none of it is late."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or a glob, so use a glob for a single-file table.
        path = table_path(data_dir, f"{{{name}}}")
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Validate a stored table against its declared schema; a missing column would otherwise be read as nulls."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_arrivals")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the arrivals that have both a key and an event time."""
    return read_arrivals(spark, data_dir).filter(is_complete())


def read_stats(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Count complete events per key and window. This is the input to most batch jobs."""
    return keyed_window_stats(read_events(spark, data_dir), window_ms=rules.window_ms)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_roster")


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the generic ``events`` table, dropping rows with a null ``ts`` and deriving ``time_ms`` from it."""
    activity = read_table(spark, data_dir, "events").filter(col("ts").isNotNull())
    return activity.withColumn("time_ms", unix_millis("ts"))


def roster_size(spark: SparkSession, data_dir: str) -> Column:
    """Return the number of keys expected in each window, as a scalar subquery."""
    return read_roster(spark, data_dir).agg(count("*")).scalar()
