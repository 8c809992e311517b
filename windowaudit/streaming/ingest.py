"""Exactly-once ingestion of a topic into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis, when
from pyspark.sql.types import StructType

from windowaudit.functions.time import HOUR_MS, floor_to
from windowaudit.functions.verdicts import require
from windowaudit.operators.offsets import MESSAGE_ID_COLS
from windowaudit.operators.parse import parse_events
from windowaudit.sources.batch_tables import BatchLog
from windowaudit.sources.files import read_parquet_or_empty, overwrite_partitions
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob, cached

_MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, appended_ms bigint"
_EVENTS_SCHEMA = f"{_MESSAGE_SCHEMA}, user_id bigint, time_ms bigint, hour_start_ms bigint, batch_id bigint"
_QUARANTINE_SCHEMA = f"{_MESSAGE_SCHEMA}, payload string, error string"


def start_ingest(
    messages: DataFrame, job_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> StreamJob:
    """Deduplicate messages, writing valid ones to ``events`` (partitioned by event hour) and others to ``quarantine``.

    A message is identified by its partition and offset, and may be redelivered at any time. Tracking all offsets in
    streaming state would grow without bound, so each batch is anti-joined against the stored rows instead. A duplicate
    has the same append time as its original, which limits the lookup to files that overlap the batch. A message with
    no partition, offset or append time, such as a line from a file source, cannot be deduplicated and fails the job.
    """
    job = StreamJob(messages.sparkSession, job_dir, options)
    events_schema = StructType.fromDDL(_EVENTS_SCHEMA)
    quarantine = BatchLog(
        job.spark, job.path("quarantine"), StructType.fromDDL(_QUARANTINE_SCHEMA)
    )
    is_rejected = col("error").isNotNull()

    def read_events() -> DataFrame:
        return read_parquet_or_empty(job.spark, job.path("events"), events_schema)

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        min_appended_ms, max_appended_ms = batch.agg(
            F.min("appended_ms"), F.max("appended_ms")
        ).first()
        events = read_events().filter(col("batch_id") < batch_id)
        stored = events.unionByName(
            quarantine.read(before=batch_id), allowMissingColumns=True
        )
        return batch.distinct().join(
            stored.filter(col("appended_ms").between(min_appended_ms, max_appended_ms)),
            MESSAGE_ID_COLS,
            "anti",
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_batch(batch, batch_id)) as new_messages:
            partition_cols = {
                "hour_start_ms": floor_to("time_ms", HOUR_MS),
                "batch_id": lit(batch_id),
            }
            events = (
                new_messages.filter(~is_rejected)
                .withColumns(partition_cols)
                .select(*events_schema.names)
            )
            overwrite_partitions(events, job.path("events"), list(partition_cols))
            quarantine.write(new_messages.filter(is_rejected), batch_id)

    has_metadata = (
        col("partition_id").isNotNull()
        & col("msg_offset").isNotNull()
        & col("appended_at").isNotNull()
    )
    error_template = (
        "a message needs partition_id, msg_offset and appended_at to be stored once: %s"
    )
    parsed = parse_events(
        messages.filter(require(has_metadata, error_template, "payload"))
    ).select(
        *MESSAGE_ID_COLS,
        unix_millis("appended_at").alias("appended_ms"),
        "user_id",
        "time_ms",
        when(is_rejected, col("payload")).alias("payload"),
        "error",
    )
    return (
        job.offer("events", read_events)
        .offer("quarantine", quarantine.read)
        .for_each_batch("events", parsed, write_batch)
    )
