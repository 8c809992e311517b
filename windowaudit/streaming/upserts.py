"""Count tables that are upserted on every micro-batch and accept arbitrarily late events.

Without a watermark, streaming state would grow unbounded and only duplicate the table. These queries are therefore
stateless and merge each batch's counts directly into the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StructType

from windowaudit.functions.time import floor_to
from windowaudit.operators.checks import check_key_counts
from windowaudit.operators.parse import coerce_events
from windowaudit.operators.windows import (
    KEY_WINDOW_COLS,
    bad_keys,
    bucket_counts,
    keyed_window_stats,
)
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import WINDOWS_PER_SEGMENT, BatchLog, UpsertTable
from windowaudit.sources.files import (
    read_json_lines,
    read_parquet_or_empty,
    overwrite_partitions,
)
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob, cached

_STATS_SCHEMA = (
    "user_id bigint, window_start_ms bigint, event_count bigint, first_time_ms bigint, last_time_ms bigint, "
    "status string"
)
_BUCKETS_SCHEMA = "user_id bigint, bucket bigint, event_count bigint"
_TOTALS_SCHEMA = "bucket bigint, event_count bigint, key_count bigint, bad_keys bigint"


def start_upsert_counts(
    events: DataFrame,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Upsert each batch into the ``counts`` table, which holds stats and a ``status`` for each key and window."""

    def merge_stats(stats: DataFrame) -> DataFrame:
        merged = stats.groupBy(*KEY_WINDOW_COLS).agg(
            F.sum("event_count").alias("event_count"),
            F.min("first_time_ms").alias("first_time_ms"),
            F.max("last_time_ms").alias("last_time_ms"),
        )
        return check_key_counts(merged, rules.expected)

    job = StreamJob(events.sparkSession, job_dir, options)
    segment = floor_to("window_start_ms", WINDOWS_PER_SEGMENT * rules.window_ms)
    table = UpsertTable(
        job.spark,
        job.path("counts"),
        StructType.fromDDL(_STATS_SCHEMA),
        segment,
        merge_stats,
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.merge(keyed_window_stats(batch, window_ms=rules.window_ms), batch_id)

    return job.offer("counts", table.read).for_each_batch(
        "counts", events.select("user_id", "time_ms"), upsert
    )


def start_recount(
    spark: SparkSession,
    dump_dir: str,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Watch a directory of dump files and count their events, processing each file once.

    ``counts`` holds event counts per key and bucket, ``totals`` holds aggregates per bucket, and ``quarantine`` holds
    lines that fail lenient parsing.
    """

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("user_id", "bucket").agg(
            F.sum("event_count").alias("event_count")
        )

    job = StreamJob(spark, job_dir, options)
    lines = read_json_lines(spark, dump_dir, streaming=True)
    segment = floor_to("bucket", WINDOWS_PER_SEGMENT)
    table = UpsertTable(
        spark,
        job.path("counts"),
        StructType.fromDDL(_BUCKETS_SCHEMA),
        segment,
        merge_counts,
    )
    quarantine = BatchLog(spark, job.path("quarantine"), lines.schema)
    is_invalid = col("status") == "invalid"

    def recount(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch.filter(is_invalid), batch_id)
        with cached(bucket_counts(batch, size_ms=rules.window_ms)) as batch_counts:
            table.merge(batch_counts, batch_id)
            updated_segments = table.read_touched(batch_counts)
        totals = updated_segments.groupBy("segment", "bucket").agg(
            F.sum("event_count").alias("event_count"),
            count("*").alias("key_count"),
            bad_keys(rules.expected),
        )
        overwrite_partitions(totals, job.path("totals"), ["segment"])

    parsed = coerce_events(lines).withColumns(
        {name: when(is_invalid, col(name)) for name in lines.columns}
    )
    job.offer("counts", table.read).offer("quarantine", quarantine.read)
    job.offer(
        "totals",
        lambda: read_parquet_or_empty(
            spark, job.path("totals"), StructType.fromDDL(_TOTALS_SCHEMA)
        ),
    )
    return job.for_each_batch("counts", parsed, recount)
