"""Restore per-key event-time order in an out-of-order stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from windowaudit.functions.time import MINUTE_MS, saturating_subtract
from windowaudit.functions.wire import is_complete
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
    with_balanced_blocks,
)
from windowaudit.sources.batch_tables import BatchLog, ChangeLog
from windowaudit.streaming.buffer import hold_back
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.shards import Input

_EVENT_COLS = ["arrival_id", "user_id", "time_ms"]
_TIME_ORDER = ["time_ms", "arrival_id"]
_ORDERED_SCHEMA = (
    "arrival_id bigint, user_id bigint, time_ms bigint, seq_no bigint, gap_ms bigint"
)
_CURSOR_COLS = ["user_id", "last_seq_no", "last_time_ms"]
_CURSOR_SCHEMA = ", ".join(f"{name} bigint" for name in _CURSOR_COLS)


def start_reorder(
    arrivals: DataFrame,
    job_dir: str,
    delay_ms: int = MINUTE_MS,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Buffer each event until the watermark passes it, then write it exactly once to ``ordered``.

    ``seq_no`` numbers each key's events from 1, ordered by time and arrival ID. ``gap_ms`` is the time since the
    previous event, saturating at the maximum 64-bit integer. Neither buffering nor numbering shuffles a key into a
    single partition, so a hot key is spread across all tasks. Events that arrive behind the watermark are dropped.
    """
    job = StreamJob(arrivals.sparkSession, job_dir, options)
    events = Input(arrivals.filter(is_complete()).select(*_EVENT_COLS))
    ready_events = hold_back([events], _EVENT_COLS, "time_ms", delay_ms, job.shards())
    ordered_log = BatchLog(
        job.spark, job.path("ordered"), StructType.fromDDL(_ORDERED_SCHEMA)
    )
    cursors = ChangeLog(
        job.spark,
        job.checkpoint_path("cursors"),
        StructType.fromDDL(_CURSOR_SCHEMA),
        _latest_cursors,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.count():
            written = ordered_log.write(
                _assign_sequence_numbers(batch, cursors.read(before=batch_id)), batch_id
            )
            cursors.write(
                written.select("user_id", "seq_no", "time_ms").toDF(*_CURSOR_COLS),
                batch_id,
            )

    return job.offer("ordered", ordered_log.read).for_each_batch(
        "ordered", ready_events, write_batch
    )


def _latest_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("user_id").agg(
        *[F.max(name).alias(name) for name in _CURSOR_COLS[1:]]
    )


def _assign_sequence_numbers(events: DataFrame, cursors: DataFrame) -> DataFrame:
    """Assign sequence numbers to ``events``, continuing from each key's cursor.

    Each cursor is added as a seed row that initializes the running sum with the key's previous event count.
    """
    seed_rows = cursors.select(
        lit(0).cast("bigint").alias("arrival_id"),
        "user_id",
        col("last_time_ms").alias("time_ms"),
        "last_seq_no",
    )
    rows = with_balanced_blocks(
        events.unionByName(seed_rows, allowMissingColumns=True),
        ["user_id"],
        _TIME_ORDER,
    )
    aggregated = with_running_aggregates(
        rows,
        by=["user_id"],
        order=_TIME_ORDER,
        block="block",
        events_before=running_sum(coalesce("last_seq_no", lit(1))),
        previous_ms=running_max("time_ms"),
    )
    return aggregated.filter(col("last_seq_no").isNull()).select(
        *_EVENT_COLS,
        (col("events_before") + 1).alias("seq_no"),
        saturating_subtract("time_ms", "previous_ms").alias("gap_ms"),
    )
