"""Window counts computed with custom keyed state, as an independent cross-check of Spark's built-in windowing.

Each key's state is its count per open bucket. A bucket closes once it falls below the watermark's bucket. It is
then emitted and evicted, even if the key is idle, and late rows for it are dropped.
"""

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windowaudit.functions.time import time_bucket
from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators.checks import check_key_counts
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.session import register_pickle_by_value
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.shards import (
    NOT_BEGUN,
    Input,
    Progress,
    as_rows,
    fold_in_shards,
    merged,
)

register_pickle_by_value(__name__)

_COLUMNS = ["user_id", "bucket", "event_count"]
_BUCKET_INDEX = _COLUMNS.index("bucket")


def finished_buckets(
    events: DataFrame,
    num_shards: int,
    rules: AuditRules = DEFAULT_RULES,
    on_violation: Mode = "report",
) -> DataFrame:
    """Return a stream of ``user_id``, ``bucket``, ``event_count`` and ``status``, one row per key and closed bucket."""
    window_ms = rules.window_ms
    delay_ms = rules.delay_ms

    def is_open(counts: np.ndarray, max_time_ms: int) -> np.ndarray:
        watermark = (
            max_time_ms if max_time_ms == NOT_BEGUN else max(max_time_ms, 0) - delay_ms
        )
        return counts[:, _BUCKET_INDEX] >= abs(watermark) // window_ms * (
            1 if watermark > 0 else -1
        )

    def update_state(
        state: np.ndarray, chunks: Iterator[np.ndarray], progress: Progress
    ) -> Generator:
        counts = merged(
            state,
            (chunk[is_open(chunk, progress.before)] for chunk in chunks),
            _merge_counts,
        )
        open_mask = is_open(counts, progress.now)
        yield counts[~open_mask]
        return counts[open_mask]

    bucketed_events = events.filter(is_complete()).select(
        "user_id", time_bucket("time_ms", window_ms).alias("bucket"), "time_ms"
    )
    buckets = fold_in_shards(
        [Input(bucketed_events, _count_events)],
        _COLUMNS,
        "time_ms",
        update_state,
        num_shards,
    )
    window_counts = buckets.withColumn("window_start_ms", col("bucket") * window_ms)
    return check_key_counts(window_counts, rules.expected, on_violation).drop(
        "window_start_ms"
    )


def start_bucket_counts(
    events: DataFrame,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
) -> StreamJob:
    """Start a job that appends ``finished_buckets`` to the ``buckets`` output."""
    job = StreamJob(events.sparkSession, job_dir, options)
    return job.append("buckets", finished_buckets(events, job.shards(), rules, mode))


def _count_events(events: pa.Table) -> np.ndarray:
    return as_rows(
        events.group_by(_COLUMNS[:2], use_threads=False).aggregate([([], "count_all")])
    )


def _merge_counts(counts: np.ndarray) -> np.ndarray:
    """Sum partial counts into one row per key and bucket."""
    table = pa.table(list(counts.T), _COLUMNS)
    return as_rows(
        table.group_by(_COLUMNS[:2], use_threads=False).aggregate(
            [("event_count", "sum")]
        )
    )
