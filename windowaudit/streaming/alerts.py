"""Alerts for keys that exceed the event cap or become inactive, raised without waiting for the audit result."""

from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from windowaudit.functions.time import MINUTE_MS
from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators.checks import check_count_cap
from windowaudit.operators.windows import (
    KEY_WINDOW_COLS,
    keyed_window_stats,
    with_event_time_watermark,
)
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.session import register_pickle_by_value
from windowaudit.sources.batch_tables import BatchLog
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.shards import (
    Input,
    Progress,
    as_rows,
    fold_in_shards,
    merged,
)

register_pickle_by_value(__name__)

_SESSION_COLS = ["user_id", "first_time_ms", "last_time_ms"]
_KEY, _FIRST, _LAST = range(len(_SESSION_COLS))


def start_cap_alerts(
    events: DataFrame,
    job_dir: str,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
) -> StreamJob:
    """Emit an alert in the micro-batch where a key first exceeds the cap, while its window is still open.

    ``alerts`` has one row per key and window, with ``count_at_alert``. ``floods`` has the latest ``event_count``
    for each alerted key and window. In ``fail`` mode, the first violation fails the job instead.
    """
    stats = keyed_window_stats(
        with_event_time_watermark(events.filter(is_complete()), rules),
        window_ms=rules.window_ms,
    )
    violations = (
        check_count_cap(stats, rules.cap, mode)
        .filter("over_cap")
        .select(*KEY_WINDOW_COLS, "event_count")
    )
    job = StreamJob(events.sparkSession, job_dir, options)
    update_log = BatchLog(job.spark, job.path("floods"), violations.schema)
    alert_log = BatchLog(job.spark, job.path("alerts"), _as_alerts(violations).schema)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        updates = update_log.write(batch_df, batch_id)
        min_window_start_ms = updates.agg(F.min("window_start_ms")).first()[0]
        existing_alerts = alert_log.read(before=batch_id).filter(
            col("window_start_ms") >= min_window_start_ms
        )
        alert_log.write(
            _as_alerts(updates.join(existing_alerts, KEY_WINDOW_COLS, "left_anti")),
            batch_id,
        )

    job.offer("alerts", alert_log.read)
    job.offer(
        "floods",
        lambda: update_log.read()
        .groupBy(*KEY_WINDOW_COLS)
        .agg(F.max("event_count").alias("event_count")),
    )
    return job.for_each_batch("alerts", violations, write_alerts, mode="update")


def start_silence_alerts(
    events: DataFrame,
    job_dir: str,
    session_gap_ms: int = 2 * MINUTE_MS,
    delay_ms: int = MINUTE_MS,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Append to ``alerts`` whenever a key is inactive for more than ``session_gap_ms`` of event time.

    Inactivity is treated as a session timeout, so the watermark triggers the alert without another event from the key.
    Timeouts are exact to the millisecond across the full 64-bit time range, which ``session_window`` does not support.
    """

    def sessionize(table: pa.Table) -> np.ndarray:
        return merge_sessions(as_rows(table.select(["user_id", "time_ms", "time_ms"])))

    def merge_sessions(sessions: np.ndarray) -> np.ndarray:
        return _merge_sessions(sessions, session_gap_ms)

    def update_state(
        state: np.ndarray, new_sessions: Iterator[np.ndarray], progress: Progress
    ) -> Generator:
        timeout_ms = delay_ms + session_gap_ms
        sessions = merged(
            state,
            (
                chunk[chunk[:, _LAST] >= progress.before - timeout_ms]
                for chunk in new_sessions
            ),
            merge_sessions,
        )
        is_expired = sessions[:, _LAST] < progress.now - timeout_ms
        yield sessions[is_expired]
        return sessions[~is_expired]

    job = StreamJob(events.sparkSession, job_dir, options)
    event_input = Input(
        events.filter(is_complete()).select("user_id", "time_ms"), sessionize
    )
    alerts = fold_in_shards(
        [event_input], _SESSION_COLS, "time_ms", update_state, job.shards()
    )
    return job.append(
        "alerts",
        alerts.drop("first_time_ms").withColumn(
            "alert_ms", col("last_time_ms") + session_gap_ms
        ),
    )


def _merge_sessions(sessions: np.ndarray, session_gap_ms: int) -> np.ndarray:
    """Merge each key's sessions that overlap or are at most ``session_gap_ms`` apart.

    With starts and ends sorted independently, a gap occurs wherever the next start is after the current end.
    """
    keys, starts = sessions[np.lexsort((sessions[:, _FIRST], sessions[:, _KEY]))][
        :, [_KEY, _FIRST]
    ].T
    ends = sessions[np.lexsort((sessions[:, _LAST], sessions[:, _KEY])), _LAST]
    exceeds_gap = (starts[1:] > ends[:-1]) & (
        (starts[1:] - ends[:-1]).view(np.uint64) > session_gap_ms
    )
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = exceeds_gap | (keys[1:] != keys[:-1])
    return np.column_stack(
        [keys[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]]
    )


def _as_alerts(violations: DataFrame) -> DataFrame:
    return violations.withColumnRenamed("event_count", "count_at_alert")
