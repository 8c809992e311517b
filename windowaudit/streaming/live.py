"""Live audit of a topic, using a watermark that advances at fixed intervals of broker append time.

Messages are grouped into *polls*, eight-second intervals of append time, and each poll's watermark is derived from
the preceding polls. Lateness is therefore deterministic: it is the same in a live run and in any replay, regardless
of batch boundaries. Spark's watermark cannot guarantee this, as it advances once per batch and drops rows silently.

Every message goes to exactly one of three append-only outputs: ``quarantine``, ``late``, or ``counts`` (aggregated by
key, window and poll). When a window closes, its ``counts`` rows are read back and its verdict is written to
``report``. Outputs are never rewritten, and the only state carried between batches is the watermark and the list of
batches with open windows.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    raise_error,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from windowaudit import storage
from windowaudit.functions.time import floor_to, window_start
from windowaudit.functions.verdicts import Mode, is_fail_mode
from windowaudit.operators.checks import check_count_cap, window_verdicts
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    block_id_for_value,
)
from windowaudit.operators.parse import parse_events
from windowaudit.operators.windows import KEY_WINDOW_COLS, bad_keys
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import BatchLog
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob, cached
from windowaudit.streaming.meter import observe_throughput

POLL_MS = 8_000

_MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, poll_ms bigint"
_OUTPUT_SCHEMAS = {
    "quarantine": f"{_MESSAGE_SCHEMA}, payload string, error string",
    "late": f"{_MESSAGE_SCHEMA}, user_id bigint, time_ms bigint, window_start_ms bigint, watermark_ms bigint",
    "counts": "user_id bigint, window_start_ms bigint, poll_ms bigint, event_count bigint",
    "report": (
        "window_start_ms bigint, event_count bigint, key_count bigint, bad_keys bigint, cap_poll_ms bigint, "
        "passed boolean"
    ),
}


@dataclass(frozen=True)
class _AuditProgress:
    """Audit progress, checkpointed after each batch.

    Attributes:
        settled_ms: the maximum event time of polls known to be complete. The watermark is this minus the delay.
        newest_ms: the maximum event time of all polls.
        last_poll_ms: the latest poll, which may continue into the next batch.
        open_batches: the ID and maximum event time of each batch whose counts include open windows.
    """

    settled_ms: int = 0
    newest_ms: int = 0
    last_poll_ms: int | None = None
    open_batches: list[list[int]] = field(default_factory=list)


def start_live_audit(
    messages: DataFrame,
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
    whole_polls: bool = False,
) -> StreamJob:
    """Audit messages that arrive in ``appended_at`` order. The ``windows`` output summarizes the other outputs.

    The latest poll advances the watermark only once a later one begins, unless ``whole_polls`` guarantees that no
    poll spans batches. In ``fail`` mode an invalid message, a failed window or a key above the cap in an open window
    fails the job before the batch is committed, so every restart fails at the same point.
    """
    job = StreamJob(messages.sparkSession, job_dir, options)
    audit = _LiveAudit(job, num_keys, rules, mode, whole_polls)
    missing_time_error = raise_error(
        lit("the live audit needs the appended_at of every message")
    )
    parsed = parse_events(
        observe_throughput(messages, octet_length("payload")), on_error=mode
    ).select(
        "partition_id",
        "msg_offset",
        floor_to(
            coalesce(unix_millis("appended_at"), missing_time_error), POLL_MS
        ).alias("poll_ms"),
        "user_id",
        "time_ms",
        window_start(rules.window_ms),
        when(col("error").isNotNull(), col("payload")).alias("payload"),
        "error",
    )
    for name, output in audit.outputs.items():
        job.offer(name, output.read)
    return job.offer("windows", audit.windows).for_each_batch(
        "live", parsed, audit.take_batch
    )


class _LiveAudit:
    def __init__(
        self,
        job: StreamJob,
        num_keys: int,
        rules: AuditRules,
        mode: Mode,
        whole_polls: bool,
    ):
        self.outputs = {
            name: BatchLog(job.spark, job.path(name), StructType.fromDDL(schema))
            for name, schema in _OUTPUT_SCHEMAS.items()
        }
        self._job = job
        self._num_keys = num_keys
        self._rules = rules
        self._mode = mode
        self._whole_polls = whole_polls

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        prev_progress = self._position_after(batch_id - 1)
        self.outputs["quarantine"].write(batch.filter("error IS NOT NULL"), batch_id)
        with cached(self._polls(batch, prev_progress)) as polls:
            new_progress = self._advance(prev_progress, polls, batch_id)
            watermarks = broadcast_if_small(polls.select("poll_ms", "watermark_ms"))
            events = batch.filter("error IS NULL").join(watermarks, "poll_ms")
            is_late = (
                col("window_start_ms") <= col("watermark_ms") - self._rules.window_ms
            )
            self.outputs["late"].write(events.filter(is_late), batch_id)
            counts = (
                events.filter(~is_late)
                .groupBy(*KEY_WINDOW_COLS, "poll_ms")
                .agg(count("*").alias("event_count"))
            )
            counts = self.outputs["counts"].write(counts, batch_id)

        pending_counts = self._open_counts(prev_progress).union(counts)
        if is_fail_mode(self._mode):
            updated_counts = pending_counts.join(counts, KEY_WINDOW_COLS, "left_semi")
            check_count_cap(
                self._stats(updated_counts), self._rules.cap, "fail"
            ).count()
        if self._first_open_ms(new_progress) > self._first_open_ms(prev_progress):
            closed_counts = pending_counts.filter(
                col("window_start_ms") < self._first_open_ms(new_progress)
            )
            self.outputs["report"].write(
                self._verdicts(closed_counts, self._mode), batch_id
            )
        storage.write_text(
            self._job.spark,
            self._position_path(batch_id),
            json.dumps(asdict(new_progress)),
        )

    def windows(self) -> DataFrame:
        """Return the counts, dropped rows and verdict of each window with valid rows, as of the last committed batch."""
        commits = storage.list_names(
            self._job.spark, f"{self._job.checkpoint_path('live')}/commits"
        )
        last_batch_id = max(
            (int(name) for name in commits if name.isdigit()), default=-1
        )
        progress = self._position_after(last_batch_id)
        report = self.outputs["report"].read(before=last_batch_id + 1)
        report = report.union(
            self._verdicts(self._open_counts(progress), "report").select(report.columns)
        )
        late_counts = (
            self.outputs["late"]
            .read(before=last_batch_id + 1)
            .groupBy("window_start_ms")
            .count()
        )
        verdict = (
            when(col("window_start_ms") >= self._first_open_ms(progress), "open")
            .when(coalesce("passed", lit(self._num_keys == 0)), "passed")
            .otherwise("failed")
        )
        return report.join(
            late_counts.withColumnRenamed("count", "dropped_rows"),
            "window_start_ms",
            "full",
        ).select(
            "window_start_ms",
            *[
                zeroifnull(name).alias(name)
                for name in ("dropped_rows", "event_count", "key_count", "bad_keys")
            ],
            "cap_poll_ms",
            verdict.alias("verdict"),
        )

    def _polls(self, batch: DataFrame, prev_progress: _AuditProgress) -> DataFrame:
        polls = batch.groupBy("poll_ms").agg(F.max("time_ms").alias("newest_ms"))
        block = block_id_for_value("poll_ms", POLL_MS)
        aggregated = with_running_aggregates(
            polls, order=["poll_ms"], block=block, earlier=running_max("newest_ms")
        )
        prev_max_ms = when(
            col("poll_ms") > lit(prev_progress.last_poll_ms), prev_progress.newest_ms
        ).otherwise(prev_progress.settled_ms)
        return aggregated.withColumn(
            "watermark_ms", greatest("earlier", prev_max_ms) - self._rules.delay_ms
        )

    def _advance(
        self, prev_progress: _AuditProgress, polls: DataFrame, batch_id: int
    ) -> _AuditProgress:
        latest = polls.agg(F.max("poll_ms"), F.max("newest_ms"), F.max("watermark_ms"))
        last_poll_ms, batch_max_time_ms, watermark_ms = latest.first()
        if last_poll_ms is None:
            return prev_progress
        max_time_ms = max(prev_progress.newest_ms, batch_max_time_ms or 0)
        completed_max_ms = (
            max_time_ms if self._whole_polls else watermark_ms + self._rules.delay_ms
        )
        first_open_ms = self._first_open_ms(_AuditProgress(completed_max_ms))
        batches = [*prev_progress.open_batches, [batch_id, batch_max_time_ms]]
        open_batches = [
            [open_id, time_ms]
            for open_id, time_ms in batches
            if time_ms is not None and time_ms >= first_open_ms
        ]
        last_poll_ms = (
            last_poll_ms
            if prev_progress.last_poll_ms is None
            else max(last_poll_ms, prev_progress.last_poll_ms)
        )
        return _AuditProgress(completed_max_ms, max_time_ms, last_poll_ms, open_batches)

    def _first_open_ms(self, progress: _AuditProgress) -> int:
        return (
            (progress.settled_ms - self._rules.delay_ms)
            // self._rules.window_ms
            * self._rules.window_ms
        )

    def _open_counts(self, progress: _AuditProgress) -> DataFrame:
        counts = self.outputs["counts"].read_batches(
            [batch_id for batch_id, _ in progress.open_batches]
        )
        return counts.filter(col("window_start_ms") >= self._first_open_ms(progress))

    def _stats(self, counts: DataFrame) -> DataFrame:
        """Sum the counts per key and window, and find the first poll in which the total exceeded the cap.

        The input is pre-aggregated, so even a hot key has only one row per window and poll.
        """
        running_count = F.sum("event_count").over(
            Window.partitionBy(*KEY_WINDOW_COLS).orderBy("poll_ms")
        )
        return (
            counts.withColumn(
                "cap_poll_ms", when(running_count > self._rules.cap, col("poll_ms"))
            )
            .groupBy(*KEY_WINDOW_COLS)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("cap_poll_ms").alias("cap_poll_ms"),
            )
        )

    def _verdicts(self, counts: DataFrame, mode: Mode) -> DataFrame:
        extra_aggs = bad_keys(self._rules.expected), F.min("cap_poll_ms").alias(
            "cap_poll_ms"
        )
        return window_verdicts(
            self._stats(counts), self._num_keys, self._rules, mode, extra_aggs
        )

    def _position_path(self, batch_id: int) -> str:
        """Return the progress file path. Two files alternate so a retried batch can read the previous progress."""
        return self._job.checkpoint_path(f"position/{batch_id % 2}")

    def _position_after(self, batch_id: int) -> _AuditProgress:
        if batch_id < 0:
            return _AuditProgress()
        return _AuditProgress(
            **json.loads(
                storage.read_text(self._job.spark, self._position_path(batch_id))
            )
        )
