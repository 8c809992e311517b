"""Streaming audit for sources with event-time skew.

A single watermark over all rows tracks the fastest source. If another source stalls for longer than the watermark
delay, its events are dropped and complete windows fail the audit. This module assigns a watermark to each source, so
Spark closes windows using the minimum watermark.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from windowaudit.functions.stream_time import to_tick, tick_column_name
from windowaudit.functions.verdicts import Mode
from windowaudit.functions.wire import is_complete
from windowaudit.operators.checks import window_verdicts
from windowaudit.operators.windows import keyed_window_stats, with_event_time_watermark
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob


def start_slowest_source_audit(
    events: DataFrame,
    sources: Collection[int],
    job_dir: str,
    num_keys: int,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
    mode: Mode = "report",
) -> StreamJob:
    """Write each window's verdict to ``report`` once, after the watermarks of all ``sources`` reach the window end.

    When reading a topic, use the partition as ``source_id``. Spark checkpoints only the minimum watermark, so after
    every start or restart, verdicts are delayed until each listed source has sent an event. Events from unlisted
    sources are counted but do not hold back the watermark.

    Each source adds a branch with its own filtered scan to the query plan, so this scales to tens of sources. For
    thousands of sources, use the host or site ID as ``source_id``.
    """
    events, source = events.filter(is_complete()).select(
        "source_id", "user_id", "time_ms"
    ), col("source_id")
    tracked = [
        with_event_time_watermark(events.filter(source == source_id), rules)
        for source_id in sorted(set(sources))
    ]
    untracked = events.filter(source.isNull() | ~source.isin(list(sources))).withColumn(
        tick_column_name(rules.window_ms),
        to_tick("time_ms", rules.window_ms, rules.delay_ms),
    )
    combined = (
        reduce(DataFrame.union, [*tracked, untracked])
        if tracked
        else with_event_time_watermark(events, rules)
    )
    verdicts = window_verdicts(
        keyed_window_stats(combined, window_ms=rules.window_ms), num_keys, rules, mode
    )
    return StreamJob(events.sparkSession, job_dir, options).append("report", verdicts)
