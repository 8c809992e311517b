"""Reconcile two copies of a feed.

The datasets are unioned and aggregated rather than joined. This takes one shuffle, and duplicate events are
aggregated map-side instead of causing join fan-out.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, unix_millis, when

from windowaudit.functions.time import MINUTE_MS, window_start
from windowaudit.operators.percentiles import histogram, percentiles
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.storage import materialize

EVENT_COLS = ["user_id", "time_ms"]


def count_rows_per_dataset(by: Sequence[str], **datasets: DataFrame) -> DataFrame:
    """Count rows per ``by`` group, with one column per dataset. The count is 0 where a dataset lacks the group."""
    tagged = [
        df.select(*by, lit(index).alias("side"))
        for index, df in enumerate(datasets.values())
    ]
    counts = [
        count_if(col("side") == index).alias(name)
        for index, name in enumerate(datasets)
    ]
    return reduce(DataFrame.union, tagged).groupBy(*by).agg(*counts)


def reconcile_events(
    sent: DataFrame, published: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Count lost and surplus rows per window. Matching is per event, so losses and duplicates never cancel out."""
    return (
        count_rows_per_dataset(EVENT_COLS, sent=sent, published=published)
        .groupBy(window_start(window_ms))
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("published").alias("published"),
            F.sum(least("sent", "published")).alias("matched"),
        )
        .withColumns(
            {
                "lost": col("sent") - col("matched"),
                "surplus": col("published") - col("matched"),
            }
        )
    )


def find_count_mismatches(
    topic: DataFrame, dump: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return the key-windows whose row counts differ between a topic and its dump."""
    window = {"window_start_ms": window_start(window_ms)}
    topic_count = col("topic_count")
    dump_count = col("dump_count")
    return (
        count_rows_per_dataset(
            KEY_WINDOW_COLS,
            topic_count=topic.withColumns(window),
            dump_count=dump.withColumns(window),
        )
        .filter(topic_count != dump_count)
        .withColumn(
            "status",
            when(dump_count == 0, "only_topic")
            .when(topic_count == 0, "only_dump")
            .otherwise("differs"),
        )
    )


def delivery_funnel(
    arrived: DataFrame,
    published: DataFrame,
    dumped: DataFrame,
    window_ms: int = MINUTE_MS,
) -> DataFrame:
    """Count, per window, the distinct events that arrived, reached the dump, or were lost before or after the topic.

    ``unexplained`` events appear in the topic or the dump but have no arrival record.
    """
    in_source, in_topic, in_dump = (
        col(stage) > 0 for stage in ("source", "topic", "dump")
    )
    return (
        count_rows_per_dataset(EVENT_COLS, source=arrived, topic=published, dump=dumped)
        .groupBy(window_start(window_ms))
        .agg(
            count_if(in_source).alias("arrived"),
            count_if(in_source & in_dump).alias("reached_dump"),
            count_if(in_source & ~in_topic & ~in_dump).alias("lost_before_topic"),
            count_if(in_source & in_topic & ~in_dump).alias("lost_after_topic"),
            count_if(~in_source).alias("unexplained"),
        )
    )


def publish_latency(
    arrived: DataFrame, published: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute exact per-window percentiles of the latency from an event's first arrival to its first topic append."""
    append_times = published.select(
        *EVENT_COLS, unix_millis("appended_at").alias("appended_ms")
    )
    latencies = (
        arrived.select(*EVENT_COLS, "clock_ms")
        .unionByName(append_times, allowMissingColumns=True)
        .groupBy(*EVENT_COLS)
        .agg((F.min("appended_ms") - F.min("clock_ms")).alias("latency_ms"))
        .withColumn("window_start_ms", window_start(window_ms))
    )
    latency_histogram = materialize(
        histogram(latencies, ["window_start_ms"], "latency_ms")
    )
    latency_stats = percentiles(
        latency_histogram,
        ["window_start_ms"],
        {"p50_ms": 50, "p99_ms": 99, "max_ms": 100},
    )
    return latency_stats.withColumnRenamed("value_count", "event_count")
