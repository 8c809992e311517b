"""Generate synthetic out-of-order events with known counts for any table of keys.

In each time slice, every producer emits the same number of events per key, each at a random millisecond within the
slice. Event times are derived from a hash of the seed and the event's identifying columns, so they are deterministic
regardless of parallelism or task retries.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from windowaudit import storage
from windowaudit.functions.time import MINUTE_MS
from windowaudit.operators.ordered import explode_range
from windowaudit.rules import AuditRules
from windowaudit.session import shuffle_partitions
from windowaudit.sources.replay import stream_batch_numbers

# Number of hash buckets for keys. Each micro-batch broadcasts one row per bucket, regardless of the key count.
_LANES = 16


@dataclass(frozen=True)
class GeneratorConfig:
    """Volume and timing of generated events."""

    producers: int = 1
    events_per_key: int = 3
    slice_ms: int = MINUTE_MS
    start_ms: int = 0
    seed: int | str = 0

    def __post_init__(self) -> None:
        for name in ("producers", "events_per_key", "slice_ms"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )

    @property
    def rules(self) -> AuditRules:
        """The audit rules that the generated feed satisfies."""
        expected = self.producers * self.events_per_key
        return AuditRules(
            window_ms=self.slice_ms, delay_ms=self.slice_ms, expected=expected
        )


@dataclass(frozen=True)
class Pace:
    """Number of time slices to generate per micro-batch and in total. The stream is unbounded if ``slices`` is None."""

    slices: int | None = None
    slices_per_batch: int = 1

    def __post_init__(self) -> None:
        if self.slices_per_batch < 1 or (self.slices is not None and self.slices < 1):
            raise ValueError(
                f"slices and slices_per_batch must be at least 1, got {self}"
            )


UNBOUNDED_SCHEDULE = Pace()


def generate_keys(spark: SparkSession, num_keys: int) -> DataFrame:
    """Generate ``user_id`` keys from 0 to ``num_keys - 1``."""
    return spark.range(num_keys).toDF("user_id")


def generate_events(keys: DataFrame, config: GeneratorConfig, slices: int) -> DataFrame:
    """Generate rows of ``producer_no``, ``slice_no``, ``user_id``, ``event_no`` and ``time_ms`` without a shuffle."""
    return _expand_key_slices(
        explode_range(keys.select("user_id"), "slice_no", lit(0), lit(slices - 1)),
        config,
    )


def generate_event_stream(
    keys: DataFrame, config: GeneratorConfig, schedule: Pace, job_dir: str
) -> DataFrame:
    """Generate the same rows as ``generate_events`` as a parallel stream, in slice order.

    Keys are repartitioned once. Each micro-batch then broadcasts one row per hash bucket (``lane``) and joins it to
    the keys in that bucket. Output depends only on the batch number, so a restarted stream resumes exactly where it
    stopped. A bounded stream behaves like any other backlog and can be extended later by whole batches.
    """
    batch_buckets = _batch_numbers(
        keys.sparkSession, schedule, f"{job_dir}/schedule"
    ).withColumn("lane", _explode_indices(_LANES))
    partitioned_keys = storage.checkpoint(
        keys.select("user_id").repartition(
            shuffle_partitions(keys.sparkSession), "user_id"
        )
    )
    bucketed_keys = partitioned_keys.select(
        "user_id", pmod(xxhash64("user_id"), lit(_LANES)).alias("lane")
    )
    first_slice = col("batch_no") * schedule.slices_per_batch
    last_slice = first_slice + (schedule.slices_per_batch - 1)
    if schedule.slices is not None:
        last_slice = least(last_slice, lit(schedule.slices - 1))
    return _expand_key_slices(
        explode_range(
            bucketed_keys.join(broadcast(batch_buckets), "lane"),
            "slice_no",
            first_slice,
            last_slice,
        ),
        config,
    )


def _batch_numbers(spark: SparkSession, schedule: Pace, schedule_dir: str) -> DataFrame:
    if schedule.slices is not None:
        return stream_batch_numbers(
            spark, math.ceil(schedule.slices / schedule.slices_per_batch), schedule_dir
        )
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_stream.select(col("value").alias("batch_no"))


def _expand_key_slices(key_slices: DataFrame, config: GeneratorConfig) -> DataFrame:
    id_cols = ["producer_no", "slice_no", "user_id", "event_no"]
    event_hash = xxhash64(
        lit(str(config.seed)), *[col(name).cast("bigint") for name in id_cols]
    )
    slice_start = config.start_ms + col("slice_no").cast("bigint") * config.slice_ms
    return (
        key_slices.withColumn("producer_no", _explode_indices(config.producers))
        .withColumn("event_no", _explode_indices(config.events_per_key))
        .select(
            *id_cols,
            (slice_start + pmod(event_hash, lit(config.slice_ms))).alias("time_ms"),
        )
    )


def _explode_indices(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
