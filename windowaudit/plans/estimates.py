"""Approximate jobs for routine monitoring, where the exact audit would be too expensive."""

from pyspark.sql import DataFrame, SparkSession

from windowaudit.operators import sketches
from windowaudit.operators.parse import valid_messages
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import write_table
from windowaudit.sources.tables import read_arrivals, read_events, read_messages
from windowaudit.storage import new_job_dir


def approx_keys_rollup(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write per-minute key sketches to ``summaries``, and estimate distinct keys per minute, per hour and overall."""
    output_path = f"{job_dir or new_job_dir(spark, 'approx_keys_rollup')}/summaries"
    return sketches.roll_up_key_sketches(
        write_table(
            sketches.build_key_sketches(read_events(spark, data_dir)), output_path
        )
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the arrival lag per source and hour."""
    return sketches.lag_quantiles(
        read_arrivals(spark, data_dir), {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (keys with at least 0.5% of a log's rows) without keeping a count for every key."""
    return sketches.find_heavy_hitters(read_arrivals(spark, data_dir))


def approx_unpublished_events(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Find events missing from the topic using a Bloom filter of its messages, which is written to ``summary``.

    Every reported event is unpublished. Bloom filter false positives hide about 0.1% of unpublished events.
    """
    output_path = (
        f"{job_dir or new_job_dir(spark, 'approx_unpublished_events')}/summary"
    )
    messages = read_messages(spark, data_dir)
    bloom_filter = write_table(
        sketches.build_bloom_filter(
            valid_messages(messages), capacity=messages.count()
        ),
        output_path,
    )
    return sketches.find_events_not_in_filter(
        read_events(spark, data_dir), bloom_filter
    )


def sampled_key_audit(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Fully audit a deterministic 10% sample of keys, as a cheaper alternative to auditing every key."""
    return sketches.audit_key_sample(read_events(spark, data_dir), rules=rules)
