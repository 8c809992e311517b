"""Feed throughput metrics, measured live or computed from the arrival log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from windowaudit.operators import throughput
from windowaudit.plans import sql
from windowaudit.sources.tables import read_arrivals, stream_table
from windowaudit.storage import new_job_dir
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob
from windowaudit.streaming.meter import observe_throughput

MARK_EVERY_ROWS = (100, 200_000)


def meter_stream(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stream the arrivals unchanged to ``rows`` and return the observed throughput totals and rates."""
    job = StreamJob(spark, job_dir or new_job_dir(spark, "meter_stream"), options)
    job.append(
        "rows", observe_throughput(stream_table(spark, data_dir, "event_arrivals"))
    ).wait()
    output_rows = job.read("rows").agg(count("*")).scalar().alias("output_rows")
    return job.meter.totals().select(
        "total_rows", output_rows, "total_bytes", "total_gib", "rows_per_s", "mib_per_s"
    )


def throughput_report(
    spark: SparkSession, data_dir: str, every: Sequence[int] = MARK_EVERY_ROWS
) -> DataFrame:
    """Report each source's rows per second and data rate, sampled every 100 and every 200,000 rows by default."""
    return throughput.throughput_samples(read_arrivals(spark, data_dir), every)


def source_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of over a minute in which a source delivered no rows, and the burst that followed."""
    return throughput.source_stalls(read_arrivals(spark, data_dir))


def source_failovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a source's keys failed over to another source, and identify that source."""
    return throughput.source_failovers(read_arrivals(spark, data_dir))


THROUGHPUT_REPORT_SQL = f"""
WITH numbered AS (
    SELECT source_id, clock_ms, row_number() OVER (PARTITION BY source_id ORDER BY clock_ms, arrival_id) AS total_rows
    FROM event_arrivals),
marks AS (
    SELECT mark_every, source_id, total_rows,
           clock_ms - lag(clock_ms) OVER (PARTITION BY mark_every, source_id ORDER BY total_rows) AS elapsed_ms
    FROM (SELECT *, unnest({list(MARK_EVERY_ROWS)})::BIGINT AS mark_every FROM numbered)
    WHERE total_rows % mark_every = 0)
SELECT *, mark_every * 1000 / nullif(elapsed_ms, 0) AS rows_per_s, rows_per_s * 32 / 1048576 AS mib_per_s,
       total_rows * 32 // 1073741824 AS total_gib
FROM marks WHERE elapsed_ms IS NOT NULL"""

SOURCE_STALLS_SQL = """
WITH stalls AS (
    SELECT source_id, lag(clock_ms) OVER (PARTITION BY source_id ORDER BY clock_ms) AS stalled_ms,
           clock_ms AS resumed_ms
    FROM event_arrivals QUALIFY resumed_ms - stalled_ms > 60000)
SELECT s.source_id, stalled_ms, resumed_ms, count(*) FILTER (a.source_id = s.source_id) AS burst_rows,
       count(*) FILTER (a.source_id <> s.source_id AND clock_ms < resumed_ms) AS others_rows
FROM stalls s JOIN event_arrivals a ON clock_ms > stalled_ms AND clock_ms < resumed_ms + 60000 GROUP BY 1, 2, 3"""

SOURCE_FAILOVERS_SQL = f"""
WITH mains AS (
    SELECT user_id, source_id AS main_source_id FROM event_arrivals GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, source_id) = 1),
minutes AS (
    SELECT main_source_id, source_id AS stand_in_source_id, {sql.floor('clock_ms')} AS minute_ms, count(*) AS n,
           count(DISTINCT user_id) AS keys
    FROM event_arrivals JOIN mains USING (user_id) WHERE source_id <> main_source_id GROUP BY 1, 2, 3),
runs AS (
    SELECT *, minute_ms - 60000 * row_number() OVER pair AS run
    FROM minutes WINDOW pair AS (PARTITION BY main_source_id, stand_in_source_id ORDER BY minute_ms))
SELECT main_source_id, stand_in_source_id, min(minute_ms) AS start_ms, max(minute_ms) + 60000 AS end_ms,
       sum(n)::BIGINT AS row_count, max(keys) AS peak_keys
FROM runs GROUP BY 1, 2, run"""
