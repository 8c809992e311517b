"""Offline jobs that validate JSON Lines dump files and recount their events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from windowaudit.functions.time import time_bucket
from windowaudit.functions.verdicts import Mode
from windowaudit.operators import dump_files
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.ordered import explode_range
from windowaudit.operators.parse import coerce_events
from windowaudit.operators.windows import with_window_count
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import read_json_lines, write_report, write_table
from windowaudit.sources.tables import read_messages, read_table
from windowaudit.storage import new_job_dir
from windowaudit.streaming.job import cached


def recount_folder(
    spark: SparkSession,
    dump_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
    mode: Mode = "report",
) -> DataFrame:
    """Count events per key and bucket in a directory of dump files. No watermark applies, so no event is late.

    Writes the counts as a CSV ``report`` and the invalid lines to ``quarantine``; a rerun overwrites both.
    """
    job_dir = job_dir or new_job_dir(spark, "recount_folder")
    lines = read_json_lines(spark, dump_dir)
    # Keep invalid lines as separate groups so that both outputs share a single scan and parse.
    is_invalid = col("user_id").isNull()
    quarantine_cols = [
        when(is_invalid, col(name)).alias(name) for name in lines.columns
    ]
    bucket = time_bucket("time_ms", rules.window_ms).alias("bucket")
    groups = coerce_events(lines, on_error=mode).groupBy(
        "user_id", bucket, *quarantine_cols
    )
    with cached(groups.agg(count("*").alias("event_count"))) as counts:
        invalid_lines = explode_range(
            counts.filter(is_invalid), "copy", lit(1), "event_count"
        )
        write_table(invalid_lines.select(*lines.columns), f"{job_dir}/quarantine")
        return write_report(
            with_window_count(counts.filter(~is_invalid).drop(*lines.columns)),
            f"{job_dir}/report",
        )


def dump_file_gate(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Accept or reject each dump file as a whole, reporting the first line that would fail a strict recount.

    Writes the typed ``events`` of the accepted files, and a CSV list of the ``rejected`` ones.
    """
    job_dir = job_dir or new_job_dir(spark, "dump_file_gate")
    lines = read_table(spark, data_dir, "dump_lines")
    is_invalid = col("status") == "invalid"
    file_stats = (
        coerce_events(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_invalid).alias("bad_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line"),
            (count_if(is_invalid) == 0).alias("accepted"),
            F.min("time_ms").alias("first_time_ms"),
            F.max("time_ms").alias("last_time_ms"),
        )
    )
    file_stats = write_table(file_stats, f"{job_dir}/files")
    accepted_files = broadcast_if_small(
        file_stats.filter("accepted").select("file_name")
    )
    accepted_events = coerce_events(
        lines.join(accepted_files, "file_name", "left_semi")
    )
    write_table(
        accepted_events.select("file_name", "line_no", "user_id", "time_ms"),
        f"{job_dir}/events",
    )
    write_report(
        file_stats.filter(~col("accepted")).select("file_name", "first_bad_line"),
        f"{job_dir}/rejected",
    )
    return file_stats


def dump_file_overlaps(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Find dump files that overlap the end of the previous file, so that a recount can deduplicate those lines.

    Writes the ``overlaps``, and the lines to exclude to ``skip``. A rerun overwrites both.
    """
    job_dir = job_dir or new_job_dir(spark, "dump_file_overlaps")
    lines = read_table(spark, data_dir, "dump_lines")
    overlaps = write_table(dump_files.find_file_overlaps(lines), f"{job_dir}/overlaps")
    write_table(dump_files.find_lines_to_skip(lines, overlaps), f"{job_dir}/skip")
    return overlaps


def dump_offset_manifest(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Map each dump file to its topic partition and offset range, and list the missing ranges to dump again.

    Writes the ``manifest``; a rerun overwrites it.
    """
    job_dir = job_dir or new_job_dir(spark, "dump_offset_manifest")
    manifest = dump_files.build_offset_manifest(
        read_table(spark, data_dir, "dump_lines"), read_messages(spark, data_dir)
    )
    return write_table(manifest, f"{job_dir}/manifest")


DUMP_FILE_OVERLAPS_SQL = """
WITH files AS (
    SELECT file_name, list(line_text ORDER BY line_no) AS texts, list(line_no ORDER BY line_no) AS numbers
    FROM dump_lines GROUP BY 1),
pairs AS (
    SELECT *, lag(file_name) OVER by_name AS previous_file, lag(texts) OVER by_name AS before
    FROM files WINDOW by_name AS (ORDER BY file_name)),
tried AS (SELECT *, unnest(generate_series(1, least(len(texts), len(before)))) AS k FROM pairs WHERE before IS NOT NULL)
SELECT file_name, previous_file, k AS overlap_lines, texts[k] <> before[-1] AS completes_line,
       k - completes_line::INT AS skip_lines, numbers[skip_lines] AS skip_through_line
FROM tried
WHERE CASE WHEN texts[k] = before[-1] OR (before[-1] <> '' AND starts_with(texts[k], before[-1]))
           THEN texts[1 : k - 1] = before[len(before) - k + 1 : len(before) - 1] END
QUALIFY k = max(k) OVER (PARTITION BY file_name)"""

DUMP_OFFSET_MANIFEST_SQL = f"""
WITH {sql.LINES},
messages AS (
    SELECT DISTINCT partition_id, msg_offset, {sql.lenient_json_integer('userId')} AS user_id,
           {sql.lenient_json_integer('time')} AS time_ms
    FROM (SELECT *, {sql.json_object('payload')} AS doc FROM topic_messages)),
lone AS (SELECT * FROM messages QUALIFY count(*) OVER (PARTITION BY user_id, time_ms) = 1),
ranges AS (
    SELECT file_name, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           count(*) AS traced_lines
    FROM dumped JOIN lone USING (user_id, time_ms) GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, partition_id) = 1),
inside AS (FROM ranges JOIN messages USING (partition_id) WHERE msg_offset BETWEEN first_offset AND last_offset),
runs AS (
    SELECT *, count(covered) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS run
    FROM messages
    LEFT JOIN (SELECT DISTINCT partition_id, msg_offset, true AS covered FROM inside) USING (partition_id, msg_offset))
SELECT file_name, partition_id, first_offset, last_offset, traced_lines, count(*) AS message_count
FROM inside GROUP BY 1, 2, 3, 4, 5
UNION ALL SELECT DISTINCT file_name, NULL, NULL, NULL, 0, NULL FROM dump_lines ANTI JOIN ranges USING (file_name)
UNION ALL SELECT NULL, partition_id, min(msg_offset), max(msg_offset), 0, count(*)
FROM runs WHERE covered IS NULL GROUP BY partition_id, run"""

DUMP_FILE_GATE_SQL = f"""
WITH {sql.LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT sound) AS bad_lines,
       min(line_no) FILTER (NOT sound) AS first_bad_line, bool_and(sound) AS accepted,
       min(time_ms) FILTER (sound) AS first_time_ms, max(time_ms) FILTER (sound) AS last_time_ms
FROM coerced GROUP BY 1"""
