"""Test batch job outputs and rerun behaviour. Messages are synthetic and the broker address is a placeholder."""

from datetime import datetime, timezone
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.feeds import make_arrivals, make_edge_case_tables, payload, write_feed
from tests.support import assert_matches_sql, query, rows
from windowaudit import storage
from windowaudit.operators.parse import valid_messages
from windowaudit.plans import counts, dumps, publishing, repair
from windowaudit.sources.files import write_report
from windowaudit.sources.replay import replay_in_batches
from windowaudit.sources.tables import SchemaError, stream_table
from windowaudit.sources.topics import KafkaTopic, from_kafka_records
from windowaudit.streaming.job import StreamJob

INCOMPLETE_SQL = "FROM event_arrivals WHERE user_id IS NULL OR time_ms IS NULL"


@pytest.mark.parametrize(
    "job",
    [
        counts.audit_stored_log,
        counts.check_key_counts,
        dumps.dump_file_gate,
        publishing.publish_event_log,
        repair.compact_event_log,
        repair.merge_backfill,
        repair.recover_quarantine,
    ],
)
def test_rerun_is_idempotent(spark, odd_feed, job_dir, job):
    first_run = rows(job(spark, odd_feed, job_dir))
    assert first_run and rows(job(spark, odd_feed, job_dir)) == first_run


@pytest.mark.parametrize("job", [counts.audit_stored_log, repair.compact_event_log])
def test_rows_with_null_key_or_time_are_quarantined(spark, odd_feed, job_dir, job):
    job(spark, odd_feed, job_dir)
    assert_matches_sql(
        spark.read.parquet(f"{job_dir}/quarantine"), odd_feed, INCOMPLETE_SQL
    )


def test_unrelated_directory_is_not_overwritten(spark, odd_feed, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="will not be replaced"):
        counts.check_key_counts(spark, odd_feed, str(tmp_path))
    assert (tmp_path / "report" / "notes.txt").read_text() == "keep"


def test_rejects_event_log_with_invalid_schema(spark, tmp_path):
    feed = write_feed(tmp_path)
    path = tmp_path / "event_arrivals.parquet"
    log = pq.read_table(path)
    pq.write_table(
        log.drop(["user_id", "time_ms"]).append_column(
            "time_ms", log["time_ms"].cast("string")
        ),
        path,
    )
    expected_error = "user_id should be bigint but is missing; time_ms should be bigint but is string"
    with pytest.raises(SchemaError, match=expected_error):
        counts.audit_stored_log(spark, feed)


def test_compaction_preserves_untouched_hourly_partitions(spark, tmp_path, job_dir):
    repair.compact_event_log(
        spark,
        write_feed(tmp_path / "a", event_arrivals=make_arrivals([(1, -1), (1, 0)])),
        job_dir,
    )
    result_df = repair.compact_event_log(
        spark,
        write_feed(tmp_path / "b", event_arrivals=make_arrivals([(2, 5)])),
        job_dir,
    )
    assert rows(result_df, "user_id", "time_ms", "hour_start_ms") == [
        (1, -1, -3_600_000),
        (2, 5, 0),
    ]


def test_dump_file_gate_writes_events_from_valid_files_only(spark, odd_feed, job_dir):
    dumps.dump_file_gate(spark, odd_feed, job_dir)
    assert rows(spark.read.parquet(f"{job_dir}/events")) == [
        ("sound.jsonl", 1, 5, -1),
        ("sound.jsonl", 2, 5, 1),
    ]
    rejected_df = spark.read.csv(
        f"{job_dir}/rejected", header=True, escape='"', inferSchema=True
    )
    reference_sql = f"SELECT file_name, first_bad_line FROM ({dumps.DUMP_FILE_GATE_SQL}) WHERE NOT accepted ORDER BY 1"
    assert rows(rejected_df) == query(odd_feed, reference_sql)


def test_export_recount_matches_event_log_counts(spark, odd_feed, job_dir):
    publishing.publish_event_log(spark, odd_feed, job_dir)
    reference_sql = f"FROM ({counts.BUCKET_COUNTS_SQL}) JOIN ({counts.WINDOWS_PER_KEY_SQL}) USING (user_id)"
    assert_matches_sql(
        dumps.recount_folder(spark, f"{job_dir}/lines"), odd_feed, reference_sql
    )


def test_recovery_splits_rejected_messages_into_recovered_and_quarantined(
    spark, tmp_path, job_dir
):
    coercible = (0, 2, 0, '{"time":"+05","userId":1}')
    feed = write_feed(
        tmp_path / "feed",
        topic_messages=[
            (0, 1, 0, payload(1, 4)),
            coercible,
            coercible,
            (0, 3, 0, "ping"),
        ],
    )
    assert rows(repair.recover_quarantine(spark, feed, job_dir)) == [
        (1, 0, 1, 1, "under")
    ]
    assert rows(spark.read.parquet(f"{job_dir}/recovered")) == [(0, 2, 1, 5)]
    assert rows(spark.read.parquet(f"{job_dir}/quarantine")) == [
        (0, 3, "ping", "not_object")
    ]


def test_backfill_merges_later_batches_incrementally(
    spark, odd_feed, tmp_path, job_dir
):
    tables = make_edge_case_tables(seed=1)
    first_batch = [row for row in tables["backfill_events"] if row[0] == -3]
    initial_feed = write_feed(
        tmp_path / "feed", **{**tables, "backfill_events": first_batch}
    )
    repair.merge_backfill(spark, initial_feed, job_dir)
    assert_matches_sql(
        repair.merge_backfill(spark, odd_feed, job_dir),
        odd_feed,
        repair.MERGE_BACKFILL_SQL,
    )
    quarantine_df = spark.read.parquet(f"{job_dir}/quarantine").select(
        "batch_no", "user_id", "time_ms"
    )
    assert_matches_sql(
        quarantine_df,
        odd_feed,
        INCOMPLETE_SQL.replace("event_arrivals", "backfill_events"),
    )


def test_streams_multi_file_table(spark, small_feed, tmp_path, job_dir):
    roster_df = spark.read.parquet(f"{small_feed}/key_roster.parquet")
    roster_df.repartition(3).write.parquet(str(tmp_path / "key_roster.parquet"))
    job = (
        StreamJob(spark, job_dir)
        .append("copy", stream_table(spark, str(tmp_path), "key_roster"))
        .wait()
    )
    assert rows(job.read("copy")) == rows(roster_df)


def test_replay_skips_staging_copy_when_table_has_enough_files(
    spark, tmp_path, job_dir
):
    source_df = spark.range(0, 60, numPartitions=6)
    source_df.write.parquet(str(tmp_path / "table"))
    stream_df = replay_in_batches(
        spark, str(tmp_path / "table"), source_df.schema, 3, str(tmp_path / "spare")
    )
    job = StreamJob(spark, job_dir).append("copy", stream_df).wait()
    assert [
        progress.numInputRows for progress in job.queries["copy"].recentProgress
    ] == [20, 20, 20]
    assert (
        rows(job.read("copy")) == rows(source_df) and not (tmp_path / "spare").exists()
    )


def test_reports_preserve_special_characters_empty_strings_and_nulls(spark, job_dir):
    data = [(1, ' a, "b" \\'), (2, ""), (3, None), (2**63 - 1, "ø")]
    assert (
        rows(
            write_report(spark.createDataFrame(data, "id bigint, text string"), job_dir)
        )
        == data
    )


def test_materialize_writes_to_shared_storage(spark):
    [path, *_] = storage.materialize(spark.range(3)).inputFiles()
    assert storage.shared_dir(spark).removeprefix("file:") in path


def test_rejects_cluster_without_shared_storage():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(stub_spark)


def test_converts_kafka_records_to_messages(spark):
    timestamp = datetime(2025, 1, 1, tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [
            (None, payload(7, 5).encode(), "events", 3, 41, timestamp, 0),
            (None, None, "events", 3, 42, timestamp, 0),
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    events_df = valid_messages(from_kafka_records(records_df))
    assert rows(events_df, "partition_id", "msg_offset", "user_id", "time_ms") == [
        (3, 41, 7, 5)
    ]


def test_kafka_topic_defaults_to_earliest_offsets():
    topic = KafkaTopic("broker.invalid:9092", "events")
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    assert topic.sink_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "events",
    }
