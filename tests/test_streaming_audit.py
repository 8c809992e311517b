"""Test the streaming audit on scripted, synthetic micro-batches: watermarks, late rows, failures and restarts."""

import time

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import payload
from tests.support import Script, held_values, query, rows
from windowaudit import AuditRules
from windowaudit.operators.parse import valid_messages
from windowaudit.plans.audits import audit_generated_stream
from windowaudit.plans.publishing import publish_generated_events
from windowaudit.plans.throughput import meter_stream
from windowaudit.sources.generator import (
    UNBOUNDED_SCHEDULE,
    GeneratorConfig,
    Pace,
    generate_events,
    generate_keys,
)
from windowaudit.sources.tables import read_arrivals, read_roster
from windowaudit.sources.topics import FolderTopic
from windowaudit.streaming.audit import (
    start_dedup_audit,
    start_event_audit,
    start_topic_audit,
    start_window_stats,
)
from windowaudit.streaming.bucket_state import start_bucket_counts
from windowaudit.streaming.gate import QualityGateError, run_quality_gate
from windowaudit.streaming.job import RunOptions
from windowaudit.streaming.publish import start_generator
from windowaudit.streaming.soak import compare_state_stores


def _get_state_row_counts(job, query_name):
    return [
        operator.numRowsTotal
        for operator in job.queries[query_name].lastProgress.stateOperators
    ]


@pytest.mark.parametrize("on_disk", [False, True])
def test_windows_are_emitted_once_and_state_survives_restart(
    spark, tmp_path, job_dir, on_disk
):
    script = Script(spark, tmp_path)
    options = RunOptions(on_disk_state=on_disk, parallelism=2)
    script.add_events((1, 0), (1, 59_999), (2, 119_999)).add_events(
        (1, 10), (2, 120_000)
    )
    job = start_window_stats(script.stream(), job_dir, options=options).wait()
    assert rows(job.read("stats")) == [(1, 0, 3, 0, 59_999)]

    script.add_events((1, 30), (2, 60_000), (9, 600_000))
    job = start_window_stats(script.stream(), job_dir, options=options).wait()
    assert rows(job.read("stats")) == [
        (1, 0, 3, 0, 59_999),
        (2, 60_000, 2, 60_000, 119_999),
        (2, 120_000, 1, 120_000, 120_000),
    ]
    assert _get_state_row_counts(job, "stats") == [1]


def test_job_leaves_session_conf_unchanged(spark, tmp_path, job_dir):
    original_conf = spark.conf.getAll
    start_window_stats(
        Script(spark, tmp_path).stream(), job_dir, options=RunOptions(parallelism=3)
    ).wait()
    assert spark.conf.getAll == original_conf


def test_windows_of_any_duration_are_aligned_to_epoch(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path).add_events(
        (1, -1), (1, 0), (1, 10), (1, 11), (1, 26)
    )
    job = start_event_audit(
        script.stream(), job_dir, 1, AuditRules(window_ms=11, delay_ms=5, expected=2)
    ).wait()
    assert rows(job.read("report"), "window_start_ms", "passed") == [
        (-11, False),
        (0, True),
    ]


def test_topic_audit_writes_report_quarantine_and_metrics_idempotently(
    spark, tmp_path, job_dir
):
    texts = [
        payload(7, 1),
        payload(7, 2),
        payload(7, 3),
        "ping",
        None,
        payload(7, 120_000),
    ]
    script = Script(spark, tmp_path, "topic_messages").add(
        *[(4, offset, 0, text) for offset, text in enumerate(texts)]
    )
    for _ in range(2):
        job = start_topic_audit(script.stream(), job_dir, num_keys=1).wait()
        assert rows(job.read("report")) == [(0, 1, 3, 0, 0, 0, "ok", True)]
        assert rows(job.read("quarantine").drop("appended_at")) == [
            (4, 3, "ping", "not_object"),
            (4, 4, None, "empty"),
        ]
        assert rows(job.meter.readings(), "rows", "bytes") == [
            (6, sum(len(text or "") for text in texts))
        ]


@pytest.mark.parametrize(
    "second, message",
    [("ping", "bad message"), (payload(7, 120_000), "key 7 has 1 events")],
)
def test_topic_audit_raises_in_fail_mode(spark, tmp_path, job_dir, second, message):
    script = Script(spark, tmp_path, "topic_messages").add(
        (0, 0, 0, payload(7, 1)), (0, 1, 0, second)
    )
    with pytest.raises(StreamingQueryException, match=message):
        start_topic_audit(script.stream(), job_dir, num_keys=1, mode="fail").wait()
    assert spark.streams.active == []


def test_fail_mode_raises_in_batch_that_exceeds_cap(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path, "topic_messages").add(
        *[(0, offset, 0, payload(7, offset)) for offset in range(4)]
    )
    start_topic_audit(script.stream(), job_dir, num_keys=1, mode="fail").wait()
    with pytest.raises(
        StreamingQueryException, match="over_cap in window 0: key 7 has 5 events"
    ):
        start_topic_audit(
            script.add((0, 4, 0, payload(7, 4))).stream(),
            job_dir,
            num_keys=1,
            mode="fail",
        ).wait()


def test_metrics_report_late_data_dropped_from_lagging_partition(
    spark, tmp_path, job_dir
):
    script = Script(spark, tmp_path, "topic_messages")
    script.add(
        (0, 0, 0, payload(7, 1)),
        (0, 1, 0, payload(7, 2)),
        (0, 2, 0, payload(7, 120_000)),
    )
    start_topic_audit(script.stream(), job_dir, num_keys=1).wait()
    job = start_topic_audit(
        script.add((1, 0, 0, payload(7, 3))).stream(), job_dir, num_keys=1
    ).wait()
    assert rows(job.read("report"), "event_count", "keys_under") == [(2, 1)]
    assert rows(job.meter.readings(), "rows", "late_groups") == [(1, 1), (3, 0)]


def test_quality_gate_failure_persists_across_restarts(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path).add_events(
        *[(key, 0) for key in (1, 2)] * 3, *[(1, 60_000)] * 3, (1, 120_000)
    )
    assert rows(run_quality_gate(script.stream(), job_dir, num_keys=2)) == [
        (0, 2, "ok", None, None)
    ]
    for latest_time_ms in (300_000, 900_000):
        script.add_events((1, latest_time_ms))
        with pytest.raises(
            QualityGateError,
            match="wrong_keys in window 60000: found 1 keys, expected 2",
        ) as exc_info:
            run_quality_gate(script.stream(), job_dir, num_keys=2)
        assert rows(exc_info.value.judged, "window_start_ms", "verdict") == [
            (0, "ok"),
            (60_000, "wrong_keys"),
        ]
        stream_ran = isinstance(exc_info.value.__cause__, StreamingQueryException)
        assert stream_ran == (latest_time_ms == 300_000)


def test_dedup_state_is_retained_until_window_closes(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path).add_events((1, 0), (1, 5), (1, 100_000))
    start_dedup_audit(script.stream(), job_dir, 1).wait()
    script.add_events((1, 5), (1, 6), (1, 6)).add_events((1, 200_000))
    job = start_dedup_audit(script.stream(), job_dir, 1).wait()
    assert rows(job.read("report"), "window_start_ms", "event_count", "passed") == [
        (0, 3, True),
        (60_000, 1, False),
    ]
    assert sum(_get_state_row_counts(job, "report")) <= 2


def test_buckets_are_emitted_on_timeout_and_late_rows_dropped(spark, tmp_path, job_dir):
    script = (
        Script(spark, tmp_path)
        .add_events((1, -5), (1, 0), (1, -60_000), (9000, 119_999))
        .add_events((1, 1))
    )
    job = start_bucket_counts(script.stream(), job_dir).wait()
    assert rows(job.read("buckets")) == [(1, -1, 1, "under")]

    script.add_events((9000, 120_000)).add_events(
        (1, 59_999), (9000, 60_000)
    ).add_events((9000, 180_000))
    job = start_bucket_counts(
        script.stream(), job_dir, options=RunOptions(shards=5)
    ).wait()
    assert rows(job.read("buckets")) == [
        (1, -1, 1, "under"),
        (1, 0, 3, "ok"),
        (9000, 1, 2, "under"),
    ]
    assert held_values(job, "buckets") == [9000, 2, 1, 9000, 3, 1]


def test_bucket_watermark_starts_at_epoch(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path).add_events((1, -120_000), (1, -119_999))
    assert rows(
        start_bucket_counts(script.stream(), job_dir).wait().read("buckets")
    ) == [(1, -2, 1, "under")]


@pytest.mark.parametrize("feed, windows", [("odd_feed", 8), ("empty_feed", 0)])
def test_generated_stream_passes_audit(spark, request, feed, windows):
    data_dir = request.getfixturevalue(feed)
    num_keys = read_roster(spark, data_dir).count()
    actual = rows(audit_generated_stream(spark, data_dir))
    assert [row[:5] for row in actual] == [
        (n * 60_000, num_keys, 3 * num_keys, 0, True) for n in range(windows)
    ]
    assert all(
        start <= first < last < start + 60_000 for start, *_, first, last in actual
    )


def test_publisher_resumes_without_loss_or_duplicates(spark, odd_feed, job_dir):
    publish_generated_events(
        spark, odd_feed, job_dir, pace=Pace(slices=5, slices_per_batch=5)
    )
    published_df = publish_generated_events(spark, odd_feed, job_dir)
    expected_df = generate_events(read_roster(spark, odd_feed), GeneratorConfig(), 10)
    assert rows(published_df, "user_id", "slice_no", "time_ms") == rows(
        expected_df, "user_id", "slice_no", "time_ms"
    )
    assert [row[2] for row in rows(published_df)] == [1, 2, 3] * 90


def test_unbounded_publisher_stops_at_slice_boundary(spark, tmp_path, job_dir):
    keys_df = generate_keys(spark, 5)
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        job = start_generator(
            keys_df, GeneratorConfig(), UNBOUNDED_SCHEDULE, topic, job_dir
        )
        while (
            job.queries["publish"].isActive
            and len(job.queries["publish"].recentProgress) < 2
        ):
            time.sleep(0.1)
        job.stop()
    published = rows(valid_messages(topic.read(spark)), "user_id", "time_ms")
    assert len(published) >= 60
    assert published == rows(
        generate_events(keys_df, GeneratorConfig(), len(published) // 15),
        "user_id",
        "time_ms",
    )


def test_soak_compares_both_state_stores(spark, job_dir):
    metrics = compare_state_stores(
        generate_keys(spark, 500), GeneratorConfig(), 3, job_dir
    ).collect()
    assert [row[:5] for row in metrics] == [
        ("in_memory", 500, 4500, 1, 1),
        ("on_disk", 500, 4500, 1, 1),
    ]
    assert all(row.peak_state_rows == 1500 and min(row[5:]) > 0 for row in metrics)


@pytest.mark.parametrize(
    "options, store",
    [(RunOptions(), "rocksdb"), (RunOptions(on_disk_state=False), "loadedMap")],
)
def test_run_options_determine_state_store_provider(
    spark, tmp_path, job_dir, options, store
):
    job = start_window_stats(
        Script(spark, tmp_path).add_events((1, 0)).stream(), job_dir, options=options
    ).wait()
    assert any(
        name.startswith(store)
        for name in job.queries["stats"].lastProgress.stateOperators[0].customMetrics
    )


@pytest.mark.parametrize("feed", ["odd_feed", "empty_feed"])
def test_meter_stream_counts_all_rows_without_modifying_them(
    spark, request, job_dir, feed
):
    data_dir = request.getfixturevalue(feed)
    [(count,)] = query(data_dir, "SELECT count(*) FROM event_arrivals")
    [totals] = meter_stream(spark, data_dir, job_dir).collect()
    assert totals[:4] == (count, count, 32 * count, 0)
    assert not count or totals.mib_per_s == pytest.approx(
        totals.rows_per_s * 32 / 2**20
    )
    arrivals_df = read_arrivals(spark, data_dir)
    assert rows(
        spark.read.schema(arrivals_df.schema).parquet(f"{job_dir}/rows")
    ) == rows(arrivals_df)
