"""Tests for the live audit on a synthetic topic, with hand-computed expected rows."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import payload, write_feed
from tests.support import Script, rows
from windowaudit.cli import main
from windowaudit.plans.audits import audit_live_topic
from windowaudit.streaming.live import start_live_audit

# (append time in ms, payload) pairs. Window 0 closes at the start of the poll at 8,000 ms.
APPENDED_PAYLOADS = [
    (0, payload(7, -60_001)),
    (1, payload(7, 1)),
    (2, payload(7, 120_000)),
    (7_998, payload(7, 2)),
    (7_999, payload(7, 59_999)),
    (8_000, payload(7, 3)),
    (8_000, "ping"),
    *[(8_001, payload(7, 120_001))] * 3,
    (16_000, payload(7, 179_999)),
]
MESSAGES = [
    (offset % 2, offset, 1000 * append_ms, text)
    for offset, (append_ms, text) in enumerate(APPENDED_PAYLOADS)
]
EXPECTED_WINDOWS = [
    (-120_000, 1, 0, 0, 0, None, "failed"),
    (0, 1, 3, 1, 0, None, "passed"),
    (120_000, 0, 5, 1, 1, 16_000, "open"),
]


def test_handles_mid_poll_batch_boundaries_and_batch_retries(
    spark, tmp_path, job_dir, run_with_crash
):
    source = (
        Script(spark, tmp_path, "topic_messages")
        .add(*MESSAGES[:3])
        .add(*MESSAGES[3:8])
        .add(*MESSAGES[8:])
    )
    job = run_with_crash(lambda: start_live_audit(source.stream(), job_dir, num_keys=1))
    assert rows(job.read("windows")) == EXPECTED_WINDOWS
    assert rows(job.read("report")) == [(0, 3, 1, 0, None, True)]
    assert rows(job.read("late"), "partition_id", "msg_offset", "watermark_ms") == [
        (0, 0, -60_000),
        (1, 5, 60_000),
    ]
    assert rows(job.read("quarantine")) == [(0, 6, 8_000, "ping", "not_object")]


def test_stored_topic_replay_is_batched_and_idempotent(spark, tmp_path, job_dir):
    feed = write_feed(
        tmp_path / "feed", topic_messages=MESSAGES[::-1], key_roster=[(7, 1)]
    )
    settings_path = tmp_path / "settings"
    settings_path.write_text("producers: 1\nevents_per_key: 3\nslice_ms: 60000\n")
    assert (
        main(["live", str(settings_path), "--data-dir", feed, "--job-dir", job_dir])
        == 0
    )
    assert rows(audit_live_topic(spark, feed, job_dir)) == EXPECTED_WINDOWS
    assert rows(
        spark.read.parquet(f"{job_dir}/counts").select("batch_id").distinct()
    ) == [(0,), (1,), (2,)]


def test_rejects_generated_input_and_reports_setting_name(spark, tmp_path, capsys):
    settings_path = tmp_path / "settings"
    settings_path.write_text(
        "generateInPlace\ngenPar: 2\nproducers: 1\nevents_per_key: 3\nslice_ms: 60000\n"
    )
    assert main(["live", str(settings_path)]) == 2
    assert "genPar" in capsys.readouterr().err


@pytest.mark.parametrize(
    "offsets, message",
    [
        ([6], "bad message"),
        ([2, 7, 8, 9, 10], "over_cap in window 120000: key 7 has 5 events"),
        ([1, 2, 5], "wrong_count in window 0: key 7 has 1 events"),
    ],
)
def test_fail_mode_fails_again_after_restart(
    spark, tmp_path, job_dir, offsets, message
):
    source = Script(spark, tmp_path, "topic_messages").add(
        *[MESSAGES[offset] for offset in offsets]
    )
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match=message):
            start_live_audit(source.stream(), job_dir, num_keys=1, mode="fail").wait()
