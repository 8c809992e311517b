"""Test that streaming job results are unaffected by micro-batch boundaries and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import make_edge_case_tables, payload, write_feed
from tests.support import Script, assert_matches_sql, rows
from windowaudit import AuditRules
from windowaudit.plans import sql
from windowaudit.sources.topics import FolderTopic
from windowaudit.streaming.alerts import start_cap_alerts, start_silence_alerts
from windowaudit.streaming.anomalies import start_anomaly_scores
from windowaudit.streaming.ingest import start_ingest
from windowaudit.streaming.routing import start_late_routing
from windowaudit.streaming.slowest_source import start_slowest_source_audit
from windowaudit.streaming.upserts import start_recount


def _make_three_batch_script(
    spark, base_dir: Path, table_name: str, sort_key=None
) -> Script:
    data = make_edge_case_tables(seed=1)[table_name]
    data = sorted(data, key=sort_key) if sort_key else data
    script = Script(spark, base_dir, table_name)
    batch_size = len(data) // 3 + 1
    for start in range(0, len(data), batch_size):
        script.add(*data[start : start + batch_size])
    return script


@pytest.fixture
def arrivals(spark, tmp_path) -> Script:
    return _make_three_batch_script(
        spark, tmp_path, "event_arrivals", lambda row: (row[2], row[0])
    )


def test_late_routing_persists_watermarks_across_batches(
    arrivals, odd_feed, job_dir, run_with_crash
):
    job = run_with_crash(lambda: start_late_routing(arrivals.stream(), job_dir))
    reference_sql = f"""WITH {sql.WATERMARKED_ARRIVALS}
        SELECT arrival_id, CASE WHEN user_id IS NULL OR time_ms IS NULL THEN 'invalid'
                                WHEN window_start_ms + 120000 <= high_mark THEN 'too_late' ELSE 'accepted' END AS route
        FROM marked"""
    assert_matches_sql(
        job.read("routes").select("arrival_id", "route"), odd_feed, reference_sql
    )


def test_stalled_source_keeps_window_open(spark, tmp_path, job_dir):
    def run_audit(script: Script) -> list[tuple]:
        job = start_slowest_source_audit(
            script.stream(), [1, 2], job_dir, num_keys=1
        ).wait()
        return rows(job.read("report"), "window_start_ms", "event_count", "passed")

    script = Script(spark, tmp_path).add(
        (1, 1, 0, 7, 0), (2, 9, 0, 7, 1), (3, 1, 0, 7, 600_000)
    )
    script.add((4, 1, 0, 7, 600_001)).add((5, 2, 0, 7, 2), (6, 2, 0, 7, 120_000))
    assert run_audit(script) == [(0, 3, True)]
    script.add((7, 2, 0, 7, 3), (8, 2, 0, 7, 240_000), (9, 1, 0, 7, 600_002))
    assert run_audit(script) == [(0, 3, True), (120_000, 1, False)]


def test_ingest_rejects_messages_without_offset_metadata(spark, tmp_path, job_dir):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "lines").write_text(f"{payload(1, 5)}\n" * 3)
    with pytest.raises(
        StreamingQueryException, match="needs partition_id, msg_offset and appended_at"
    ):
        start_ingest(FolderTopic(str(tmp_path / "topic")).stream(spark), job_dir).wait()


def test_ingest_deduplicates_redelivered_messages(
    spark, tmp_path, odd_feed, job_dir, run_with_crash
):
    messages = _make_three_batch_script(spark, tmp_path, "topic_messages").add(
        *make_edge_case_tables(seed=1)["topic_messages"]
    )
    job = run_with_crash(lambda: start_ingest(messages.stream(), job_dir))
    event_cols = "partition_id, msg_offset, user_id, time_ms"
    quarantine_cols = "partition_id, msg_offset, payload"
    assert_matches_sql(
        job.read("events").select(*event_cols.split(", ")),
        odd_feed,
        f"WITH {sql.MESSAGES} SELECT {event_cols} FROM published",
    )
    assert_matches_sql(
        job.read("quarantine").select(*quarantine_cols.split(", ")),
        odd_feed,
        f"WITH {sql.MESSAGES} SELECT {quarantine_cols} FROM parsed EXCEPT SELECT {quarantine_cols} FROM valid",
    )


def test_cap_alert_fires_once_before_window_closes(
    spark, tmp_path, job_dir, run_with_crash
):
    script = (
        Script(spark, tmp_path)
        .add_events(*[(1, 0), (2, 0)] * 4)
        .add_events((1, 1))
        .add_events((1, 2), (1, 3))
    )
    job = run_with_crash(lambda: start_cap_alerts(script.stream(), job_dir))
    assert rows(job.read("alerts")) == [(1, 0, 5)]
    assert rows(job.read("floods")) == [(1, 0, 7)]


def test_cap_breach_raises_in_fail_mode_before_window_closes(spark, tmp_path, job_dir):
    with pytest.raises(StreamingQueryException, match="key 1 has 5 events"):
        start_cap_alerts(
            Script(spark, tmp_path).add_events(*[(1, 0)] * 5).stream(),
            job_dir,
            mode="fail",
        ).wait()


def test_silence_alert_fires_when_watermark_passes_deadline(spark, tmp_path, job_dir):
    script = Script(spark, tmp_path).add_events(
        (1, 0), (2, 0), (2, 120_000), (3, 180_000)
    )
    assert (
        rows(start_silence_alerts(script.stream(), job_dir).wait().read("alerts")) == []
    )
    script.add_events((3, 180_001)).add_events((3, 200_000))
    assert rows(
        start_silence_alerts(script.stream(), job_dir).wait().read("alerts")
    ) == [(1, 0, 120_000)]


def test_recount_processes_new_files_across_restarts(
    spark, tmp_path, job_dir, run_with_crash
):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    # Synthetic dump files with a blank line, a quoted number, a CRLF ending and a truncated line.
    (dump_dir / "a.jsonl").write_text(
        f'{payload(1, -5)}\n\n{{"time":"5","userId":1}}\r\n{payload(1, 6_000_000)}\n'
    )
    assert rows(start_recount(spark, str(dump_dir), job_dir).wait().read("totals")) == [
        (0, 2, 1, 1),
        (100, 1, 1, 1),
    ]
    (dump_dir / "b.jsonl").write_text(f'{payload(1, 7)}\n{payload(2, 7)}\n{{"time":7')
    job = run_with_crash(lambda: start_recount(spark, str(dump_dir), job_dir))
    assert rows(job.read("totals")) == [(0, 4, 2, 1), (100, 1, 1, 1)]
    assert rows(job.read("quarantine")) == [("a.jsonl", ""), ("b.jsonl", '{"time":7')]


def test_anomaly_scores_flag_only_injected_anomalies(
    spark, tmp_path, job_dir, run_with_crash
):
    def make_window_rows(window_no: int) -> list[tuple]:
        keys = {12: range(10), 22: [*range(30), *range(10)]}.get(
            window_no, range(40 + window_no % 2)
        )
        start_ms = window_no * 60_000
        lag_ms = 50_000 if window_no == 17 else 2_000 + 100 * (window_no % 3)
        return [
            (start_ms + i, 1, start_ms + lag_ms, key, start_ms)
            for i, key in enumerate(keys)
        ]

    script = Script(spark, tmp_path)
    for first_window in (0, 10, 20):
        script.add(
            *[
                row
                for window_no in range(first_window, first_window + 10)
                for row in make_window_rows(window_no)
            ]
        )
    rules = AuditRules(delay_ms=0)
    job = run_with_crash(
        lambda: start_anomaly_scores(script.stream(), job_dir, history=8, rules=rules)
    )
    scores = rows(job.read("scores"), "window_start_ms", "unusual", "top_measure")
    assert [is_anomaly is None for _, is_anomaly, _ in scores] == [True] * 5 + [
        False
    ] * 24
    flagged = {
        start_ms // 60_000: metric
        for start_ms, is_anomaly, metric in scores
        if is_anomaly
    }
    assert flagged == {12: "event_count", 17: "mean_lag_ms", 22: "repeat_rate"}
