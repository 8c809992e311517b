"""Tests for settings files and end-to-end CLI runs. All addresses are placeholders."""

from pathlib import Path

import pytest

from tests.feeds import make_arrivals, write_feed
from tests.support import rows
from windowaudit import AuditRules
from windowaudit.cli import main
from windowaudit.plans.profiles import generate_events, run_audit
from windowaudit.settings import (
    Settings,
    SettingsError,
    load_settings,
    parse_settings,
    save_settings,
)
from windowaudit.sources.generator import Pace
from windowaudit.sources.topics import KafkaTopic
from windowaudit.streaming import job as stream_job

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def test_parse_settings_handles_both_separators_comments_and_aliases():
    settings = parse_settings(
        " # a comment\neventsKerPey: 2\n  eventsPerKeyPerGenerator = 3\ntimeSliceSize:500\ngenerateInPlace\n"
        "topic: events\nbootstrap.servers: broker.invalid:9092\nunrelated: 100%\n"
    )
    assert settings.audit_rules() == AuditRules(delay_ms=500, expected=6)
    assert settings.in_place == ""
    assert settings.open_topic() == KafkaTopic(
        "broker.invalid:9092", "events", {"startingOffsets": "earliest"}
    )


def test_kafka_client_settings_are_passed_to_connector(spark, tmp_path):
    settings = parse_settings(
        "topic: events\nservers: broker.invalid:9092\nsecurity.protocol: SSL\nkafka.max.poll.records = 9\n"
        "auto.offset.reset: largest\nenable.auto.commit: true\n"
    )
    client_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
        "kafka.max.poll.records": "9",
    }
    assert settings.open_topic().source_options() == {
        **client_options,
        "subscribe": "events",
        "startingOffsets": "latest",
    }
    assert client_options.items() <= settings.open_topic().sink_options().items()
    save_settings(spark, str(tmp_path / "saved"), settings)
    assert load_settings(spark, str(tmp_path / "saved")) == settings
    with pytest.raises(
        SettingsError, match="starting_offsets must be .* but is 'none'"
    ):
        Settings(
            topic="events", servers="broker.invalid:9092", starting_offsets="none"
        ).open_topic()


def test_explicit_generator_count_is_honoured(spark, tmp_path):
    settings_path = tmp_path / "settings"
    settings_path.write_text(
        "in_place\ngenPar: 2\nproducers: 1\nevents_per_key: 3\nslice_ms: 60000\nnum_keys: 5\n"
    )
    report_df = run_audit(
        spark, str(settings_path), pace=Pace(slices=3, slices_per_batch=3)
    ).read("report")
    assert rows(report_df, "event_count", "keys_over", "passed") == [(30, 5, False)]


@pytest.mark.parametrize("keys, partitions", [(19, 2), (50, 6)])
def test_shuffle_partitions_scale_with_backlog_in_multiples_of_parallelism(
    spark, tmp_path, monkeypatch, keys, partitions
):
    monkeypatch.setattr(stream_job, "_BACKLOG_ROWS_PER_PARTITION", 10, raising=False)
    feed = write_feed(
        tmp_path,
        event_arrivals=make_arrivals(
            [*((key, 0) for key in range(keys)), (0, 120_000)]
        ),
    )
    settings_path = tmp_path / "settings"
    settings_path.write_text(
        "in_place\nproducers: 1\nevents_per_key: 1\nslice_ms: 60000\nparallelism: 2\n"
    )
    job = run_audit(spark, str(settings_path), feed)
    assert {
        state.numShufflePartitions
        for state in job.queries["report"].lastProgress.stateOperators
    } == {partitions}
    assert rows(
        job.read("report"), "window_start_ms", "key_count", "keys_under", "keys_over"
    ) == [(0, keys, 0, 0)]


@pytest.mark.parametrize(
    "example", sorted(EXAMPLES_DIR.iterdir()), ids=lambda path: path.name
)
def test_example_settings_are_valid(example):
    settings = parse_settings(example.read_text())
    assert settings.audit_rules() == settings.feed_shape().rules


@pytest.mark.parametrize(
    "text, message",
    [
        (
            "producers: 0\nslice_ms: 5",
            "producers must be at least 1 but is 0; events_per_key is absent",
        ),
        ("producers: many", "producers must be a whole number but is 'many'"),
        (
            "in_place\ngenPar: 2\nproducers: 1\nevents_per_key: 3\nslice_ms: 5",
            r"generators \(genPar\) is 2",
        ),
    ],
)
def test_invalid_settings_are_reported_before_reading_data(
    spark, tmp_path, text, message
):
    (tmp_path / "settings").write_text(text)
    with pytest.raises(SettingsError, match=message):
        run_audit(spark, str(tmp_path / "settings"), str(tmp_path / "no such tables"))


@pytest.mark.parametrize(
    "state_dir, checkpoint_dir",
    [
        (None, None),
        ("state/a", "/jobs/one/state/a/checkpoint"),
        ("../../escape", "/jobs/one/escape/checkpoint"),
        ("hdfs://store/state/", "hdfs://store/state/jobs/one"),
    ],
)
def test_checkpoint_dir_is_isolated_per_job(state_dir, checkpoint_dir):
    options = Settings(state_dir=state_dir).run_options("/jobs/one")
    assert (options.on_disk_state, options.checkpoint_dir) == (
        state_dir is not None,
        checkpoint_dir,
    )


def test_generates_events_for_each_valid_profile(spark, odd_feed):
    events = rows(generate_events(spark, odd_feed))
    keys = sorted({row[3] for row in events})
    profile_configs = {
        "in place": (1, 3, 7_001),
        "no rate": (2, 1, 1),
        "topic": (2, 1, 60_000),
    }
    assert len(keys) == 9 and [row[:5] for row in events] == [
        (profile, producer, slice_no, key, event_no)
        for profile, (producers, events_per_key, _) in profile_configs.items()
        for producer in range(producers)
        for slice_no in range(3)
        for key in keys
        for event_no in range(events_per_key)
    ]
    assert all(
        time_ms // profile_configs[profile][2] == slice_no
        for profile, _, slice_no, _, _, time_ms in events
    )


def test_publish_then_audit_then_recount(spark, tmp_path):
    settings_path = tmp_path / "settings"
    settings_path.write_text(
        f"topic: {tmp_path}/topic\nnum_keys: 4\nproducers: 2\nevents_per_key: 3\nslice_ms: 60000\n"
    )
    assert main(["publish", str(settings_path), "--slices", "3"]) == 0
    assert (
        main(
            [
                "audit",
                str(settings_path),
                "--mode",
                "fail",
                "--job-dir",
                f"{tmp_path}/audit",
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/audit/report")) == [
        (0, 4, 24, 0, 0, 0, "ok", True)
    ]
    assert (
        main(["recount", f"{tmp_path}/topic", "--job-dir", f"{tmp_path}/recount"]) == 0
    )
    recount_df = spark.read.csv(
        f"{tmp_path}/recount/report", header=True, inferSchema=True
    )
    assert rows(recount_df) == [
        (key, bucket, 6, 3) for key in range(4) for bucket in range(3)
    ]


def test_audit_of_events_generated_in_place(spark, job_dir):
    assert (
        main(
            [
                "audit",
                str(EXAMPLES_DIR / "generated.properties"),
                "--slices",
                "3",
                "--job-dir",
                job_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{job_dir}/report"), "key_count", "passed") == [
        (1000, True)
    ]
    assert Path(job_dir, "state", "checkpoint").is_dir()


def test_run_applies_rule_overrides_and_saves_result(spark, small_feed, job_dir):
    assert (
        main(
            [
                "run",
                "keys_per_window",
                small_feed,
                "--window-ms",
                "86400000",
                "--save",
                job_dir,
            ]
        )
        == 0
    )
    assert {start % 86_400_000 for start, *_ in rows(spark.read.parquet(job_dir))} == {
        0
    }


def test_exit_codes(spark, odd_feed, capsys):
    assert main(["run", "check_key_counts", odd_feed, "--mode", "fail"]) == 1
    assert "expected 3" in capsys.readouterr().err
    assert main(["run", "offset_gaps", odd_feed, "--mode", "fail"]) == 2
    assert "offset_gaps takes no mode" in capsys.readouterr().err
    assert main(["list"]) == 0
    assert "audit_topic_stream" in capsys.readouterr().out
