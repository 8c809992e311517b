"""Tests for dump file overlaps, offset manifests and republishing. All lines and messages are synthetic."""

import random
from pathlib import Path

from tests.feeds import make_arrivals, payload, write_feed
from tests.support import rows
from windowaudit.plans.dumps import dump_file_overlaps, dump_offset_manifest
from windowaudit.plans.repair import republish_lost_events


def _find_longest_overlap(previous: list[str], current: list[str]) -> int:
    def is_overlap(k: int) -> bool:
        last_line_matches = current[k - 1] == previous[-1] or (
            previous[-1] and current[k - 1].startswith(previous[-1])
        )
        return (
            last_line_matches and current[: k - 1] == previous[len(previous) - k : -1]
        )

    return max(
        filter(is_overlap, range(1, min(len(previous), len(current)) + 1)), default=0
    )


def test_overlaps_match_brute_force_on_highly_repetitive_files(
    spark, tmp_path, job_dir
):
    rng = random.Random(5)
    contents = [
        rng.choices(["", "é", "é", "éb"], k=rng.randint(1, 8)) for _ in range(200)
    ]
    contents += [["x"] * 700, ["x"] * 300 + ["xy"], ["x"] * 299 + ["xyz", "x"]]
    files = {
        f"{n:03}": {5_000 * i + 1: text for i, text in enumerate(texts)}
        for n, texts in enumerate(contents)
    }
    expected, skipped = [], []
    for previous_name, name in zip(files, list(files)[1:]):
        previous_texts, texts = [*files[previous_name].values()], [
            *files[name].values()
        ]
        if k := _find_longest_overlap(previous_texts, texts):
            completes_line = texts[k - 1] != previous_texts[-1]
            line_numbers = list(files[name])[: k - completes_line]
            expected.append(
                (
                    name,
                    previous_name,
                    k,
                    completes_line,
                    len(line_numbers),
                    max(line_numbers, default=None),
                )
            )
            skipped += [(name, line_no) for line_no in line_numbers]

    lines = [
        (name, line_no, text) for name in files for line_no, text in files[name].items()
    ]
    assert (
        rows(dump_file_overlaps(spark, write_feed(tmp_path, dump_lines=lines), job_dir))
        == expected
    )
    assert rows(spark.read.parquet(f"{job_dir}/skip")) == skipped
    assert [row[2:5] for row in expected[-2:]] == [(301, True, 300), (300, True, 299)]


def test_manifest_of_overlapping_tied_and_unmatched_files(spark, tmp_path):
    payloads = {
        1: None,
        2: payload(1, 2),
        3: "ping",
        5: payload(1, 5),
        6: '{"time":"6","userId":1}',
    }
    payloads |= {
        7: payload(1, 0),
        90_000: payload(1, 0),
        90_001: payload(1, 9),
        90_002: payload(1, 10),
    }
    messages = [(0, offset, 0, text) for offset, text in payloads.items()] * 2 + [
        (1, 4, 0, payload(2, 2))
    ]
    files = {
        "a": [(1, 2), (1, 5), (1, 5), (2, 2)],
        "b": [(1, 5), (1, 6)],
        "c": [(2, 2), (1, 9)],
        "d": [(1, 0)],
    }
    lines = [
        (name, line_no, payload(*event))
        for name in files
        for line_no, event in enumerate(files[name], start=1)
    ]
    assert rows(
        dump_offset_manifest(
            spark, write_feed(tmp_path, topic_messages=messages, dump_lines=lines)
        )
    ) == [
        (None, 0, 1, 1, 0, 1),
        (None, 0, 7, 90_000, 0, 2),
        (None, 0, 90_002, 90_002, 0, 1),
        (None, 1, 4, 4, 0, 1),
        ("a", 0, 2, 5, 3, 3),
        ("b", 0, 5, 6, 2, 2),
        ("c", 0, 90_001, 90_001, 1, 1),
        ("d", None, None, None, 0, None),
    ]


def test_republish_resumes_interrupted_run_and_is_idempotent(spark, tmp_path, job_dir):
    feed = write_feed(
        tmp_path,
        event_arrivals=make_arrivals([(1, 0), (1, 1), (1, 1), (9, -1), (None, 5)]),
        backfill_events=[(1, 1, 1), (1, 1, 2), (2, 1, 2), (2, 1, None)],
        topic_messages=[
            (0, 0, 0, payload(1, 0)),
            (0, 1, 0, payload(1, 0)),
            (0, 2, 0, '{"time":"1","userId":1}'),
        ],
        key_roster=[(1, 1), (2, 1)],
    )
    topic_dir = Path(job_dir, "topic")
    topic_dir.mkdir(parents=True)
    (topic_dir / "part-of-a-stopped-run").write_text(payload(1, 2) + "\n")
    for _ in range(2):
        assert rows(republish_lost_events(spark, feed, job_dir)) == [
            (-60_000, 0, 1, 0, 2, 2),
            (0, 1, 2, 1, 2, 1),
        ]
    assert rows(spark.read.text(str(topic_dir))) == [
        (payload(9, -1),),
        (payload(1, 1),),
        (payload(1, 2),),
    ]
    assert spark.read.parquet(f"{job_dir}/quarantine").count() == 2
