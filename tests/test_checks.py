"""Tests for window counts and the per-key count, count cap and keys-per-window checks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from tests.support import events, rows
from windowaudit import AuditRules
from windowaudit.operators.checks import (
    check_count_cap,
    check_key_counts,
    check_window_keys,
    window_verdicts,
)
from windowaudit.operators.violations import find_count_violations
from windowaudit.operators.windows import (
    audit_at_window_sizes,
    keyed_window_stats,
    keys_per_window,
    sliding_window_counts,
    windows_per_key,
)
from windowaudit.sources.generator import (
    GeneratorConfig,
    generate_events,
    generate_keys,
)

EVENT_TIMES_BY_KEY = {
    0: [30, 10, 20, 120000, 120002, 120001],
    1: [59999, 1],
    2: [5, 5, 6, 7],
    3: [1, 2, 3, 4, 5],
}


@pytest.fixture(scope="module")
def stats(spark):
    return keyed_window_stats(
        events(
            spark,
            [
                (key, time)
                for key, times in EVENT_TIMES_BY_KEY.items()
                for time in times
            ],
        )
    )


def test_stats_and_checks_per_key(stats):
    assert rows(check_count_cap(check_key_counts(stats, 3), 4)) == [
        (0, 0, 3, 10, 30, "ok", False),
        (0, 120000, 3, 120000, 120002, "ok", False),
        (1, 0, 2, 1, 59999, "under", False),
        (2, 0, 4, 5, 7, "over", False),
        (3, 0, 5, 1, 5, "over", True),
    ]
    assert rows(windows_per_key(stats)) == [(0, 2), (1, 1), (2, 1), (3, 1)]


def test_verdicts_per_window(stats):
    assert rows(window_verdicts(stats, 4)) == [
        (0, 4, 14, 1, 2, 1, "ok", False),
        (120000, 1, 3, 0, 0, 0, "under", False),
    ]


@pytest.mark.parametrize(
    "check, message",
    [
        (
            lambda stats: check_count_cap(stats, 4, "fail"),
            "over_cap in window 0: key 3 has 5 events, the cap is 4",
        ),
        (
            lambda stats: check_key_counts(stats.filter("user_id < 2"), 3, "fail"),
            "key 1 has 2 events, expected 3",
        ),
        (
            lambda stats: check_window_keys(keys_per_window(stats), 4, "fail"),
            "window 120000: found 1 keys, expected 4",
        ),
    ],
)
def test_fail_mode_raises_with_violation_details(stats, check, message):
    with pytest.raises(PySparkException, match=message):
        check(stats).count()


def test_sliding_window_counts_on_batch_input(spark):
    counts_df = sliding_window_counts(events(spark, [(1, 0), (1, 60000)]), span=2)
    assert rows(counts_df, "window_start_ms", "event_count") == [
        (-60000, 1),
        (0, 2),
        (60000, 1),
    ]


@pytest.mark.parametrize(
    "shape", [GeneratorConfig(), GeneratorConfig(3, 2, 7, start_ms=-14, seed="other")]
)
def test_generated_events_pass_audit_regardless_of_partitioning(spark, shape):
    keys_df = generate_keys(spark, 10)
    events_df = generate_events(keys_df.coalesce(1), shape, slices=4)
    assert rows(events_df) == rows(
        generate_events(keys_df.repartition(7), shape, slices=4)
    )
    verdicts_df = window_verdicts(
        keyed_window_stats(events_df, window_ms=shape.slice_ms), 10, shape.rules, "fail"
    )
    window_starts = [shape.start_ms + i * shape.slice_ms for i in range(4)]
    assert rows(verdicts_df, "window_start_ms", "passed") == [
        (start, True) for start in window_starts
    ]


def test_generated_times_are_uniform_and_depend_on_seed(spark):
    keys_df = generate_keys(spark, 10_000)
    histogram_df = (
        generate_events(keys_df, GeneratorConfig(), 1)
        .groupBy(expr("time_ms div 6000"))
        .count()
    )
    assert [abs(count - 3000) < 250 for _, count in rows(histogram_df)] == [True] * 10
    seed0_rows, seed1_rows = (
        rows(generate_events(generate_keys(spark, 3), GeneratorConfig(seed=seed), 1))
        for seed in (0, 1)
    )
    assert seed0_rows != seed1_rows


def test_one_missing_or_duplicate_event_causes_exactly_one_violation(spark):
    events_df = generate_events(generate_keys(spark, 10), GeneratorConfig(), slices=3)
    is_target = expr("user_id = 4 AND slice_no = 1 AND event_no = 0")
    assert rows(
        find_count_violations(keyed_window_stats(events_df.filter(~is_target)))
    ) == [(4, 60000, 2, "under", -1, False)]
    with_duplicate_df = events_df.union(events_df.filter(is_target))
    assert rows(find_count_violations(keyed_window_stats(with_duplicate_df))) == [
        (4, 60000, 4, "over", 1, False)
    ]


def test_rejects_invalid_parameters(stats):
    with pytest.raises(ValueError, match="window_ms"):
        AuditRules(window_ms=0)
    with pytest.raises(ValueError, match="producers"):
        GeneratorConfig(producers=0)
    with pytest.raises(ValueError, match="multiple"):
        audit_at_window_sizes(stats, [90_000])
