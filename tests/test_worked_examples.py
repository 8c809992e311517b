"""Test jobs on small synthetic datasets that cover boundary conditions. All expected rows were computed by hand."""

import pytest

from tests.feeds import make_arrivals, payload, write_feed
from tests.support import rows
from windowaudit.plans import (
    audits,
    counts,
    lateness,
    roster,
    throughput,
    topic,
    watermarks,
)


@pytest.fixture(scope="module")
def two_sources(tmp_path_factory) -> str:
    """Write a feed where source 1 leads and source 2 lags. The columns are arrival, source, clock, key and time."""
    arrivals = [
        (1, 1, 0, 7, 120_000),
        (2, 1, 7_999, 7, 59_999),
        (3, 1, 8_000, 7, 60_000),
        (4, 1, 8_000, 8, 59_999),
        (5, 2, 8_000, 8, 0),
        (6, 2, 15_999, 8, None),
        (8, 2, 60_000, 9, 60_001),
        (7, 2, 60_000, None, 180_000),
        (9, 1, 64_000, 7, 10),
    ]
    return write_feed(tmp_path_factory.mktemp("two_sources"), event_arrivals=arrivals)


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            lateness.lateness_audit,
            [
                (1, -60_000, "on_time"),
                (2, 60_000, "too_late"),
                (3, 60_000, "late"),
                (4, 60_000, "too_late"),
                (5, -60_000, "on_time"),
                (6, -60_000, "no_time"),
                (7, -60_000, "on_time"),
                (8, 120_000, "too_late"),
                (9, 60_000, "too_late"),
            ],
        ),
        (
            lateness.required_delay,
            [(1, 5, 60_001, 60_001, 60_001), (2, 3, 60_001, 60_001, 60_001)],
        ),
        (
            watermarks.watermark_timeline,
            [
                (8_000, -60_000, 60_000, 2, 68_000),
                (16_000, -60_000, 60_000, 2, 76_000),
                (64_000, 60_000, 120_000, 1, 4_000),
                (72_000, 60_000, 120_000, 1, 12_000),
            ],
        ),
        (watermarks.watermark_policy_compare, [(1, 5, 1, 2, 2), (2, 3, 0, 0, 1)]),
        (
            watermarks.window_close_times,
            [
                (0, 60_000, 2, 0, 1),
                *[
                    (start, None, None, None, None)
                    for start in (60_000, 120_000, 180_000)
                ],
            ],
        ),
        (
            watermarks.open_state_size,
            [(60_000, -60_000, 4, 2, 3), (120_000, 60_000, 3, 2, 2)],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_watermark_jobs_with_lagging_source(spark, two_sources, job, expected):
    assert rows(job(spark, two_sources)) == expected


def test_throughput_between_row_count_milestones(spark, tmp_path):
    arrival_times = [0] * 99 + [1_000] * 100 + [1_500] * 101 + [9_500] * 199
    arrivals = [
        (-i, 1, clock_ms, None, None) for i, clock_ms in enumerate(arrival_times)
    ]
    arrivals += [(1 + i, 2, i, 1, 1) for i in range(199)]
    assert rows(
        throughput.throughput_report(
            spark, write_feed(tmp_path, event_arrivals=arrivals)
        )
    ) == [
        (100, 1, 200, 500, 200.0, 6_400 / 2**20, 0),
        (100, 1, 300, 0, None, None, 0),
        (100, 1, 400, 8_000, 12.5, 400 / 2**20, 0),
    ]


@pytest.fixture(scope="module")
def three_copies(tmp_path_factory) -> str:
    """Write a feed whose source, topic and dump disagree.

    Event (1, 0) is sent twice and published once, (1, 5) is sent once and published twice, and (2, -1) is published
    only with its time as a quoted string.
    """
    quoted_payload = '{"time":"-1","userId":2}'
    messages = [
        (0, payload(1, 0)),
        (0, payload(1, 0)),
        (1, payload(1, 5)),
        (2, payload(1, 5)),
    ]
    messages += [(3, quoted_payload), (4, payload(3, 60_000))]
    return write_feed(
        tmp_path_factory.mktemp("three_copies"),
        event_arrivals=make_arrivals(
            [(1, 0), (1, 5), (1, 59_999), (2, -1), (None, 0), (1, 0)]
        ),
        topic_messages=[(0, offset, 0, text) for offset, text in messages],
        dump_lines=[("a", 1, payload(1, 0)), ("a", 2, quoted_payload), ("a", 3, "")],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            topic.reconcile_source_topic,
            [(-60_000, 1, 0, 0, 1, 0), (0, 4, 3, 2, 2, 1), (60_000, 0, 1, 0, 0, 1)],
        ),
        (
            topic.reconcile_topic_dump,
            [
                (1, 0, 4, 1, "differs"),
                (2, -60_000, 0, 1, "only_dump"),
                (3, 60_000, 1, 0, "only_topic"),
            ],
        ),
        (
            topic.delivery_funnel,
            [(-60_000, 1, 1, 0, 0, 0), (0, 3, 1, 1, 1, 0), (60_000, 0, 0, 0, 0, 1)],
        ),
        (lateness.resend_horizon, [(0, 1, 5, 5, 5)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reconciles_source_topic_and_dump(spark, three_copies, job, expected):
    assert rows(job(spark, three_copies)) == expected


@pytest.fixture(scope="module")
def uneven_keys(tmp_path_factory) -> str:
    """Write a feed with uneven event counts per key and window.

    Key 1 sends 3, 5 and 1 events, key 2 sends one before time 0 and then 3, key 9 (not in the roster) sends one,
    and key 3 sends none.
    """
    events = [
        (2, -1),
        *[(1, 0)] * 3,
        *[(1, 60_000)] * 4,
        (1, 119_999),
        (9, 120_000),
        *[(2, 300_000)] * 3,
        (1, 300_000),
    ]
    data_dir = tmp_path_factory.mktemp("uneven_keys")
    return write_feed(
        data_dir,
        event_arrivals=make_arrivals(events),
        key_roster=[(1, 1), (2, 5), (3, None)],
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        (
            roster.key_scorecard,
            [
                (1, 3, 1, 1, 1, 1, 1, 2),
                (2, 1, 1, 0, 0, 3, 3, 2),
                (3, 0, 0, 0, 0, 4, 4, 1),
            ],
        ),
        (roster.roster_drift, [(2, 5, 1, 4, 0, 4)]),
        (
            counts.keys_per_window,
            [
                (-60_000, 1, 1),
                (0, 1, 3),
                (60_000, 1, 5),
                (120_000, 1, 1),
                (300_000, 2, 4),
            ],
        ),
        (
            counts.bucket_counts,
            [(1, 0, 3), (1, 1, 5), (1, 5, 1), (2, 0, 1), (2, 5, 3), (9, 2, 1)],
        ),
        (counts.windows_per_key, [(1, 3), (2, 2), (9, 1)]),
        (counts.check_count_cap, [(1, 60_000, 5, 60_000, 119_999)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_count_and_roster_jobs_with_uneven_keys(spark, uneven_keys, job, expected):
    assert rows(job(spark, uneven_keys)) == expected


def test_failover_periods_end_at_minute_without_fallback_traffic(spark, tmp_path):
    source_times = [
        *[(1, 0)] * 5,
        (2, 60_000),
        (2, 179_999),
        (2, 179_999),
        (2, 240_000),
    ]
    arrivals = [
        (i, source, clock_ms, 7, 0) for i, (source, clock_ms) in enumerate(source_times)
    ]
    result_df = throughput.source_failovers(
        spark, write_feed(tmp_path, event_arrivals=arrivals)
    )
    assert rows(result_df) == [
        (1, 2, 60_000, 180_000, 3, 1),
        (1, 2, 240_000, 300_000, 1, 1),
    ]


def test_resumed_audit_keeps_open_windows_and_drops_rows_for_closed_windows(
    spark, tmp_path
):
    timestamps = [
        (0, 0),
        (0, 1),
        (10, 60_000),
        (50, 120_000),
        (51, 2),
        (60, 60_001),
        (70, 119_999),
        (100, 239_999),
    ]
    arrivals = [
        (i, 1, clock_ms, 7, time_ms) for i, (clock_ms, time_ms) in enumerate(timestamps)
    ]
    result_df = audits.audit_resume_after_stop(
        spark, write_feed(tmp_path, event_arrivals=arrivals)
    )
    assert rows(result_df) == [(0, 1, 1, 2, 1), (60_000, 2, 1, 3, 0)]
