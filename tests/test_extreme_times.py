"""Event timestamps at either end of the int64 range are valid and must not cause job failures or data loss."""

import pytest

from tests.feeds import make_arrivals, payload, write_feed
from windowaudit.plans import (
    audits,
    estimates,
    lateness,
    learning,
    violations,
    watermarks,
)

# A minute-aligned timestamp, then two from a producer that uses nanoseconds. All three are window starts.
NOW = 1_741_560_600_000
FIRST, SECOND = NOW * 10**6, (NOW + 3000) * 10**6
CLOSED = [NOW, FIRST, SECOND]


@pytest.fixture(scope="module")
def feed(tmp_path_factory) -> str:
    events = [(1, time) for time in (-(2**63), 0, 60_000, 2**63 - 1, -(2**63), 120_000)]
    return write_feed(
        tmp_path_factory.mktemp("extremes"),
        event_arrivals=make_arrivals(events),
        key_roster=[(1, 1)],
    )


@pytest.mark.parametrize(
    "job, row_count",
    [
        # Five sliding windows contain the minimum timestamp, and seven cover the three ordinary timestamps.
        (audits.stream_sliding_audit, 12),
        (estimates.approx_lag_quantiles, 1),
        (lateness.disorder_profile, 1),
        (lateness.required_delay, 1),
        (learning.classify_violation_cause, 5),
        (learning.lag_key_window_effects, 6),
        (learning.learn_key_wait, 1),
        (violations.incident_groups, 3),
        (violations.time_to_complete, 5),
        (violations.violation_episodes, 3),
        (watermarks.window_close_times, 5),
    ],
)
def test_job_handles_extreme_timestamps(spark, feed, job, row_count):
    assert len(job(spark, feed).collect()) == row_count


@pytest.fixture(scope="module")
def nanoseconds(tmp_path_factory) -> str:
    """Write a feed whose final watermark is 1 ms short of closing the window after ``SECOND``'s, where key 2 exceeds the cap."""
    events = [
        *((1, time) for time in CLOSED),
        *[(2, SECOND + 119_999)] * 5,
        (2, SECOND + 179_999),
    ]
    messages = [(0, offset, 0, payload(*event)) for offset, event in enumerate(events)]
    data_dir = tmp_path_factory.mktemp("nanoseconds")
    return write_feed(
        data_dir,
        event_arrivals=make_arrivals(events),
        topic_messages=messages,
        key_roster=[(1, 1)],
    )
