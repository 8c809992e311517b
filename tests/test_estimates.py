"""Tests that approximate jobs stay within their documented error bounds."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import query, rows
from windowaudit import storage
from windowaudit.operators import sketches
from windowaudit.plans import estimates, sql
from windowaudit.plans.audits import stream_approx_key_check


@pytest.fixture(params=["medium_feed", "odd_feed", "empty_feed"])
def feed(request) -> str:
    return request.getfixturevalue(request.param)


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_key_rollup(spark, feed):
    levels = {
        "minute": "window_start_ms",
        "hour": sql.floor("time_ms", 3600000),
        "total": "NULL",
    }
    level_queries = [
        f"SELECT '{level}', {start} AS s, count(*), count(DISTINCT user_id) FROM counted GROUP BY s"
        for level, start in levels.items()
    ]
    exact = query(
        feed,
        f"WITH {sql.COMPLETE_EVENTS} {' UNION ALL '.join(level_queries)} ORDER BY 1, 2",
    )
    actual = rows(estimates.approx_keys_rollup(spark, feed))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(
        _is_within_tolerance(actual_row[3], exact_row[3])
        for actual_row, exact_row in zip(actual, exact)
    )


def test_key_sketches_stay_small_and_count_distinct_keys(spark):
    events_df = spark.range(600_000).selectExpr(
        "id % 200000 AS user_id", "id % 3 * 60000 AS time_ms"
    )
    sketches_df = sketches.build_key_sketches(events_df)
    assert all(len(row.keys) < 20_000 for row in sketches_df.collect())
    assert [
        _is_within_tolerance(row.approx_keys, 200_000)
        for row in sketches.roll_up_key_sketches(sketches_df).collect()
    ] == [True] * 5


def test_streaming_key_check(spark, feed):
    exact = query(
        feed,
        f"""WITH {sql.COMPLETE_EVENTS} SELECT window_start_ms, count(*), count(DISTINCT user_id), {sql.ROSTER_SIZE}
            FROM counted WHERE {sql.window_closed_predicate('counted')} GROUP BY 1 ORDER BY 1""",
    )
    for actual, (window, event_count, key_count, roster_size) in zip(
        rows(stream_approx_key_check(spark, feed)), exact, strict=True
    ):
        assert actual == (
            window,
            event_count,
            actual[2],
            roster_size,
            actual[2] / roster_size,
        ) and _is_within_tolerance(actual[2], key_count)


def test_lag_quantiles(spark, feed):
    lags = defaultdict(list)
    for source, clock_ms, time_ms in query(
        feed,
        f"WITH {sql.TIMED_ARRIVALS} SELECT source_id, clock_ms, time_ms FROM timed",
    ):
        lags[source, clock_ms - clock_ms % 3_600_000].append(clock_ms - time_ms)
    actual = rows(estimates.approx_lag_quantiles(spark, feed))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in lags.items()
    )
    for source, hour, count, *quantiles in actual:
        values = sorted(lags[source, hour])
        for percentile, estimate in zip((50, 95, 99), quantiles):
            low, high = (
                values[math.ceil((percentile + rank_error) * count / 100) - 1]
                for rank_error in (-0.5, 0.5)
            )
            assert low <= estimate <= high


def _assert_heavy_hitters(
    estimated_counts: dict, exact_counts: dict, total: int
) -> None:
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.004 * total and abs(
            estimate - exact_counts[key]
        ) <= math.ceil(0.001 * total)


def test_heavy_hitters(spark, feed):
    counts = dict(
        query(
            feed,
            "SELECT user_id, count(*) FROM event_arrivals WHERE user_id IS NOT NULL GROUP BY 1",
        )
    )
    _assert_heavy_hitters(
        dict(rows(estimates.approx_heavy_keys(spark, feed))),
        counts,
        sum(counts.values()),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = expr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 252 = 1 THEN -2 WHEN id % 4 = 2 THEN -3 ELSE id END"
    )
    actual = dict(
        rows(
            sketches.find_heavy_hitters(
                spark.range(1_000_000).select(key.alias("user_id"))
            )
        )
    )
    _assert_heavy_hitters(actual, {-1: 5000, -2: 3969, -3: 250_000}, 1_000_000)


def test_unpublished_events(spark, feed):
    exact = query(
        feed,
        f"""WITH {sql.COMPLETE_EVENTS}, {sql.MESSAGES}
            SELECT user_id, time_ms, count(*) FROM counted ANTI JOIN valid USING (user_id, time_ms) GROUP BY 1, 2""",
    )
    actual = rows(estimates.approx_unpublished_events(spark, feed))
    assert set(actual) <= set(exact) and len(exact) - len(actual) <= max(
        3, 0.02 * len(exact)
    )


def test_bloom_filter_is_small_with_low_false_positive_rate(spark, tmp_path):
    events_df = spark.range(400_000).select(
        (col("id") % 1000).alias("user_id"), col("id").alias("time_ms")
    )
    sketches.build_bloom_filter(
        events_df.filter("time_ms < 200000"), 200_000
    ).write.parquet(str(tmp_path / "summary"))
    unmatched_df = sketches.find_events_not_in_filter(
        events_df, spark.read.parquet(str(tmp_path / "summary"))
    )
    min_time_ms, count = unmatched_df.agg(F.min("time_ms"), F.count("*")).first()
    assert min_time_ms >= 200_000 and count > 0.997 * 200_000
    assert storage.size_bytes(spark, str(tmp_path / "summary")) < 3 * 200_000


def test_sampled_keys_have_exact_audit_results(spark, feed):
    exact = query(
        feed,
        f"WITH {sql.COUNTS} SELECT user_id, sum(n), count(*), count(*) FILTER (n <> 3) FROM counts GROUP BY 1",
    )
    actual = rows(estimates.sampled_key_audit(spark, feed))
    assert (
        set(actual) <= set(exact)
        and abs(len(actual) - 0.1 * len(exact)) <= 1.2 * math.sqrt(len(exact)) + 1
    )


def test_sampling_is_not_biased_by_id_patterns(spark):
    events_df = spark.range(10_000).select(
        (col("id") * 1000).alias("user_id"), col("id").alias("time_ms")
    )
    assert abs(sketches.audit_key_sample(events_df).count() - 1000) <= 121
