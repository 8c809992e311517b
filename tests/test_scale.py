"""Test cluster scalability: scan pruning, no single-task bottlenecks on raw rows, and non-broadcast fallbacks."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_matches_sql, rows
from windowaudit.operators import joins, ordered
from windowaudit.plans import (
    counts,
    estimates,
    lateness,
    parsing,
    repair,
    roster,
    throughput,
    topic,
    violations,
    watermarks,
)
from windowaudit.session import session_settings


def _get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_matches_reference_sql(spark, module, job_name: str, data_dir: str) -> None:
    assert_matches_sql(
        getattr(module, job_name)(spark, data_dir),
        data_dir,
        getattr(module, f"{job_name.upper()}_SQL"),
    )


def test_window_stats_prunes_columns_and_aggregates_before_single_shuffle(
    spark, small_feed
):
    plan = _get_executed_plan(counts.keyed_window_stats(spark, small_feed))
    assert (
        "ReadSchema: struct<user_id:bigint,time_ms:bigint>" in plan
        and "PushedFilters: [IsNotNull(time_ms)]" in plan
    )
    assert plan.count("Exchange") == 1 and plan.index("partial_count") > plan.index(
        "Exchange"
    )


@pytest.mark.parametrize(
    "job, texts", [(parsing.parse_events_strict, 1), (topic.reconcile_topic_dump, 2)]
)
def test_each_payload_is_parsed_once_in_the_jvm(spark, small_feed, job, texts):
    plan = _get_executed_plan(job(spark, small_feed))
    assert plan.count("from_json") == texts and "Python" not in plan


@pytest.mark.parametrize(
    "job", [violations.count_cap_breaches, violations.hot_keys_per_window]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_feed, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", _get_executed_plan(job(spark, small_feed))
    )


def test_lateness_window_functions_are_partitioned_by_block(spark, medium_feed):
    windows = re.findall(
        r"Window \[.*", _get_executed_plan(lateness.lateness_audit(spark, medium_feed))
    )
    assert len(windows) == 2 and all("_piece" in window for window in windows)


@pytest.mark.parametrize(
    "module, name",
    [
        (lateness, "lateness_audit"),
        (lateness, "disorder_inversions"),
        (throughput, "throughput_report"),
    ],
)
def test_results_are_unchanged_with_many_blocks(
    spark, odd_feed, monkeypatch, module, name
):
    monkeypatch.setattr(ordered, "_LARGEST_BLOCK_ROWS", 3)
    _assert_matches_reference_sql(spark, module, name, odd_feed)


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "module, name",
    [
        (repair, "merge_backfill"),
        (repair, "recover_quarantine"),
        (roster, "missing_key_windows"),
        (roster, "unknown_keys"),
        (throughput, "source_stalls"),
        (topic, "offset_gaps"),
        (watermarks, "window_close_times"),
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, odd_feed, nothing_is_small, module, name
):
    _assert_matches_reference_sql(spark, module, name, odd_feed)


def test_approx_unpublished_events_is_unchanged_with_broadcast_disabled(
    spark, odd_feed, request
):
    broadcast_rows = rows(estimates.approx_unpublished_events(spark, odd_feed))
    request.getfixturevalue("nothing_is_small")
    no_broadcast_df = estimates.approx_unpublished_events(spark, odd_feed)
    assert (
        "Broadcast" not in _get_executed_plan(no_broadcast_df)
        and rows(no_broadcast_df) == broadcast_rows
    )
