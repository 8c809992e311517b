"""Test distributed running aggregates, percentiles and connected components against plain Python references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit, xxhash64

from tests.feeds import make_edge_case_tables
from tests.support import rows, table
from windowaudit.operators.components import connected_components
from windowaudit.operators.disorder import count_inversions
from windowaudit.operators.offsets import find_offset_gaps
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_min,
    sum_in_ranges,
    running_sum,
    explode_range,
    with_balanced_blocks,
)
from windowaudit.operators.percentiles import (
    histogram,
    percentiles,
    small_group_percentiles,
)
from windowaudit.session import session_settings

HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize(
    "blocks, descending", [(1, False), (16, False), (16, True), (2**16, False)]
)
def test_running_aggregates_are_independent_of_block_count(spark, blocks, descending):
    rng = random.Random(blocks)
    keys = [1, 1, 1, -3, 2**62, 2**62 + 1]
    timestamps = [-1, 0, 1, 2**60, 2**60 + 1]
    data = [
        (rng.choice(keys), rng.choice(timestamps), n, rng.choice([None, *range(-9, 9)]))
        for n in range(200)
    ]
    df = spark.createDataFrame(
        data, "key bigint, clock bigint, id bigint, value bigint"
    )
    result_df = with_running_aggregates(
        with_balanced_blocks(df, ["key"], ["clock", "id"], blocks),
        by=["key"],
        order=["clock", "id"],
        block="block",
        descending=descending,
        total=running_sum("value"),
        most=running_max("value"),
        least=running_min("value"),
    )
    seen, expected = defaultdict(list), []
    for key, _, row_id, value in sorted(data, reverse=descending):
        expected.append(
            (
                row_id,
                sum(seen[key]),
                max(seen[key], default=None),
                min(seen[key], default=None),
            )
        )
        seen[key] += [] if value is None else [value]
    assert rows(result_df, "id", "total", "most", "least") == sorted(expected)


def test_balanced_blocks_split_skewed_source_and_timestamp(spark):
    skewed_df = spark.range(20_000).select(
        lit(1).alias("source"), greatest("id", lit(15_000)).alias("clock"), "id"
    )
    blocked_df = with_balanced_blocks(skewed_df, ["source"], ["clock", "id"], 16)
    sizes = [size for _, size in rows(blocked_df.groupBy("block").count())]
    assert len(sizes) == 16 and max(sizes) < 20_000 / 6


def test_balanced_blocks_preserve_multi_column_sort_order(spark):
    columns = {name: xxhash64(lit(name), "id") % 3000 for name in "abcd"}
    blocked_df = with_balanced_blocks(
        spark.range(4000).withColumns(columns), ["a", "b"], ["c", "d", "id"], 2000
    )
    block_ids = [row[-1] for row in rows(blocked_df, *"abcd", "id", "block")]
    assert block_ids == sorted(block_ids) and len(set(block_ids)) == 2000


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.integers(-9000, 9000) | st.integers(-(2**62), 2**62)
        ),
        min_size=1,
    )
)
def test_percentiles_are_exact(spark, data):
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for group in sorted({group for group, _ in data}):
        values = sorted(value for row_group, value in data if row_group == group)
        percentile_values = [
            values[math.ceil(percent * len(values) / 100) - 1]
            for percent in percents.values()
        ]
        expected.append((group, len(values), *percentile_values))
    histogram_df = histogram(
        spark.createDataFrame(data, "group int, x bigint"), ["group"], "x"
    )
    assert rows(percentiles(histogram_df, ["group"], percents)) == expected
    assert rows(small_group_percentiles(histogram_df, ["group"], percents)) == expected


def test_sum_in_ranges_handles_overlapping_ranges(spark):
    weights = [(value * 5000, value % 4 + 1) for value in range(-10, 10)] * 2
    ranges = [
        (start, stop)
        for start in (-60_000, -5000, -4999, 0)
        for stop in (0, 1, 20_000, 10**12)
    ]
    result_df = sum_in_ranges(
        spark.createDataFrame(ranges, "start bigint, stop bigint"),
        spark.createDataFrame(weights, "value bigint, weight bigint"),
        col("start"),
        col("stop"),
        "total",
    )
    assert rows(result_df) == [
        (a, b, sum(weight for value, weight in weights if a <= value < b))
        for a, b in ranges
    ]


def test_explode_range_handles_long_and_empty_ranges(spark):
    exploded_df = explode_range(
        spark.createDataFrame([(-2, 9000), (5, 4)], "a bigint, b bigint"), "n", "a", "b"
    )
    assert rows(exploded_df, "n") == [(n,) for n in range(-2, 9001)]


def test_finds_offset_gaps_at_bitmap_word_boundaries(spark):
    offsets = sorted(
        {*range(-130, 400), 10**15} - {-65, -64, 0, 63, *range(128, 192), 300, 302}
    )
    messages_df = table(
        spark, "topic_messages", [(0, offset, 0, None) for offset in offsets * 2]
    )
    expected = [
        (0, a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1
    ]
    assert rows(find_offset_gaps(messages_df)) == expected


@pytest.mark.parametrize("blocks, window_ms", [(8, 3_600_000), (128, 60_000)])
def test_counts_inversions_across_blocks(spark, blocks, window_ms):
    arrivals = make_edge_case_tables(seed=2)["event_arrivals"]
    groups = defaultdict(list)
    for _, source, _, _, time_ms in sorted(arrivals, key=lambda row: (row[2], row[0])):
        if time_ms is not None:
            groups[source, time_ms - time_ms % window_ms].append(time_ms)
    expected = [
        (*group, len(times), sum(a > b for a, b in combinations(times, 2)))
        for group, times in groups.items()
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = count_inversions(
            table(spark, "event_arrivals", arrivals), window_ms, blocks
        )
        assert rows(result_df.drop("inversion_share")) == sorted(expected)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = (
        [(n, n + 1) for n in range(99)]
        + [(n, 100) for n in range(101, 200)]
        + [(200, 200), (5, 4)]
    )
    labels = rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    assert [node for node, _ in labels] == list(range(201))
    assert all(node // 100 == component // 100 for node, component in labels)
    assert sorted(Counter(component for _, component in labels).values()) == [
        1,
        100,
        100,
    ]
