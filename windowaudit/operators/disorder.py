"""Out-of-order metrics per source: lag behind the high-water mark and inversion counts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    shiftright,
    try_divide,
)

from windowaudit.functions.columns import sum_if
from windowaudit.functions.time import MINUTE_MS, saturating_subtract, window_start
from windowaudit.operators.lateness import ARRIVAL_ORDER, with_high_water_mark
from windowaudit.operators.ordered import with_balanced_blocks
from windowaudit.operators.percentiles import histogram, percentiles
from windowaudit.session import register_pickle_by_value
from windowaudit.storage import materialize

register_pickle_by_value(__name__)

_SOURCE_WINDOW = ["source_id", "window_start_ms"]
_PARTIAL_COLUMNS = [*_SOURCE_WINDOW, "units", "event_count", "inversions"]
_PARTIAL_SCHEMA = ", ".join(f"{name} bigint" for name in _PARTIAL_COLUMNS)


def profile_disorder(arrivals: DataFrame) -> DataFrame:
    """Compute exact percentiles of how far each source's rows lag behind its event-time high-water mark."""
    with_high_mark = with_high_water_mark(arrivals.where(col("time_ms").isNotNull()))
    lags = materialize(
        histogram(
            with_high_mark,
            ["source_id"],
            greatest(saturating_subtract("high_mark_ms", "time_ms"), lit(0)),
        )
    )
    counts = lags.groupBy("source_id").agg(
        F.sum("weight").alias("event_count"),
        sum_if(col("value") > 0, "weight").alias("out_of_order"),
    )
    lag_percentiles = percentiles(
        lags, ["source_id"], {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    )
    return counts.join(lag_percentiles.drop("value_count"), "source_id")


def count_inversions(
    arrivals: DataFrame, window_ms: int = MINUTE_MS, num_blocks: int | None = None
) -> DataFrame:
    """Compute the exact count and fraction of row pairs that arrived out of event-time order, per source and window.

    This avoids enumerating pairs or collecting a whole window in one task. Rows are bucketed into *blocks* by arrival
    order and into *bands* by event time. An inversion is then within one block, across blocks within one band, or
    across both blocks and bands. The last two cases are counted from histograms, and only for multi-block windows.
    """
    windowed = arrivals.where(col("time_ms").isNotNull()).withColumns(
        {
            "window_start_ms": window_start(window_ms),
            "value": pmod("time_ms", lit(window_ms)),
        }
    )
    rows = with_balanced_blocks(
        windowed, _SOURCE_WINDOW, ARRIVAL_ORDER, num_blocks
    ).withColumn("weight", lit(1))
    within_blocks = materialize(
        _count_partial_inversions(rows, ["block"], ARRIVAL_ORDER)
    )

    # Safe to broadcast: each of these windows contains a block boundary, and the number of blocks is bounded.
    split_windows = broadcast(
        within_blocks.groupBy(*_SOURCE_WINDOW)
        .agg(F.sum("units").alias("blocks"))
        .where("blocks > 1")
    )
    band = shiftright("value", window_ms.bit_length() // 2)
    time_counts = histogram(
        rows.join(split_windows, _SOURCE_WINDOW, "left_semi"),
        [*_SOURCE_WINDOW, "block"],
        "value",
    )
    band_counts = time_counts.groupBy(
        *_SOURCE_WINDOW, "block", band.alias("value")
    ).agg(F.sum("weight").alias("weight"))
    # Sort each block's histogram rows by value so that they add no within-block inversions.
    within_bands = _count_partial_inversions(
        time_counts.withColumn("band", band), ["band"], ["block", "value"]
    )
    across_bands = _count_partial_inversions(band_counts, [], ["block", "value"])

    count = col("event_count").cast("double")
    return (
        within_blocks.unionByName(
            within_bands.union(across_bands).drop("event_count"),
            allowMissingColumns=True,
        )
        .groupBy(*_SOURCE_WINDOW)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("inversions").alias("inversions"),
        )
        .withColumn(
            "inversion_share", try_divide("inversions", count * (count - 1) / 2)
        )
    )


def _count_partial_inversions(
    df: DataFrame, bucket_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Compute partial weighted inversion counts of ``value`` in ``order_cols`` order, per source-window and bucket."""
    group_cols = [*_SOURCE_WINDOW, *bucket_cols]
    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return sorted_df.select(*group_cols, "value", "weight").mapInArrow(
        _count_inversions_in_batches, _PARTIAL_SCHEMA
    )


def _count_inversions_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count inversions per Arrow batch. For a group that spans batches, only its value histogram is carried over."""
    empty_counts = pd.Series(index=np.array([], np.int64), dtype=np.int64)
    previous_key, value_counts = None, empty_counts
    for batch in batches:
        *keys, values, weights = (
            column.to_numpy().astype(np.int64) for column in batch.columns
        )
        is_start = np.logical_or.reduce([_run_start_mask(column) for column in keys])
        starts = np.flatnonzero(is_start)
        is_start[0] = [column[0] for column in keys] != previous_key
        group_ids = np.cumsum(is_start)

        inversions, is_continuation = (
            _sum_preceding_larger_weights(group_ids, values, weights),
            group_ids == 0,
        )
        suffix_sums = value_counts.sum() - np.append(0, value_counts.cumsum())
        inversions[is_continuation] += suffix_sums[
            value_counts.index.searchsorted(values[is_continuation], "right")
        ]
        if np.dot(weights.astype(float), inversions) >= 2.0**63:
            raise OverflowError(
                "a window has more inversions than 64 bits hold; use shorter windows"
            )

        last_group = pd.Series(weights[starts[-1] :], values[starts[-1] :])
        value_counts = (
            pd.concat(
                [value_counts if is_continuation[-1] else empty_counts, last_group]
            )
            .groupby(level=0)
            .sum()
        )
        previous_key = [column[-1] for column in keys]
        sums = [
            np.add.reduceat(column, starts, dtype=np.int64)
            for column in (is_start, weights, weights * inversions)
        ]
        yield pa.record_batch(
            [keys[0][starts], keys[1][starts], *sums], names=_PARTIAL_COLUMNS
        )


def _sum_preceding_larger_weights(
    group_ids: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each element, sum the weights of the preceding elements in its group that have a larger value.

    Two values are ordered by their most significant differing bit. Working from the highest bit down, a stable radix
    partition keeps elements with the same prefix contiguous and in order, so each bit costs one cumulative sum.
    """
    num_bits = int(values.max() - values.min()).bit_length()
    keys = (group_ids << num_bits) | (values - values.min())
    original_indices = np.arange(len(keys))
    larger_weights = np.zeros_like(keys)
    for bit in reversed(range(num_bits)):
        is_set = ((keys >> bit) & 1).astype(bool)
        set_weights = np.where(is_set, weights[original_indices], 0)
        prefix_sums = np.cumsum(set_weights) - set_weights
        prefix_sums -= np.maximum.accumulate(
            np.where(_run_start_mask(keys >> (bit + 1)), prefix_sums, 0)
        )
        unset_indices = np.flatnonzero(~is_set)
        set_indices = np.flatnonzero(is_set)
        larger_weights[original_indices[unset_indices]] += prefix_sums[unset_indices]
        permutation = np.concatenate([unset_indices, set_indices])
        keys = keys[permutation]
        original_indices = original_indices[permutation]
    return larger_weights


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])
