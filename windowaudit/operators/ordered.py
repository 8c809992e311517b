"""Running aggregates over ordered rows, for groups too large for one task.

A window function sorts each group in a single task, and one skewed source or key can hold a third of a feed. These
operators split each group into *blocks* of consecutive rows. Each block is scanned independently, and the
contribution of the preceding blocks is computed from one partial aggregate per block.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    zeroifnull,
)

from windowaudit.functions.columns import ColumnOrName, as_column

_SMALLEST_BLOCK_ROWS = 4_000
_LARGEST_BLOCK_ROWS = 1_000_000
_BLOCKS_PER_CORE = 32
# Together these two limit the size of the sample used to choose block boundaries.
_MOST_BLOCKS = 2**16
_SAMPLES_PER_BLOCK = 12
_EXACT_DOUBLES = 2**53

_VALUE_BLOCK_BITS = 14
_RANGE_CHUNK = 4096


class RunningAggregate(NamedTuple):
    """An aggregate whose partial results can be combined."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[ColumnOrName, ColumnOrName], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum, which is 0 for a group's first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null until a value has been seen."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, which is null until a value has been seen."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[str],
    block: ColumnOrName,
    descending: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the rows of the same group that are strictly earlier in ``order``.

    ``block`` must be non-decreasing in ``order``; see ``block_id_for_value`` and ``with_balanced_blocks``. It and the
    ``by`` columns must not be null. ``descending`` reverses the order, so the aggregates cover the later rows.
    """
    direction = desc if descending else asc
    block_keys = [*by, "_piece"]
    frame = (Window.unboundedPreceding, -1)
    prior_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(*map(direction, order))
        .rowsBetween(*frame)
    )
    prior_blocks = (
        Window.partitionBy(*by).orderBy(direction("_piece")).rowsBetween(*frame)
    )
    prefix_cols = {name: f"_carried_{name}" for name in aggs}

    blocked = rows.withColumn("_piece", as_column(block))
    prefix_aggregates = (
        blocked.groupBy(*block_keys)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()])
        .select(
            *block_keys,
            *[
                agg.aggregate(name).over(prior_blocks).alias(prefix_cols[name])
                for name, agg in aggs.items()
            ],
        )
    )
    return (
        blocked.withColumns(
            {
                name: agg.aggregate(agg.value).over(prior_rows)
                for name, agg in aggs.items()
            }
        )
        .join(prefix_aggregates, block_keys, "left")
        .select(
            *rows.columns,
            *[
                agg.combine(name, prefix_cols[name]).alias(name)
                for name, agg in aggs.items()
            ],
        )
    )


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    *,
    on: str,
    by: Sequence[str] = (),
    spacing: int = 1,
    onward: bool = False,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add one column per aggregate to ``probes``, computed over the ``facts`` whose ``on`` value is below the probe's.

    With ``onward``, the aggregates cover the facts at or above it instead. The inputs are unioned and sorted to avoid
    a range join. Both must have few rows per value of ``on``; see ``block_id_for_value`` for ``spacing``.
    """
    unioned = probes.withColumn("_is_fact", lit(False)).unionByName(
        facts.withColumn("_is_fact", lit(True)), allowMissingColumns=True
    )
    block = block_id_for_value(on, spacing)
    aggregated = with_running_aggregates(
        unioned, by=by, order=[on, "_is_fact"], block=block, descending=onward, **aggs
    )
    return aggregated.filter(~col("_is_fact")).select(*probes.columns, *aggs)


def block_id_for_value(value: ColumnOrName, spacing: int = 1) -> Column:
    """Return a block ID for data already aggregated to one row per ``value``, with values at least ``spacing`` apart.

    A block spans at most 16,384 such values, regardless of the data distribution.
    """
    return shiftright(
        as_column(value), min(63, _VALUE_BLOCK_BITS + spacing.bit_length() - 1)
    )


def with_balanced_blocks(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    num_blocks: int | None = None,
) -> DataFrame:
    """Add a ``block`` ID that splits raw rows into roughly equal ranges, ordered by ``by`` and then ``order``.

    The columns must be non-null integers that together identify a row, so even a burst with the same source and
    arrival time is split. Boundaries come from a bounded sample and are fixed in the plan: unlike the partitions of
    ``repartitionByRange``, they are stable across scans and task retries.
    """
    sort_keys = rows.select(*by, *order)
    row_count = sort_keys.count()
    num_blocks = min(
        num_blocks
        or _block_count(row_count, rows.sparkSession.sparkContext.defaultParallelism),
        _MOST_BLOCKS,
    )
    fraction = min(1.0, _SAMPLES_PER_BLOCK * num_blocks / max(row_count, 1))
    if (
        num_blocks == 1
        or not (sample := sort_keys.sample(fraction, seed=0).toArrow()).num_rows
    ):
        return rows.withColumn("block", lit(0))

    sorted_sample = sample.sort_by([(name, "ascending") for name in sort_keys.columns])
    bounds = np.column_stack(
        sorted_sample.take(np.arange(1, num_blocks) * len(sample) // num_blocks).columns
    ).astype(float)
    # Boundaries are compared as doubles. Where several integers round to the same double, do not split on later
    # columns, as that would break the sort order.
    for col_index in range(len(by), bounds.shape[1]):
        bounds[np.abs(bounds[:, col_index]) >= _EXACT_DOUBLES, col_index + 1 :] = (
            -np.inf
        )
    return _with_block_id(rows, sort_keys.columns, bounds)


def sum_in_ranges(
    ranges: DataFrame,
    weights: DataFrame,
    start: Column,
    stop: Column,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name`` to distinct ``ranges``, summing ``weight`` where ``value`` is in ``[start, stop)``.

    Only weights that match the range on the ``by`` columns are included. The total is the difference of two prefix
    sums, so ranges can be long or overlapping without requiring a range join.
    """
    endpoints = [
        struct(bound.alias("value"), lit(sign).alias("_sign"))
        for bound, sign in ((start, -1), (stop, 1))
    ]
    probes = ranges.select(
        *by, struct(*ranges.columns).alias("_range"), inline(array(*endpoints))
    )
    prefix_sums = aggregate_as_of(
        probes, weights, on="value", by=by, _below=running_sum("weight")
    )
    return (
        prefix_sums.groupBy("_range")
        .agg(F.sum(col("_sign") * col("_below")).alias(name))
        .select("_range.*", name)
    )


def explode_range(
    rows: DataFrame, name: str, first: ColumnOrName, last: ColumnOrName
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, exploding in chunks to avoid one large array."""
    first, last = as_column(first), as_column(last)
    chunk_start = col("_chunk")
    return (
        rows.filter(first <= last)
        .withColumn("_chunk", explode(sequence(first, last, lit(_RANGE_CHUNK))))
        .withColumn(
            name,
            explode(
                sequence(chunk_start, least(chunk_start + (_RANGE_CHUNK - 1), last))
            ),
        )
        .drop("_chunk")
    )


def _with_block_id(
    rows: DataFrame, columns: Sequence[str], bounds: np.ndarray
) -> DataFrame:
    """Add ``block``, the number of distinct boundaries in ``bounds`` at or below the row's sort key.

    ``Bucketizer`` cannot search a composite key, so each column is replaced by its rank among the boundary values.
    The ranks are then encoded as one mixed-radix number that preserves the row's order relative to the boundaries.
    """
    encoded = rows.withColumn("_code", lit(0.0))
    bound_codes = np.zeros(len(bounds))
    code_count = 1
    for name, values in zip(columns, bounds.T):
        splits = _rank_splits(values)
        if code_count * len(splits) > _EXACT_DOUBLES:
            code_splits = _rank_splits(bound_codes)
            encoded = _bucketize(encoded, "_code", code_splits).withColumn(
                "_code", col("_bucket")
            )
            bound_codes = np.searchsorted(code_splits, bound_codes)
            code_count = len(code_splits)
        encoded = _bucketize(encoded, name, splits).withColumn(
            "_code", col("_code") * len(splits) + col("_bucket")
        )
        bound_codes = bound_codes * len(splits) + np.searchsorted(splits, values)
        code_count = code_count * len(splits)
    bucketed = _bucketize(encoded, "_code", np.unique([-np.inf, *bound_codes, np.inf]))
    return bucketed.select(
        *rows.columns, zeroifnull("_bucket").cast("int").alias("block")
    )


def _rank_splits(values: np.ndarray) -> np.ndarray:
    """Return splits that define one bucket per distinct value and one per gap between values."""
    return np.unique([-np.inf, *values, *np.nextafter(values, np.inf), np.inf])


def _bucketize(rows: DataFrame, column: str, splits: np.ndarray) -> DataFrame:
    return Bucketizer(
        splits=splits.tolist(), inputCol=column, outputCol="_bucket"
    ).transform(rows.drop("_bucket"))


def _block_count(row_count: int, cores: int) -> int:
    blocks_for_parallelism = min(
        row_count // _SMALLEST_BLOCK_ROWS, cores * _BLOCKS_PER_CORE
    )
    return max(1, blocks_for_parallelism, row_count // _LARGEST_BLOCK_ROWS)
