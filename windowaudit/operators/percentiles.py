"""Exact integer percentiles, computed without shuffling a group's rows to a single partition.

Uses the nearest-rank method: percentile ``p`` of ``n`` values is the ``ceil(p * n / 100)``-th smallest, so it is
always one of the input values.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when

from windowaudit.functions.columns import ColumnOrName, as_column

_BIN_BITS = 12


def histogram(rows: DataFrame, by: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Count the rows per group and ``value``, returning the count as ``weight``."""
    return rows.groupBy(*by, as_column(value).alias("value")).agg(
        count("*").alias("weight")
    )


def percentiles(
    weights: DataFrame, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and one percentile column per entry of ``percents`` for each group of a histogram.

    Intended for large groups. Totals per bin of 4,096 values identify the bins containing the target ranks, and only
    those bins are sorted. The histogram is read twice. Its ``by`` columns must not be null.
    """
    binned = weights.filter(col("value").isNotNull()).withColumn(
        "_bin", shiftright("value", _BIN_BITS)
    )
    bins = _with_cumulative_weights(
        binned.groupBy(*by, "_bin").agg(F.sum("weight").alias("weight")), by, "_bin"
    )
    prior_weight = col("_up_to") - col("weight")
    contains_rank = reduce(
        or_,
        [
            _reaches_percentile(col("_up_to"), p)
            & ~_reaches_percentile(prior_weight, p)
            for p in percents.values()
        ],
    )
    target_bins = bins.filter(contains_rank).select(
        *by, "_bin", "value_count", prior_weight.alias("_below")
    )
    cum_weight = col("_below") + F.sum("weight").over(
        _cumulative_window([*by, "_bin"], "value")
    )
    return _select_percentiles(
        binned.join(target_bins, [*by, "_bin"]).withColumn("_up_to", cum_weight),
        by,
        percents,
    )


def small_group_percentiles(
    weights: DataFrame, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    """Compute the same result as ``percentiles`` in one pass, for many groups with few distinct values each."""
    return _select_percentiles(
        _with_cumulative_weights(weights.filter(col("value").isNotNull()), by, "value"),
        by,
        percents,
    )


def _with_cumulative_weights(
    weights: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    running_window = _cumulative_window(by, order)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return weights.withColumns(
        {
            "_up_to": F.sum("weight").over(running_window),
            "value_count": F.sum("weight").over(group_window),
        }
    )


def _select_percentiles(
    ranked: DataFrame, by: Sequence[str], percents: Mapping[str, int]
) -> DataFrame:
    aggs = [
        F.min(when(_reaches_percentile(col("_up_to"), p), col("value"))).alias(name)
        for name, p in percents.items()
    ]
    return ranked.groupBy(*by).agg(F.max("value_count").alias("value_count"), *aggs)


def _reaches_percentile(rank: Column, percent: int) -> Column:
    if not 0 < percent <= 100:
        raise ValueError(
            f"a percentile must lie above 0 and at most at 100, got {percent}"
        )
    return rank * 100 >= col("value_count") * percent


def _cumulative_window(by: Sequence[str], order: str):
    return (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
