"""Helpers for joining a feed to a table that is usually, but not always, small enough to broadcast.

Raw rows are never shuffled by join key because of skew: one hot key or duplicated event can account for a third of
them. The other table is broadcast if its row count is within the threshold; otherwise the rows are aggregated first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# The broadcast tables have a few narrow columns, so this threshold corresponds to tens of megabytes.
BROADCAST_ROWS = 500_000


def is_broadcastable(materialized_df: DataFrame) -> bool:
    """Return whether a materialized or checkpointed DataFrame is small enough to broadcast."""
    return materialized_df.count() <= BROADCAST_ROWS


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return (
        broadcast(materialized_df)
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``rows`` with a broadcast semi join on ``keys``, or return them unchanged if ``keys`` is too large.

    This reduces the input to an aggregation without a shuffle. The result must still be joined with ``keys``.
    """
    return (
        rows.join(broadcast(keys.select(*on)), list(on), "left_semi")
        if is_broadcastable(keys)
        else rows
    )
