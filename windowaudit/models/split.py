"""Time-based splitting of an arrival log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clock_midpoint(arrivals: DataFrame) -> int:
    """Return the midpoint of the log's ``clock_ms`` range, rounded down, or 0 if the log is empty."""
    min_ms, max_ms = arrivals.agg(F.min("clock_ms"), F.max("clock_ms")).first()
    return 0 if min_ms is None else (min_ms + max_ms) // 2
