"""Helpers for validating actual values against expected values."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import assert_true, format_string, when

from windowaudit.functions.columns import ColumnOrName, as_column

Mode = Literal["report", "fail"]


def is_fail_mode(mode: Mode) -> bool:
    """Validate ``mode`` and return whether a violation should fail the job instead of being reported."""
    if mode not in ("report", "fail"):
        raise ValueError(f"mode must be 'report' or 'fail', got {mode!r}")
    return mode == "fail"


def count_status(actual: ColumnOrName, expected: int | Column) -> Column:
    """Classify a count as ``under``, ``ok`` or ``over`` relative to ``expected``."""
    actual = as_column(actual)
    return (
        when(actual < expected, "under").when(actual > expected, "over").otherwise("ok")
    )


def require(condition: Column, message: str, *values: ColumnOrName) -> Column:
    """Build a predicate that keeps every row, but fails the query with ``message % values`` unless ``condition`` holds.

    Pass it to ``where``. If it were added as an unused column, the optimizer would prune the check.
    """
    return assert_true(condition, format_string(message, *values)).isNull()
