"""The three audit checks, for batch and streaming DataFrames.

In ``report`` mode a check adds a column. In ``fail`` mode it also fails the query on a violation, with an error
that includes the window, the check and the actual count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from windowaudit.functions.verdicts import Mode, count_status, is_fail_mode, require
from windowaudit.operators.windows import count_violation_aggs, keys_per_window
from windowaudit.rules import DEFAULT_RULES, AuditRules


def check_count_cap(
    stats: DataFrame, cap: int, on_violation: Mode = "report", key_col: str = "user_id"
) -> DataFrame:
    """Add ``over_cap``: whether a key sent more than ``cap`` events in a window."""
    checked = stats.withColumn("over_cap", col("event_count") > cap)
    if not is_fail_mode(on_violation):
        return checked
    message = f"over_cap in window %d: key %s has %d events, the cap is {cap}"
    return checked.filter(
        require(~col("over_cap"), message, "window_start_ms", key_col, "event_count")
    )


def check_key_counts(
    stats: DataFrame,
    expected: int,
    on_violation: Mode = "report",
    key_col: str = "user_id",
) -> DataFrame:
    """Add ``status``: how a key's count in a window compares with ``expected``."""
    checked = stats.withColumn("status", count_status("event_count", expected))
    if not is_fail_mode(on_violation):
        return checked
    message = f"wrong_count in window %d: key %s has %d events, expected {expected}"
    return checked.filter(
        require(
            col("status") == "ok", message, "window_start_ms", key_col, "event_count"
        )
    )


def check_window_keys(
    windows: DataFrame, num_keys: int | Column, on_violation: Mode = "report"
) -> DataFrame:
    """Add ``key_status``: how a window's ``key_count`` compares with ``num_keys``."""
    checked = windows.withColumn("key_status", count_status("key_count", num_keys))
    if not is_fail_mode(on_violation):
        return checked
    message = "wrong_keys in window %d: found %d keys, expected %d"
    return checked.filter(
        require(
            col("key_status") == "ok",
            message,
            "window_start_ms",
            "key_count",
            lit(num_keys),
        )
    )


def window_verdicts(
    stats: DataFrame,
    num_keys: int | Column,
    rules: AuditRules = DEFAULT_RULES,
    on_violation: Mode = "report",
    extra_aggs: tuple[Column, ...] = (),
) -> DataFrame:
    """Run all three checks and return one verdict per non-empty window.

    The columns are ``window_start_ms``, ``key_count``, ``event_count``, ``keys_under``, ``keys_over``,
    ``keys_over_cap``, any ``extra_aggs`` computed over ``stats``, ``key_status`` and ``passed``.
    """
    checked = check_key_counts(
        check_count_cap(stats, rules.cap, on_violation), rules.expected, on_violation
    )
    windows = keys_per_window(
        checked,
        *count_violation_aggs(rules.expected),
        count_if("over_cap").alias("keys_over_cap"),
        *extra_aggs,
    )
    passed = (col("key_status") == "ok") & (col("keys_under") + col("keys_over") == 0)
    return check_window_keys(windows, num_keys, on_violation).withColumn(
        "passed", passed
    )
