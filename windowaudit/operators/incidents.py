"""Grouping of related violations into incidents to reduce alert volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    split,
    struct,
)

from windowaudit.functions.time import (
    saturating_subtract,
    integer_divide,
    window_end,
    window_start,
)
from windowaudit.operators.components import connected_components
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import materialize

_WINDOW_SOURCE_COLS = ["window_start_ms", "source_id"]


def group_incidents(events: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per incident, defined as a connected component of linked violations.

    Two violations are linked if they have the same key in adjacent windows, or share a window and a source. All
    violations of a window and source are linked to each other, so each (window, source) pair is a single graph node.
    The graph therefore scales with sources and windows rather than keys, and violation pairs are never enumerated.
    """
    violations = materialize(_violations_by_source(events, rules))
    window = col("window_start_ms")
    neighbours = array(
        _window_source_node_id(window, "source_id"),
        _window_source_node_id(
            saturating_subtract(window, rules.window_ms), "previous_home"
        ),
    )
    links = violations.select(*_WINDOW_SOURCE_COLS, "home", "previous_home").distinct()
    edges = links.select(
        _window_source_node_id(window, "home").alias("a"),
        explode(neighbours).alias("b"),
    ).dropna()
    components = materialize(
        connected_components(edges).select(
            *[
                split("node", ":")[index].cast("bigint").alias(name)
                for index, name in enumerate(_WINDOW_SOURCE_COLS)
            ],
            "component",
        )
    )

    source_counts = components.groupBy("component").agg(
        count_distinct("source_id").alias("source_count")
    )
    key_stats = (
        violations.filter(col("source_id") == col("home"))
        .join(broadcast_if_small(components), _WINDOW_SOURCE_COLS)
        .groupBy("component", "user_id")
        .agg(
            F.min(window).alias("first"),
            F.max(window).alias("last"),
            count("*").alias("violations"),
        )
    )
    incidents = key_stats.groupBy("component").agg(
        F.min("first").alias("start_ms"),
        min_by("user_id", struct("first", "user_id")).alias("first_user_id"),
        window_end(F.max("last"), rules.window_ms).alias("end_ms"),
        F.sum("violations").alias("violation_count"),
        count("*").alias("key_count"),
    )
    return incidents.join(source_counts, "component").drop("component")


def _violations_by_source(events: DataFrame, rules: AuditRules) -> DataFrame:
    """Return one row per violation and source.

    ``home`` is the violation's minimum ``source_id``. ``previous_home`` is the ``home`` of the same key's violation in
    the preceding window, or null if there is none.
    """
    key_spec = Window.partitionBy("user_id").orderBy("window_no")
    current_window = key_spec.rangeBetween(Window.currentRow, Window.currentRow)
    previous_window = key_spec.rangeBetween(-1, -1)
    return (
        events.groupBy("user_id", window_start(rules.window_ms), "source_id")
        .count()
        .withColumn("window_no", integer_divide("window_start_ms", rules.window_ms))
        .withColumn("event_count", F.sum("count").over(current_window))
        .filter(col("event_count") != rules.expected)
        .select(
            "user_id",
            *_WINDOW_SOURCE_COLS,
            F.min("source_id").over(current_window).alias("home"),
            F.min("source_id").over(previous_window).alias("previous_home"),
        )
    )


def _window_source_node_id(window: Column, source_col: str) -> Column:
    return concat(window.cast("string"), lit(":"), col(source_col).cast("string"))
