"""Decomposition of arrival lag into key and window effects using median polish."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from windowaudit.functions.time import (
    MINUTE_MS,
    arrival_lag,
    saturating_subtract,
    window_start,
)
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.percentiles import (
    histogram,
    percentiles,
    small_group_percentiles,
)
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.storage import checkpoint, materialize


def median_polish_lags(
    events: DataFrame, sweeps: int = 5, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Decompose lag into an ``effect_ms`` per key and per window. ``kind`` gives the type of ``subject_id``.

    A *cell* is a non-empty key-window, and its value is the median lag of its rows. Each sweep sets every key's effect
    to the median of its cells after subtracting the window effects, then every window's effect to the median of its
    cells after subtracting the key effects. A key has at most one cell per window, so its median is computed within
    one partition. A window can have a cell for every key, so its median is computed from a histogram.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, got {sweeps}")
    lags = histogram(
        events.withColumn("window_start_ms", window_start(window_ms)),
        KEY_WINDOW_COLS,
        arrival_lag(),
    )
    cells = materialize(
        small_group_percentiles(lags, KEY_WINDOW_COLS, {"lag_ms": 50}).drop(
            "value_count"
        )
    )

    with_window_effects = cells.withColumn("window_effect", lit(0))
    for _ in range(sweeps):
        with_key_effects = _with_key_effect(with_window_effects)
        residuals = histogram(
            with_key_effects,
            ["window_start_ms"],
            saturating_subtract("lag_ms", "key_effect"),
        )
        window_effects = checkpoint(
            percentiles(residuals, ["window_start_ms"], {"window_effect": 50})
        )
        with_window_effects = cells.join(
            broadcast_if_small(window_effects.drop("value_count")), "window_start_ms"
        )

    key_effects = with_key_effects.groupBy("user_id").agg(
        F.max("key_effect").alias("effect"), count("*").alias("cells")
    )
    return (
        key_effects.select(lit("key"), "user_id", "effect", "cells")
        .union(
            window_effects.select(
                lit("window"), "window_start_ms", "window_effect", "value_count"
            )
        )
        .toDF("kind", "subject_id", "effect_ms", "cell_count")
    )


def _with_key_effect(cells: DataFrame) -> DataFrame:
    rank_spec = Window.partitionBy("user_id").orderBy("residual")
    unbounded_frame = rank_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_upper_half = 2 * row_number().over(rank_spec) >= count("*").over(unbounded_frame)
    return (
        cells.withColumn("residual", saturating_subtract("lag_ms", "window_effect"))
        .withColumn("upper", when(in_upper_half, col("residual")))
        .withColumn("key_effect", F.min("upper").over(unbounded_frame))
    )
