"""Estimation of per-key wait times for late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from windowaudit.functions.time import MINUTE_MS, arrival_lag
from windowaudit.operators.percentiles import (
    histogram,
    percentiles,
    small_group_percentiles,
)
from windowaudit.storage import materialize

MAX_WAIT_MS = 15 * MINUTE_MS
_PER_MILLE = 1000


def build_lag_histogram(arrivals: DataFrame, roster: DataFrame) -> DataFrame:
    """Build a lag histogram for each roster key, with lags clamped to ``[0, MAX_WAIT_MS]``.

    Clamping also bounds the number of histogram rows per key, regardless of its event volume.
    """
    clamped_lag = least(greatest(arrival_lag(), lit(0)), lit(MAX_WAIT_MS))
    lags = histogram(
        arrivals.filter(col("time_ms").isNotNull()), ["user_id"], clamped_lag
    )
    return lags.join(roster, "user_id", "left_semi")


def fit_waits(
    lags: DataFrame,
    roster: DataFrame,
    percentile: int = 95,
    default_ms: int = MINUTE_MS,
) -> DataFrame:
    """Return ``train_rows``, the predicted lag percentile ``wait_ms`` and the global ``common_wait_ms`` per roster key.

    A single key has too few tail samples for a reliable estimate, so only the upper quartile comes from its own
    history. The scale factor from that quartile to the target percentile is pooled across all keys. Keys without
    history fall back to the global wait, which is ``default_ms`` if no key has history.
    """
    lags = materialize(lags)
    quartiles = materialize(
        small_group_percentiles(lags, ["user_id"], {"quartile_ms": 75})
    )
    scale = greatest("quartile_ms", lit(1))
    pooled = (
        lags.join(quartiles, "user_id")
        .select(
            "weight",
            col("value").alias("lag"),
            ceil(col("value") * _PER_MILLE / scale).alias("factor"),
        )
        .unpivot("weight", ["lag", "factor"], "measure", "value")
        .groupBy("measure", "value")
        .agg(F.sum("weight").alias("weight"))
    )
    tail_stats = dict(
        percentiles(materialize(pooled), ["measure"], {"tail": percentile})
        .drop("value_count")
        .collect()
    )

    global_wait = lit(tail_stats.get("lag", default_ms)).cast("bigint")
    key_wait = least(
        ceil(scale * tail_stats.get("factor", _PER_MILLE) / _PER_MILLE),
        lit(MAX_WAIT_MS),
    )
    return roster.join(quartiles, "user_id", "left").select(
        "user_id",
        zeroifnull("value_count").alias("train_rows"),
        when(col("value_count").isNotNull(), key_wait)
        .otherwise(global_wait)
        .alias("wait_ms"),
        global_wait.alias("common_wait_ms"),
    )


def evaluate_waits(
    lags: DataFrame, waits: DataFrame, percentile: int = 95
) -> DataFrame:
    """Return one row with the ``coverage`` of held-out lags and the pinball loss of the per-key and global waits."""

    def mean_pinball_loss(wait_col: str):
        residual = col("value") - col(wait_col)
        loss = greatest(residual * percentile, residual * (percentile - 100)) / 100
        return F.sum(loss * col("weight")) / F.sum("weight")

    return (
        lags.join(waits, "user_id")
        .groupBy("user_id")
        .agg(
            F.sum("weight").alias("rows"),
            F.sum(
                when(col("value") <= col("wait_ms"), col("weight")).otherwise(0)
            ).alias("covered"),
            mean_pinball_loss("wait_ms").alias("loss"),
            mean_pinball_loss("common_wait_ms").alias("common_loss"),
        )
        .agg(
            count("*").alias("tested_keys"),
            zeroifnull(F.sum("rows")).alias("test_rows"),
            (F.sum("covered") / F.sum("rows")).alias("coverage"),
            avg("loss").alias("loss"),
            avg("common_loss").alias("common_loss"),
        )
    )
