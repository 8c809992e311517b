"""Streaming anomaly detection: score each source's closed windows against its rolling baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lead,
    lit,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    stack,
    transform,
    when,
    xxhash64,
)

from windowaudit.functions.stream_time import stream_window
from windowaudit.functions.time import floor_to, saturating_subtract, integer_divide
from windowaudit.functions.wire import is_complete
from windowaudit.operators.windows import with_event_time_watermark
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.batch_tables import BatchLog, CarriedState
from windowaudit.streaming.job import DEFAULT_OPTIONS, RunOptions, StreamJob

# Minimum spread for each metric. A constant feed has zero spread, so any change would otherwise be flagged.
_MIN_SPREAD = {"event_count": 2.0, "mean_lag_ms": 1000.0, "repeat_rate": 0.01}
_MIN_RELATIVE_SPREAD = 0.05
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_WARM_UP_WINDOWS = 5
# 2^17 registers give ``repeat_rate`` a standard error of 0.3%, well below its minimum spread.
_HLL_LG_CONFIG_K = 17
_MAX_GAP_WINDOWS = 60


def start_anomaly_scores(
    arrivals: DataFrame,
    job_dir: str,
    history: int = 20,
    threshold: float = 4.0,
    rules: AuditRules = DEFAULT_RULES,
    options: RunOptions = DEFAULT_OPTIONS,
) -> StreamJob:
    """Write one row per source and closed window to ``scores``.

    A source's baseline volume, mean lag and duplicate rate are the medians of its last ``history`` windows, so the
    model tracks gradual drift and is robust to outliers. Each metric gets a ``_z`` column with its robust z-score.
    ``score`` is the largest absolute z-score, ``top_measure`` names that metric, and ``unusual`` flags scores at or
    above ``threshold``. All are null until the source has five prior windows.

    After a source's first event, its empty windows are also scored, with a count of 0, but do not affect the baseline.
    Gaps of more than 60 windows are collapsed into one row; ``window_count`` is the number of windows a row covers.
    """
    metrics = _compute_window_metrics(arrivals, rules)
    job = StreamJob(arrivals.sparkSession, job_dir, options)
    history_state = CarriedState(
        job.spark, job.checkpoint_path("recent_windows"), metrics.schema
    )
    schema = _with_anomaly_score(
        _with_metric_history(history_state.received_by(0), history), threshold
    ).schema
    score_log = BatchLog(job.spark, job.path("scores"), schema)
    recency_rank = row_number().over(
        Window.partitionBy("source_id").orderBy(desc("window_start_ms"))
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = history_state.received_by(batch_id)
        if (last_closed_ms := _last_window(batch_df)) is not None:
            last_scored_ms = _last_window(windows)
            windows = windows.unionByName(batch_df)
            source_windows = windows.filter(col("source_id").isNotNull())
            gap_filled = _with_metric_history(source_windows, history).unionByName(
                _generate_empty_windows(
                    source_windows,
                    history,
                    last_scored_ms,
                    last_closed_ms,
                    rules.window_ms,
                )
            )
            unscored = (
                gap_filled
                if last_scored_ms is None
                else gap_filled.filter(col("window_start_ms") > last_scored_ms)
            )
            score_log.write(_with_anomaly_score(unscored, threshold), batch_id)
        history_state.hand_on(
            windows.withColumn("age", recency_rank).filter(col("age") <= history),
            batch_id,
        )

    return job.offer("scores", score_log.read).for_each_batch(
        "scores", metrics, score_batch
    )


def _compute_window_metrics(arrivals: DataFrame, rules: AuditRules) -> DataFrame:
    """Compute the event count, mean lag and duplicate rate per source and window.

    Distinct counts use HyperLogLog, so the state per source and window is bounded regardless of volume. Each event
    also emits a sentinel row with a null source in the latest window it closes, so that window is reported as closed
    even if it is empty.
    """
    sentinel_time_ms = saturating_subtract("time_ms", rules.delay_ms + rules.window_ms)
    event_cols = col("source_id"), col("time_ms"), xxhash64("user_id", "time_ms")
    event_and_sentinel = stack(
        lit(2), *event_cols, lit(None), sentinel_time_ms, lit(None)
    ).alias("source_id", "time_ms", "event")
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("event", _HLL_LG_CONFIG_K))
    window_start = floor_to("time_ms", rules.window_ms).alias("window_start_ms")
    return (
        with_event_time_watermark(
            arrivals.filter(is_complete()).select("clock_ms", event_and_sentinel), rules
        )
        .groupBy("source_id", window_start, stream_window(rules.window_ms))
        .agg(
            count("*").alias("event_count"),
            avg(col("clock_ms").cast("double") - col("time_ms")).alias("mean_lag_ms"),
            greatest(1 - approx_distinct / count("*"), lit(0.0)).alias("repeat_rate"),
        )
        .drop("window")
    )


def _last_window(windows: DataFrame) -> int | None:
    return windows.agg(F.max("window_start_ms")).first()[0]


def _source_window_spec() -> WindowSpec:
    return Window.partitionBy("source_id").orderBy("window_start_ms")


def _with_metric_history(windows: DataFrame, history: int, last: int = -1) -> DataFrame:
    """Add each metric's trailing ``history`` values per source, up to row offset ``last`` (-1 previous, 0 current)."""
    history_spec = _source_window_spec().rowsBetween(last + 1 - history, last)
    history_cols = {
        f"{metric}_past": collect_list(metric).over(history_spec)
        for metric in _MIN_SPREAD
    }
    return windows.withColumns({"window_count": lit(1).cast("bigint"), **history_cols})


def _generate_empty_windows(
    source_windows: DataFrame,
    history: int,
    last_scored_ms: int | None,
    last_closed_ms: int,
    window_ms: int,
) -> DataFrame:
    """Generate the empty windows that follow each source window, within ``(last_scored_ms, last_closed_ms]``."""
    first_index = (
        integer_divide(greatest("window_start_ms", lit(last_scored_ms)), window_ms) + 1
    )
    next_index = integer_divide(
        lead("window_start_ms").over(_source_window_spec()), window_ms
    )
    last_index = coalesce(next_index - 1, lit(last_closed_ms // window_ms))
    gaps = _with_metric_history(source_windows, history, last=0).withColumns(
        {"first": first_index, "length": last_index - first_index + 1}
    )
    is_short_gap = col("length") <= _MAX_GAP_WINDOWS
    offsets = sequence(lit(0), when(is_short_gap, col("length") - 1).otherwise(0))
    empty_window_cols = {
        "window_start_ms": (col("first") + col("step")) * window_ms,
        "window_count": when(is_short_gap, 1).otherwise(col("length")),
        **dict.fromkeys(_MIN_SPREAD, lit(None)),
        "event_count": lit(0),
    }
    exploded_gaps = gaps.filter("length > 0").withColumn("step", explode(offsets))
    return exploded_gaps.withColumns(empty_window_cols).drop("first", "length", "step")


def _with_anomaly_score(windows: DataFrame, threshold: float) -> DataFrame:
    passthrough_cols = windows.drop(
        *[f"{metric}_past" for metric in _MIN_SPREAD]
    ).columns
    baselines = windows.withColumns(
        {f"{metric}_normal": _median(col(f"{metric}_past")) for metric in _MIN_SPREAD}
    )
    z_scores = baselines.select(
        *passthrough_cols,
        *[_robust_z_score(metric).alias(f"{metric}_z") for metric in _MIN_SPREAD],
    )
    score = greatest(*[F.abs(f"{metric}_z") for metric in _MIN_SPREAD])
    top_metric = coalesce(
        *[when(F.abs(f"{metric}_z") == score, metric) for metric in _MIN_SPREAD]
    )
    return z_scores.withColumns(
        {"score": score, "top_measure": top_metric, "unusual": score >= threshold}
    )


def _robust_z_score(metric: str) -> Column:
    past_values = col(f"{metric}_past")
    baseline = col(f"{metric}_normal")
    scaled_mad = (
        _median(transform(past_values, lambda value: F.abs(value - baseline)))
        * _MAD_SCALE_FACTOR
    )
    spread = greatest(
        scaled_mad, F.abs(baseline) * _MIN_RELATIVE_SPREAD, lit(_MIN_SPREAD[metric])
    )
    return when(
        size(past_values) >= _WARM_UP_WINDOWS, (col(metric) - baseline) / spread
    )


def _median(values: Column) -> Column:
    return get(sort_array(values), shiftright(size(values) - 1, 1))
