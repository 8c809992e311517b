"""Jobs that fit models to a log: baselines, lag effects, wait times, nowcasts, key clusters and violation causes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windowaudit.functions.time import utc_date
from windowaudit.functions.wire import is_complete
from windowaudit.models import behaviour, causes, nowcast, waits
from windowaudit.models.baseline import detect_count_anomalies
from windowaudit.models.lag_effects import median_polish_lags
from windowaudit.models.split import clock_midpoint
from windowaudit.plans import sql
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.sources.files import write_report, write_table
from windowaudit.sources.tables import (
    read_activity,
    read_arrivals,
    read_events,
    read_roster,
    read_table,
)
from windowaudit.storage import materialize, new_job_dir

_HOLDOUT_KEY_MODULUS = 5


def baseline_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the ``events`` table, which has no configured count, against each user's median daily count."""
    anomalies = detect_count_anomalies(
        read_activity(spark, data_dir).filter(is_complete())
    )
    daily_anomalies = anomalies.withColumn(
        "window_start_ms", utc_date("window_start_ms")
    )
    return daily_anomalies.withColumnRenamed("window_start_ms", "event_date")


def lag_key_window_effects(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Decompose arrival lag into key and window effects to distinguish slow producers from window-wide delays."""
    return median_polish_lags(read_events(spark, data_dir), window_ms=rules.window_ms)


def learn_key_wait(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Fit the wait time that covers 95% of each key's events, training on the first half of the log.

    Writes the ``waits``, and an ``evaluation`` of their coverage and loss on the second half.
    """
    job_dir = job_dir or new_job_dir(spark, "learn_key_wait")
    arrivals = read_arrivals(spark, data_dir)
    roster = read_roster(spark, data_dir)
    is_training = col("clock_ms") <= clock_midpoint(arrivals)
    fitted_waits = waits.fit_waits(
        waits.build_lag_histogram(arrivals.filter(is_training), roster), roster
    )
    fitted_waits = write_table(fitted_waits, f"{job_dir}/waits")
    holdout_histogram = waits.build_lag_histogram(arrivals.filter(~is_training), roster)
    write_report(
        waits.evaluate_waits(holdout_histogram, fitted_waits), f"{job_dir}/evaluation"
    )
    return fitted_waits.drop("common_wait_ms")


def nowcast_window_counts(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Predict each source's final count at the moment a window ends, for the windows in the second half of the log."""
    counts = materialize(
        nowcast.early_and_final_counts(read_events(spark, data_dir), rules)
    )
    is_training = (
        col("window_start_ms")
        <= clock_midpoint(read_arrivals(spark, data_dir)) - rules.window_ms
    )
    return nowcast.nowcast(
        counts.filter(is_training), counts.filter(~is_training)
    ).drop("early_flood")


def cluster_key_behaviour(
    spark: SparkSession, data_dir: str, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Cluster keys by delivery behaviour, such as healthy, lossy, duplicating or slow."""
    return behaviour.cluster_keys(
        behaviour.compute_key_behaviour(read_events(spark, data_dir), rules)
    )


def classify_violation_cause(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    rules: AuditRules = DEFAULT_RULES,
) -> DataFrame:
    """Train a classifier on operators' triage labels and predict the cause of each key-window count violation.

    Saves the ``model`` for ``CauseModel.load``, and an ``evaluation`` on the labels of every fifth key, which are
    held out of training.
    """
    job_dir = job_dir or new_job_dir(spark, "classify_violation_cause")
    features = materialize(
        causes.build_violation_features(read_arrivals(spark, data_dir), rules)
    )
    labels = read_table(spark, data_dir, "triage_labels")
    is_holdout = col("user_id") % _HOLDOUT_KEY_MODULUS == 0
    model = causes.CauseModel.fit(features, labels.filter(~is_holdout))
    model.save(spark, f"{job_dir}/model")
    predictions = model.predict(features)
    write_report(
        causes.accuracy(predictions, labels.filter(is_holdout)), f"{job_dir}/evaluation"
    )
    return predictions


BASELINE_COUNT_ANOMALIES_SQL = f"""
WITH counts AS (
    SELECT user_id, ts::DATE AS event_date, count(*) AS n FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2),
slots AS (
    SELECT user_id, unnest((SELECT list(DISTINCT event_date) FROM counts)) AS event_date
    FROM (SELECT DISTINCT user_id FROM counts)),
days AS (SELECT user_id, event_date, coalesce(n, 0) AS event_count
         FROM slots LEFT JOIN counts USING (user_id, event_date)),
usual AS (SELECT user_id, {sql.percentile('event_count', 50)} AS expected_count FROM days GROUP BY 1),
spreads AS (
    SELECT user_id, expected_count, greatest({sql.percentile('abs(event_count - expected_count)', 50)}, 1) AS spread
    FROM days JOIN usual USING (user_id) GROUP BY 1, 2)
SELECT *, {sql.status('event_count', 'expected_count')} AS status
FROM days JOIN spreads USING (user_id) WHERE abs(event_count - expected_count) >= 3 * spread"""


def _median_polish_iteration_sql(number: int) -> str:
    median = sql.percentile("lag - effect", 50)
    return f"""
keys_{number} AS (
    SELECT user_id, {median} AS effect, count(*) AS cell_count
    FROM cells JOIN windows_{number - 1} USING (window_start_ms) GROUP BY 1),
windows_{number} AS (
    SELECT window_start_ms, {median} AS effect, count(*) AS cell_count
    FROM cells JOIN keys_{number} USING (user_id) GROUP BY 1)"""


LAG_KEY_WINDOW_EFFECTS_SQL = f"""
WITH {sql.COMPLETE_EVENTS},
cells AS (SELECT user_id, window_start_ms, {sql.percentile('clock_ms - time_ms', 50)} AS lag
          FROM counted GROUP BY 1, 2),
windows_0 AS (SELECT DISTINCT window_start_ms, 0 AS effect FROM cells), {','.join(map(_median_polish_iteration_sql, range(1, 6)))}
SELECT 'key' AS kind, user_id AS subject_id, effect AS effect_ms, cell_count FROM keys_5
UNION ALL SELECT 'window', * FROM windows_5"""
