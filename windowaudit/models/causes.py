"""Root cause classification for count violations, trained on operator-provided labels."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from windowaudit import storage
from windowaudit.functions.columns import sum_if
from windowaudit.functions.time import floor_to, integer_divide
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.rules import DEFAULT_RULES, AuditRules

FEATURES = [
    "event_count",
    "repeats",
    "least_lag_ms",
    "most_lag_ms",
    "first_offset_ms",
    "last_offset_ms",
    "previous_count",
    "next_count",
    "nearby_count",
    "nearby_least_lag_ms",
    "timeless_rows",
    "under_share",
    "over_share",
    "keyless_share",
]
_LABELS_PER_TASK = 100_000


def build_violation_features(
    arrivals: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Build ``FEATURES`` for each violation from its own stats, the key's nearby windows and window-level stats."""
    stats = storage.materialize(_aggregate_key_windows(arrivals, rules.window_ms))
    count = col("event_count")
    has_key = col("user_id").isNotNull()
    window_features = stats.groupBy("window_start_ms").agg(
        (count_if(has_key & (count < rules.expected)) / F.count("*")).alias(
            "under_share"
        ),
        (count_if(has_key & (count > rules.expected)) / F.count("*")).alias(
            "over_share"
        ),
        (sum_if(~has_key, count) / F.count("*")).alias("keyless_share"),
    )

    def range_frame(start: int, end: int):
        return (
            Window.partitionBy("user_id").orderBy("window_no").rangeBetween(start, end)
        )

    neighbour_features = {
        "previous_count": zeroifnull(F.sum(count).over(range_frame(-1, -1))),
        "next_count": zeroifnull(F.sum(count).over(range_frame(1, 1))),
        "nearby_count": F.sum(count).over(range_frame(-2, 2)),
        "nearby_least_lag_ms": F.min("least_lag_ms").over(range_frame(-2, 2)),
        "timeless_rows": F.sum("timeless").over(range_frame(0, 1)),
    }
    return (
        stats.filter(has_key)
        .withColumn("window_no", integer_divide("window_start_ms", rules.window_ms))
        .withColumns(neighbour_features)
        .filter((count > 0) & (count != rules.expected))
        .join(
            broadcast_if_small(storage.checkpoint(window_features)), "window_start_ms"
        )
        .select(*KEY_WINDOW_COLS, *FEATURES)
    )


@dataclass(frozen=True)
class CauseModel:
    """A random forest classifier and its class labels. ``forest`` is None if there are fewer than two causes."""

    causes: list[str]
    forest: RandomForestClassificationModel | None = None

    @classmethod
    def fit(cls, features: DataFrame, labels: DataFrame, seed: int = 0) -> "CauseModel":
        """Train on labels that have a cause and match a violation, including duplicate and conflicting labels."""
        training_data = storage.materialize(_join_labels(features, labels))
        class_counts = dict(training_data.groupBy("cause").count().collect())
        causes = sorted(class_counts)
        if len(causes) < 2:
            return cls(causes)
        # Partition and sort deterministically so the model depends only on the data, not on the upstream plan.
        num_partitions = sum(class_counts.values()) // _LABELS_PER_TASK + 1
        training_data = training_data.repartition(
            num_partitions, "label_id"
        ).sortWithinPartitions("label_id")
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(causes)}}
        label = (
            (array_position(lit(causes), col("cause")) - 1)
            .cast("double")
            .alias("label", metadata=metadata)
        )
        classifier = RandomForestClassifier(
            numTrees=20, maxDepth=7, featureSubsetStrategy="0.5", seed=seed
        )
        return cls(
            causes,
            classifier.fit(_assemble_features(training_data).select("features", label)),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CauseModel":
        causes = json.loads(storage.read_text(spark, f"{model_dir}/causes.json"))
        return cls(
            causes,
            (
                RandomForestClassificationModel.load(f"{model_dir}/forest")
                if len(causes) > 1
                else None
            ),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        if self.forest:
            self.forest.write().overwrite().save(f"{model_dir}/forest")
        storage.write_text(spark, f"{model_dir}/causes.json", json.dumps(self.causes))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each violation with its ``predicted_cause`` and that class's probability as ``confidence``."""
        if self.forest:
            scored = self.forest.transform(_assemble_features(features))
            cause = get(lit(self.causes), col("prediction").cast("int"))
            confidence = least(array_max(vector_to_array("probability")), lit(1.0))
        else:
            scored = features
            cause = lit(self.causes[0] if self.causes else None).cast("string")
            confidence = when(cause.isNotNull(), 1.0)
        return scored.select(
            *KEY_WINDOW_COLS,
            "event_count",
            cause.alias("predicted_cause"),
            confidence.alias("confidence"),
        )


def accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of ``labels`` that match a violation and the fraction predicted correctly."""
    is_correct = col("cause").eqNullSafe(col("predicted_cause")).cast("double")
    return _join_labels(predictions, labels).agg(
        F.count("*").alias("labels"), avg(is_correct).alias("accuracy")
    )


def _aggregate_key_windows(arrivals: DataFrame, window_ms: int) -> DataFrame:
    """Aggregate by key and window, including the null key. Rows with no event time are windowed by arrival time."""
    lag = col("clock_ms").cast("double") - col("time_ms")
    offset = pmod("time_ms", lit(window_ms))
    has_event_time = col("time_ms").isNotNull()
    window = floor_to(coalesce("time_ms", "clock_ms"), window_ms).alias(
        "window_start_ms"
    )
    return (
        arrivals.groupBy("user_id", window, "time_ms")
        .agg(F.count("*").alias("copies"), F.min(lag).alias("lag_ms"))
        .groupBy(*KEY_WINDOW_COLS)
        .agg(
            sum_if(has_event_time, "copies").alias("event_count"),
            sum_if(has_event_time, col("copies") - 1).alias("repeats"),
            sum_if(~has_event_time, "copies").alias("timeless"),
            F.min("lag_ms").alias("least_lag_ms"),
            F.max("lag_ms").alias("most_lag_ms"),
            F.min(offset).alias("first_offset_ms"),
            F.max(offset).alias("last_offset_ms"),
        )
    )


def _join_labels(violations: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(col("cause").isNotNull()).select(
        "label_id", *KEY_WINDOW_COLS, "cause"
    )
    return violations.join(valid_labels, KEY_WINDOW_COLS)


def _assemble_features(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
