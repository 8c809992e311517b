"""Unsupervised clustering of keys by delivery behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from windowaudit.functions.time import window_start
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import materialize

FEATURES = ["under_share", "over_share", "slow_share"]


def compute_key_behaviour(
    events: DataFrame, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each key's fraction of windows under and over the expected count, and of rows lagging past the delay."""
    exceeds_delay = col("clock_ms") - rules.delay_ms > col("time_ms")
    return (
        events.groupBy("user_id", window_start(rules.window_ms))
        .agg(count("*").alias("rows"), count_if(exceeds_delay).alias("slow_rows"))
        .groupBy("user_id")
        .agg(
            (count_if(col("rows") < rules.expected) / count("*")).alias("under_share"),
            (count_if(col("rows") > rules.expected) / count("*")).alias("over_share"),
            (F.sum("slow_rows") / F.sum("rows")).alias("slow_share"),
        )
    )


def cluster_keys(
    behaviour: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the unscaled features.

    Most keys have identical features, so the model is fitted on the distinct feature vectors, weighted by key count.
    """
    behaviour = materialize(behaviour)
    distinct_features = materialize(
        behaviour.groupBy(*FEATURES).agg(count("*").alias("keys"))
    )
    num_clusters = min(num_clusters, distinct_features.count())
    if num_clusters < 2:
        return behaviour.withColumn("cluster_no", lit(0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="keys",
        predictionCol="cluster_no",
        maxIter=100,
        tol=1e-5,
    )
    return (
        k_means.fit(assembler.transform(distinct_features))
        .transform(assembler.transform(behaviour))
        .drop("features")
    )
