"""Score documents for toxicity with a convolutional classifier, and reject them using per-language thresholds.

The model is trained on a bounded sample of labelled documents and then broadcast. It scores the full text without
truncation and uses no other features. Thresholds are calibrated on all labelled documents.

Edge cases: null text is treated as empty, and scores like any text without predictive words. Null labels are ignored,
and a document with several labels is toxic if any is positive. A null language is treated as a separate language. A
score equal to the threshold is rejected. Every row gets its own score, regardless of ``doc_id``. Without labels nothing
is rejected. Empty input produces an empty result, and other columns are never read.
"""

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
)

from windowaudit.llm.batches import slice_batches, releasing_memory
from windowaudit.llm.rows import (
    materialize_in_small_batches,
    text_or_empty,
    without_ids,
)
from windowaudit.llm.text_cnn import CnnSettings, TextCnn
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.storage import materialize

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Training limits and threshold calibration settings.

    Attributes:
        sample_rows: maximum number of labelled documents in the training sample.
        sample_bytes: maximum total text size of the sample. A single task holds the whole sample during training.
        default_threshold: fallback for languages with too few labels. Calibration ties are broken toward this value.
        min_examples: minimum labelled documents per class for a language to get its own threshold.
        network: the CNN's architecture and training hyperparameters.
    """

    sample_rows: int = 8_000
    sample_bytes: int = 2**25
    default_threshold: float = 0.3
    min_examples: int = 20
    network: CnnSettings = CnnSettings()


DEFAULT_TOXICITY = ToxicitySettings()


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> DataFrame:
    """Return ``doc_id, score, threshold, rejected`` for each row of ``docs`` (``doc_id, text, lang``).

    ``threshold`` depends on the row's language. ``labels`` (``doc_id, toxic``) must contain only training labels.
    """
    toxic = F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    labels = materialize(labels.groupBy("doc_id").agg(toxic).dropna())
    model_bytes = fit_classifier(
        select_training_sample(docs, labels, settings), settings.network
    )
    scores = materialize_in_small_batches(score_texts(docs, model_bytes))
    thresholds = broadcast_if_small(
        materialize(calibrate_thresholds(scores.join(labels, "doc_id"), settings))
    )
    threshold = coalesce("threshold", lit(settings.default_threshold))
    return scores.join(
        thresholds, scores["lang"].eqNullSafe(thresholds["lang"]), "left"
    ).select(
        "doc_id",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> DataFrame:
    """Drop rejected rows from ``docs``, along with any rows that share their ``doc_id``. All columns are preserved."""
    return without_ids(
        docs, classify_toxicity(docs, labels, settings).filter("rejected")
    )


def select_training_sample(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> DataFrame:
    """Sample labelled documents deterministically by lowest id hash, deduplicated by text and label."""
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(
        settings.sample_rows
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = materialize(
        texts.select("text", "toxic")
        .distinct()
        .withColumn("draw", xxhash64("text", "toxic"))
    )
    sizes = (
        sample.select("draw", octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(settings.sample_rows)
    )
    cumulative_sizes = sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("draw"))
    )
    within_byte_limit = cumulative_sizes.filter(
        col("so_far") <= settings.sample_bytes
    ).select("draw")
    return sample.join(broadcast(within_byte_limit), "draw")


def fit_classifier(sample: DataFrame, settings: CnnSettings) -> bytes:
    """Fit the model on the output of ``select_training_sample`` and return its weights in NumPy's ``.npz`` format."""

    @releasing_memory
    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = list(slice_batches(batches))
        buffer = io.BytesIO()
        labels = np.array(
            [label for batch in slices for label in batch["toxic"].to_pylist()], int
        )
        np.savez_compressed(
            buffer,
            **vars(TextCnn.fit([batch["text"] for batch in slices], labels, settings)),
        )
        yield pa.record_batch({"model": [buffer.getvalue()]})

    # Always add the empty text as a negative example, so the task runs even if nothing is labelled.
    empty_example = sample.sparkSession.sql("SELECT 0L AS draw, '' AS text, 0 AS toxic")
    sorted_sample = (
        sample.unionByName(empty_example).repartition(1).sortWithinPartitions("draw")
    )
    return bytes(
        sorted_sample.mapInArrow(fit_partition, "model binary").collect()[0].model
    )


def score_texts(docs: DataFrame, model_bytes: bytes) -> DataFrame:
    """Score each document without a shuffle, returning ``doc_id, lang, score``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    @releasing_memory
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = TextCnn(**np.load(io.BytesIO(broadcast_model.value)))
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "score", pa.array(model.score(batch["text"]))
            )

    texts = docs.select(col("doc_id").cast("long"), col("lang").cast("string"), "text")
    return texts.mapInArrow(score_partition, "doc_id long, lang string, score double")


def calibrate_thresholds(
    labelled_scores: DataFrame, settings: ToxicitySettings = DEFAULT_TOXICITY
) -> DataFrame:
    """Return ``lang, threshold``, maximising F1 on the ``lang, score, toxic`` rows in threshold steps of 0.01.

    Scores are pre-aggregated into a histogram within each task, so a dominant language does not cause skew.
    """
    histogram = labelled_scores.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(F.sum("toxic").alias("toxic"), count("*").alias("rows"))
    meets_threshold = col("bin") >= col("step")
    threshold_counts = (
        histogram.withColumn(
            "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.sum(when(meets_threshold, col("toxic")).otherwise(0)).alias("caught"),
            F.sum(when(meets_threshold, col("rows")).otherwise(0)).alias("rejected"),
            F.sum("toxic").alias("toxic"),
            F.sum(col("rows") - col("toxic")).alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(settings.min_examples, 1))
    )
    f1 = 2 * col("caught") / (col("toxic") + col("rejected"))
    best = max_by(
        "threshold",
        struct(f1, -F.abs(col("threshold") - settings.default_threshold), "threshold"),
    )
    return threshold_counts.groupBy("lang").agg(best.alias("threshold"))
