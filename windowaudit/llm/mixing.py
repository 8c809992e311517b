"""Mix sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order, repeated if the source is too small for its target. A
document's virtual finish time is the cumulative word count of its queue up to and including it, divided by the
source's share. Ordering documents by finish time keeps *every prefix* of the mix near the target weights, so the mix
can simply be truncated at the budget.

Edge cases: a null text has size 0. A null source is treated as a separate source. A source with no words or no
positive weight has target 0 and contributes nothing. Rows with the same ``doc_id`` and ``source``, including nulls,
are scheduled as one document with their combined size. Ties in finish time are broken by source sort order. An empty
input produces an empty mix, and other columns are never read.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from windowaudit.llm.rows import WORD_PATTERN, text_or_empty
from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.ordered import with_running_aggregates, running_sum
from windowaudit.session import shuffle_partitions
from windowaudit.storage import materialize

_RANGES_PER_PARTITION = 8


class MixPlan(NamedTuple):
    """The sampling plan for a mix. Neither DataFrame contains document text.

    Attributes:
        documents: ``doc_id, source, size, source_size, target``, one row per document.
        schedule: ``position, start, doc_id, source, epoch, size, finish``, one row per use of a document. ``start``
            is its word offset in the mix.
    """

    documents: DataFrame
    schedule: DataFrame


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in weight_cycle])[rank % len(weight_cycle)]
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, given a table of ``source, weight``.

    No document is used more than ``max_epochs`` times; a source's shortfall is redistributed among the others by
    weight. Each source ends within one document of its target, and the plan does not depend on partitioning.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError("max_epochs must be at least 1 and budget_share at least 0")
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN))
    doc_sizes = materialize(
        docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    targets = broadcast_if_small(
        materialize(
            _compute_source_targets(doc_sizes, weights, budget_share, max_epochs)
        )
    )
    documents = _null_safe_join(doc_sizes, targets, "source")
    num_ranges = _RANGES_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    queued_docs = materialize(
        _with_finish_times(documents, max_epochs, seed, num_ranges)
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        _schedule_within_budget(queued_docs, num_ranges),
    )


def summarize_document_usage(plan: MixPlan) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, uses, source`` per document. ``taken`` includes repeats."""
    usage_counts = plan.schedule.groupBy("doc_id", "source").agg(
        count("*").alias("uses")
    )
    uses = zeroifnull("uses")
    return _null_safe_join(
        plan.documents, usage_counts, "doc_id", "source", how="left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (uses * col("size")).alias("taken"),
        uses.alias("uses"),
        "source",
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, once per use, globally sorted by position in the mix."""
    packed_docs = docs.select("doc_id", "source", struct("*").alias("row"))
    schedule = plan.schedule.select("doc_id", "source", "position")
    return (
        _null_safe_join(packed_docs, schedule, "doc_id", "source")
        .orderBy("position")
        .select("row.*")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``level * weight`` words, capped at its capacity.

    If exactly the sources preceding a given one were saturated, the level would be the remaining budget divided by
    the remaining weight. The actual level is the maximum of these values. The windows only process one row per source.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * max_epochs
    sources = _null_safe_join(
        source_sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        "source",
        how="left",
    )
    source_order = asc_nulls_last("source")
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), source_order
    )
    saturated_capacity = zeroifnull(
        F.sum(capacity).over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        sources.withColumn(
            "budget", F.sum("source_size").over(global_window) * float(budget_share)
        )
        .withColumn(
            "level", try_divide(col("budget") - saturated_capacity, remaining_weight)
        )
        .select(
            "source",
            "source_size",
            "budget",
            row_number().over(Window.orderBy(source_order)).alias("queue"),
            least(
                capacity.cast("double"),
                zeroifnull(F.max("level").over(global_window)) * weight,
            ).alias("target"),
        )
    )


def _with_finish_times(
    documents: DataFrame, max_epochs: int, seed: int, num_ranges: int
) -> DataFrame:
    """Compute finish times for uses that start before their source's target is met. Sum by hash range to avoid skew."""
    num_epochs = least(ceil(try_divide("target", "source_size")), lit(max_epochs)).cast(
        "int"
    )
    doc_epochs = (
        documents.filter("target > 0")
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    block = shiftright("draw", 64 - num_ranges.bit_length())
    queued_docs = with_running_aggregates(
        doc_epochs,
        by=["queue", "epoch"],
        order=["draw", "doc_id"],
        block=block,
        ahead=running_sum("size"),
    )
    start_offset = col("epoch") * col("source_size") + col("ahead")
    finish_time = (start_offset + col("size")) / (col("target") / col("budget"))
    return queued_docs.filter(start_offset < col("target")).select(
        "doc_id",
        "source",
        "queue",
        "epoch",
        "draw",
        "size",
        "budget",
        finish_time.alias("finish"),
    )


def _schedule_within_budget(queued_docs: DataFrame, num_ranges: int) -> DataFrame:
    """Order by finish time and truncate at the budget. Equal ranges of virtual time contain equal word counts."""
    block = floor(least(col("finish") / col("budget"), lit(1.0)) * num_ranges)
    order_cols = ["finish", "queue", "epoch", "draw", "doc_id"]
    schedule = with_running_aggregates(
        queued_docs,
        order=order_cols,
        block=block,
        position=running_sum(lit(1)),
        start=running_sum("size"),
    )
    return schedule.filter("start < budget").select(
        "position", "start", "doc_id", "source", "epoch", "size", "finish"
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality."""
    key_aliases = {key: f"right_{key}" for key in join_keys}
    conditions: list[Column] = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
