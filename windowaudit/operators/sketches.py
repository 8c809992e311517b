"""Cheaper, approximate alternatives to the exact audits. Each documents its error bounds."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from windowaudit.functions.time import HOUR_MS, MINUTE_MS, arrival_lag, floor_to
from windowaudit.operators.joins import is_broadcastable
from windowaudit.operators.reconcile import EVENT_COLS
from windowaudit.operators.windows import keyed_window_stats
from windowaudit.rules import DEFAULT_RULES, AuditRules

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_KLL_SKETCH_K = 4096
# Per-task heavy-hitter sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256
# A Bloom filter block has 8 words, and an event sets one bit in each. At 16 bits per event, the false positive rate
# is about 1 in 1,000.
_BLOOM_WORDS_PER_BLOCK = 8
_BLOOM_EVENTS_PER_BLOCK = 32


def key_sketch_agg() -> Column:
    """Aggregate ``user_id`` into a mergeable HyperLogLog sketch, whose size is bounded at any cardinality."""
    return hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)


def build_key_sketches(events: DataFrame) -> DataFrame:
    """Return the exact ``event_count`` and a HyperLogLog sketch of ``keys`` for each minute."""
    return events.groupBy(floor_to("time_ms", MINUTE_MS).alias("minute_ms")).agg(
        count("*").alias("event_count"), key_sketch_agg().alias("keys")
    )


def roll_up_key_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keys per minute, per hour and overall, using only the sketches."""
    level = (
        when(grouping("hour_ms") == 1, "total")
        .when(grouping("minute_ms") == 1, "hour")
        .otherwise("minute")
    )
    return (
        sketches.withColumn("hour_ms", floor_to("minute_ms", HOUR_MS))
        .rollup("hour_ms", "minute_ms")
        .agg(
            level.alias("level_name"),
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
        )
        .select(
            "level_name",
            coalesce("minute_ms", "hour_ms").alias("start_ms"),
            "event_count",
            "approx_keys",
        )
    )


def lag_quantiles(arrivals: DataFrame, percentiles: Mapping[str, int]) -> DataFrame:
    """Estimate arrival lag percentiles per source and arrival hour with a KLL sketch.

    Each estimate is an observed lag, with a rank error of about 0.1% or less.
    """
    hourly_sketches = (
        arrivals.filter(col("time_ms").isNotNull())
        .groupBy("source_id", floor_to("clock_ms", HOUR_MS).alias("hour_start_ms"))
        .agg(
            count("*").alias("event_count"),
            kll_sketch_agg_bigint(arrival_lag(), _KLL_SKETCH_K).alias("lags"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("lags", lit(p / 100))
        for name, p in percentiles.items()
    }
    return hourly_sketches.withColumns(estimates).drop("lags")


def find_heavy_hitters(
    events: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every key with at least ``share`` of the rows, and none with less than ``share - error``.

    Each task keeps a fixed-size frequent-items sketch, which avoids shuffling per-key counts. A sketch with M
    counters has an error of at most 3.5 / M of the rows, which is kept below half of ``error``.
    """
    if not 0 < error < share:
        raise ValueError(f"error must lie between 0 and share, got {error} and {share}")
    num_counters = lit(math.ceil(8 / error))
    max_candidates = lit(math.ceil(1 / (share - error)))
    partial_sketches = (
        events.filter(col("user_id").isNotNull())
        .groupBy((spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "user_id", num_counters).alias(
                "seen"
            ),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input returns no rows instead.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", "seen", num_counters).alias("seen"),
    )
    return (
        merged.select(
            "rows",
            inline(call_function("approx_top_k_estimate", "seen", max_candidates)),
        )
        .filter(col("count") >= col("rows") * (share - error / 2))
        .select(col("item").alias("user_id"), col("count").alias("approx_count"))
    )


def build_bloom_filter(events: DataFrame, capacity: int) -> DataFrame:
    """Build a blocked Bloom filter sized for about ``capacity`` events, at two bytes per event.

    The filter is a table with one row per block, so it is built, stored and probed in parallel at any size.
    """
    block_count = lit(capacity // _BLOOM_EVENTS_PER_BLOCK + 1).cast("bigint")
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()]
    return (
        events.groupBy(_bloom_block_id(block_count))
        .agg(*word_aggs)
        .withColumn("block_count", block_count)
    )


def find_events_not_in_filter(events: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the events that are definitely not in a ``build_bloom_filter`` filter, with their number of ``copies``."""
    size_row = bloom_filter.select("block_count").first()
    might_contain = reduce(
        and_,
        [col(word).bitwiseAND(mask) != 0 for word, mask in _bloom_bit_masks().items()],
    )

    def find_unmatched(df: DataFrame, blocks: DataFrame) -> DataFrame:
        probed = df.select(
            "*", _bloom_block_id(lit(size_row.block_count if size_row else 1))
        ).join(blocks, "block", "left")
        return probed.filter(~coalesce(might_contain, lit(False))).select(*df.columns)

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT_COLS).agg(count("*").alias("copies"))

    return (
        count_copies(find_unmatched(events, broadcast(bloom_filter)))
        if is_broadcastable(bloom_filter)
        else find_unmatched(count_copies(events), bloom_filter)
    )


def audit_key_sample(
    events: DataFrame, sample_modulus: int = 10, rules: AuditRules = DEFAULT_RULES
) -> DataFrame:
    """Run an exact audit on one in ``sample_modulus`` keys. Keys are sampled by hash, so runs are deterministic."""
    sampled_events = events.filter(pmod(xxhash64("user_id"), lit(sample_modulus)) == 0)
    return (
        keyed_window_stats(sampled_events, window_ms=rules.window_ms)
        .groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            count("*").alias("window_count"),
            count_if(col("event_count") != rules.expected).alias("bad_windows"),
        )
    )


def _bloom_block_id(block_count: Column) -> Column:
    return pmod(xxhash64(lit("block"), *EVENT_COLS), block_count).alias("block")


def _bloom_bit_masks() -> dict[str, Column]:
    """Return an event's single-bit mask for each word of its block."""
    digest = xxhash64(lit("bits"), *EVENT_COLS)
    one = lit(1).cast("bigint")
    return {
        f"word_{word}": call_function(
            "shiftleft", one, shiftright(digest, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_BLOOM_WORDS_PER_BLOCK)
    }
