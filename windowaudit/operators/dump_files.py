"""Overlap detection between dump files and reconciliation against their source topic.

Files and topic partitions can be arbitrarily large, so both are scanned in blocks rather than in a single task.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    left,
    length,
    lit,
    md5,
    pmod,
    row_number,
    shiftright,
    split,
    stack,
    struct,
    when,
    xxhash64,
)

from windowaudit.operators.joins import broadcast_if_small
from windowaudit.operators.offsets import MESSAGE_ID_COLS
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    running_sum,
    block_id_for_value,
)
from windowaudit.operators.parse import coerce_events, valid_lines
from windowaudit.storage import materialize

_EVENT_COLUMNS = ["user_id", "time_ms"]

# Three polynomial hashes, each defined by a prime modulus below 2^31 and a base, for 93 bits in total.
_HASH_PARAMS = {
    "a": (2_147_483_647, 48_271),
    "b": (2_147_483_563, 40_014),
    "c": (2_147_483_399, 40_692),
}
_DIGIT_BITS, _DIGITS = 8, 4

# Sort order for ties on the same offset: range start, then message, then range end.
_START, _MESSAGE, _END = range(3)


def find_file_overlaps(lines: DataFrame) -> DataFrame:
    """Find files whose first lines duplicate the last lines of the previous file, in file name order.

    Returns ``file_name, previous_file, overlap_lines, completes_line, skip_lines, skip_through_line``. The previous
    file's last line may be truncated; the line that completes it is part of the overlap, but is not skipped.

    Each line matching that last line ends a candidate overlap. The rolling hash of the lines before it is compared
    with the hash of the same number of lines before the previous file's last line, so even files of identical lines
    cost only one comparison per line.
    """
    files = broadcast_if_small(materialize(_with_previous_file(lines)))
    hashed = materialize(_with_prefix_hashes(lines, files))
    position = col("position")
    is_last = col("position") == col("line_count") - 1
    file_hashes = hashed.filter(is_last).select(
        "file_name", *[col(name).alias(f"total_{name}") for name in _HASH_PARAMS]
    )
    suffixes = hashed.join(broadcast_if_small(file_hashes), "file_name").select(
        col("file_name").alias("previous_file"),
        (col("line_count") - 1 - position).alias("position"),
        position.alias("shift"),
        *[
            (col(f"total_{name}") - col(name)).alias(f"tail_{name}")
            for name in _HASH_PARAMS
        ],
    )
    hash_matches = [
        col(name) % prime * _hash_base_power(name, col("shift")) % prime
        == col(f"tail_{name}") % prime
        for name, (prime, _) in _HASH_PARAMS.items()
    ]
    overlaps = (
        hashed.filter("completes IS NOT NULL")
        .join(suffixes, ["previous_file", "position"])
        .filter(reduce(and_, hash_matches))
    )
    longest_overlap = F.max(
        struct("position", "completes", "line_no", "line_before")
    ).alias("end")
    return (
        overlaps.groupBy("file_name", "previous_file")
        .agg(longest_overlap)
        .select("file_name", "previous_file", "end.*")
        .select(
            "file_name",
            "previous_file",
            (position + 1).alias("overlap_lines"),
            col("completes").alias("completes_line"),
            when(col("completes"), position)
            .otherwise(position + 1)
            .alias("skip_lines"),
            when(col("completes"), col("line_before"))
            .otherwise(col("line_no"))
            .alias("skip_through_line"),
        )
    )


def find_lines_to_skip(lines: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``file_name, line_no`` of duplicate lines, given the materialized result of ``find_file_overlaps``."""
    cutoffs = broadcast_if_small(overlaps.select("file_name", "skip_through_line"))
    return (
        lines.join(cutoffs, "file_name")
        .filter("line_no <= skip_through_line")
        .select("file_name", "line_no")
    )


def build_offset_manifest(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """List each file's partition and offset range, plus the gaps that no file covers (with a null ``file_name``).

    Returns ``file_name, partition_id, first_offset, last_offset, traced_lines, message_count``. A line is matched to a
    message if exactly one has its key and event time. Each file is assigned the partition with the most matched lines.
    """
    messages = materialize(
        coerce_events(messages, "payload")
        .select(*MESSAGE_ID_COLS, *_EVENT_COLUMNS)
        .distinct()
    )
    ranges = materialize(_find_file_offset_ranges(lines, messages))
    boundaries = stack(
        lit(2), lit(_START), col("first_offset"), lit(_END), col("last_offset")
    )
    sweep_points = ranges.select(
        "*", boundaries.alias("kind", "msg_offset")
    ).unionByName(
        messages.select(*MESSAGE_ID_COLS, lit(_MESSAGE).alias("kind")),
        allowMissingColumns=True,
    )
    is_message = col("kind") == _MESSAGE
    running_stats = with_running_aggregates(
        sweep_points,
        by=["partition_id"],
        order=["msg_offset", "kind"],
        block=block_id_for_value("msg_offset"),
        messages_before=running_sum(is_message.cast("int")),
        reach=running_max("last_offset"),
    )
    # Every range contains a message, so uncovered messages share a gap if and only if the same range precedes them.
    is_uncovered = col("reach").isNull() | (col("reach") < col("msg_offset"))
    cumulative_count = col("messages_before") + is_message.cast("int")
    manifest = (
        running_stats.filter(~is_message | is_uncovered)
        .groupBy(
            "file_name", "partition_id", when(is_message, col("reach")).alias("run")
        )
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("traced_lines").alias("traced_lines"),
            (F.max(cumulative_count) - F.min("messages_before")).alias("message_count"),
        )
    )
    unmatched_files = (
        lines.select("file_name").distinct().join(ranges, "file_name", "left_anti")
    )
    return (
        manifest.drop("run")
        .unionByName(unmatched_files, allowMissingColumns=True)
        .fillna(0, ["traced_lines"])
    )


def _find_file_offset_ranges(lines: DataFrame, messages: DataFrame) -> DataFrame:
    message_id_aggs = [F.min(name).alias(name) for name in MESSAGE_ID_COLS]
    event_offsets = messages.groupBy(*_EVENT_COLUMNS).agg(
        count("*").alias("copies"), *message_id_aggs
    )
    candidate_ranges = (
        valid_lines(lines)
        .groupBy("file_name", *_EVENT_COLUMNS)
        .count()
        .join(event_offsets.filter("copies = 1"), _EVENT_COLUMNS)
        .groupBy("file_name", "partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum("count").alias("traced_lines"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("file_name").orderBy(desc("traced_lines"), "partition_id")
    )
    return candidate_ranges.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _with_previous_file(lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count``, ``previous_file``, and the length and MD5 of the previous file's last line."""
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("line_count"), F.max("line_no").alias("line_no")
    )
    last_lines = lines.join(
        broadcast_if_small(materialize(file_stats)), ["file_name", "line_no"]
    )
    text = col("line_text")
    cols_to_lag = {
        "previous_file": col("file_name"),
        "cut_length": length(text),
        "cut_digest": md5(text),
    }
    # An unpartitioned window is safe here because there is only one small row per file.
    lagged_cols = [
        lag(name).over(Window.orderBy("file_name")).alias(name) for name in cols_to_lag
    ]
    return last_lines.withColumns(cols_to_lag).select(
        "file_name", "line_count", *lagged_cols
    )


def _with_prefix_hashes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each line's zero-based ``position`` and the prefix hashes of the lines before it.

    ``completes`` is false if the line equals the previous file's last line, true if it extends it, and otherwise null.
    """
    text = col("line_text")
    prefix_length = col("cut_length")
    matches_last_line = (md5(left(text, prefix_length)) == col("cut_digest")) & (
        (prefix_length > 0) | (text == "")
    )
    hashed = lines.join(files, "file_name").select(
        "file_name",
        "previous_file",
        "line_count",
        "line_no",
        when(matches_last_line, length(text) > prefix_length).alias("completes"),
        *[
            pmod(xxhash64(lit(name), text), prime).alias(f"own_{name}")
            for name, (prime, _) in _HASH_PARAMS.items()
        ],
    )
    window_args = {
        "by": ["file_name"],
        "order": ["line_no"],
        "block": block_id_for_value("line_no"),
    }
    numbered = with_running_aggregates(
        hashed,
        **window_args,
        position=running_sum(lit(1)),
        line_before=running_max("line_no"),
    )
    terms = {
        f"own_{name}": col(f"own_{name}")
        * _hash_base_power(name, col("position"))
        % prime
        for name, (prime, _) in _HASH_PARAMS.items()
    }
    prefix_sums = {name: running_sum(f"own_{name}") for name in _HASH_PARAMS}
    return with_running_aggregates(
        materialize(numbered.withColumns(terms)), **window_args, **prefix_sums
    ).drop(*terms)


def _hash_base_power(hash_name: str, exponent: Column) -> Column:
    """Compute a hash's ``base ** exponent % prime`` for an exponent below 2^32, using one table lookup per byte."""
    prime, base = _HASH_PARAMS[hash_name]

    def lookup_factor(byte_index: int) -> Column:
        shift = _DIGIT_BITS * byte_index
        radix = 2**_DIGIT_BITS
        table = split(
            lit(
                " ".join(
                    str(pow(base, digit << shift, prime)) for digit in range(radix)
                )
            ),
            " ",
        )
        return table.cast("array<bigint>")[
            (shiftright(exponent, shift) % radix).cast("int")
        ]

    return reduce(
        lambda acc, factor: acc * factor % prime, map(lookup_factor, range(_DIGITS))
    )
