"""Health metrics for topic partitions: offset gaps, load and replay ranges.

Rows with the same partition and offset are redeliveries of a single message.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from windowaudit.functions.time import MINUTE_MS, floor_to, integer_divide, window_start
from windowaudit.operators.joins import prefilter_by_keys
from windowaudit.operators.ordered import (
    with_running_aggregates,
    running_max,
    sum_in_ranges,
    block_id_for_value,
)
from windowaudit.operators.parse import parse_events, valid_messages
from windowaudit.operators.windows import KEY_WINDOW_COLS
from windowaudit.rules import DEFAULT_RULES, AuditRules
from windowaudit.storage import materialize

MESSAGE_ID_COLS = ["partition_id", "msg_offset"]
_WORD_BITS = 64


def published_events(messages: DataFrame) -> DataFrame:
    """Return the partition, offset, key and event time of each distinct valid message."""
    return (
        valid_messages(messages)
        .select(*MESSAGE_ID_COLS, "user_id", "time_ms")
        .distinct()
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the gaps between each partition's offsets, as ranges from ``first_missing`` to ``last_missing``.

    Each task packs its offsets into 64-bit bitmaps, which also deduplicates them. Only the bitmaps are shuffled, and
    only the boundaries of their contiguous runs are sorted.
    """
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        pmod("msg_offset", lit(_WORD_BITS)).cast("int"),
    )
    bitmaps = messages.groupBy(
        "partition_id", floor_to("msg_offset", _WORD_BITS).alias("base")
    ).agg(bit_or(bit).alias("bits"))

    def boundary_offsets(neighbour_bits):
        edge_bits = col("bits").bitwiseAND(bitwise_not(neighbour_bits))
        positions = F.filter(
            sequence(lit(0), lit(_WORD_BITS - 1)),
            lambda pos: bit_get(edge_bits, pos) == 1,
        )
        return transform(positions, lambda pos: col("base") + pos)

    full_run = array(
        struct(
            col("base").alias("first"), (col("base") + (_WORD_BITS - 1)).alias("last")
        )
    )
    partial_runs = arrays_zip(
        boundary_offsets(shiftleft("bits", 1)).alias("first"),
        boundary_offsets(shiftrightunsigned("bits", 1)).alias("last"),
    )
    runs = materialize(
        bitmaps.select(
            "partition_id",
            inline(when(col("bits") == -1, full_run).otherwise(partial_runs)),
        )
    )
    block = block_id_for_value(integer_divide("first", _WORD_BITS))
    runs = with_running_aggregates(
        runs,
        by=["partition_id"],
        order=["first"],
        block=block,
        before=running_max("last"),
    )
    return runs.filter(col("first") - 1 > col("before")).select(
        "partition_id",
        (col("before") + 1).alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - col("before") - 1).alias("missing_count"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the gaps from ``find_offset_gaps`` with the append times of the messages before and after each gap."""
    gaps = materialize(find_offset_gaps(messages))
    bounds = gaps.withColumn(
        "msg_offset", explode(array(col("first_missing") - 1, col("last_missing") + 1))
    )
    appended_ms = unix_millis("appended_at")
    is_before = col("msg_offset") < col("first_missing")
    return (
        prefilter_by_keys(
            messages.select(*MESSAGE_ID_COLS, "appended_at"), bounds, MESSAGE_ID_COLS
        )
        .distinct()
        .join(bounds, MESSAGE_ID_COLS)
        .groupBy(*gaps.columns)
        .agg(
            F.min(when(is_before, appended_ms)).alias("before_ms"),
            F.min(when(~is_before, appended_ms)).alias("after_ms"),
        )
    )


def partition_health(messages: DataFrame, period_ms: int = MINUTE_MS) -> DataFrame:
    """Report messages, redeliveries, invalid messages, bytes and load share per partition and append-time period."""
    deduplicated = (
        parse_events(messages)
        .groupBy(
            *MESSAGE_ID_COLS,
            floor_to(unix_millis("appended_at"), period_ms).alias("minute_ms"),
            col("error").isNotNull().alias("invalid"),
            zeroifnull(octet_length("payload")).cast("bigint").alias("bytes"),
        )
        .count()
    )
    period_total = F.sum("message_count").over(Window.partitionBy("minute_ms"))
    return (
        deduplicated.groupBy("partition_id", "minute_ms")
        .agg(
            count("*").alias("message_count"),
            F.sum(col("count") - 1).alias("redelivered"),
            count_if("invalid").alias("invalid_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("bytes").alias("max_bytes"),
        )
        .withColumn("load_share", col("message_count") / period_total)
    )


def replay_ranges(messages: DataFrame, rules: AuditRules = DEFAULT_RULES) -> DataFrame:
    """Return the offset range to replay per partition for each window in which a key has an unexpected count.

    ``scan_messages`` is the number of messages the replay would read. One very late message can make it far larger
    than the window's own message count.
    """
    window = window_start(rules.window_ms)
    events = published_events(messages).select(*MESSAGE_ID_COLS, "user_id", window)
    failed = (
        events.groupBy(*KEY_WINDOW_COLS)
        .count()
        .filter(col("count") != rules.expected)
        .select("window_start_ms")
    )
    # A semi join would be pushed below the aggregate, preventing the two sides from sharing one parse of the topic.
    ranges = materialize(
        events.groupBy("window_start_ms", "partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("window_messages"),
        )
        .join(failed.distinct(), "window_start_ms")
    )
    gaps = find_offset_gaps(messages).select(
        "partition_id", "first_missing", "missing_count"
    )
    gaps = materialize(gaps.toDF("partition_id", "value", "weight"))
    first = col("first_offset")
    last = col("last_offset")
    return sum_in_ranges(
        ranges, gaps, first, last, "absent", by=["partition_id"]
    ).select(*ranges.columns, (last - first + 1 - col("absent")).alias("scan_messages"))
