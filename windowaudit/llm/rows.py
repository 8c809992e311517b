"""Join helpers shared by the operators. They avoid shuffling document text and mitigate skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from windowaudit.operators.joins import is_broadcastable
from windowaudit.session import session_settings, shuffle_partitions
from windowaudit.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HOT_GROUP_ROWS = 100
_MAX_HOT_GROUPS = 10_000
_TEXT_BATCH_BYTES = 2**22


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name), lit(""))


def extract_matches(pattern: str, text: Column) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, indexed by the lowest six bits of ``position``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize the output of a Python UDF over text, limiting its Arrow input batches to a few megabytes.

    Each batch is held twice in JVM off-heap memory and once in the Python worker, and Spark's default is far larger.
    """
    with session_settings(
        df.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_TEXT_BATCH_BYTES)},
    ):
        return materialize(df)


def without_ids(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``unwanted``, using a null-safe anti join."""
    return _filter_by_id(docs, unwanted, "left_anti")


def with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``wanted``, using a null-safe semi join."""
    return _filter_by_id(docs, wanted, "left_semi")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, and keep the row with the greatest text for each ``doc_id``.

    Only rows with duplicate IDs are grouped, so a table with unique IDs is not shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return without_ids(docs, duplicate_ids).union(
        with_ids(docs, duplicate_ids).groupBy("doc_id").agg(max_row).select("row.*")
    )


def join_group_summaries(
    df: DataFrame, summaries: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to per-group ``summaries``, whose ``members`` column holds each group's row count.

    Summaries of the largest groups, at most 10,000, are broadcast to avoid shuffling their rows into a single task.
    Every other group is small or has under a ten-thousandth of the rows, and uses a regular join.
    """
    summaries = materialize(summaries)
    join_keys = list(join_keys)
    hot_groups = (
        summaries.filter(col("members") >= _HOT_GROUP_ROWS)
        .orderBy(desc("members"), *join_keys)
        .limit(_MAX_HOT_GROUPS)
    )
    remaining_rows = df.join(broadcast(hot_groups), join_keys, "left_anti")
    return df.join(broadcast(hot_groups), join_keys).unionByName(
        remaining_rows.join(summaries, join_keys, how)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join a materialized ``df`` with potentially skewed keys to a lookup table whose rows are too wide to broadcast.

    The join key is salted with a ``lane`` column, and each lookup row is replicated only for the salts that need it.
    """
    salted_df = df.withColumn(
        "lane", pmod(xxhash64(spread_by), shuffle_partitions(df.sparkSession))
    )
    replicated_lookup = (
        salted_df.select(*join_keys, "lane").distinct().join(lookup, list(join_keys))
    )
    return salted_df.join(replicated_lookup, [*join_keys, "lane"]).drop("lane")


def find_duplicate_groups(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the groups with two or more rows, with their row count as ``members`` and the given aggregates."""
    return (
        df.groupBy(*group_keys)
        .agg(count("*").alias("members"), *aggregates)
        .filter("members > 1")
    )


def _filter_by_id(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, shuffling ``docs`` only if neither the ID list nor its bitmap can be broadcast."""
    ids = materialize(filter_df.select("doc_id"))
    id_condition = docs["doc_id"].eqNullSafe(ids["doc_id"])
    if is_broadcastable(ids):
        return docs.join(broadcast(ids), id_condition, how)
    if all(
        isinstance(df.schema["doc_id"].dataType, IntegralType) for df in (docs, ids)
    ):
        word_index, mask = _bitmap_position(ids["doc_id"])
        bitmap = materialize(
            ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )
        if is_broadcastable(bitmap):
            word_index, mask = _bitmap_position(docs["doc_id"])
            is_set = word_index.eqNullSafe(bitmap["word"]) & (
                bitmap["bits"].bitwiseAND(mask) != 0
            )
            return docs.join(broadcast(bitmap), is_set, how)
    return docs.join(ids, id_condition, how)


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the index of an ID's 64-bit bitmap word and its bit mask. A null ID maps to a separate, null index."""
    long_id = doc_id.cast("long")
    return shiftright(long_id, 6), bit_mask(zeroifnull(long_id))
