"""Deduplicate cumulative chat logs and render the remaining conversations as training text.

A service that logs the full history on every request stores each conversation many times, each copy a prefix of
the next. A rolling hash identifies every prefix, and an anti-join removes conversations whose full hash matches a
proper prefix of another. Turns are compared by position, role and text, not by turn number.

Edge cases: rows with a null ``conv_id`` belong to no conversation and are dropped. A null role becomes ``unknown``,
null text becomes empty, and a null turn number sorts first. Rows are deduplicated after this normalization; distinct
rows with the same turn number are all kept, ordered by digest. Among identical conversations, the smallest ``conv_id``
is kept. Empty input gives an empty result, and other columns are never read.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    greatest,
    length,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from windowaudit.functions.columns import ColumnOrName
from windowaudit.llm.rows import text_or_empty
from windowaudit.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    running_sum,
)
from windowaudit.storage import materialize


class ChatTemplate(NamedTuple):
    """Delimiters around a turn's role and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"


CHATML = ChatTemplate()


def deduplicate_and_render(
    turns_df: DataFrame, template: ChatTemplate = CHATML, part_turns: int = 4096
) -> DataFrame:
    """Render each distinct conversation in ``conv_id, turn, role, text`` that is not a proper prefix of another.

    Returns ``conv_id, part, n_turns, copies, text``. ``n_turns`` is the length of the full conversation and
    ``copies`` is the number of identical logged conversations. Part ``p`` starts at turn number ``p * part_turns``,
    so only unusually long conversations span multiple rows, and no task has to collect more than one part per group.
    """
    turns_df = _clean_turns(turns_df, part_turns)
    prefixes_df = materialize(_compute_prefix_hashes(turns_df))
    maximal_parts_df = (
        prefixes_df.select("conv_id", "part")
        .distinct()
        .join(_find_maximal_conversations(prefixes_df), "conv_id")
    )
    sorted_turns = sort_array(collect_set(struct("turn", "digest", "role", "text")))

    def render_turn(turn: Column) -> Column:
        before_role, before_text, after_text = map(lit, template)
        return concat(before_role, turn["role"], before_text, turn["text"], after_text)

    return (
        turns_df.join(maximal_parts_df, ["conv_id", "part"])
        .groupBy("conv_id", "part", "n_turns", "copies")
        .agg(array_join(transform(sorted_turns, render_turn), "").alias("text"))
    )


def _clean_turns(turns_df: DataFrame, part_turns: int) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = text_or_empty()
    return turns_df.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        call_function("div", greatest("turn", lit(0)), lit(part_turns)).alias("part"),
        role.alias("role"),
        text.alias("text"),
        unhex(md5(concat_ws(":", length(role), role, text))).alias("digest"),
    )


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Compute 128-bit hashes of each turn (``own_a``, ``own_b``) and of the ``n_turns`` preceding it (``a``, ``b``).

    A turn's hash includes its position, and a prefix hash is the XOR of its turn hashes. The result is therefore
    order-sensitive, but can be computed for each part separately and then combined.
    """
    window_kwargs = {"by": ["conv_id"], "order": ["turn", "digest"], "block": "part"}
    distinct_df = materialize(
        turns_df.select("conv_id", "part", "turn", "digest").distinct()
    )
    turn_hashes_df = with_running_aggregates(
        distinct_df, **window_kwargs, n_turns=running_sum(lit(1))
    ).withColumns(
        {f"own_{salt}": xxhash64(lit(salt), "n_turns", "digest") for salt in "ab"}
    )
    running_xors = {
        salt: RunningAggregate(f"own_{salt}", bit_xor, _null_safe_xor) for salt in "ab"
    }
    return with_running_aggregates(
        materialize(turn_hashes_df), **window_kwargs, **running_xors
    ).drop("turn", "digest")


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Return one row per distinct conversation that is not a proper prefix of another.

    Both sides of the anti-join are aggregated first to avoid skew from very common prefixes or conversations.
    """
    join_keys = ["n_turns", "a", "b"]
    conv_hashes_df = prefixes_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        bit_xor("own_a").alias("a"),
        bit_xor("own_b").alias("b"),
    )
    distinct_df = conv_hashes_df.groupBy(*join_keys).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return distinct_df.join(
        prefixes_df.select(*join_keys).distinct(), join_keys, "left_anti"
    ).select("conv_id", "n_turns", "copies")


def _null_safe_xor(left: ColumnOrName, right: ColumnOrName) -> Column:
    return zeroifnull(left).bitwiseXOR(zeroifnull(right))
