"""Detect benchmark contamination in documents, including copies with altered numbers, names and units.

Documents and benchmark items are normalized to *templates*: text is case-folded, punctuation is removed, and every
number, name and unit is replaced with a typed placeholder (a *slot*). Sliding windows over the templates are joined
by hash, both token by token and with each run of names or numbers collapsed into one slot. Hits whose document
offsets differ by less than the item length are chained into an alignment, so insertions and deletions do not split a
match. An alignment is a leak if it is long enough and its slots are consistent: a value repeated in the item maps to
document values that share at least one token, and two distinct item names never map to the same value. If the full
chain is not a leak, the hits at a single offset can still qualify.

Names are detected by capitalization, so both sides also get a template without name slots, which matches copies
regardless of case.

Windows made up almost entirely of slots, and items shorter than a window, are too generic to match as templates. They
are joined on their case-folded tokens, so a verbatim copy is always detected, even if the item is one common word.

Edge cases: null texts, and texts without a letter or a digit 0-9, have no tokens and match nothing. Rows with the same
``doc_id``, including null, get the same result; different items with the same ``item_id`` are matched separately. An
empty benchmark flags nothing, and other columns are never read.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from windowaudit.llm.rows import (
    bit_mask,
    salted_join,
    extract_matches,
    text_or_empty,
    without_ids,
)
from windowaudit.operators.joins import is_broadcastable
from windowaudit.storage import materialize

# Scripts written without spaces between words: South-East Asian, then Chinese and Japanese.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{1B7F}\x{A980}-\x{AADF}"
    r"\x{2E80}-\x{A4CF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# A word, a letter of an unspaced script, a number with its separators, or a currency or percent sign.
_TOKEN_PATTERN = (
    rf"[a-z[\p{{L}}&&[^{_UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]*+"
    r"|\p{L}\p{M}*+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%](?:(?<=[0-9].)|(?=[0-9]))"
)
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"
_BLOOM_BITS_PER_WINDOW = 4
_DOC_ITEM_KEYS = ["doc_id", "version", "item_id", "item_version"]

# Units of length, mass, volume, time, currency and percentage. Spelled-out units also match with a plural "s".
_UNIT_SYMBOLS = "mm cm m km ft feet inches mph mg g kg lb lbs oz ml sec min hr hrs usd eur $ € £ ¥ % percent"
_UNIT_WORDS = (
    "millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch foot yard mile "
    "gram kilogram ounce pound ton tonne milliliter liter millilitre litre pint gallon "
    "second minute hour day week month year cent dollar euro yen degree"
)
UNITS = (
    *_UNIT_SYMBOLS.split(),
    *(word + suffix for word in _UNIT_WORDS.split() for suffix in ("", "s")),
)


@dataclass(frozen=True)
class LeakRules:
    """Configuration for leak detection.

    Attributes:
        window: Window size in template tokens. A leak must also have this many unchanged tokens, or all tokens of a
            shorter item.
        window_words: Minimum non-slot tokens for a window to match as a template, so that a list of names or numbers
            only matches verbatim.
        min_tokens: Minimum tokens an alignment must cover, unless it covers all of the item's matchable tokens.
        units: Lowercase tokens to treat as units.
        filter_words: Size, in 64-bit words, of the Bloom filter broadcast in place of a large benchmark. It never
            affects results; with one word per five benchmark windows, about 1% of non-matching windows are shuffled.
    """

    window: int = 6
    window_words: int = 2
    min_tokens: int = 13
    units: tuple[str, ...] = UNITS
    filter_words: int = 2**20


DEFAULT_LEAK_RULES = LeakRules()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id, text``) in ``docs`` (``doc_id, text``).

    Output columns are ``doc_id, item_id, first_token, last_token, matched_tokens, changed_slots, passage``. Token
    positions are zero-based within the document, and ``passage`` holds the matched document tokens.
    """
    item_windows = materialize(_build_item_windows(benchmark, rules))
    texts = docs.select("doc_id", xxhash64("text").alias("version"), "text")
    widths = sorted(
        width for (width,) in item_windows.select("item_width").distinct().collect()
    )
    template_cols = ["cased", "folded", "tokens"]
    doc_windows = _windows(
        _tokenize_with_templates(texts, rules.units),
        template_cols,
        lit(widths).cast("array<int>"),
        rules,
    )
    hits = _join_matching_windows(
        doc_windows.select("doc_id", "version", "window", "bounds", "tokens"),
        item_windows,
        rules.filter_words,
    )

    # Check the length on both sides; otherwise a phrase repeated in the item would be double-counted.
    matched_tokens = size("places")
    is_long_enough = least("covered", matched_tokens + col("absorbed")) >= col("needed")
    has_enough_unchanged = col("unchanged") >= least("item_length", lit(rules.window))
    is_full_chain = col("offset").isNull()
    return (
        _compute_alignments(_build_token_pairs(_chain_hits(hits.distinct())))
        .filter(
            is_long_enough & has_enough_unchanged & _slots_are_consistent(col("slots"))
        )
        .withColumn(
            "whole_leaks",
            F.max(is_full_chain).over(Window.partitionBy(*_DOC_ITEM_KEYS, "chain")),
        )
        .filter(is_full_chain | ~col("whole_leaks"))
        .select(
            "doc_id",
            "item_id",
            array_min("places.at").alias("first_token"),
            array_max("places.at").alias("last_token"),
            matched_tokens.alias("matched_tokens"),
            (col("covered") - col("unchanged")).cast("int").alias("changed_slots"),
            array_join("places.token", " ").alias("passage"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Aggregate leaks for each row of ``docs`` as ``doc_id, contaminated, n_items, matched_tokens, changed_slots``."""
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy(
        col("doc_id").alias("leaking_id")
    )
    agg_exprs = {"n_items": size(collect_set(struct("item_id"))).cast("long")}
    agg_exprs |= {name: F.sum(name) for name in ("matched_tokens", "changed_slots")}
    leak_stats = leaks_by_doc.agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, col("doc_id").eqNullSafe(col("leaking_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *[zeroifnull(name).alias(name) for name in agg_exprs],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = DEFAULT_LEAK_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, preserving all columns."""
    return without_ids(docs, find_leaks(docs, benchmark, rules))


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: DataFrame, filter_words: int
) -> DataFrame:
    """Join document windows to benchmark windows without shuffling the bulk of the non-matching rows.

    A benchmark too large to broadcast is reduced to a fixed-size blocked Bloom filter, with all bits for a window in
    one word. Windows that pass the filter use a salted join to handle skew, since a leaked passage can appear in any
    number of documents.
    """
    if is_broadcastable(item_windows):
        return doc_windows.join(broadcast(item_windows), "window")
    word_index = pmod(shiftright("window", 6 * _BLOOM_BITS_PER_WINDOW), filter_words)
    bit_masks = [
        bit_mask(shiftright("window", 6 * i)) for i in range(_BLOOM_BITS_PER_WINDOW)
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = item_windows.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    probed = doc_windows.withColumn("word", word_index).join(
        broadcast(bloom_filter), "word"
    )
    candidates = probed.filter(col("bits").bitwiseAND(mask) == mask).select(
        doc_windows.columns
    )
    return salted_join(
        materialize(candidates), item_windows, ["window"], spread_by="doc_id"
    )


def _tokenize_with_templates(texts: DataFrame, units: tuple[str, ...]) -> DataFrame:
    """Replace ``text`` with case-folded ``tokens`` and two templates: ``cased`` with name slots and ``folded`` without.

    A mixed-case word is treated as a name even at the start of a sentence, where questions often put their subject.
    Case folding uppercases first so that ß matches SS. This takes two passes, because Spark would optimize away
    the uppercasing in a single one.
    """

    def to_folded_token(token: Column) -> Column:
        return (
            when(token.isin(*units), _UNIT).when(token < ":", _NUMBER).otherwise(token)
        )

    def to_cased_token(raw_token: Column, index: Column) -> Column:
        folded_token = col("folded")[index]
        is_mixed_case = (
            (raw_token != col("tokens")[index])
            & (raw_token != lower(raw_token))
            & (raw_token != upper(raw_token))
        )
        return when(is_mixed_case & (folded_token != _UNIT), _NAME).otherwise(
            folded_token
        )

    return (
        texts.withColumn("written", extract_matches(_TOKEN_PATTERN, text_or_empty()))
        .withColumn("tokens", transform(transform("written", upper), lower))
        .withColumn("folded", transform("tokens", to_folded_token))
        .withColumn("cased", transform("written", to_cased_token))
        .drop("text", "written")
    )


def _windows(
    tokenized: DataFrame, template_cols: list[str], widths: Column, rules: LeakRules
) -> DataFrame:
    """Return one row per sliding window for each template and width: position ``at``, hash ``window`` and ``tokens``.

    Each text is traversed twice, stepping by token and by run. ``bounds`` holds the start offset of each step,
    followed by the end offset.
    """
    template, bounds, first_step, width = map(
        col, ("template", "bounds", "first", "width")
    )

    def is_run_boundary(index: Column) -> Column:
        kind = get(template, index)
        return ~(
            kind.isin(_NAME, _NUMBER) & (kind == get(template, index - 1))
        ).eqNullSafe(True)

    positions = sequence(lit(0), size(template))
    max_first_step = size(bounds) - 1 - width
    start = bounds[first_step]
    span = bounds[first_step + width] - bounds[first_step]
    step_tokens = [
        when(step < width, template[bounds[first_step + step]])
        for step in range(rules.window)
    ]
    is_token_level = size(bounds) > size(template)
    return (
        tokenized.withColumn("template", explode(array_distinct(array(*template_cols))))
        .withColumn(
            "bounds",
            explode(
                array_distinct(array(positions, F.filter(positions, is_run_boundary)))
            ),
        )
        .withColumn("width", explode(widths))
        .withColumn(
            "first",
            explode(
                when(
                    (width > 0) & (max_first_step >= 0),
                    sequence(lit(0), max_first_step),
                )
            ),
        )
        .filter(is_token_level | (span > width))
        .withColumns(
            {
                "at": start,
                "window": xxhash64(*step_tokens),
                "length": size("tokens"),
                "bounds": F.slice(bounds, first_step + 1, width + 1),
                **{
                    name: F.slice(name, start + 1, span)
                    for name in ("template", "cased", "tokens")
                },
            }
        )
    )


def _build_item_windows(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Build benchmark windows with and without name slots. Generic windows are hashed on their literal tokens."""
    items = _tokenize_with_templates(
        benchmark.select(
            "item_id", xxhash64("text").alias("version"), "text"
        ).distinct(),
        rules.units,
    )
    width = least(size("bounds") - 1, lit(rules.window))
    word_count = size(
        F.filter("template", lambda kind: ~kind.isin(_NUMBER, _NAME, _UNIT))
    )
    is_distinctive = col("telling")
    is_token_level = size("tokens") == col("width")
    coverage_spec = Window.partitionBy(
        "item_id", "version", is_distinctive & is_token_level
    )
    newly_covered = least(
        col("at") - lag("at").over(coverage_spec.orderBy("at")), lit(rules.window)
    )
    max_coverage = when(
        is_distinctive & is_token_level, F.sum("newly_covered").over(coverage_spec)
    ).otherwise(col("length"))
    return (
        _windows(items, ["cased", "folded"], array(width), rules)
        .withColumn(
            "telling",
            (word_count >= rules.window_words) & (col("length") >= rules.window),
        )
        .filter(is_distinctive | is_token_level)
        .withColumn("newly_covered", newly_covered)
        .select(
            when(is_distinctive, col("window"))
            .otherwise(xxhash64("tokens"))
            .alias("window"),
            "item_id",
            col("cased").alias("kinds"),
            *[
                col(name).alias(f"item_{name}")
                for name in ("version", "length", "width", "bounds", "tokens")
            ],
            least(max_coverage, lit(rules.min_tokens)).alias("needed"),
        )
        .distinct()
    )


def _chain_hits(hits: DataFrame) -> DataFrame:
    """Assign the same ``chain`` ID to hits at nearby offsets.

    Every hit is emitted with a null ``offset``, which represents the full chain. Hits without collapsed runs are also
    emitted with their own offset.
    """
    start_offset, end_offset = (
        element_at("bounds", index) - element_at("item_bounds", index)
        for index in (1, -1)
    )
    offset_spec = Window.partitionBy(*_DOC_ITEM_KEYS).orderBy("start")
    max_prev_offset = F.max(greatest(start_offset, end_offset)).over(
        offset_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_runs = greatest(size("tokens"), size("item_tokens")) > col("item_width")
    null_offset = lit(None).cast("int")
    return (
        hits.withColumn("start", start_offset)
        .withColumn("is_far", start_offset - max_prev_offset >= col("item_length"))
        .withColumn("chain", count_if("is_far").over(offset_spec))
        .withColumn(
            "offset",
            explode(
                when(has_runs, array(null_offset)).otherwise(
                    array(null_offset, start_offset)
                )
            ),
        )
    )


def _build_token_pairs(hits: DataFrame) -> DataFrame:
    """Explode hits into distinct pairs of item (``theirs`` at ``item_at``) and document (``ours`` at ``at``) tokens."""
    step = col("step")

    def slice_at_step(col_name: str, bounds: Column) -> Column:
        return F.slice(
            col_name, bounds[step] - bounds[0] + 1, bounds[step + 1] - bounds[step]
        )

    doc_bounds = col("bounds")
    item_bounds = col("item_bounds")
    return (
        hits.withColumn("step", explode(sequence(lit(0), col("item_width") - 1)))
        .groupBy(
            *_DOC_ITEM_KEYS,
            "item_length",
            "chain",
            "offset",
            doc_bounds[step].alias("at"),
            item_bounds[step].alias("item_at"),
            slice_at_step("kinds", item_bounds)[0].alias("kind"),
            slice_at_step("item_tokens", item_bounds).alias("theirs"),
            slice_at_step("tokens", doc_bounds).alias("ours"),
        )
        .agg(F.min("needed").alias("needed"))
    )


def _compute_alignments(pairs: DataFrame) -> DataFrame:
    """Aggregate item token counts, matched document positions (``places``) and ``slots`` per chain and offset.

    Equal-length runs are aligned token by token. Otherwise an item token aligns with the same token in the document
    run if present, or else with all document tokens absent from the item run. ``absorbed`` counts the item tokens in
    excess of the corresponding document run's length.
    """
    token, item_tokens, doc_tokens, matches = map(
        col, ("token", "theirs", "ours", "places")
    )
    doc_run = transform(
        doc_tokens,
        lambda value, index: struct(
            (col("at") + index).alias("at"), value.alias("token")
        ),
    )
    is_same_length = size(item_tokens) == size(doc_tokens)
    aligned_tokens = (
        when(is_same_length, F.slice(doc_run, col("step") + 1, 1))
        .when(
            array_contains(doc_tokens, token),
            F.filter(doc_run, lambda entry: entry["token"] == token),
        )
        .otherwise(
            F.filter(
                doc_run, lambda entry: ~array_contains(item_tokens, entry["token"])
            )
        )
    )

    def collect_sorted_union(arrays: Column) -> Column:
        # array_distinct is quadratic on structs, so sort and compare adjacent elements instead.
        def deduplicate_sorted(sorted_array: Column) -> Column:
            return F.filter(
                sorted_array,
                lambda value, index: ~value.eqNullSafe(get(sorted_array, index - 1)),
            )

        return transform(
            array(sort_array(flatten(collect_set(arrays)))), deduplicate_sorted
        )[0]

    alignment_keys = [*_DOC_ITEM_KEYS, "item_length", "chain", "offset"]
    token_alignments = (
        pairs.select("*", posexplode(item_tokens).alias("step", "token"))
        .groupBy(*alignment_keys, col("item_at") + col("step"), "kind", "token")
        .agg(
            collect_sorted_union(aligned_tokens).alias("places"),
            collect_sorted_union(when(~is_same_length, item_tokens)).alias("partners"),
            F.max(col("step") >= size(doc_tokens)).alias("absorbed"),
            F.min("needed").alias("needed"),
        )
        .withColumn("ours", matches["token"])
        .withColumn("unchanged", array_contains(doc_tokens, token))
        .withColumn(
            "in_one_place",
            array_max(matches["at"]) - array_min(matches["at"]) < size(matches),
        )
    )
    slot = struct("kind", "token", "ours", "partners", "unchanged", "in_one_place")
    return token_alignments.groupBy(*alignment_keys).agg(
        count("*").alias("covered"),
        *[count_if(name).alias(name) for name in ("unchanged", "absorbed")],
        F.min("needed").alias("needed"),
        collect_sorted_union(matches).alias("places"),
        collect_set(
            when(col("kind").isin(_NUMBER, _NAME, _UNIT) & (size(doc_tokens) > 0), slot)
        ).alias("slots"),
    )


def _slots_are_consistent(slots: Column) -> Column:
    """Check that repeated values map to overlapping document tokens and that distinct names are not merged.

    Parts of a multi-word name may map to one word. A name aligned to non-contiguous positions is ambiguous, so it
    does not count as merged.
    """

    def has_conflict(left: Column, right: Column) -> Column:
        is_same_value = (left["kind"] == right["kind"]) & (
            left["token"] == right["token"]
        )
        is_merged = (left["ours"] == right["ours"]) & ~(
            left["unchanged"] & right["unchanged"]
        )
        for slot, other_slot in ((left, right), (right, left)):
            is_merged &= (slot["kind"] == _NAME) & slot["in_one_place"]
            is_merged &= ~array_contains(slot["partners"], other_slot["token"])
        return when(
            is_same_value, ~arrays_overlap(left["ours"], right["ours"])
        ).otherwise(is_merged)

    return ~exists(
        slots, lambda left: exists(slots, lambda right: has_conflict(left, right))
    )
