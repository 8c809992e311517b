"""Remove exact and near-duplicate lines across the corpus.

Lines are split on ``\\n`` and ordered by ``doc_id`` and line number. A line is removed if its word set meets the
Jaccard similarity threshold with *any* earlier line, even one that was itself removed. The join is exact:
``line_index`` generates candidates, which are then verified against the actual words.

One earlier match is sufficient, so deduplication runs in three passes to avoid all-pairs comparison in large groups:
exact duplicates are grouped; each line is compared with the earliest lines that share its prefix words; and only the
lines still unmatched are joined with all their earlier candidates.

Edge cases: null text stays null, and lines without words are always kept. Words are case-sensitive and delimited by
ASCII whitespace. The threshold is inclusive. Rows with a null ``doc_id`` are dropped, and rows with the same ``doc_id``
are deduplicated by keeping the greatest text. Empty input produces an empty result, and other columns are never read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from windowaudit.llm.line_index import (
    count_words,
    passes_filters,
    passes_wide_filter,
    find_candidate_postings,
    sketch_distance,
    with_wide_sketch,
    min_shared_words,
)
from windowaudit.llm.rows import (
    WORD_PATTERN,
    join_group_summaries,
    salted_join,
    extract_matches,
    deduplicate_by_id,
    find_duplicate_groups,
)
from windowaudit.llm.sieve import ShuffleLayout
from windowaudit.operators.joins import BROADCAST_ROWS
from windowaudit.storage import materialize

_BROADCAST_LINE_NUMBERS = 8 * BROADCAST_ROWS


def remove_repeated_lines(
    docs: DataFrame,
    percent: int = 80,
    rarity_slots: int = 2**21,
    sieve: ShuffleLayout | None = None,
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id, text, n_lines, n_removed`` and zero-based ``removed_lines`` per document.

    ``rarity_slots`` is the size in bytes of the word-frequency table held by each task; set it to roughly the
    vocabulary size. Like ``sieve``, it affects the number of candidates but never the result.
    """
    if not 10 <= percent <= 100:
        raise ValueError(f"percent must be between 10 and 100, got {percent}")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    exact_duplicates = materialize(_find_exact_duplicates(texts))
    frequencies = count_words(texts, rarity_slots)
    postings = materialize(
        find_candidate_postings(
            _with_line_numbers(texts, exact_duplicates, "left"),
            frequencies,
            percent,
            sieve,
        )
    )
    word_sets = materialize(
        with_wide_sketch(
            _build_word_sets(texts, postings.select(_line_key("posting").alias("line")))
        )
    )

    initial_matches = materialize(
        _verify_candidates(
            _find_initial_candidates(postings, percent), word_sets, percent
        )
    )
    remaining_matches = _verify_candidates(
        _find_all_candidates(postings, word_sets, initial_matches, percent),
        word_sets,
        percent,
    )

    removed_indices = coalesce("line_numbers", array().cast("array<int>"))
    split_docs = _with_line_numbers(
        texts, exact_duplicates.union(initial_matches).union(remaining_matches), "left"
    ).withColumn("lines", _split_lines())
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), removed_indices
    )
    return split_docs.select(
        "doc_id",
        array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        ).alias("text"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        size(removed_indices).cast("long").alias("n_removed"),
        sort_array(removed_indices).alias("removed_lines"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_key(posting: str) -> Column:
    return struct(f"{posting}.doc_id", f"{posting}.line_no")


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    digests = materialize(
        texts.select("doc_id", posexplode(_split_lines()).alias("line_no", "content"))
        .filter(btrim("content", lit(" \t\x0b\x0c\r")) != "")
        .select(
            struct("doc_id", "line_no").alias("line"),
            unhex(md5("content")).alias("digest"),
        )
    )
    duplicate_groups = find_duplicate_groups(
        digests, ["digest"], F.min("line").alias("first")
    )
    return (
        join_group_summaries(digests, duplicate_groups, ["digest"])
        .filter("line > first")
        .select("line")
    )


def _with_line_numbers(texts: DataFrame, lines: DataFrame, how: str) -> DataFrame:
    """Collect ``lines`` into per-document ``line_numbers`` and join them to ``texts``, broadcasting if small enough."""
    line_numbers = collect_set("line.line_no").alias("line_numbers")
    lines_by_doc = materialize(
        lines.groupBy(col("line.doc_id").alias("doc_id")).agg(line_numbers)
    )
    doc_count, line_count = lines_by_doc.agg(
        count("*"), zeroifnull(F.sum(size("line_numbers")))
    ).first()
    can_broadcast = (
        doc_count <= BROADCAST_ROWS and line_count <= _BROADCAST_LINE_NUMBERS
    )
    return texts.join(
        broadcast(lines_by_doc) if can_broadcast else lines_by_doc, "doc_id", how
    )


def _build_word_sets(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``line, text`` for the given lines, where ``text`` holds the line's distinct words joined by spaces."""
    split_docs = _with_line_numbers(texts, lines, "inner").withColumn(
        "lines", _split_lines()
    )
    words = array_distinct(extract_matches(WORD_PATTERN, col("lines")[col("line_no")]))
    return split_docs.withColumn("line_no", explode("line_numbers")).select(
        struct("doc_id", "line_no").alias("line"), array_join(words, " ").alias("text")
    )


def _find_initial_candidates(postings: DataFrame, percent: int) -> DataFrame:
    """Return at most two candidates per line: the closest by sketch distance and the earliest.

    For each of the line's prefix words, only the first line indexed under that word and the first such line of the
    same size are considered.
    """
    blocking_keys = array(xxhash64("word"), xxhash64("word", "posting.size"))
    keyed_postings = postings.select(explode(blocking_keys).alias("shape"), "posting")
    pairs = join_group_summaries(
        keyed_postings,
        find_duplicate_groups(
            keyed_postings, ["shape"], F.min("posting").alias("first")
        ),
        ["shape"],
    )
    first_line = _line_key("first")
    closest_line = F.min(
        struct(sketch_distance(col("posting"), col("first")), first_line.alias("line"))
    )["line"]
    return (
        pairs.filter(_is_candidate("posting", "first", percent))
        .groupBy(_line_key("posting").alias("line"))
        .agg(array_distinct(array(closest_line, F.min(first_line))).alias("tried"))
        .select("line", explode("tried").alias("earlier"))
    )


def _find_all_candidates(
    postings: DataFrame, word_sets: DataFrame, matched_lines: DataFrame, percent: int
) -> DataFrame:
    wide_posting = col("posting").withField("wide", col("wide")).alias("posting")
    postings = postings.join(word_sets, _line_key("posting") == col("line")).select(
        "word", wide_posting
    )
    unmatched_postings = postings.join(
        matched_lines, _line_key("posting") == col("line"), "left_anti"
    )
    left, right = col("posting"), col("other")
    min_shared = min_shared_words(left, right)
    return (
        unmatched_postings.join(postings.toDF("word", "other"), "word")
        .filter(
            _is_candidate("posting", "other", percent)
            & passes_wide_filter(left, right, percent)
        )
        .groupBy(
            _line_key("posting").alias("line"),
            _line_key("other").alias("earlier"),
            min_shared.alias("needed"),
        )
        .count()
        .filter("count >= needed")
        .select("line", "earlier")
    )


def _is_candidate(later: str, earlier: str, percent: int) -> Column:
    return (_line_key(earlier) < _line_key(later)) & passes_filters(
        col(later), col(earlier), percent
    )


def _verify_candidates(
    pairs: DataFrame, word_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the ``line`` of each pair whose exact Jaccard similarity with ``earlier`` meets the threshold."""
    word_sets = word_sets.select("line", "text")
    pairs_with_words = salted_join(
        materialize(pairs),
        word_sets.toDF("earlier", "theirs"),
        ["earlier"],
        spread_by="line",
    ).join(word_sets, "line")
    line_words = split("text", " ")
    earlier_words = split("theirs", " ")
    overlap = size(array_intersect(line_words, earlier_words)).cast("long")
    total_size = size(line_words).cast("long") + size(earlier_words)
    return pairs_with_words.filter(
        (100 + percent) * overlap >= percent * total_size
    ).select("line")
