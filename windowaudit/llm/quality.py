"""Classify document quality using base rules and similarity to a trusted corpus.

Token unigrams and bigrams are hashed into a fixed number of buckets and counted over the trusted and raw corpora,
giving two multinomial distributions. A document's score is its log-likelihood ratio between them, divided by its
number of features (the importance weight of Xie et al., 2023, normalised for length). Each text is tokenised once for
counting and once for scoring. Tokens are aggregated map-side, so they are never shuffled.

Edge cases: a null text is treated as empty; it scores 0 and fails the base rules. Every row gets its own result
regardless of ``doc_id``, and duplicate rows are each counted in the raw corpus. The score threshold is inclusive.
Without trusted text all scores are 0. An empty input produces an empty result, and other columns are never read.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count,
    first,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from windowaudit.llm.rows import (
    WORD_PATTERN,
    extract_matches,
    text_or_empty,
    with_ids,
    without_ids,
)
from windowaudit.storage import materialize

# List characters explicitly: Java regex uses one lookup table for them, but tests ranges one by one, several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_PUNCTUATION = "".join(rf"\x{ord(char):02X}" for char in string.punctuation)
# A run of ASCII punctuation is a separate token, so that markup and decoration become frequent features.
_TOKEN_PATTERN = f"[^{_SEPARATORS}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class QualityRules:
    """Model parameters and filter thresholds.

    Attributes:
        buckets: size of the hashed feature space, and therefore of the model held by every task.
        prior: smoothing pseudocount per bucket for the trusted model, distributed according to the raw corpus. It
            shrinks the weights of rarely observed buckets toward 0.
        min_score: minimum score to keep a document, in nats per feature. It is negative because a raw corpus is mostly
            good text, which makes a good document about equally likely under both models.
        min_words: minimum word count required by the base rules.
        max_repeat_percent: maximum percentage of words in repeated word trigrams allowed by the base rules.
    """

    buckets: int = 2**14
    prior: float = 10.0
    min_score: float = -0.1
    min_words: int = 50
    max_repeat_percent: int = 50


DEFAULT_QUALITY_RULES = QualityRules()


def classify_quality(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Score and classify every row of ``docs`` (``doc_id, text``) against those whose ``doc_id`` is in ``trusted``.

    Returns ``doc_id``, the metrics below, ``base_failed``, ``kept`` and ``score``.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a word trigram that occurs more than once.
    """
    # The model has a fixed size. Passed as one string, it is constant-folded into an array literal by the optimiser.
    weights_csv = ",".join(
        f"{weight:.4f}"
        for _, weight in sorted(compute_log_ratios(docs, trusted, rules).collect())
    )
    weights = split(lit(weights_csv), ",").cast("array<double>")
    text = text_or_empty()
    split_docs = docs.select(
        "doc_id",
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        extract_matches(WORD_PATTERN, text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        "text",
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
    }
    doc_metrics = _with_repeat_words(split_docs).select(
        "doc_id",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
        "text",
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    passes_filters = ~base_failed & (col("score") >= rules.min_score)
    scored_docs = _with_score(doc_metrics, weights, rules.buckets)
    return scored_docs.select(
        "doc_id",
        *metrics,
        base_failed.alias("base_failed"),
        passes_filters.alias("kept"),
        "score",
    )


def compute_log_ratios(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = DEFAULT_QUALITY_RULES
) -> DataFrame:
    """Return ``bucket, weight`` for every bucket, where ``weight`` is the log ratio of trusted to raw probability."""
    bucket_counts = materialize(
        docs.sparkSession.range(rules.buckets)
        .select(col("id").cast("int").alias("bucket"))
        .join(
            _count_by_bucket(without_ids(docs, trusted), "others", rules.buckets),
            "bucket",
            "left",
        )
        .join(
            _count_by_bucket(with_ids(docs, trusted), "trusted", rules.buckets),
            "bucket",
            "left",
        )
        .fillna(0)
        .withColumn("raw", col("trusted") + col("others"))
    )
    raw_total, trusted_total = bucket_counts.agg(F.sum("raw"), F.sum("trusted")).first()
    prior_total = rules.prior * rules.buckets
    raw_prob = (col("raw") + 1) / (raw_total + rules.buckets)
    trusted_prob = (col("trusted") + prior_total * raw_prob) / (
        trusted_total + prior_total
    )
    return bucket_counts.select("bucket", log(trusted_prob / raw_prob).alias("weight"))


def _extract_ngram_features(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Explode ``text`` into one row per token with its ``unigram`` and ``bigram`` buckets, or nulls if it has no tokens.

    The last token's bigram pairs it with null.
    """
    passthrough_cols = texts.drop("text").columns
    token = col("token")
    hashes = {
        "unigram": F.hash(token),
        "bigram": F.hash(token, get("tokens", col("at") + 1), lit(2)),
    }
    features = [
        when(token.isNotNull(), pmod(hash_col, num_buckets)).alias(name)
        for name, hash_col in hashes.items()
    ]
    return (
        texts.withColumn("tokens", extract_matches(_TOKEN_PATTERN, text_or_empty()))
        .select(
            *passthrough_cols, "tokens", posexplode_outer("tokens").alias("at", "token")
        )
        .select(*passthrough_cols, *features)
    )


def _count_by_bucket(docs: DataFrame, count_col: str, num_buckets: int) -> DataFrame:
    features = _extract_ngram_features(docs.select("text"), num_buckets).unpivot(
        [], ["unigram", "bigram"], "order", "bucket"
    )
    return features.groupBy("bucket").agg(count("*").alias(count_col))


def _with_score(docs: DataFrame, weights: Column, num_buckets: int) -> DataFrame:
    """Replace ``text`` with the mean weight of its features. Unlike a fold over an array, this supports codegen.

    A row's tokens are aggregated within one task, so ``row_no`` only needs to be unique, not stable across retries.
    """
    weight = (get(weights, "unigram") + get(weights, "bigram")) / 2
    passthrough_aggs = [first(name).alias(name) for name in docs.drop("text").columns]
    features = _extract_ngram_features(
        docs.withColumn("row_no", monotonically_increasing_id()), num_buckets
    )
    return features.groupBy("row_no").agg(
        *passthrough_aggs, zeroifnull(avg(weight)).alias("score")
    )


def _with_repeat_words(split_docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` in O(n log n) per text.

    Sorting n-grams as strings is slow, so packed (hash, position) integers are sorted first, and only the n-grams
    that share a hash are compared as strings.
    """
    words = col("words")

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_WINDOW)]

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("window"), position.alias("at")
        )

    def has_same_hash(left: Column, right: Column) -> Column:
        return shiftright(left.bitwiseXOR(right), 32) == 0

    def encode_key(word: Column, position: Column) -> Column:
        return shiftleft(xxhash64(word, *get_ngram(position)[1:]), 32).bitwiseOR(
            position
        )

    keys = transform(
        F.slice(words, 1, greatest(size(words) - (_REPEAT_WINDOW - 1), lit(0))),
        encode_key,
    )
    candidate_keys = array_distinct(_adjacent_duplicates(col("keys"), has_same_hash))
    repeated_ngrams = _adjacent_duplicates(
        col("suspects"), lambda left, right: left["window"] == right["window"]
    )
    covered_positions = transform(
        repeated_ngrams,
        lambda ngram: sequence(ngram["at"], ngram["at"] + (_REPEAT_WINDOW - 1)),
    )
    return (
        split_docs.withColumn("keys", sort_array(keys))
        .withColumn("suspects", sort_array(transform(candidate_keys, decode_key)))
        .withColumn("n_repeat_words", size(array_distinct(flatten(covered_positions))))
    )


def _adjacent_duplicates(
    sorted_array: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies ``is_match``."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return when(is_match(left, right), array(left, right))

    return flatten(
        array_compact(
            zip_with(
                sorted_array,
                F.slice(sorted_array, 2, size(sorted_array)),
                pair_if_match,
            )
        )
    )
