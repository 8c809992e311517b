import math
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_table_rows,
    split_into_words,
)
from tests.support import rows
from windowaudit.llm.jobs import judge_document_quality
from windowaudit.llm.quality import _TOKEN_PATTERN, QualityRules, classify_quality
from windowaudit.llm.rows import extract_matches, text_or_empty

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeats > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(9)
    unique = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "x\n \n \nx\nx \nx\r\n#*$%&|<>@",
        " ".join(unique),
        " ".join(unique[1:]),
    ]
    texts += [
        " ".join(unique[:45] + unique[:15]),
        " ".join(unique[:44] + unique[:15]),
        "go " * 100_000,
    ]
    texts += [
        " ".join(generate_words(rng, 300_000, vocabulary=10**7)),
        " ".join(generate_words(rng, 200, vocabulary=8)),
    ]
    docs = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    classified = classify_quality(
        documents(spark, docs), documents(spark, [])
    ).collect()
    assert Counter(row[: len(BASE_COLUMNS)] for row in classified) == Counter(
        compute_base_counts(*doc) for doc in docs
    )
    assert all(
        row.score == 0 and row.kept == (not row.base_failed) for row in classified
    )


def test_score_is_mean_feature_log_ratio(spark):
    def extract_features(text):
        tokens = re.findall(rf"\w+|[{re.escape(string.punctuation)}]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    prose = "the cat sat, the cat ran"
    spam = "buy!! now!! the buy!!"
    rules = QualityRules(prior=0.001, min_words=1)
    raw = Counter(extract_features(prose) + extract_features(spam))
    trusted = Counter(extract_features(prose))
    pseudocount = rules.prior * rules.buckets

    def compute_log_ratio(feature):
        raw_prob = (raw[feature] + 1) / (raw.total() + rules.buckets)
        return math.log(
            (trusted[feature] + pseudocount * raw_prob)
            / (trusted.total() + pseudocount)
            / raw_prob
        )

    classified_df = classify_quality(
        documents(spark, [(1, prose), (2, spam)]), documents(spark, [(1, prose)]), rules
    )
    expected = [
        sum(map(compute_log_ratio, extract_features(text)))
        / len(extract_features(text))
        for text in (prose, spam)
    ]
    _, scores, kept_flags = zip(*rows(classified_df, "doc_id", "score", "kept"))
    assert (scores, kept_flags) == (pytest.approx(expected, abs=1e-4), (True, False))


def test_tokenizes_into_alphanumeric_and_punctuation_runs(spark):
    # Synthetic texts that place each character between letters, between punctuation marks and on its own.
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"a{chr(code)}b !{chr(code)}? {chr(code)}"
            for code in [*range(0x180), 0xFFFF, 0x10FFFF]
        ),
    ]
    pattern = rf"[0-9A-Za-z\x80-\U0010FFFF]+|[{re.escape(string.punctuation)}]+"
    tokens_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", extract_matches(_TOKEN_PATTERN, text_or_empty())
    )
    assert rows(tokens_df) == [
        (doc_id, re.findall(pattern, text or "")) for doc_id, text in enumerate(texts)
    ]


def test_token_pattern_has_no_slow_character_ranges():
    assert "-" not in _TOKEN_PATTERN


def test_job_drops_low_quality_documents_and_keeps_unlabelled_prose(spark, medium_feed):
    docs = dict(read_table_rows(medium_feed, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(medium_feed, "labels", "doc_id", "quality"))
    classified = judge_document_quality(spark, medium_feed).collect()
    assert sorted(row[: len(BASE_COLUMNS)] for row in classified) == [
        compute_base_counts(*doc) for doc in sorted(docs.items())
    ]

    passed = [row for row in classified if not row.base_failed]
    prose_kept = [
        row.kept
        for row in passed
        if row.doc_id not in labels and not re.search(r"[|!#*$%&]", docs[row.doc_id])
    ]
    assert len(prose_kept) > 400 and sum(prose_kept) >= 0.99 * len(prose_kept)
    assert not any(
        row.kept for row in classified if labels.get(row.doc_id) == 0 or row.base_failed
    )


def test_empty_table(spark):
    assert rows(classify_quality(documents(spark, []), documents(spark, []))) == []
