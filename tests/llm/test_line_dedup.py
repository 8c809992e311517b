import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_table_rows,
    split_into_words,
)
from tests.support import rows
from windowaudit.llm import line_dedup
from windowaudit.llm.jobs import dedup_lines
from windowaudit.llm.line_dedup import remove_repeated_lines
from windowaudit.llm.sieve import ShuffleLayout


def brute_force_dedup(docs, percent=80):
    inverted_index, result = defaultdict(set), []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        lines, removed = [] if text is None else text.split("\n"), []
        for line_number, line in enumerate(lines):
            word_set = frozenset(split_into_words(line))
            candidates = (other for word in word_set for other in inverted_index[word])
            if any(
                100 * len(word_set & other) >= percent * len(word_set | other)
                for other in set(candidates)
            ):
                removed.append(line_number)
            for word in word_set:
                inverted_index[word].add(word_set)
        deduped_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        result.append(
            (
                doc_id,
                None if text is None else deduped_text,
                len(lines),
                len(removed),
                removed,
            )
        )
    return result


def make_adversarial_corpus():
    """Build a corpus with near-threshold lines of varied length, a large cluster and short lines of common words."""
    rng = random.Random(3)
    lines = []
    for length in [*range(1, 30), 80, 100, 150, 200, 300, 700]:
        base = generate_words(rng, length, vocabulary=10**6)
        distinct = list(dict.fromkeys(base))
        lines += [
            base,
            base[::-1],
            distinct[: -(-len(distinct) * 4 // 5)],
            distinct[len(distinct) // 5 + 1 :],
        ]
        lines += [base + [f"y{rng.random()}" for _ in range(len(distinct) // 4)]]
        lines += [
            apply_random_edits(rng, base, 1 + length // rng.randint(4, 8))
            for _ in range(4)
        ]
    cluster_base = generate_words(rng, 25)
    lines += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 7)) for _ in range(200)
    ]
    lines += [generate_words(rng, rng.randint(0, 7), vocabulary=12) for _ in range(200)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    return [(50 - i, text) for i, text in enumerate(texts + 2 * EDGE_CASE_TEXTS)]


@pytest.mark.parametrize("percent", [80, 50])
def test_matches_brute_force(spark, percent):
    docs = make_adversarial_corpus()
    assert rows(
        remove_repeated_lines(documents(spark, docs), percent)
    ) == brute_force_dedup(docs, percent)


def test_result_is_independent_of_shuffle_layout(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", -1)
    docs = make_adversarial_corpus()
    layout = ShuffleLayout(10, fan_out=4, crowd_in_slice=5, crowd_in_bucket=7)
    assert rows(
        remove_repeated_lines(documents(spark, docs), rarity_slots=64, sieve=layout)
    ) == brute_force_dedup(docs)


def test_job_matches_brute_force(spark, small_feed):
    assert rows(dedup_lines(spark, small_feed)) == brute_force_dedup(
        read_table_rows(small_feed, "documents", "doc_id", "text")
    )


def test_handles_threshold_chains_long_lines_and_edge_case_ids(spark):
    long_line = [f"w{i}" for i in range(60_000)]
    docs = [
        (1, "a b c d\n\nd c b a e\n"),
        (2, "a b c d e f\na b c"),
        (2, "a"),
        (None, "k"),
        (3, "k\nk"),
        (3, "k\nk"),
    ]
    docs += [(4, " ".join(long_line)), (5, " ".join(long_line[12_000:]) + "\nA B C D")]
    assert rows(
        remove_repeated_lines(documents(spark, docs)), "doc_id", "text", "removed_lines"
    ) == [
        (1, "a b c d\n\n", [2]),
        (2, "a b c", [0]),
        (3, "k", [1]),
        (4, " ".join(long_line), []),
        (5, "A B C D", [0]),
    ]


def test_empty_table(spark):
    assert rows(remove_repeated_lines(documents(spark, []))) == []
