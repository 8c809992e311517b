import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    read_table_rows,
    split_into_words,
)
from tests.support import rows
from windowaudit.llm.batches import lengths_to_bounds
from windowaudit.llm.jobs import group_near_duplicates
from windowaudit.llm.near_duplicates import cluster_near_duplicates
from windowaudit.llm.partenum import Similarity
from windowaudit.llm.sieve import ShuffleLayout


def extract_shingles(text, width=5):
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(docs, percent=80, width=5):
    shingle_sets = {doc_id: extract_shingles(text, width) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
            and id_b not in clusters[id_a]
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )


def make_adversarial_corpus():
    """Build a corpus with near-threshold texts of many sizes, a transitive chain, a large cluster and boilerplate."""
    rng = random.Random(1)
    texts = []
    for length in [*range(3, 40), 66, 68, 70, 130, 134, 260, 1030]:
        base = generate_words(rng, length)
        texts += [base, base[:-1], base + ["tail"], base[: 4 + (length - 4) * 4 // 5]]
        texts += [
            apply_random_edits(rng, base, 1 + length // rng.randint(25, 60))
            for _ in range(3)
        ]
    chain_base = generate_words(rng, 400)
    cluster_base = generate_words(rng, 120)
    boilerplate = generate_words(rng, 70)
    texts += [chain_base[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 6)) for _ in range(150)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(6, 30)) for _ in range(100)]
    texts = (
        [" ".join(words) for words in texts]
        + 2 * EDGE_CASE_TEXTS
        + ["ONE", "one two", "ärger", "Ärger"]
    )
    rng.shuffle(texts)
    return [(i * 7 - 100, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity, layout",
    [
        (Similarity(), {}),
        (
            Similarity(),
            {
                "block_shingles": 2048,
                "sieve": ShuffleLayout(
                    20, fan_out=3, crowd_in_slice=8, crowd_in_bucket=5
                ),
            },
        ),
        (Similarity(shingle_words=2, percent=55), {}),
    ],
    ids=["default", "tiny blocks and three hops", "loose"],
)
def test_clusters_match_brute_force(spark, similarity, layout):
    docs = make_adversarial_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, docs), similarity, **layout)
    assert rows(clusters_df) == brute_force_clusters(
        docs, similarity.percent, similarity.shingle_words
    )


def test_job_matches_brute_force(spark, small_feed):
    docs = read_table_rows(small_feed, "documents", "doc_id", "text")
    assert rows(group_near_duplicates(spark, small_feed)) == brute_force_clusters(docs)


def test_handles_threshold_long_texts_and_edge_case_ids(spark):
    words = [f"w{i}" for i in range(14)]
    long_doc = generate_words(random.Random(2), 120_000, vocabulary=10**9)
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:12])),
        (3, " ".join(words[3:])),
        (None, " ".join(words)),
    ]
    docs += [(4, "b"), (4, "b"), (4, "a"), (4, None), (5, "B")]
    docs += [(2**63 - 1, " ".join(long_doc)), (-(2**63), " ".join(long_doc[9000:]))]
    actual = rows(
        cluster_near_duplicates(documents(spark, docs)), "doc_id", "component_id"
    )
    assert actual == [
        (-(2**63), -(2**63)),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 4),
        (2**63 - 1, -(2**63)),
    ]


def test_empty_table(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


@settings(max_examples=300, deadline=None)
@given(
    common=st.integers(1, 300),
    split=st.floats(0, 1),
    percent=st.integers(50, 100),
    seed=st.integers(0, 99),
)
def test_sets_at_threshold_share_more_signatures_than_either_can_drop(
    common, split, percent, seed
):
    n_differences = common * 100 // percent - common
    n_left_only = round(n_differences * split)
    hashes = np.random.default_rng(seed).integers(
        1, 2**64, common + n_differences, dtype=np.uint64
    )
    sets = [hashes[: common + n_left_only], hashes[n_left_only:]]
    signatures = Similarity(5, percent).signatures(
        np.arange(2), np.concatenate(sets), lengths_to_bounds([*map(len, sets)])
    )
    keys = defaultdict(set)
    max_droppable = defaultdict(int)
    for key, doc_id, band, n_droppable in np.concatenate(list(signatures))[
        ["key", "doc_id", "band", "spare"]
    ].tolist():
        keys[band, doc_id].add(key)
        max_droppable[band] = max(max_droppable[band], n_droppable)
    assert any(
        len(keys[band, 0] & keys[band, 1]) > max_droppable[band]
        for band in max_droppable
    )
