import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    read_table_rows,
    split_into_words,
)
from tests.support import rows
from windowaudit.llm.jobs import mix_sources
from windowaudit.llm.mixing import (
    assign_round_robin_weights,
    apply_mix,
    plan_mix,
    summarize_document_usage,
)


def compute_expected_targets(docs):
    """Return source sizes and targets, iteratively capping targets at 3x source size and redistributing the excess."""
    sizes = Counter()
    for _, text, _, source in docs:
        sizes[source] += len(split_into_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        budget, uncapped = (
            sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: Fraction(
                budget * weights[source], sum(weights[s] for s in uncapped)
            )
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return sizes, capped | shares
        capped |= newly_capped


def assert_meets_targets(report, docs):
    sizes, targets = compute_expected_targets(docs)
    assert sorted((row.doc_id, row.size) for row in report) == sorted(
        (doc[0], len(split_into_words(doc[1]))) for doc in docs
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.uses * row.size and row.uses <= 3 for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def make_skewed_corpus():
    rng = random.Random(11)
    counts = {"Z": 3, "a": 500, "b": 200, "": 20, "￮": 90, "😀": 12, None: 100}
    docs = [
        ("w " * rng.randint(0, 30), "en", source)
        for source, count in counts.items()
        for _ in range(count)
    ]
    docs += [(text, None, "b") for text in EDGE_CASE_TEXTS] + [(None, None, "blank")]
    return [(doc_id, *doc) for doc_id, doc in enumerate(docs)]


def test_every_mix_prefix_matches_capped_target_proportions(spark):
    docs = make_skewed_corpus()
    docs_df = documents(spark, docs)
    mix = plan_mix(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1)))
    assert_meets_targets(summarize_document_usage(mix).collect(), docs)

    sizes, targets = compute_expected_targets(docs)
    schedule = sorted(mix.schedule.collect())
    running_totals = Counter()
    assert [row.position for row in schedule] == list(range(len(schedule)))
    assert [row.start for row in schedule] == list(
        accumulate((row.size for row in schedule[:-1]), initial=0)
    )
    assert schedule[-1].start < sizes.total() <= schedule[-1].start + schedule[-1].size
    for row in schedule:
        running_totals[row.source] += row.size
        assert row.finish == pytest.approx(
            float(running_totals[row.source] * sizes.total() / targets[row.source])
        )
        assert abs(
            running_totals[row.source] - row.start * targets[row.source] / sizes.total()
        ) <= 30 * len(sizes)

    mixed = apply_mix(docs_df, mix).collect()
    assert [tuple(row) for row in mixed] == [
        (*docs[row.doc_id], *["untouched"] * len(CONFLICTING_COLUMNS))
        for row in schedule
    ]
    shuffled_df = docs_df.repartition(5)
    assert (
        sorted(
            plan_mix(
                shuffled_df, assign_round_robin_weights(shuffled_df, (5, 2, 1))
            ).schedule.collect()
        )
        == schedule
    )


def test_handles_custom_weights_duplicate_rows_and_long_text(spark):
    docs = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c", None, "x"),
        (2, "w " * 200_000, None, "y"),
    ]
    docs_df = documents(spark, [*docs, (3, "d", None, "z")])
    weights_df = make_df(
        spark,
        [("x", 1.0), ("y", 0.0), ("unused", 9.0)],
        source="string",
        weight="double",
    )
    report_df = summarize_document_usage(
        plan_mix(docs_df, weights_df, budget_share=0.5, max_epochs=2)
    )
    expected = [
        (None, 1, 10.0, 2),
        (1, 4, 10.0, 8),
        (2, 200_000, 0.0, 0),
        (3, 1, 0.0, 0),
    ]
    assert rows(report_df, "doc_id", "size", "target", "taken") == expected


@pytest.mark.parametrize("docs", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_corpus(spark, docs):
    docs_df = documents(spark, docs)
    assert rows(
        summarize_document_usage(
            plan_mix(docs_df, assign_round_robin_weights(docs_df, (1,)))
        ),
        "taken",
    ) == [(0,)] * len(docs)


def test_job_meets_targets(spark, small_feed):
    docs = read_table_rows(small_feed, "documents", "doc_id", "text", "lang", "source")
    assert_meets_targets(mix_sources(spark, small_feed).collect(), docs)
