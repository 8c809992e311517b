import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import rows
from windowaudit.llm.decontamination import LeakRules, find_leaks, flag_contaminated
from windowaudit.llm.jobs import flag_benchmark_leaks
from windowaudit.operators import joins

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} walks {} {} to meet {}, who has {} apples. If {} walks {} {} back, how far is that in all?"
ITEM = QUESTION_TEMPLATE.format("Alma", "12", "km", "Boris", "3", "Alma", "12", "km")
SHORT_ITEM = "which gas do green plants take in?"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, item_id="int64", text="string")
    )


def collect_leaks(spark, texts, items, *columns):
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    return rows(leaks_df, "doc_id", "item_id", *columns)


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_flags_reparameterised_questions_without_false_positives(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    leaks = [
        ITEM,
        ITEM.upper(),
        ITEM.lower().replace(" ", " \n "),
        QUESTION_TEMPLATE.format(
            "Chen", "1,200.5", "miles", "Dara", "70", "Chen", "1,200.5", "miles"
        ),
        ITEM.replace("apples", "pears"),
        ITEM[:70],
        " ".join(generate_words(random.Random(8), 50_000)) + " " + ITEM,
        f"tell me {SHORT_ITEM} thanks",
        "too short",
    ]
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Chen", "5", "miles", "Dara", "70", "Emre", "5", "miles"
        ),
        QUESTION_TEMPLATE.format(
            "Chen", "5", "miles", "Chen", "70", "Chen", "5", "miles"
        ),
        QUESTION_TEMPLATE.format(
            "Chen", "5", "miles", "Dara", "70", "Chen", "6", "miles"
        ),
        QUESTION_TEMPLATE.format("Chen", "5", "miles", "Dara", "70", "Chen", "5", "kg"),
        ITEM[:45],
        "Ann Bo Cy Di Ed Flo Gus Hal Ida Jo Kim Lu Max Ned 1 2 3 4 5 6 7 8 9 10 11 12 13 14",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (1, ITEM),
        (1, ITEM),
        (None, SHORT_ITEM),
        (2, None),
        (3, ""),
        (4, "too short"),
        (5, "9 8 7 6 5 4 3 2 1"),
    ]
    docs = [*enumerate(leaks + clean_texts), (None, ITEM), (0, ITEM)]
    flagged_df = flag_contaminated(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    expected = [
        (doc_id, doc_id < len(leaks), int(doc_id < len(leaks)))
        for doc_id in range(len(leaks + clean_texts))
    ]
    assert rows(flagged_df, "doc_id", "contaminated", "n_items") == [
        (None, True, 1),
        expected[0],
        *expected,
    ]


def test_leak_reports_position_and_changed_slots(spark):
    text = (
        "so then "
        + QUESTION_TEMPLATE.format("Chen", "5", "km", "Boris", "3", "Chen", "5", "km")
        + " nobody knows"
    )
    passage = "chen walks 5 km to meet boris who has 3 apples if chen walks 5 km back how far is that in all"
    leaks_df = find_leaks(
        documents(spark, [(7, text)]), make_benchmark_df(spark, [(1, ITEM)])
    )
    assert rows(leaks_df) == [(7, 1, 2, 24, 23, 4, passage)]


@pytest.mark.parametrize("filter_words", [1, 64], ids=["saturated", "selective"])
def test_large_benchmark_prefilter_does_not_change_results(
    spark, monkeypatch, filter_words
):
    rng = random.Random(3)
    items = [(item_id, " ".join(generate_words(rng, 25))) for item_id in range(20)]
    leaked = {
        doc_id: 0 if doc_id % 3 == 0 else doc_id % 20
        for doc_id in range(60)
        if doc_id % 3 < 2
    }
    texts = {doc_id: " ".join(generate_words(rng, 40)) for doc_id in range(60)}
    texts |= {
        doc_id: f"{texts[doc_id]} {items[item_id][1]}"
        for doc_id, item_id in leaked.items()
    }
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rules = LeakRules(filter_words=filter_words)
    leaks_df = find_leaks(
        documents(spark, list(texts.items())), make_benchmark_df(spark, items), rules
    )
    assert rows(leaks_df) == [
        (doc_id, item_id, 40, 64, 25, 0, items[item_id][1])
        for doc_id, item_id in leaked.items()
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_matches_short_unspaced_and_slot_heavy_items_verbatim(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # Synthetic benchmark questions mapped to their token counts.
    items = {
        "Which President succeeded Abraham Lincoln? Andrew Johnson, Ulysses Grant, James Buchanan, "
        "Rutherford Hayes or James Garfield?": 16,
        "Who directed The Empire Strikes Back?": 6,
        "Who wrote Pride and Prejudice?": 5,
        "小明有五个苹果，吃了两个，还剩几个？": 15,
        "แมวกินอะไร": 9,
        "9 8 7 6 5 4 3 2 1": 9,
        "Photosynthesis?": 1,
    }
    copies = [*items, *(f"Quiz: {item} Thanks" for item in items)]
    clean_texts = [
        "Who wrote Crime and Punishment?",
        "Who wrote Pride",
        "1 2 3 4 5 6 7 8 9",
        "9 8 7 6 5 4",
        "小明有五个苹果",
    ]
    expected = [
        (doc_id, *item) for doc_id, item in enumerate([*enumerate(items.values())] * 2)
    ]
    texts = [*copies, "请问小明有五个苹果，吃了两个，还剩几个呢", *clean_texts]
    assert collect_leaks(spark, texts, items, "matched_tokens") == [
        *expected,
        (len(copies), 3, 15),
    ]


def test_detects_copies_with_added_capitalization(spark):
    # Synthetic benchmark questions.
    question = "When did the United States enter the Second World War after the attack on Pearl Harbor?"
    texts = [
        question,
        SHORT_ITEM.capitalize(),
        ITEM.title(),
        ITEM.replace("12", "40").title(),
    ]
    texts += [ITEM.replace("12", "40", 1).title(), ITEM[:45].title()]
    actual = collect_leaks(
        spark,
        texts,
        [question.lower(), SHORT_ITEM, ITEM],
        "matched_tokens",
        "changed_slots",
    )
    assert actual == [(0, 0, 16, 0), (1, 1, 7, 0), (2, 2, 23, 0), (3, 2, 23, 2)]
    assert collect_leaks(
        spark, ["WIE HEISST DIESE STRASSE?"], ["Wie heißt diese Straße?"]
    ) == [(0, 0)]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_matches_slot_values_with_different_token_counts(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    longer_item = QUESTION_TEMPLATE.format(
        "Mary Ann", "1/2", "km", "Jean Luc Roy", "4 5/6", "Mary Ann", "1/2", "km"
    )
    leaks = {
        ITEM.replace("Alma", "Mary Ann"): 25,
        ITEM.replace("12", "1/2"): 25,
        longer_item: 31,
        ITEM: 23,
    }
    clean_texts = [
        QUESTION_TEMPLATE.format(
            "Eva Lu", "7/8", "km", "Bo Li", "3", "Emre", "7/8", "km"
        ),
        QUESTION_TEMPLATE.format(
            "Eva Lu", "7/8", "km", "Bo Li", "3", "Eva Lu", "9", "km"
        ),
    ]
    expected = [
        (doc_id, item_id, n_tokens)
        for doc_id, n_tokens in enumerate(leaks.values())
        for item_id in (0, 1)
    ]
    assert (
        collect_leaks(
            spark, [*leaks, *clean_texts], [ITEM, longer_item], "matched_tokens"
        )
        == expected
    )
    same_name_text = ITEM.replace("Alma", "Mary Ann").replace("Boris", "Mary Ann")
    assert collect_leaks(
        spark, ["Question: " + ITEM.replace("Alma", "Chen"), same_name_text], [ITEM]
    ) == [(0, 0)]


def test_merges_partial_matches_at_nearby_offsets(spark):
    words = generate_words(random.Random(5), 20)
    head, tail = words[:10], words[10:]
    texts = [
        [*head, "so", *tail],
        head + tail[1:],
        head + ["so"] * 19 + tail,
        words * 2,
    ]
    texts += [head + ["so"] * 200 + tail, head * 2]
    actual = collect_leaks(
        spark, map(" ".join, texts), [" ".join(words)], "first_token", "matched_tokens"
    )
    assert actual == [
        (0, 0, 0, 20),
        (1, 0, 0, 19),
        (2, 0, 0, 20),
        (3, 0, 0, 20),
        (3, 0, 20, 20),
    ]


def test_repeated_phrase_in_item_causes_no_false_negatives_or_positives(spark):
    # Synthetic benchmark question.
    phrase = "{} has {} red apples in a bag"
    prefix = phrase.format("Alma", 3) + " that was bought at the market"
    item = f"{prefix} and {phrase.format('Boris', 5)} so who has more"
    texts = [item, item.replace("Alma", "Mary Ann"), prefix, phrase.format("Alma", 3)]
    assert collect_leaks(spark, texts, [item], "matched_tokens") == [
        (0, 0, 27),
        (1, 0, 28),
        (2, 0, 14),
    ]


def test_empty_tables(spark):
    assert (
        rows(
            flag_contaminated(
                documents(spark, []), make_benchmark_df(spark, [(1, ITEM)])
            )
        )
        == []
    )
    assert rows(
        flag_contaminated(documents(spark, [(1, ITEM)]), make_benchmark_df(spark, []))
    ) == [(1, False, 0, 0, 0)]


def test_job_flags_documents_with_13_gram_overlap(spark, medium_feed):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    item_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(medium_feed, "benchmark", "text")
        )
    )
    docs = sorted(read_table_rows(medium_feed, "documents", "doc_id", "text"))
    expected = [
        (doc_id, not item_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    assert (
        rows(flag_benchmark_leaks(spark, medium_feed), "doc_id", "contaminated")
        == expected
    )
    assert any(flag for _, flag in expected)
