import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_words,
    read_table_rows,
)
from tests.support import rows
from windowaudit.llm.jobs import score_toxicity
from windowaudit.llm.text_cnn import CnnSettings, TextCnn, compute_embedding_indices
from windowaudit.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    classify_toxicity,
    select_training_sample,
)

# Fictional insults used as test data.
INSULTS = ["blorgface", "snarfwit", "Ützkopf"]


def make_labelled_texts(count, seed):
    rng, texts = random.Random(seed), []
    for i in range(count):
        words = generate_words(rng, rng.randint(20, 80))
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((" ".join(words), int(i % 4 == 0)))
    return texts


def make_labels_df(spark, labels):
    return make_df(spark, labels, doc_id="int64", toxic="int32")


def test_f1_score_on_held_out_documents(spark, medium_feed):
    labels = dict(read_table_rows(medium_feed, "labels", "doc_id", "toxic"))
    scored = score_toxicity(spark, medium_feed).collect()
    assert len(scored) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert 2 * tp / (2 * tp + fn + fp) >= 0.8


def test_scores_untruncated_texts_and_edge_case_rows(spark):
    training = make_labelled_texts(400, seed=5)
    long_text = " ".join(generate_words(random.Random(6), 60_000))
    toxic_texts = [long_text + " snarfwit", "“BLORGFACE”!", "ützkopf, " + long_text]
    docs = [(doc_id, text, "en") for doc_id, (text, _) in enumerate(training)]
    docs += [(1000, text, None) for text in toxic_texts] + [
        (None, text, "xx") for text in [long_text, *EDGE_CASE_TEXTS]
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(training)] + [
        (0, 0),
        (1, 0),
        (1000, None),
        (None, 1),
    ]
    classified_df = classify_toxicity(
        documents(spark, docs), make_labels_df(spark, labels)
    )
    expected = [(None, False)] * (len(EDGE_CASE_TEXTS) + 1) + [
        (doc_id, bool(label)) for doc_id, label in labels[:400]
    ]
    assert rows(classified_df, "doc_id", "rejected") == expected + [(1000, True)] * 3


def test_empty_labels_or_documents(spark):
    assert rows(
        classify_toxicity(
            documents(spark, [(1, "snarfwit")]), make_labels_df(spark, [])
        ),
        "rejected",
    ) == [(False,)]
    assert (
        rows(classify_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1)])))
        == []
    )


@pytest.mark.parametrize(
    "bounds, most", [({"sample_rows": 7}, 7), ({"sample_bytes": 50}, 5)]
)
def test_training_sample_respects_row_and_byte_limits(spark, bounds, most):
    docs_df = documents(spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(30)])
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(99)])
    assert (
        select_training_sample(docs_df, labels_df, ToxicitySettings(**bounds)).count()
        == most
    )


def test_calibrates_thresholds_per_language(spark):
    scores = {
        "high": (0.605, 0.9),
        "low": (0.02, 0.105),
        "easy": (0.0, 1.0),
        None: (0.455, 0.7),
    }
    labelled = [
        (lang, class_scores[toxic], toxic)
        for lang, class_scores in scores.items()
        for toxic in (0, 1)
    ] * 20
    labelled += [("rare", 0.9, 0), ("rare", 0.95, 1)]
    labelled = make_df(spark, labelled, lang="string", score="double", toxic="int32")
    assert rows(calibrate_thresholds(labelled)) == [
        (None, 0.46),
        ("easy", 0.3),
        ("high", 0.61),
        ("low", 0.1),
    ]


def test_gradients_match_finite_differences_and_scores_are_batch_independent():
    texts, labels = map(list, zip(*make_labelled_texts(12, seed=7)))
    texts, labels = pa.array(texts), np.array(labels)
    model = TextCnn.fit([texts], labels, CnnSettings(table_bits=10, steps=0))
    model.table[1:] += np.random.default_rng(0).normal(0, 0.2, model.table[1:].shape)
    indices, offsets = compute_embedding_indices(texts, len(model.table))
    layer_grads, pooled_rows, word_grads = model.gradients(
        np.split(indices[: offsets[-1]], offsets[1:-1]), labels
    )
    embedding_grad = np.zeros_like(model.table)
    np.add.at(embedding_grad, pooled_rows, word_grads[:, None])

    def perturbed_loss(layer, idx, delta):
        layer[idx] += delta
        scores = model.score(texts)
        layer[idx] -= delta
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for layer, grad in zip(vars(model).values(), [embedding_grad, *layer_grads]):
        idx = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        assert (
            perturbed_loss(layer, idx, 1e-3) - perturbed_loss(layer, idx, -1e-3)
        ) / 2e-3 == pytest.approx(grad[idx], rel=0.03)
    assert model.score(texts) == pytest.approx(
        [model.score(texts[idx : idx + 1])[0] for idx in range(12)], abs=1e-5
    )
