import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, make_df, generate_words
from tests.support import rows
from windowaudit.llm import rows as row_helpers
from windowaudit.llm.token_store import read_index
from windowaudit.operators import joins


def write_corpus(spark, data_dir, docs, labels=(), items=()):
    documents(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, doc_id="int64", toxic="int32").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, items, item_id="int64", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path, job_dir):
    rng = random.Random(12)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(300)]
    item = " ".join(generate_words(rng, 25))
    toxic_ids = set(range(0, 300, 5))
    # The toxic term is synthetic.
    docs = [
        (n, text + " blorgface" * (n in toxic_ids), "en", "abc"[n % 3])
        for n, text in enumerate(texts)
    ]
    docs += [(301, texts[1], "en", "a"), (302, texts[2].upper() + " more", None, "b")]
    docs += [docs[3], (None, "no id", "en", "a")]
    docs += [
        (303, f"{texts[4][:200]} {item} end", "en", "c"),
        (304, None, None, None),
        (305, "", "en", "a"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        docs,
        [(n, int(n in toxic_ids)) for n in range(250)],
        [(1, item)],
    )

    result = rows(corpus_pipeline.run(spark, data_dir, job_dir))
    outputs = [
        spark.read.parquet(f"{job_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == documents(spark, []).dtypes for output in outputs)
    raw, non_toxic, deduped, decontaminated, mixed = (
        Counter(row[:4] for row in x) for x in [docs, *map(rows, outputs)]
    )
    assert {doc[0] for doc in raw - non_toxic} == toxic_ids
    assert {doc[0] for doc in non_toxic - deduped} == {301, 302, 3, None}
    assert {doc[0] for doc in deduped - decontaminated} == {303}
    assert mixed.keys() < decontaminated.keys() and set(mixed.values()) == {1, 2}
    assert [row[0] for row in result] == sorted(doc[0] for doc in mixed.elements())
    assert sum(
        n for (n,) in rows(read_index(spark, f"{job_dir}/token_store"), "n_ids")
    ) == sum(x[2] for x in result)


def test_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, -1], ids=["broadcast", "shuffled"]
)
def test_id_filters_match_for_broadcast_and_shuffle_joins(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])
    ids_df = docs_df.filter("text != 'c'")
    assert rows(row_helpers.with_ids(docs_df, ids_df), "text") == [
        ("a",),
        ("b",),
        ("d",),
    ]
    assert rows(row_helpers.without_ids(docs_df, ids_df), "text") == [("c",)]
