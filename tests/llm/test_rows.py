import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import documents, make_df
from tests.support import rows
from windowaudit.llm.rows import with_ids, without_ids
from windowaudit.operators import joins
from windowaudit.session import session_settings

IDS = [None, -(2**63), *range(-130, 130), 2**63 - 2, 2**63 - 1]
FILTER_IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    0,
    63,
    64,
    *range(70, 120, 2),
    10**6,
    2**63 - 1,
]


@pytest.mark.parametrize(
    "listed", [FILTER_IDS, [None, *FILTER_IDS]], ids=["without_null", "with_null"]
)
@pytest.mark.parametrize(
    "broadcast_rows", [1000, 10, 2], ids=["list", "bitmap", "shuffled"]
)
def test_all_join_strategies_select_same_rows(
    spark, monkeypatch, broadcast_rows, listed
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    docs_df = documents(spark, [(doc_id, "text") for doc_id in IDS]).withColumns(
        {"word": lit(1), "bits": lit(-1)}
    )
    ids_df = make_df(spark, [(doc_id,) for doc_id in listed], doc_id="int64")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for filter_fn, keep_matches in ((with_ids, True), (without_ids, False)):
            filtered_df = filter_fn(docs_df, ids_df)
            assert filtered_df.columns == docs_df.columns
            assert rows(filtered_df, "doc_id") == [
                (doc_id,) for doc_id in IDS if (doc_id in listed) == keep_matches
            ]
            plan = filtered_df._jdf.queryExecution().executedPlan().toString()
            assert ("hashpartitioning" in plan) == (broadcast_rows == 2)


def test_supports_string_ids(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    docs_df, ids_df = (
        make_df(spark, [(doc_id,) for doc_id in doc_ids], doc_id="string")
        for doc_ids in ("abc", "ac")
    )
    assert rows(without_ids(docs_df, ids_df)) == [("b",)]
