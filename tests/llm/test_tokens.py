import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lower
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, read_table_rows
from tests.support import rows
from windowaudit.llm import tokenizer
from windowaudit.llm.jobs import count_document_tokens, store_token_ids
from windowaudit.llm.planes import from_planes, to_planes
from windowaudit.llm.token_counts import count_tokens
from windowaudit.llm.token_store import (
    Layout,
    read_documents,
    read_index,
    read_range,
    write_token_store,
)
from windowaudit.llm.tokenizer import ID, Encoder, TokenizerFile

BYTE_LEVEL = TokenizerFile.read()
WORD_LEVEL = TokenizerFile.read("word_bpe_49k.json")
REFERENCE_TOKENIZERS = {
    file: Tokenizer.from_str(file.definition) for file in (BYTE_LEVEL, WORD_LEVEL)
}
ENCODER = Encoder(BYTE_LEVEL)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎  　'.,!aZ7éß漢😀",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


def encode_with_reference(text, *suffix_ids, file=BYTE_LEVEL) -> bytes:
    return np.array(
        [
            *REFERENCE_TOKENIZERS[file]
            .encode(text or "", add_special_tokens=False)
            .ids,
            *suffix_ids,
        ],
        ID,
    ).tobytes()


def build_expected_store_rows(docs):
    sorted_docs = sorted(
        docs, key=lambda doc: [(value is not None, value) for value in doc]
    )
    encoded = [encode_with_reference(text, 2) for _, text in sorted_docs]
    offsets = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, _), offset, ids in zip(sorted_docs, offsets, encoded)
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert ENCODER.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_with_reference(text) for text in texts
    ]


def test_each_tokenizer_matches_reference_when_memo_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 0)
    assert (BYTE_LEVEL.by_words, WORD_LEVEL.by_words) == (True, False)
    for file in REFERENCE_TOKENIZERS:
        encoder = Encoder(file)
        for _ in range(2):
            assert encoder.encode(pa.array(EDGE_CASE_TEXTS)[1:]).to_pylist() == [
                encode_with_reference(x, file=file) for x in EDGE_CASE_TEXTS[1:]
            ]


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.booleans())
def test_planes_round_trip(values, use_bit_planes):
    planes = to_planes(np.array(values, ID), use_bit_planes)
    assert len(planes) == (32 if use_bit_planes else 4)
    assert from_planes(planes, ID, len(values)).tolist() == values


@pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(block_ids=1001, bit_planes=True, shards=3)],
    ids=["bytes", "bits"],
)
def test_store_round_trip(spark, job_dir, layout):
    long_text = " ".join(generate_words(random.Random(4), 70_000))
    docs = [
        *enumerate(EDGE_CASE_TEXTS[::-1]),
        (-5, long_text),
        (3, "again"),
        (3, "again"),
        (None, "no id"),
        (2**62, "# ##"),
    ]
    write_token_store(documents(spark, docs), job_dir, BYTE_LEVEL, layout)
    expected = build_expected_store_rows(docs)
    assert rows(read_documents(spark, job_dir)) == expected

    all_id_bytes = b"".join(ids for *_, ids in expected)
    assert (
        b"".join(ids for _, ids in rows(read_range(spark, job_dir, 900, 3500)))
        == all_id_bytes[4 * 900 : 4 * 3500]
    )
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, docs), job_dir, BYTE_LEVEL, layout)


def test_store_writes_planes_ignores_unindexed_files_and_detects_corruption(
    spark, job_dir
):
    write_token_store(documents(spark, [(1, "hello world")]), job_dir, BYTE_LEVEL)
    chunk = read_index(spark, job_dir).first()
    shard = Path(job_dir, "shards", chunk.file)
    content = shard.read_bytes()
    low_plane_end = chunk.plane_bytes[0]
    assert (
        zstandard.decompress(content[:low_plane_end])
        == encode_with_reference("hello world", 2)[::4]
    )

    # Simulate an orphan file from a failed task attempt, then a flipped bit.
    shard.with_name("00000-lost.planes").write_bytes(content[:5])
    assert rows(read_documents(spark, job_dir)) == build_expected_store_rows(
        [(1, "hello world")]
    )
    shard.write_bytes(
        content[: low_plane_end - 1]
        + bytes([content[low_plane_end - 1] ^ 1])
        + content[low_plane_end:]
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_documents(spark, job_dir).collect()


def test_cache_encodes_each_distinct_text_once_per_tokenizer(spark, job_dir):
    first_docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "another"),
        (None, "no id"),
        (20, "long text " * 50_000),
    ]
    first_counts_df = count_tokens(documents(spark, first_docs), BYTE_LEVEL, job_dir)
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(text)) // 4,
            False,
        )
        for doc_id, text in first_docs
    ]
    assert sorted(map(tuple, first_counts_df.collect()), key=repr) == sorted(
        expected, key=repr
    )

    second_docs_df = documents(
        spark, [(1, "ONE"), (2, "New words"), (3, "new WORDS"), (4, None)]
    )
    second_counts_df = count_tokens(
        second_docs_df, BYTE_LEVEL, job_dir, normalise=lower
    )
    assert rows(second_counts_df) == [
        (1, 3, 1, True),
        (2, 9, 2, False),
        (3, 9, 2, False),
        (4, 0, 0, True),
    ]
    assert (
        spark.read.parquet(job_dir).count()
        == len({text or "" for _, text in first_docs}) + 1
    )

    word_level_df = count_tokens(
        documents(spark, [(1, EDGE_CASE_TEXTS[6])]), WORD_LEVEL, job_dir
    )
    assert rows(word_level_df, "n_tokens", "was_cached") == [
        (len(encode_with_reference(EDGE_CASE_TEXTS[6], file=WORD_LEVEL)) // 4, False)
    ]


def test_empty_tables(spark, job_dir):
    write_token_store(documents(spark, []), f"{job_dir}/store", BYTE_LEVEL)
    assert rows(read_documents(spark, f"{job_dir}/store")) == []
    assert (
        rows(count_tokens(documents(spark, []), BYTE_LEVEL, f"{job_dir}/cache")) == []
    )


def test_jobs_match_reference_tokenizer(spark, small_feed):
    docs = sorted(read_table_rows(small_feed, "documents", "doc_id", "text"))
    assert rows(store_token_ids(spark, small_feed)) == [
        (*row, zlib.crc32(ids)) for *row, ids in build_expected_store_rows(docs)
    ]
    counts = [
        (doc_id, len(text.encode()), len(encode_with_reference(text)) // 4)
        for doc_id, text in docs
    ]
    assert rows(count_document_tokens(spark, small_feed)) == [
        (*row, row[2] > 1024, False) for row in counts
    ]
