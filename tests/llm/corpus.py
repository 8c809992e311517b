"""Helpers for building small synthetic test corpora."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "One\x0btwo\x0c",
    "no break   space\x00\x1f\u0085 　\n\n  end ",
    "Ärger İstanbul 漢字 😀😀 é. it's I'LL don't ,.",
    "before<|endoftext|> after <|endoftext|>. <|endoftext",
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score threshold size row first members digest tokens words lines line count position epoch block lane pivot "
    "window version target taken start kept part _piece"
).split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 3000) -> list[str]:
    """Generate random lowercase words with a skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(count))
    return [
        "q" + "".join("abcdefghij"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"z{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return words


def make_df(spark: SparkSession, rows: list[tuple], **column_types: str) -> DataFrame:
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in column_types.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(
            spark, rows, doc_id="int64", text="string", lang="string", source="string"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("untouched") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
