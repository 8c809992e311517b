"""Jobs that run the corpus operators with production parameters on the tables at ``data_dir/<name>.parquet``.

Jobs that write output accept ``job_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from windowaudit.llm import (
    chat,
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quality,
    token_counts,
    token_store,
    toxicity,
    warc,
)
from windowaudit.llm.tokenizer import TokenizerFile
from windowaudit.sources.tables import table_path
from windowaudit.storage import new_job_dir

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the evaluation holdout, a deterministic 25% split on ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def store_and_check(docs: DataFrame, job_dir: str | None = None) -> DataFrame:
    """Write a token store, read it back, and return ``doc_id, start, n_tokens`` and the checksum ``ids_crc32``."""
    spark = docs.sparkSession
    path = job_dir or new_job_dir(spark, "tokens")
    token_store.write_token_store(docs, path, TokenizerFile.read())
    stored_docs = token_store.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def store_token_ids(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into a store of compressed byte planes, then read back and summarize each document."""
    return store_and_check(read_corpus_table(spark, data_dir, "documents"), job_dir)


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has at least 80% Jaccard similarity with an earlier line in the corpus."""
    return line_dedup.remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Count tokens per document. Counts are cached in ``job_dir``; reuse it to tokenize only new texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cache_dir = job_dir or new_job_dir(spark, "token-counts")
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = token_counts.count_tokens(docs, TokenizerFile.read(), cache_dir)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. ``predicted`` uses the default threshold and ``rejected`` the per-language threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (col("score") >= toxicity.DEFAULT_TOXICITY.default_threshold).cast(
        "int"
    )
    return toxicity.classify_toxicity(
        docs, read_training_labels(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking documents with 80% overlap of five-word shingles."""
    return near_duplicates.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with altered numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, excluding partial snapshots of longer conversations."""
    return chat.deduplicate_and_render(
        read_corpus_table(spark, data_dir, "conversations")
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents, accepting those that pass the base rules and resemble the labeled high-quality examples."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.classify_quality(docs, trusted=labels.filter("quality = 1"))


def archive_pages(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write pages to a content-addressed archive, rebuild the WARC records, and return their parsed metadata."""
    path = job_dir or new_job_dir(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    return warc.parse_records(warc.read_records(spark, path)).drop("payload")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix of the sources with weights 5, 2, 1, ... and summarize usage per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.summarize_document_usage(
        mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    )
