"""Count tokens using a cache keyed by content digest, so a tokenizer never re-encodes the same content.

The cache is a Parquet table of ``digest, n_tokens``, partitioned by the tokenizer's ``version`` digest. It is
append-only and written through Spark's commit protocol, so a failed run leaves it unchanged and the next run encodes
the remaining cache misses.

Edge cases: null text is treated as empty and has 0 tokens. Every row gets its own result, regardless of ``doc_id``.
Empty input produces an empty result, and other columns are never read.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, sha2, unhex

from windowaudit import storage
from windowaudit.llm.batches import slice_batches
from windowaudit.llm.rows import join_group_summaries, text_or_empty, with_ids
from windowaudit.llm.tokenizer import ID, TokenizerFile, broadcast_encoder

_CACHE_SCHEMA = "digest binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, was_cached`` for the content of each row.

    The content is the text after replacing null with an empty string and applying ``normalise``. The same content is
    both hashed *and* encoded, so a cached count is valid for every text that maps to it. ``normalise`` defaults to the
    identity, because a byte-level tokenizer distinguishes all other text variants.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/version={tokenizer.version}"
    normalised = docs.select("doc_id", normalise(text_or_empty()).alias("text"))
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    doc_digests = storage.materialize(normalised.select("doc_id", n_bytes, digest))
    distinct_digests = doc_digests.groupBy("digest").agg(
        count("*").alias("members"), F.min("doc_id").alias("doc_id")
    )
    cache_lookup = storage.materialize(
        distinct_digests.join(_read_cached_counts(spark, cache_path), "digest", "left")
    )
    get_encoder = broadcast_encoder(spark, tokenizer)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            n_tokens = pc.divide(
                pc.binary_length(get_encoder().encode(batch["text"])), ID.itemsize
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    misses = cache_lookup.filter("n_tokens IS NULL")
    miss_counts = (
        with_ids(normalised, misses)
        .select(digest, "text")
        .mapInArrow(count_partition_tokens, _CACHE_SCHEMA)
    )
    new_counts = storage.materialize(
        miss_counts.distinct().join(misses.select("digest", "members"), "digest")
    )
    if not new_counts.isEmpty():
        new_counts.select("digest", "n_tokens").write.parquet(cache_path, mode="append")

    hits = (
        cache_lookup.filter("n_tokens IS NOT NULL")
        .drop("doc_id")
        .withColumn("was_cached", lit(True))
    )
    counts = hits.unionByName(new_counts.withColumn("was_cached", lit(False)))
    return join_group_summaries(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read the cache, deduplicated by digest: two runs may have appended identical counts for the same cache miss."""
    if not storage.exists(spark, cache_path):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
