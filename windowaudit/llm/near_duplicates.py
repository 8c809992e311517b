"""Cluster documents by exact Jaccard similarity of word shingles, using PartEnum signatures to generate candidates.

1. Documents with identical shingle sets are deduplicated, with the smallest ``doc_id`` as their representative.
2. Signatures are shuffled and filtered, and documents that share one form a candidate *bucket*.
3. Each candidate points to the member of its largest bucket with the most shared signatures, follows these pointers
   to a *pivot*, and is compared with it. This resolves a near-duplicate group of any size with one comparison per member.
4. Documents that share a bucket but did not match the same pivot are compared in bounded blocks, with each task
   returning a spanning forest. This preserves connectivity without materializing all pairs.

Edge cases: null, empty and blank texts have no shingles and match nothing. Rows with a null ``doc_id`` are dropped,
and rows with the same ``doc_id`` are deduplicated, keeping the greatest text. The similarity threshold is inclusive.
An empty input produces an empty result, and other columns are never read.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from windowaudit.llm.batches import (
    lengths_to_bounds,
    slice_batches,
    mix64,
    releasing_memory,
    find_run_bounds,
    sum_runs,
)
from windowaudit.llm.partenum import SIGNATURE_DTYPE, Similarity, compute_fingerprints
from windowaudit.llm.rows import (
    join_group_summaries,
    salted_join,
    materialize_in_small_batches,
    deduplicate_by_id,
    find_duplicate_groups,
    with_ids,
    without_ids,
)
from windowaudit.llm.sieve import ShuffleLayout, plan_shuffle_layout
from windowaudit.operators.components import connected_components
from windowaudit.storage import materialize

DEFAULT_SIMILARITY = Similarity()

# Each document counts as at least this many shingles, which bounds the number of documents per block.
_MIN_WEIGHT = 256
_COLUMN_CHUNK_SIZE = 2048
_POINTER_DOUBLINGS = 2


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    block_shingles: int = 2**17,
    sieve: ShuffleLayout | None = None,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per document, labelling each component by its smallest ``doc_id``.

    ``block_shingles`` and ``sieve`` control the amount of work per task; they never affect the result.
    """
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    exact_groups = materialize(_group_identical_sets(texts, similarity))
    distinct_texts = without_ids(texts, exact_groups.filter("doc_id != first"))
    sieve = sieve or plan_shuffle_layout(
        docs.sparkSession,
        exact_groups.agg(F.sum("n_shingles")).first()[0] or 0,
        SIGNATURE_DTYPE,
    )

    buckets = materialize_in_small_batches(
        _build_candidate_buckets(distinct_texts, similarity, sieve)
    )
    shingle_sets = materialize_in_small_batches(
        _build_shingle_sets(
            with_ids(texts, buckets.select("doc_id").distinct()), similarity
        )
    )
    pivot_results = materialize(_compare_with_pivots(buckets, shingle_sets, similarity))
    edges = pivot_results.filter("linked").select(
        col("doc_id").alias("a"), col("pivot").alias("b")
    )
    edges = edges.union(
        _compare_blocks(
            buckets, pivot_results, shingle_sets, similarity, block_shingles
        )
    )
    exact_edges = exact_groups.select(col("doc_id").alias("a"), col("first").alias("b"))

    nodes = materialize(connected_components(edges.union(exact_edges).filter("a != b")))
    labelled_nodes = join_group_summaries(
        nodes,
        find_duplicate_groups(nodes, ["component"], F.min("node").alias("smallest")),
        ["component"],
    )
    return exact_groups.join(
        labelled_nodes, col("doc_id") == col("node"), "left"
    ).select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, with all its columns."""
    duplicates = cluster_near_duplicates(docs, similarity).filter(
        "doc_id != component_id"
    )
    return without_ids(deduplicate_by_id(docs), duplicates)


def _group_identical_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, n_shingles`` and ``first``, the smallest ``doc_id`` with the same non-empty shingle set."""

    @releasing_memory
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = similarity.shingle_sets(batch["text"])
            columns = [
                batch["doc_id"],
                np.diff(bounds),
                *compute_fingerprints(shingles, bounds),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "low", "high"])

    schema = "doc_id long, n_shingles long, low long, high long"
    fingerprints = materialize_in_small_batches(
        texts.mapInArrow(fingerprint_batches, schema)
    )
    duplicate_groups = find_duplicate_groups(
        fingerprints.filter("n_shingles > 0"),
        ["low", "high"],
        F.min("doc_id").alias("first"),
    )
    return join_group_summaries(
        fingerprints, duplicate_groups, ["low", "high"], "left"
    ).select("doc_id", "n_shingles", coalesce("first", "doc_id").alias("first"))


def _build_candidate_buckets(
    texts: DataFrame, similarity: Similarity, sieve: ShuffleLayout
) -> DataFrame:
    """Return ``bucket, doc_id, members, pivot`` for the shared signatures that remain after prefix filtering.

    All documents rank signatures in the same order, by document frequency, so two similar documents both keep the
    rarest signature that they share.
    """

    def generate_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            yield np.concatenate(
                list(similarity.signatures(batch["doc_id"].to_numpy(), *shingle_sets))
            )

    schema = (
        "doc_id long, band byte, spare int, bucket long, holders long, signatures long"
    )
    signature_counts = (
        sieve.run(
            texts,
            generate_signatures,
            SIGNATURE_DTYPE,
            _group_shared_signatures,
            schema,
        )
        .groupBy("doc_id", "band", "spare", "bucket", "holders")
        .agg(F.sum("signatures").alias("signatures"))
    )
    doc_band_window = Window.partitionBy("doc_id", "band")
    candidates = materialize(
        signature_counts.withColumn(
            "reached",
            F.sum("signatures").over(
                doc_band_window.orderBy(desc("holders"), "bucket")
            ),
        )
        .withColumn("shared", F.sum("signatures").over(doc_band_window))
        .filter("reached > spare")
        .select("bucket", "doc_id", "shared")
    )
    pivot_agg = F.max(struct("shared", "doc_id")).alias("pivot")
    return join_group_summaries(
        candidates.drop("shared"),
        find_duplicate_groups(candidates, ["bucket"], pivot_agg),
        ["bucket"],
    )


def _group_shared_signatures(postings: np.ndarray) -> pa.RecordBatch:
    """Drop singleton signatures, and merge those shared by the same documents into a bucket keyed by their ID hashes."""
    doc_freqs = np.diff(find_run_bounds(postings["key"]))
    postings = postings.compress(
        np.repeat(doc_freqs > 1, doc_freqs) | postings["crowded"]
    )
    bounds = find_run_bounds(postings["key"])
    doc_freqs = np.diff(bounds)
    doc_band_hashes = mix64(
        mix64(postings["doc_id"].view(np.uint64)) + postings["band"].astype(np.uint64)
    )
    buckets = np.where(
        postings["crowded"],
        postings["key"],
        np.repeat(sum_runs(doc_band_hashes, bounds), doc_freqs),
    )
    _, first_indices, signature_counts = np.unique(
        mix64(buckets) + doc_band_hashes, return_index=True, return_counts=True
    )
    return pa.record_batch(
        {
            **{
                name: postings[name][first_indices]
                for name in ("doc_id", "band", "spare")
            },
            "bucket": buckets[first_indices].view(np.int64),
            "holders": np.where(
                postings["crowded"],
                np.iinfo(np.int64).max,
                np.repeat(doc_freqs, doc_freqs),
            )[first_indices],
            "signatures": signature_counts,
        }
    )


def _build_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    @releasing_memory
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = similarity.shingle_sets(batch["text"])
            shingle_sets = pa.ListArray.from_arrays(
                bounds.astype(np.int32), shingles.view(np.int64)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingle_sets})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _compare_with_pivots(
    buckets: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each candidate with its pivot and return ``doc_id, size, pivot, linked``."""
    doc_pivots = buckets.groupBy("doc_id").agg(
        F.max(struct("members", "pivot"))["pivot"]["doc_id"].alias("pivot")
    )
    doc_pivots = materialize(doc_pivots)
    for _ in range(_POINTER_DOUBLINGS):
        next_pivots = salted_join(
            doc_pivots,
            doc_pivots.toDF("pivot", "onward"),
            ["pivot"],
            spread_by="doc_id",
        )
        doc_pivots = materialize(
            next_pivots.select("doc_id", col("onward").alias("pivot"))
        )
    pairs = salted_join(
        doc_pivots, shingle_sets.toDF("pivot", "theirs"), ["pivot"], spread_by="doc_id"
    ).join(shingle_sets, "doc_id")
    size, pivot_size, overlap = (
        F.size(shingles).cast("long")
        for shingles in ("shingles", "theirs", array_intersect("shingles", "theirs"))
    )
    is_similar = similarity.holds(overlap, size, pivot_size)
    return pairs.select(
        "doc_id", size.alias("size"), "pivot", is_similar.alias("linked")
    )


def _compare_blocks(
    buckets: DataFrame,
    pivot_results: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Return edges ``a, b`` for the candidates that the pivot comparisons left unresolved.

    Each pivot's documents form two groups (column ``team``), matched and unmatched, and each group is split into
    blocks. Two blocks are compared if they share a bucket, unless both belong to the same matched group. Each bucket's
    largest matched group is excluded from one side of that join, so its blocks are never paired with each other.
    """
    pivot_results = pivot_results.select(
        "doc_id", "size", xxhash64("pivot", "linked").alias("team"), "linked"
    )
    total_weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    pivot_groups = pivot_results.groupBy("team").agg(
        count("*").alias("members"), ceil(total_weight / block_shingles).alias("blocks")
    )
    block = xxhash64("team", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    rank = when(col("linked"), struct("members", "team")).alias("rank")
    doc_blocks = materialize(
        join_group_summaries(pivot_results, pivot_groups, ["team"]).select(
            "doc_id", block, rank
        )
    )

    bucket_blocks = materialize(
        buckets.join(doc_blocks, "doc_id").select("bucket", "block", "rank").distinct()
    )
    largest_groups = find_duplicate_groups(
        bucket_blocks, ["bucket"], F.max("rank").alias("leader")
    )
    unresolved_blocks = join_group_summaries(
        bucket_blocks, largest_groups, ["bucket"], "left"
    ).filter("rank IS NULL OR rank != leader")
    block_pairs = materialize(
        unresolved_blocks.join(
            bucket_blocks.toDF("bucket", "other", "other_rank"), "bucket"
        )
        .filter("(rank = other_rank) IS NOT TRUE")
        .select(
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
        )
        .distinct()
    )
    exploded_pairs = block_pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_shingles = (
        exploded_pairs.join(doc_blocks, "block")
        .select("left", "right", "doc_id")
        .join(shingle_sets, "doc_id")
    )
    grouped_by_pair = pair_shingles.groupBy("left", "right")
    return grouped_by_pair.applyInArrow(
        lambda table: _build_spanning_forest(table, similarity), "a long, b long"
    ).distinct()


def _build_spanning_forest(shingle_sets: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare all shingle sets in a block pair, and link each document to the smallest ``doc_id`` in its component."""
    shingles = shingle_sets["shingles"].combine_chunks()
    doc_ids = shingle_sets["doc_id"].to_numpy()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    adjacency = similarity.holds(
        _compute_overlap_matrix(shingles.flatten().to_numpy(), sizes),
        sizes[:, None],
        sizes,
    )
    roots = np.full(len(sizes), -1)
    for root in np.argsort(doc_ids):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return pa.table({"a": doc_ids, "b": doc_ids[roots]}).filter(
        doc_ids != doc_ids[roots]
    )


def _compute_overlap_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes as the incidence matrix times its transpose. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_bounds(shingles[order]))
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = lengths_to_bounds(doc_freqs)
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(doc_freqs), _COLUMN_CHUNK_SIZE):
        counts = doc_freqs[start : start + _COLUMN_CHUNK_SIZE]
        incidence = np.zeros((len(sizes), len(counts)), np.float32)
        incidence[
            doc_indices[bounds[start] : bounds[start + len(counts)]],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
