"""Shuffle the postings of a similarity join by key, and keep only those that may have a match.

A join emits about as many keys as the corpus has words, and nearly all of them are unmatched. As rows they would be
several times the size of the corpus, so they are shuffled as compressed payloads, one per target bucket, and only
the candidates become rows. The number of buckets grows with the corpus while their size stays constant. When there
are many buckets, the shuffle runs in multiple stages to avoid small payloads.

A key with very many postings is a *hot key*, flagged by the ``crowded`` field. Wherever one is detected, one of its
postings goes to the key's original bucket to propagate the flag, and the rest are spread across buckets. Hot-key
postings are always retained, so no single task receives an entire hot key and no match is lost.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Tuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from windowaudit.llm.batches import mix64, releasing_memory, find_run_bounds
from windowaudit.llm.planes import from_planes, to_planes
from windowaudit.session import shuffle_partitions

# Every posting starts with these fields. ShuffleLayout populates the last two.
POSTING_FIELDS = [
    ("key", "<u8"),
    ("doc_id", "<i8"),
    ("bucket", "<u4"),
    ("crowded", "?"),
]

_BUCKET_BYTES = 10 * 2**20


@dataclass(frozen=True)
class ShuffleLayout:
    """The layout of a postings shuffle. It affects a join's performance, never its result.

    Attributes:
        buckets: number of buckets that keys are hash-partitioned into.
        fan_out: maximum number of payloads that one stage splits its postings into.
        crowd_in_slice: number of postings within one input slice at which a key is considered hot.
        crowd_in_bucket: number of postings within its bucket at which a key is considered hot.
    """

    buckets: int
    fan_out: int = 512
    crowd_in_slice: int = 16
    crowd_in_bucket: int = 4096

    def run(
        self,
        texts: DataFrame,
        generate_postings: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
        dtype: np.dtype,
        select_candidates: Callable[[np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Generate and shuffle postings of ``dtype``, then reduce them to rows of ``schema`` with ``select_candidates``.

        ``select_candidates`` receives postings sorted by key, with all postings of a non-hot key in the same call. Keys
        are truncated to their bucket plus 32 bits; any resulting collisions only add candidates.
        """
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)

        @releasing_memory
        def map_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for postings in generate_postings(batches):
                yield _pack_postings(
                    self._addressed(postings),
                    strides[0],
                    TaskContext.get().partitionId(),
                )

        @releasing_memory
        def reduce_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = np.zeros(0, dtype)
            for postings in _unpack_postings(batches, dtype):
                buffer = np.concatenate([buffer, postings]) if len(buffer) else postings
                buffer = buffer.take(np.argsort(buffer["key"]))
                flush_mask = _mark_hot_keys(buffer, self.crowd_in_bucket)
                if flush_mask.any():
                    yield select_candidates(buffer[flush_mask])
                    buffer = buffer.compress(~flush_mask)
            yield select_candidates(buffer)

        # Hot-key redistribution depends on the input slices, so a retried task must read its texts in the same order.
        payloads = texts.sortWithinPartitions("doc_id").mapInArrow(
            map_partition, "route long, pack binary"
        )
        for stride in strides[1:]:
            payloads = payloads.groupBy("route").applyInArrow(
                _make_relay(dtype, stride), payloads.schema
            )
        return payloads.groupBy("route").applyInArrow(reduce_bucket, schema)

    def _addressed(self, postings: np.ndarray) -> np.ndarray:
        bucket = (postings["key"] >> 32) * self.buckets >> 32
        keys = bucket << 32 | postings["key"] & 0xFFFFFFFF
        postings["key"], postings["bucket"] = keys, bucket
        sorted_keys = np.sort(keys)
        lag = self.crowd_in_slice - 1
        hot_keys = np.unique(
            sorted_keys[lag:][
                sorted_keys[lag:] == sorted_keys[: max(len(sorted_keys) - lag, 0)]
            ]
        )
        if len(hot_keys):
            hot_indices = np.flatnonzero(
                hot_keys.take(np.searchsorted(hot_keys, keys), mode="clip") == keys
            )
            rerouted_indices = np.delete(
                hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
            )
            postings["crowded"][hot_indices] = True
            postings["bucket"][rerouted_indices] = (
                mix64(postings["doc_id"][rerouted_indices].view(np.uint64))
                % self.buckets
            )
        return postings


def plan_shuffle_layout(
    spark: SparkSession, estimated_postings: int, dtype: np.dtype
) -> ShuffleLayout:
    """Choose a layout in which each bucket fits in one task, given the estimated number of postings."""
    return ShuffleLayout(
        max(
            shuffle_partitions(spark),
            -(-estimated_postings * dtype.itemsize // _BUCKET_BYTES),
        )
    )


def _mark_hot_keys(sorted_postings: np.ndarray, threshold: int) -> np.ndarray:
    """Flag all hot-key postings in place, and return a mask selecting all but the first posting of each hot key."""
    bounds = find_run_bounds(sorted_postings["key"])
    key_counts = np.diff(bounds)
    mask = np.repeat(
        (key_counts >= threshold)
        | np.logical_or.reduceat(sorted_postings["crowded"], bounds[:-1]),
        key_counts,
    )
    sorted_postings["crowded"] = mask
    mask[bounds[:-1]] = False
    return mask


def _make_relay(dtype: np.dtype, stride: int) -> Callable:
    def repartition_postings(
        route_key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for postings in _unpack_postings(batches, dtype):
            yield _pack_postings(postings, stride, route_key[0].as_py())

    return repartition_postings


def _pack_postings(postings: np.ndarray, stride: int, sender_id: int) -> pa.RecordBatch:
    """Compress one payload per ``stride`` buckets, salting routes by sender so each carries one bucket's worth of data."""
    targets = postings["bucket"] // stride
    order = np.argsort(targets.astype(np.uint16), kind="stable")
    targets, postings = targets[order], postings.take(order)
    bounds = find_run_bounds(targets)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(to_planes(postings[start:stop]))
        for start, stop in zip(bounds, bounds[1:])
    ]
    routes = targets[bounds[:-1]].astype(np.int64) * stride + sender_id % stride
    return pa.record_batch({"route": routes, "pack": pa.array(payloads, pa.binary())})


def _unpack_postings(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Decompress payloads and yield their postings in chunks of up to about twice the target bucket size."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    buffered_bytes = 0
    for batch in batches:
        for payload in batch["pack"].to_pylist():
            planes = np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                dtype.itemsize, -1
            )
            chunks.append(from_planes(planes, dtype, planes.shape[1]).view(np.uint8))
            buffered_bytes += planes.size
            if buffered_bytes >= 2 * _BUCKET_BYTES:
                yield np.concatenate(chunks).view(dtype)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield np.concatenate(chunks).view(dtype)
