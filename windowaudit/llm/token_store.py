"""Store token ids as compressed byte or bit planes, with a chunk index for random access.

Directory layout::

    shards/00000-<attempt>.planes    token ids for a range of doc_ids, in order, each document followed by the end id
    index/                           Parquet, one row per chunk

A shard's ids are split into fixed-size blocks; the last may be shorter. Each block of little-endian 32-bit ids is
transposed into 4 byte planes or 32 bit planes, and each plane is compressed as one zstandard frame. Together these
frames form a *chunk*. Each index row holds a chunk's ``file``, ``byte_offset`` and ``plane_bytes``, its global token
offset ``start``, its ``n_ids`` and their ``crc32``, and the ``doc_ids`` and ``doc_lengths`` of the documents that start
in it.

Every task attempt writes its own file, and Spark commits the index rows of only one attempt. A lost executor can
therefore leave an orphaned file, but cannot corrupt the store.

Edge cases: null or empty text is stored as just the end id. Every row is stored: rows with the same ``doc_id`` are
ordered by text, and null ids sort first. Empty input produces an empty store, and other columns are never read.
"""

import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from windowaudit import storage
from windowaudit.llm.batches import (
    lengths_to_bounds,
    to_byte_buffers,
    slice_batches,
    releasing_memory,
    to_binary_array,
)
from windowaudit.llm.planes import from_planes, to_planes
from windowaudit.llm.rows import materialize_in_small_batches
from windowaudit.llm.tokenizer import ID, Encoder, TokenizerFile, broadcast_encoder
from windowaudit.session import shuffle_partitions

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "start": pa.int64(),
        "n_ids": pa.int32(),
        "crc32": pa.int64(),
        "byte_offset": pa.int64(),
        "plane_bytes": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Layout:
    """Write options for a token store. Readers get all the metadata they need from the index.

    Attributes:
        end_id: the end-of-document token id appended to every document.
        block_ids: token ids per chunk, which sets the granularity of random access.
        bit_planes: transpose into bit planes instead of byte planes.
        level: the zstandard compression level.
        shards: number of shard files; defaults to the session's shuffle partition count.
    """

    end_id: int = 2
    block_ids: int = 2**17
    bit_planes: bool = False
    level: int = 1
    shards: int | None = None


DEFAULT_LAYOUT = Layout()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    layout: Layout = DEFAULT_LAYOUT,
) -> None:
    """Encode ``doc_id, text`` into a new store at ``path``, on any file system accessible to both Spark and Arrow."""
    spark = docs.sparkSession
    if storage.exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds a token store")
    shard_dir = _resolve_shard_folder(spark, path)
    get_encoder = broadcast_encoder(spark, tokenizer)
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(layout.shards or shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_partition = releasing_memory(
        lambda batches: _write_shard(batches, shard_dir, get_encoder, layout)
    )
    chunks = materialize_in_small_batches(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )
    # This unpartitioned window processes only one row per shard.
    prior_shards = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_offsets = chunks.groupBy("shard").agg(
        zeroifnull(F.sum(F.sum("n_ids")).over(prior_shards)).alias("before")
    )
    index = chunks.join(shard_offsets, "shard").withColumn(
        "start", col("start") + col("before")
    )
    index.select(_INDEX_SCHEMA.names).write.parquet(f"{path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``, with ids as little-endian 32-bit integers. Each task streams one shard."""
    index = read_index(spark, path)
    shard_dir = _resolve_shard_folder(spark, path)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    index_by_shard = index.repartitionById(n_shards, "shard").sortWithinPartitions(
        "start"
    )

    @releasing_memory
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, lengths, buffer = [], [], bytearray()
        for chunk, ids in _read_chunks(batches, shard_dir):
            start = chunk["start"] - len(buffer) // ID.itemsize
            doc_ids = doc_ids + chunk["doc_ids"]
            lengths = lengths + chunk["doc_lengths"]
            buffer += ids
            bounds = lengths_to_bounds(lengths)
            bounds = bounds[bounds * ID.itemsize <= len(buffer)]
            n_complete = len(bounds) - 1
            n_bytes = bounds[-1] * ID.itemsize
            tokens = to_binary_array(
                np.frombuffer(buffer[:n_bytes], np.uint8), bounds * ID.itemsize
            ).cast(pa.binary())
            columns = [
                pa.array(doc_ids[:n_complete], pa.int64()),
                start + bounds[:-1],
                np.diff(bounds),
                tokens,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            del doc_ids[:n_complete], lengths[:n_complete], buffer[:n_bytes]

    return index_by_shard.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Return ``start, ids`` rows covering the token range ``[start, stop)``. Only overlapping chunks are read."""
    shard_dir = _resolve_shard_folder(spark, path)
    chunks = read_index(spark, path).where(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, ids in _read_chunks(batches, shard_dir):
            slice_start = max(start, chunk["start"])
            slice_ids = ids[
                (slice_start - chunk["start"])
                * ID.itemsize : (stop - chunk["start"])
                * ID.itemsize
            ]
            yield pa.record_batch({"start": [slice_start], "ids": [slice_ids]})

    return chunks.repartition(shuffle_partitions(spark), "shard").mapInArrow(
        read_partition, "start long, ids binary"
    )


def _resolve_shard_folder(spark: SparkSession, path: str) -> str:
    """Return the shard directory as an Arrow-compatible URI."""
    return re.sub("^s3[an]:", "s3:", storage.qualify_path(spark, f"{path}/shards"))


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    shard_dir: str,
    get_encoder: Callable[[], Encoder],
    layout: Layout,
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"{shard:05d}-{uuid.uuid4().hex}.planes"
    file_system, root = FileSystem.from_uri(shard_dir)
    file_system.create_dir(root)
    compressor = zstandard.ZstdCompressor(level=layout.level)
    start = 0
    with file_system.open_output_stream(f"{root}/{name}") as file:
        for ids, doc_ids, lengths in _encode_blocks(
            chain([first_slice], slices), get_encoder(), layout
        ):
            frames = [
                compressor.compress(plane)
                for plane in to_planes(ids, layout.bit_planes)
            ]
            row = [
                shard,
                name,
                start,
                len(ids),
                zlib.crc32(ids),
                file.tell(),
                [*map(len, frames)],
                doc_ids,
                lengths,
            ]
            file.write(b"".join(frames))
            start += len(ids)
            yield pa.record_batch([[value] for value in row], _INDEX_SCHEMA)


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, layout: Layout
) -> Iterator[tuple[np.ndarray, list, list]]:
    """Yield blocks of token ids, each with the ids and lengths of the documents that start in it."""
    ids = np.zeros(0, ID)
    doc_starts = np.zeros(0, np.int64)
    doc_ids = []
    lengths = []
    for batch in batches:
        data, bounds = to_byte_buffers(
            encoder.encode(batch["text"]), np.array(layout.end_id, ID).tobytes()
        )
        doc_starts = np.concatenate([doc_starts, len(ids) + bounds[:-1] // ID.itemsize])
        ids = np.concatenate([ids, data.view(ID)])
        doc_ids += batch["doc_id"].to_pylist()
        lengths += (np.diff(bounds) // ID.itemsize).tolist()
        while len(ids) >= layout.block_ids:
            n_docs = np.searchsorted(doc_starts, layout.block_ids)
            yield ids[: layout.block_ids], doc_ids[:n_docs], lengths[:n_docs]
            ids = ids[layout.block_ids :]
            doc_starts = doc_starts[n_docs:] - layout.block_ids
            del doc_ids[:n_docs], lengths[:n_docs]
    if len(ids):
        yield ids, doc_ids, lengths


def _read_chunks(
    batches: Iterable[pa.RecordBatch], shard_dir: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield each index row with its decompressed token ids, after verifying their checksum."""
    file_system, root = FileSystem.from_uri(shard_dir)
    decompressor = zstandard.ZstdDecompressor()
    for name, chunks in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with file_system.open_input_file(f"{root}/{name}") as file:
            for chunk in chunks:
                frame_bounds = lengths_to_bounds(chunk["plane_bytes"])
                frames = file.read_at(frame_bounds[-1], chunk["byte_offset"])
                planes = [
                    decompressor.decompress(frames[start:end])
                    for start, end in zip(frame_bounds, frame_bounds[1:])
                ]
                stacked_planes = np.frombuffer(b"".join(planes), np.uint8).reshape(
                    len(planes), -1
                )
                ids = from_planes(stacked_planes, ID, chunk["n_ids"]).tobytes()
                if zlib.crc32(ids) != chunk["crc32"]:
                    raise ValueError(
                        f"the chunk at byte {chunk['byte_offset']} of {name} is damaged"
                    )
                yield chunk, ids
