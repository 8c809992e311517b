"""Vectorized text processing on Arrow batch buffers within a task, without creating a Python object per word."""

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in the concatenated texts in ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def releasing_memory(
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable:
    """Wrap the task function ``work`` to release freed memory to the operating system when it finishes.

    Spark keeps idle Python workers alive. Without this, the Arrow allocator and the C allocator used by NumPy would
    hold each worker at its peak memory usage through all later stages.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if os.name == "posix" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in column ``text``. A single long text can exceed this."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = find_run_bounds(
            lengths_to_bounds(lengths)[:-1] // target_bytes
        ).tolist()
        for start, stop in zip(bounds, bounds[1:]):
            yield batch.slice(start, stop - start)


def to_byte_buffers(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each string and return the concatenated bytes and offsets. Nulls are treated as empty."""
    binary_type = pa.large_binary()
    joined = pc.binary_join_element_wise(
        values.cast(binary_type),
        pa.scalar(b"", binary_type),
        pa.scalar(terminator, binary_type),
        null_handling="replace",
    )
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data`` and the byte offsets in ``bounds``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def split_words(texts: pa.Array, is_word_byte: np.ndarray | None = None) -> WordSpans:
    """Tokenize on ASCII whitespace or, if given, on bytes for which the lookup table ``is_word_byte`` is false.

    Each text is newline-terminated in the returned buffer.
    """
    data, bounds = to_byte_buffers(texts, b"\n")
    in_word = (
        (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        if is_word_byte is None
        else is_word_byte.take(data)
    )
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    return WordSpans(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, bounds)
    )


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word over all of its bytes, in 8-byte chunks."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * HASH_MULTIPLIER
        )

    hashes = hash_chunks(words.starts, words.lengths)
    long_word_idx = np.flatnonzero(words.lengths > 8)
    n_extra_chunks = (words.lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offsets = 8 * (positions_within_runs(n_extra_chunks) + 1)
    hashes[long_word_idx] += sum_runs(
        hash_chunks(
            words.starts[word_idx] + offsets, words.lengths[word_idx] - offsets
        ),
        lengths_to_bounds(n_extra_chunks),
    )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    for shift, multiplier in _MIXING_STEPS:
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def sort_and_deduplicate_runs(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of ``values`` in place, and return the deduplicated runs and their new bounds."""
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[bounds] = True
    unique_idx = np.flatnonzero(is_first_occurrence[:-1])
    return values[unique_idx], np.searchsorted(unique_idx, bounds)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run, given the run lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run modulo 2**64. An empty run sums to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])
