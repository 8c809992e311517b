"""Prefix index for an exact set-similarity join over lines (Xiao, Wang, Lin and Yu, 2008).

Each line is represented as a set of words sorted by ascending corpus frequency. Similar lines must share at least one
of their first few words (the *prefix*), so only those words are indexed. Two postings for the same word form a
candidate pair only if they pass three more filters, none of which produces false negatives:

- length: the ratio of the shorter line's size to the longer line's is at least the threshold;
- position: both lines have enough words remaining after this one to reach the required overlap;
- bitmap: the Hamming distance between the lines' 128-bit parity sketches is at most the allowed symmetric difference.

The sketch is less selective for long lines, so these index a slightly longer prefix and must share correspondingly
more prefix words (Wang, Li and Feng, 2012). The few lines that pass every filter get a second, much wider sketch.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Tuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, floor, greatest, least, lit, struct

from windowaudit.llm.batches import (
    lengths_to_bounds,
    hash_words,
    slice_batches,
    mix64,
    positions_within_runs,
    find_run_bounds,
    sort_and_deduplicate_runs,
    split_words,
)
from windowaudit.llm.planes import from_planes, to_planes
from windowaudit.llm.sieve import POSTING_FIELDS, ShuffleLayout, plan_shuffle_layout

_SKETCH_COLUMNS = ("sketch_low", "sketch_high")
_POSTING_DTYPE = np.dtype(
    [
        *POSTING_FIELDS,
        ("line_no", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        *((name, "<i8") for name in _SKETCH_COLUMNS),
    ]
)
_POSTING_COLUMNS = ("doc_id", "line_no", "size", "position", *_SKETCH_COLUMNS)
_POSTING_SCHEMA = "word long, doc_id long, line_no int, size int, position int, sketch_low long, sketch_high long"

_WORDS_PER_EXTRA_POSTING = 64
_WIDE_LANES = 8
_SEGMENTS = 64
_COUNT_DTYPE = np.dtype("<i8")


class WordFrequencies(NamedTuple):
    """Log-scaled word frequency per hash slot, and the total word count.

    Words that hash to the same slot share a level. Collisions can add candidates but never drop a match, because
    prefix filtering is exact under any fixed word order.
    """

    levels: np.ndarray
    words: int


def count_words(texts: DataFrame, num_slots: int) -> WordFrequencies:
    """Count corpus words into ``num_slots`` hash slots. Tasks emit partial counts, which are summed per segment."""
    segment_size = -(-num_slots // _SEGMENTS)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SEGMENTS * segment_size, _COUNT_DTYPE)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                _hash_to_slot(hash_words(split_words(batch["text"])), len(counts)),
                1,
            )
        compressed_segments = [
            zstandard.compress(to_planes(segment), 1)
            for segment in counts.reshape(_SEGMENTS, segment_size)
        ]
        yield pa.record_batch(
            {
                "segment": np.arange(_SEGMENTS),
                "counts": pa.array(compressed_segments, pa.binary()),
            }
        )

    def merge_counts(
        segment_key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(segment_size, _COUNT_DTYPE)
        for batch in batches:
            for compressed in batch["counts"].to_pylist():
                planes = np.frombuffer(
                    zstandard.decompress(compressed), np.uint8
                ).reshape(-1, segment_size)
                counts += from_planes(planes, _COUNT_DTYPE, segment_size)
        levels = np.minimum(6 * np.log2(counts + 1), 255).astype(np.uint8)
        yield pa.record_batch(
            {
                "segment": [segment_key[0]],
                "levels": [levels.tobytes()],
                "words": [counts.sum()],
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "segment long, counts binary"
    )
    segments = sorted(
        partial_counts.groupBy("segment")
        .applyInArrow(merge_counts, "segment long, levels binary, words long")
        .collect()
    )
    return WordFrequencies(
        np.frombuffer(b"".join(row.levels for row in segments), np.uint8),
        sum(row.words for row in segments),
    )


def find_candidate_postings(
    texts: DataFrame,
    frequencies: WordFrequencies,
    percent: int,
    layout: ShuffleLayout | None = None,
) -> DataFrame:
    """Return postings that pass the filters with at least one other posting, or whose word is a hot key (``crowded``).

    ``texts`` has ``doc_id, text`` and the ``line_numbers`` to exclude. Returns ``word`` and the ``posting`` struct.
    """
    layout = layout or plan_shuffle_layout(
        texts.sparkSession, frequencies.words * (105 - percent) // 100, _POSTING_DTYPE
    )

    def generate_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            yield _build_prefix_postings(batch, frequencies.levels, percent)

    def select_candidates(postings: np.ndarray) -> pa.RecordBatch:
        candidate_indices = np.concatenate(
            [
                np.flatnonzero(postings["crowded"]),
                _find_matching_posting_indices(postings, percent),
            ]
        )
        columns = {name: postings[name][candidate_indices] for name in _POSTING_COLUMNS}
        return pa.record_batch(
            {"word": postings["key"][candidate_indices].view(np.int64), **columns}
        )

    return layout.run(
        texts, generate_postings, _POSTING_DTYPE, select_candidates, _POSTING_SCHEMA
    ).select("word", struct(*_POSTING_COLUMNS).alias("posting"))


def passes_filters(left: Column, right: Column, percent: int) -> Column:
    """Return whether two postings for the same word pass the length, positional and bitmap filters."""
    total_size = left["size"].cast("long") + right["size"]
    max_overlaps = [
        posting["size"]
        - greatest(posting["position"] - _extra_prefix_length(posting), lit(0))
        for posting in (left, right)
    ]
    can_meet_threshold = (100 + percent) * least(*max_overlaps) >= percent * total_size
    return can_meet_threshold & (
        (100 + percent) * sketch_distance(left, right) <= (100 - percent) * total_size
    )


def sketch_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two sketches, a lower bound on the lines' symmetric difference size."""
    return sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in _SKETCH_COLUMNS
    )


def with_wide_sketch(lines: DataFrame) -> DataFrame:
    """Add ``wide``, a 512-bit parity sketch of the words in ``text``. The words must be distinct."""

    def append_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            sketches = np.column_stack(
                _compute_parity_sketches(hash_words(words), words.bounds, _WIDE_LANES)
            )
            offsets = np.arange(len(sketches) + 1, dtype=np.int32) * _WIDE_LANES
            yield batch.append_column(
                "wide", pa.ListArray.from_arrays(offsets, sketches.reshape(-1))
            )

    return lines.mapInArrow(
        append_sketches, f"{lines.schema.toDDL()}, wide array<long>"
    )


def passes_wide_filter(left: Column, right: Column, percent: int) -> Column:
    """Return whether two postings pass the 512-bit bitmap filter. Both must include their line's ``wide`` sketch."""
    hamming_distance = sum(
        bit_count(left["wide"][lane].bitwiseXOR(right["wide"][lane]))
        for lane in range(_WIDE_LANES)
    )
    return (100 + percent) * hamming_distance <= (100 - percent) * (
        left["size"].cast("long") + right["size"]
    )


def min_shared_words(left: Column, right: Column) -> Column:
    """Return the minimum number of shared prefix words on which two similar lines must pass the filters."""
    return 1 + least(_extra_prefix_length(left), _extra_prefix_length(right))


def _extra_prefix_length(posting: Column) -> Column:
    return floor(posting["size"] / _WORDS_PER_EXTRA_POSTING)


def _hash_to_slot(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return ((hashes >> 32) * num_slots >> 32).view(np.int64)


def _build_prefix_postings(
    batch: pa.RecordBatch, levels: np.ndarray, percent: int
) -> np.ndarray:
    words = split_words(batch["text"])
    hashes = hash_words(words)
    line_bounds = np.concatenate(
        [[0], np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))]
    )
    sort_keys = (
        levels[_hash_to_slot(hashes, len(levels))].astype(np.uint64) << 56 | hashes >> 8
    )
    tokens, bounds = sort_and_deduplicate_runs(sort_keys, line_bounds)
    sizes = np.diff(bounds)

    line_counts = pc.count_substring(batch["text"], "\n").fill_null(0).to_numpy() + 1
    excluded_lines = batch["line_numbers"]
    excluded_counts = excluded_lines.value_lengths().fill_null(0).to_numpy()
    min_overlap = -(-sizes * percent // 100)
    prefix_lengths = np.minimum(
        sizes - min_overlap + 1 + sizes // _WORDS_PER_EXTRA_POSTING, sizes
    )
    prefix_lengths[
        np.repeat(lengths_to_bounds(line_counts)[:-1], excluded_counts)
        + excluded_lines.flatten().to_numpy()
    ] = 0

    line_indices = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = positions_within_runs(prefix_lengths)
    postings = np.zeros(len(line_indices), _POSTING_DTYPE)
    postings["key"] = mix64(tokens[bounds[line_indices] + positions])
    postings["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), line_counts)[
        line_indices
    ]
    postings["line_no"] = positions_within_runs(line_counts)[line_indices]
    postings["size"], postings["position"] = sizes[line_indices], positions
    for name, parity in zip(
        _SKETCH_COLUMNS, _compute_parity_sketches(tokens, bounds, len(_SKETCH_COLUMNS))
    ):
        postings[name] = parity[line_indices]
    return postings


def _compute_parity_sketches(
    tokens: np.ndarray, bounds: np.ndarray, num_lanes: int
) -> list[np.ndarray]:
    """Compute a parity sketch of ``num_lanes`` 64-bit integers for each token set.

    Each token flips one bit. ``num_lanes`` must be a power of two.
    """
    token_lanes = (tokens >> 6 & num_lanes - 1).astype(np.uint8)
    bit_masks = 1 << (tokens & 63)
    cumulative_xor = np.zeros(len(tokens) + 1, np.uint64)
    sketches = []
    for lane in range(num_lanes):
        np.bitwise_xor.accumulate(
            bit_masks * (token_lanes == lane), out=cumulative_xor[1:]
        )
        sketches.append(
            (cumulative_xor[bounds[:-1]] ^ cumulative_xor[bounds[1:]]).view(np.int64)
        )
    return sketches


def _find_matching_posting_indices(postings: np.ndarray, percent: int) -> np.ndarray:
    """Return the indices of postings that satisfy ``passes_filters`` with another posting, excluding hot keys.

    Each word's postings are sorted by size, so the length and positional filters limit comparisons to a short range
    of subsequent postings.
    """
    indices = np.flatnonzero(~postings["crowded"])
    run_lengths = np.diff(find_run_bounds(postings["key"][indices]))
    sort_keys = (
        np.repeat(np.arange(len(run_lengths)), run_lengths) << 40
        | postings["size"][indices]
    )
    order = np.argsort(sort_keys)
    indices, sort_keys = indices[order], sort_keys[order]
    sizes, positions = (
        postings[name][indices].astype(np.int64) for name in ("size", "position")
    )
    sketch_low, sketch_high = (
        postings[name][indices].view(np.uint64) for name in _SKETCH_COLUMNS
    )

    max_overlap = sizes - np.maximum(positions - sizes // _WORDS_PER_EXTRA_POSTING, 0)
    max_candidate_size = max_overlap * (100 + percent) // percent - sizes
    range_ends = np.searchsorted(
        sort_keys, sort_keys - sizes + max_candidate_size, side="right"
    )
    has_match = np.zeros(len(indices), bool)
    left, offset = np.arange(len(indices)), 1
    while len(left := left[range_ends[left] - left > offset]):
        right = left + offset
        hamming_distance = np.bitwise_count(
            sketch_low[left] ^ sketch_low[right]
        ) + np.bitwise_count(sketch_high[left] ^ sketch_high[right])
        passes_bitmap = hamming_distance <= (sizes[left] + sizes[right]) * (
            100 - percent
        ) // (100 + percent)
        matched_left = left[passes_bitmap & (sizes[left] <= max_candidate_size[right])]
        has_match[matched_left] = has_match[matched_left + offset] = True
        offset += 1
    return indices[has_match]
