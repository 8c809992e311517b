"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets of sizes a and b with Jaccard similarity t differ in at most k = (a + b)(1 - t) / (1 + t) shingles. The shingle
domain is split into more than k / 2 partitions, and each of those into three parts. Some partition then contains at
most one difference, so the sets agree on two of its three parts. A signature is the hash of a set's shingles in such
a subset of parts, and all three subsets of every partition are enumerated.

The partitioning depends on the size band, a power of two. Signatures are generated for a set's own band, and also
for the next if a similar set could fall in it. Each band has somewhat more partitions than required, so similar sets
are guaranteed to share *several* signatures, and each set can prune one fewer than that number (the ``spare`` field).
The signatures that would cause the most false positives are pruned: first the empty ones, then the most frequent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windowaudit.llm.batches import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    hash_words,
    mix64,
    positions_within_runs,
    sort_and_deduplicate_runs,
    split_words,
    sum_runs,
)
from windowaudit.llm.sieve import POSTING_FIELDS

SIGNATURE_DTYPE = np.dtype([*POSTING_FIELDS, ("band", "i1"), ("spare", "<i4")])

_PARTS = 3
_PARTITIONS_PER_DIFFERENCE = 0.63
_EXTRA_PARTITIONS = 4


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` over sets of ``shingle_words``-word shingles.

    Words are runs of characters other than ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    produces a single shingle, and a text with no words produces none. Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1, and percent between 50 and 100"
            )

    def holds(self, overlap, size, other_size):
        """Check whether sets of these sizes sharing ``overlap`` shingles meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingle hashes, and the offsets that delimit each text."""
        words = split_words(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that a short text still produces one full shingle.
        padded_hashes = np.insert(
            hash_words(words), np.repeat(words.bounds[1:], pad_width), 0
        )
        window_hashes = np.zeros(len(padded_hashes) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            window_hashes *= HASH_MULTIPLIER
            window_hashes += padded_hashes[offset : offset + len(window_hashes)]
        shingle_counts = np.maximum(word_counts - pad_width, word_counts > 0)
        starts = np.repeat(
            lengths_to_bounds(word_counts + pad_width)[:-1], shingle_counts
        ) + positions_within_runs(shingle_counts)
        return sort_and_deduplicate_runs(
            mix64(window_hashes[starts]), lengths_to_bounds(shingle_counts)
        )

    def signatures(
        self, doc_ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield signature postings for each set's own size band, then for the next band where needed."""
        sizes = np.diff(bounds)
        base_band = np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)
        for bands, mask in (
            (base_band, sizes > 0),
            (base_band + 1, sizes * 100 // self.percent > 2**base_band),
        ):
            yield self._sign(
                doc_ids[mask],
                shingles[np.repeat(mask, sizes)],
                sizes[mask],
                bands[mask],
            )

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _sign(
        self,
        doc_ids: np.ndarray,
        shingles: np.ndarray,
        sizes: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        max_sizes = 2**bands
        partition_counts = (
            self._differences(max_sizes, max_sizes) * _PARTITIONS_PER_DIFFERENCE
        ).astype(int) + _EXTRA_PARTITIONS
        slot_counts = partition_counts * _PARTS
        slot_bounds = lengths_to_bounds(slot_counts)

        # Each part covers a range of hash values. A subset of parts is hashed by summing its shingle hashes.
        part_indices = (
            (shingles >> 32).view(np.int64) * np.repeat(slot_counts, sizes)
        ) >> 32
        part_sums = np.zeros((slot_bounds[-1] // _PARTS, _PARTS), np.uint64)
        np.add.at(
            part_sums.reshape(-1),
            np.repeat(slot_bounds[:-1], sizes) + part_indices,
            shingles,
        )
        subset_hashes = (part_sums + np.roll(part_sums, 1, axis=1)).reshape(-1)

        # The first difference in a partition changes two of its signatures, and a second can change the third.
        max_differences = self._differences(
            sizes, np.minimum(sizes * 100 // self.percent, max_sizes)
        )
        prune_budget = (
            slot_counts
            - max_differences
            - np.minimum(max_differences, partition_counts)
            - 1
        )

        empty_indices = np.flatnonzero(subset_hashes == 0)
        empty_counts = np.diff(np.searchsorted(empty_indices, slot_bounds))
        pruned_counts = np.minimum(empty_counts, prune_budget)
        keep_mask = np.ones(len(subset_hashes), bool)
        keep_mask[
            empty_indices[
                positions_within_runs(empty_counts)
                < np.repeat(pruned_counts, empty_counts)
            ]
        ] = False

        slot_ids = (
            positions_within_runs(slot_counts) << 8 | np.repeat(bands, slot_counts)
        ).view(np.uint64)
        postings = np.zeros(np.sum(slot_counts - pruned_counts), SIGNATURE_DTYPE)
        postings["key"] = mix64((subset_hashes + slot_ids * HASH_MULTIPLIER)[keep_mask])
        for name, values in (
            ("doc_id", doc_ids),
            ("band", bands),
            ("spare", prune_budget - pruned_counts),
        ):
            postings[name] = np.repeat(values, slot_counts - pruned_counts)
        return postings


def compute_fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return two 64-bit hashes per shingle set. Identical sets have identical hashes."""
    return [
        sum_runs(values, bounds).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]
