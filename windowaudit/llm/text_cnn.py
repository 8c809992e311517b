"""A small convolutional text classifier (Kim, 2014) on hashed word embeddings, in NumPy.

A word's embedding is the sum of three rows of one embedding table: two indexed by independent hashes of the word, which
limits the impact of a single collision, and one by its stem, which generalises to unseen inflections. Filters of widths
1, 2 and 3 are convolved over the whole text, followed by global max pooling and a logistic output layer.

Max pooling propagates gradients to only a few words of each text, so learning the predictive words from a random
initialisation would take many epochs. Two embedding dimensions are therefore initialised with the words' naive Bayes
log-count ratios (Li et al., 2017). Rows unseen in training stay zero, so out-of-vocabulary words are neutral regardless
of text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from windowaudit.llm.batches import lengths_to_bounds, hash_words, split_words

_KERNEL_WIDTHS = (1, 2, 3)
_PADDING_WIDTH = max(_KERNEL_WIDTHS) - 1
_STEM_BYTES = 6
_PADDING_INDEX = 0
_POSITIONS_PER_BATCH = 2**13
# Log-count ratio parameters: the per-text count cap, the discount for chance occurrences, and the prior's weight.
_COUNTED_PER_TEXT = 3
_CHANCE_COUNT = 2
_PRIOR_COUNT = 20

_WORD_BYTES = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII punctuation and spaces: the Latin-1, general and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    table_bits: int = 20
    dimensions: int = 4
    filters_per_width: int = 4
    steps: int = 300
    batch_size: int = 24
    learning_rate: float = 0.03
    embedding_rate: float = 0.02
    seed: int = 0


@dataclass
class TextCnn:
    """A trained text CNN. Its size depends only on its settings: 16 MiB by default."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Long texts are max-pooled incrementally."""
        indices, bounds = compute_embedding_indices(texts, len(self.table))
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, bounds[-1], _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, bounds[-1])
            conv_out = (
                self.filters @ self._windows(indices[start : stop + _PADDING_WIDTH]).T
            )
            text_slice = slice(
                np.searchsorted(bounds, start, side="right") - 1,
                np.searchsorted(bounds, stop),
            )
            batch_max = np.maximum.reduceat(
                conv_out, np.maximum(bounds[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], batch_max)
        return self._read_out(pooled.T)[1].astype(np.float64)

    @classmethod
    def fit(
        cls, texts: Sequence[pa.Array], labels: np.ndarray, settings: CnnSettings
    ) -> "TextCnn":
        """Minimise the log loss on batches of ``texts``, using Adam for the layers and SGD for the embeddings."""
        examples = []
        for text_batch in texts:
            indices, bounds = compute_embedding_indices(
                text_batch, 2**settings.table_bits
            )
            examples += np.split(indices[: bounds[-1]], bounds[1:-1])
        rng = np.random.default_rng(settings.seed)
        model, filter_mask = cls._initial(examples, labels, settings, rng)
        params = [model.filters, model.filter_bias, model.output, model.output_bias]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step in range(1, settings.steps + 1) if examples else ():
            batch_ids = rng.integers(len(examples), size=settings.batch_size)
            param_grads, indices, embedding_grads = model.gradients(
                [examples[i] for i in batch_ids], labels[batch_ids]
            )
            param_grads[0] *= filter_mask
            lr = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
            for param, grad, first_moment, second_moment in zip(
                params, param_grads, first_moments, second_moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= (
                    lr
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
                )
            np.subtract.at(
                model.table, indices, settings.embedding_rate * embedding_grads[:, None]
            )
            model.table[_PADDING_INDEX] = 0
        return model

    def gradients(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns:
            The gradients of the four weight and bias arrays, the embedding indices of the words selected by max
            pooling, and the gradients of those words' embeddings.
        """
        indices = np.concatenate([*examples, examples[0][:_PADDING_WIDTH]])
        bounds = lengths_to_bounds([len(example) for example in examples])
        windows = self._windows(indices)
        conv_out = self.filters @ windows.T
        max_pos = np.stack(
            [
                start + conv_out[:, start:stop].argmax(axis=1)
                for start, stop in zip(bounds, bounds[1:])
            ]
        )
        hidden, scores = self._read_out(conv_out[np.arange(len(self.filters)), max_pos])

        logit_grads = (scores - labels) / len(labels)
        pooled_grads = logit_grads[:, None] * self.output * (hidden > 0)
        param_grads = [
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_pos]),
            pooled_grads.sum(axis=0),
            logit_grads @ hidden,
            logit_grads.sum(keepdims=True),
        ]
        word_pos = (max_pos[:, :, None] + np.arange(_PADDING_WIDTH + 1)).reshape(-1)
        return (
            param_grads,
            indices[word_pos],
            (pooled_grads[:, :, None] * self.filters).reshape(len(word_pos), -1),
        )

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        hash1_vectors, hash2_vectors, stem_vectors = (
            self.table.take(column, axis=0) for column in indices.T
        )
        vectors = (hash1_vectors + hash2_vectors + stem_vectors).reshape(-1)
        dimensions = self.table.shape[1]
        return np.ascontiguousarray(
            sliding_window_view(vectors, (_PADDING_WIDTH + 1) * dimensions)[
                ::dimensions
            ]
        )

    def _read_out(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden @ self.output + self.output_bias).astype(np.float64) / 2
        )

    @classmethod
    def _initial(
        cls,
        examples: list[np.ndarray],
        labels: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> tuple["TextCnn", np.ndarray]:
        """Return the initialised model and a mask of the weights within each filter's kernel width."""
        table = np.zeros((2**settings.table_bits, settings.dimensions), np.float32)
        table[:, 0] = (
            _log_count_ratios(
                [example[:, :2] for example in examples], labels, len(table)
            )
            / 2
        )
        table[:, 1] = _log_count_ratios(
            [example[:, 2] for example in examples], labels, len(table)
        )
        table[_PADDING_INDEX] = 0

        widths = np.repeat(_KERNEL_WIDTHS, settings.filters_per_width)
        n_filters = len(widths)
        filter_mask = np.repeat(
            np.arange(_PADDING_WIDTH + 1) < widths[:, None], settings.dimensions, axis=1
        )
        filters = rng.normal(0, 0.05, filter_mask.shape) * filter_mask
        filters[np.arange(n_filters), np.arange(n_filters) % 2] += 1
        params = (
            filters,
            -rng.uniform(0.5, 1.5, n_filters),
            np.full(n_filters, 0.3),
            np.array([-3.0]),
        )
        return cls(table, *(param.astype(np.float32) for param in params)), filter_mask


def compute_embedding_indices(
    texts: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three embedding indices of each word, and the bounds of each text.

    Padding precedes every text and follows the last, so no filter spans two texts and an empty text still has a window.
    """
    words = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")),
        _WORD_BYTES,
    )
    hashes = hash_words(words)
    stem_hashes = hash_words(
        words._replace(lengths=np.minimum(words.lengths, _STEM_BYTES))
    )
    word_counts = np.diff(words.bounds)
    bounds = lengths_to_bounds(word_counts + _PADDING_WIDTH)
    positions = np.arange(len(hashes)) + np.repeat(
        _PADDING_WIDTH * np.arange(1, len(word_counts) + 1), word_counts
    )
    indices = np.full((bounds[-1] + _PADDING_WIDTH, 3), _PADDING_INDEX, np.int32)
    for column, hash_bits in enumerate(
        (hashes >> 32, hashes & 0xFFFFFFFF, stem_hashes >> 16 & 0xFFFFFFFF)
    ):
        indices[positions, column] = 1 + (hash_bits * (table_size - 1) >> 32)
    return indices, bounds


def _log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, table_size: int
) -> np.ndarray:
    """Return the smoothed log-count ratio of label 1 to label 0 for each embedding index, clipped at zero."""
    counts = np.zeros((2, table_size), np.float32)
    for indices, label in zip(examples, labels):
        unique_indices, occurrences = np.unique(indices, return_counts=True)
        counts[label, unique_indices] += np.minimum(occurrences, _COUNTED_PER_TEXT)
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    counts[1] = np.maximum(counts[1] - _CHANCE_COUNT, 0)
    log_counts = np.log1p(counts / (_PRIOR_COUNT * totals / totals.sum()))
    return np.maximum(log_counts[1] - log_counts[0], 0)
