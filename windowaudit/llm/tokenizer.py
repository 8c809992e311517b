"""Encode batches of texts using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from windowaudit.llm.batches import lengths_to_bounds, to_byte_buffers, to_binary_array

ID = np.dtype("<u4")

_PUNCTUATION = ",."
_PIECES_PER_CALL = 512
_MEMO_BYTES = 2**27
_BYTES_PER_ENTRY = 200


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer's JSON file. It is broadcast, so executors do not need a local copy.

    Attributes:
        definition: the file's JSON text.
        token_sizes: the byte length of each token's text, packed with the ``ID`` dtype. Empty unless encoding a text
            is guaranteed to equal concatenating the encodings of its words.
    """

    definition: str
    token_sizes: bytes

    @classmethod
    def read(
        cls, file_name: str = "byte_bpe_50k.json", directory: str | None = None
    ) -> "TokenizerFile":
        """Read a local tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(
            directory or os.environ["TOKENIZER_DIR"], file_name
        ).read_text(encoding="utf-8")
        parsed = json.loads(definition)
        return cls(
            definition,
            _token_sizes(parsed) if _supports_per_word_encoding(parsed) else b"",
        )

    @property
    def by_words(self) -> bool:
        return bool(self.token_sizes)

    @property
    def version(self) -> str:
        """A digest of everything that determines the token ids: the file contents and the library version."""
        return hashlib.sha256(
            f"{tokenizers.__version__}\n{self.definition}".encode()
        ).hexdigest()


class Encoder:
    """Produces the same ids as the library does for whole texts, without special tokens, truncation or padding.

    Most words in a corpus are repeats, and BPE merges dominate encoding time. If the tokenizer supports per-word
    encoding, each distinct word is encoded once and its ids are stored in a size-bounded cache.
    """

    def __init__(self, file: TokenizerFile):
        self._tokenizer = tokenizers.Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = file.by_words
        self._token_sizes = np.frombuffer(file.token_sizes, ID)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return each text's token ids as little-endian unsigned 32-bit integers. Null is treated as empty text."""
        if not self._by_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [np.array(encoding.ids, ID).tobytes() for encoding in encodings],
                pa.large_binary(),
            )
        data, bounds = to_byte_buffers(texts)
        split_offsets = _find_word_boundaries(data, bounds)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._encode_pieces(
            pieces.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, piece_bounds = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return to_binary_array(
            ids, piece_bounds[np.searchsorted(split_offsets, bounds)]
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # Evict in LIFO order when the cache is full: the most recently added words tend to be the rarest.
        while self._memo_bytes > _MEMO_BYTES:
            self._memo_bytes -= 2 * len(self._memo.popitem()[1]) + _BYTES_PER_ENTRY
        encoded = list(map(self._memo.get, pieces))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(miss_indices), _PIECES_PER_CALL):
            batch_indices = miss_indices[start : start + _PIECES_PER_CALL]
            self._learn([pieces[i] for i in batch_indices])
            for i in batch_indices:
                encoded[i] = self._memo[pieces[i]]
        return encoded

    def _learn(self, pieces: list[str]) -> None:
        """Encode ``pieces`` and cache their token ids.

        Pieces that the pre-tokenizer would split apart again are concatenated, since encoding one text is cheaper
        than encoding many small ones.
        """
        joinable, separate = [], []
        for piece in pieces:
            (
                joinable if piece[0] in " \n" and not piece[-1].isspace() else separate
            ).append(piece)
        encodings = self._tokenizer.encode_batch_fast(
            ["".join(joinable), *separate], add_special_tokens=False
        )
        ids, pieces = (
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), ID
            ),
            joinable + separate,
        )
        piece_bounds = lengths_to_bounds([len(piece.encode()) for piece in pieces])
        packed_ids = ids.tobytes()
        id_bounds = (
            ID.itemsize
            * lengths_to_bounds(self._token_sizes[ids]).searchsorted(piece_bounds)
        ).tolist()
        self._memo.update(
            zip(
                pieces,
                [packed_ids[start:end] for start, end in zip(id_bounds, id_bounds[1:])],
            )
        )
        self._memo_bytes += 2 * len(packed_ids) + _BYTES_PER_ENTRY * len(pieces)


def broadcast_encoder(
    spark: SparkSession, file: TokenizerFile
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file and return a getter for a lazily created, per-worker encoder.

    The encoder is stored in the worker's copy of the broadcast value, so its cache is reused by all of that worker's
    tasks in a stage and is freed with the broadcast value. A new worker starts with an empty cache.
    """
    broadcast_state = spark.sparkContext.broadcast({"file": astuple(file)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                TokenizerFile(*broadcast_state.value["file"])
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE with the built-in regex and no options that could act across a word boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    may_span_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(
            character.isspace() or character in _PUNCTUATION
            for character in token["content"]
        )
        for token in definition.get("added_tokens") or ()
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition.get("normalizer")
            or may_span_boundary
        )
    )


def _token_sizes(definition: dict) -> bytes:
    """Return each token's byte length, packed in id order. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode())
        for token in definition.get("added_tokens") or ()
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], ID
    ).tobytes()


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table marking the byte pairs that can end a UTF-8 whitespace character."""
    ends_whitespace = np.zeros((256, 256), bool)
    for character in filter(
        str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1))
    ):
        *leading_bytes, last_byte = character.encode()
        ends_whitespace[
            leading_bytes[-1] if leading_bytes else slice(None), last_byte
        ] = True
    return ends_whitespace


_ENDS_BLANK = _build_whitespace_end_table()


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets where the byte-level regex splits regardless of context, plus the texts' ``bounds``.

    Splits occur before a space or newline that follows a non-whitespace character, and between an ASCII letter and a
    comma or full stop.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary[spaces] = ~_ENDS_BLANK[
        data.take(spaces - 2, mode="clip"), data.take(spaces - 1, mode="clip")
    ]
    for punct in _PUNCTUATION:
        punct_offsets = np.flatnonzero(data == ord(punct))
        is_boundary[punct_offsets] = (
            data.take(punct_offsets - 1, mode="clip") | 0x20
        ) - np.uint8(ord("a")) < 26
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
