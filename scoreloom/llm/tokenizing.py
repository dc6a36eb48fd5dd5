"""Encode whole texts as token ids with a given tokenizer.

Token ids are passed between Spark and Python as one binary value per text, packed as little-endian uint32.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreloom import files
from scoreloom.llm.batches import (
    SLICE_BYTES,
    to_binary_column,
    cache_per_worker,
    ragged_bytes,
    unpack_binary_column,
)

ID_TYPE = "<u4"

# Larger slices have a lower proportion of distinct words to look up.
TEXT_SLICE_BYTES = 4 * SLICE_BYTES

_CACHE_BYTES = 96 * 2**20
_BYTES_PER_CACHE_ENTRY = 130
_WORDS_PER_CALL = 4096

# Synthetic text for detecting whether a tokenizer merges across the boundaries from `_find_word_boundaries`.
_PROBE_TEXT = (
    "It's 3.14, e.g.x,y  so.\nNext,\r\n\tline!\n\n a... b 12 345 (c) é ü. End "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return files.resolve_path(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a vocabulary from a URI or a local path on the driver. Executors receive it by broadcast."""
    return (
        files.read_text(spark, path)
        if urlparse(path).scheme
        else Path(path).read_text(encoding="utf-8")
    )


def unpack_ids(token_ids: Column) -> Column:
    """Convert a binary column of packed token ids to an array column."""

    def parse_uint32_le(hex_digits: Column) -> Column:
        return F.conv(
            F.concat(*(F.substring(hex_digits, pos, 2) for pos in (7, 5, 3, 1))), 16, 10
        ).cast("long")

    return F.transform(
        F.regexp_extract_all(F.hex(token_ids), F.lit("(.{8})")), parse_uint32_le
    )


def append_end_id(
    token_ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each row of a ragged array of token ids."""
    return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class TextEncoder:
    """Encodes text columns with a per-word cache, calling the tokenizer only for cache misses.

    `by_word` is safe for tokenizers that never merge a word with the whitespace, period or comma that follows it.
    When it is disabled, each text is treated as a single word.
    """

    def __init__(
        self, encode_each: Callable[[list[str]], Iterable[Sequence[int]]], by_word: bool
    ):
        self._encode_each = encode_each
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of (values, offsets)."""
        data, offsets = ragged_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        words = to_binary_column(data, boundaries).dictionary_encode()
        encodings = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, word_offsets = unpack_binary_column(
            pa.array(encodings, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return token_ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        encodings = list(map(self._known.get, words))
        cache_misses = [i for i, encoding in enumerate(encodings) if encoding is None]
        for i, token_ids in zip(
            cache_misses,
            self._encode_each(
                [words[i].decode(errors="replace") for i in cache_misses]
            ),
        ):
            encodings[i] = self._known[words[i]] = struct.pack(
                f"<{len(token_ids)}I", *token_ids
            )
            self._known_bytes += (
                _BYTES_PER_CACHE_ENTRY + len(words[i]) + 4 * len(token_ids)
            )
        return encodings


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], TextEncoder]:
    """Broadcast a Hugging Face `tokenizers` file and return a getter for each worker's cached encoder.

    The encoder does not add special tokens, pad or truncate. Special token strings in a text are encoded as plain text.
    """
    return cache_per_worker(spark, read_vocabulary(spark, path), _build_encoder)


def max_token_id(spark: SparkSession, path: str) -> int:
    """Return the largest token id in a Hugging Face `tokenizers` file."""
    return max(Tokenizer.from_str(read_vocabulary(spark, path)).get_vocab().values())


def _build_encoder(definition: str) -> TextEncoder:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs one task per core.
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode_each(words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            encodings = tokenizer.encode_batch_fast(
                words[start : start + _WORDS_PER_CALL], add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    return TextEncoder(encode_each, by_word=_splits_at_words(tokenizer))


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None or not all(
        t.special for t in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    data, offsets = ragged_bytes(pa.array([_PROBE_TEXT]))
    words = to_binary_column(data, _find_word_boundaries(data, offsets)).to_pylist()
    return pre_tokenize(_PROBE_TEXT) == [
        part for word in words for part in pre_tokenize(word.decode())
    ]


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Boundaries fall between texts, where a space or newline follows non-whitespace, and between a lowercase ASCII letter
    and `.` or `,`.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (
        prev_bytes > 0x20
    )
    # Don't split after non-ASCII whitespace, which in UTF-8 is two bytes led by C2 or three bytes led by E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[1:-1] |= ((next_bytes == ord(".")) | (next_bytes == ord(","))) & (
        prev_bytes - np.uint8(ord("a")) < 26
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
