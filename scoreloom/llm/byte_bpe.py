"""Encode and decode a corpus with byte-level BPE loaded from a ranks file. Neither operation needs a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from scoreloom.frames import column
from scoreloom.llm.batches import (
    to_binary_column,
    cache_per_worker,
    ragged_bytes,
    unpack_binary_column,
    slices,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.tokenizing import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    TextEncoder,
    read_vocabulary,
)
from scoreloom.llm.transducer import BpeTransducer, Utf8StreamDecoder, compile_merges

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_CHUNK = 4096


class ByteBpe:
    """Byte-level BPE tokenizer. The ranks file has one line per token: its base64 bytes and its rank (the token id).

    Each match of `pattern` is encoded independently, and there are no special tokens. Every input row produces one
    output row, regardless of its document id. Null text and null token ids are treated as empty; an out-of-vocabulary
    id raises an error. An empty input produces no rows. Workers need enough memory for several copies of the longest
    text and its token ids.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        lines = (
            line.split()
            for line in read_vocabulary(spark, ranks_path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._codec = cache_per_worker(
            spark, (ranks, compile_merges(ranks), pattern), lambda args: _Codec(*args)
        )

    def encode(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Tokenize each text and return `doc_id` and the token `ids` packed as binary."""
        get_codec = self._codec

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return get_codec().encode(batches)

        return select_texts(docs_df, id_column, text_column).mapInArrow(
            encode_batches, "doc_id long, ids binary"
        )

    def decode(
        self, encoded_df: DataFrame, id_column: str = "doc_id", ids_column: str = "ids"
    ) -> DataFrame:
        """Return `doc_id`, `ids` and the decoded `text`. Invalid UTF-8 sequences are replaced with U+FFFD."""
        get_codec = self._codec

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return get_codec().decode(batches)

        input_df = encoded_df.select(
            column(id_column).cast("long").alias("doc_id"),
            column(ids_column).alias("ids"),
        )
        return input_df.mapInArrow(
            decode_batches, "doc_id long, ids binary, text string"
        )

    def round_trip(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Compute `decode(encode(docs_df))` using one Python worker per task instead of two."""
        get_codec = self._codec

        def encode_and_decode(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return get_codec().decode(get_codec().encode(batches))

        texts_df = select_texts(docs_df, id_column, text_column)
        return texts_df.mapInArrow(
            encode_and_decode, "doc_id long, ids binary, text string"
        )


class _Codec:
    """Per-worker codec that caches transducer states and encoded words across tasks."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        pattern: str,
    ):
        self._ranks = ranks
        self._split = regex.compile(pattern)
        self._transducer = BpeTransducer(ranks, merges)
        self._encoder = TextEncoder(self._encode_each, by_word=pattern == SPLIT_PATTERN)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary_column(*self._encoder.encode(batch["text"])),
                }
            )

    def decode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Utf8StreamDecoder()
        for batch in slices(batches, "ids"):
            ids, offsets = unpack_binary_column(batch["ids"], ID_TYPE)
            data, token_offsets = self._spell(ids)
            texts = []
            for row_start, row_end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                chunk_offsets = [
                    *token_offsets[row_start:row_end:_TOKENS_PER_CHUNK],
                    token_offsets[row_end],
                ]
                chunks = (
                    data[start:stop].tobytes()
                    for start, stop in zip(chunk_offsets, chunk_offsets[1:])
                )
                texts.append("".join(map(decoder.feed, chunks)) + decoder.finish())
            yield batch.append_column("text", pa.array(texts, pa.string()))

    def _encode_each(self, words: list[str]) -> Iterator[list[int]]:
        for word in words:
            ids = []
            for match in self._split.finditer(word):
                data = match[0].encode()
                # A match found in the vocabulary is encoded as that token, even if no merge sequence produces it.
                ids += (
                    [self._ranks[data]]
                    if data in self._ranks
                    else self._transducer.encode(data)
                )
            yield ids

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if (
            ids.max(initial=0) >= len(self._spellings)
            or (tokens := self._spellings.take(ids)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        return ragged_bytes(tokens)
