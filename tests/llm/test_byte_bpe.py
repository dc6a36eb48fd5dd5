"""Test byte-level BPE against tiktoken."""

import base64
import hashlib
import itertools
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from scoreloom.frames import create_local_df
from scoreloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from scoreloom.llm.queries import verify_bpe_round_trip
from scoreloom.llm.tokenizing import tokenizer_file
from scoreloom.llm.transducer import BpeTransducer, Utf8StreamDecoder, compile_merges
from tests.llm.samples import sort_rows, read_table_rows

RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_file(RANKS)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return ByteBpe(spark, tokenizer_file(RANKS))


def test_decode_replaces_invalid_utf8_and_rejects_unknown_ids(spark, vocabulary):
    def decode(ids):
        packed = None if ids is None else np.array(ids, "<u4").tobytes()
        return (
            vocabulary.decode(
                create_local_df(spark, [(1, packed)], "doc_id long, ids binary")
            )
            .first()
            .text
        )

    assert decode(None) == ""
    assert decode([library().encode_single_token(b"\xe6")]) == "�"
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode([60_000])


def test_round_trip_report_hashes_ids_and_decoded_bytes(spark, small_tables):
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        ids = np.array(library().encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert sort_rows(verify_bpe_round_trip(spark, small_tables).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("max_moves", [5, 10_000])
def test_transducer_matches_tiktoken_on_random_merges_regardless_of_cache_size(
    max_moves,
):
    for seed in range(25):
        rng, ranks, tokens = random.Random(seed), dict(BYTE_RANKS), [b"a", b"b"]
        for _ in range(30):
            left, right = rng.choices(tokens, k=2)
            partial_encoding = tiktoken.Encoding(
                "so far", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
            )
            if partial_encoding.encode_ordinary((left + right).decode()) == [
                ranks[left],
                ranks[right],
            ]:
                ranks[left + right] = len(ranks)
                tokens.append(left + right)
        reference = tiktoken.Encoding(
            "random", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
        )
        transducer = BpeTransducer(ranks, compile_merges(ranks), max_moves)
        for text in [
            "a" * 99,
            "ab" * 50,
            *("".join(rng.choices("ab", k=40)) for _ in range(20)),
        ]:
            assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


def test_compile_merges_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="no token for the byte"):
        compile_merges({b"a": 0})
    with pytest.raises(ValueError, match="later token"):
        compile_merges({**BYTE_RANKS, b"abc": 256, b"ab": 257})


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=3).map(str.encode)),
    st.integers(1, 5),
)
def test_stream_decoding_is_independent_of_chunk_size(parts, chunk_size):
    data = b"".join(parts)
    decoder = Utf8StreamDecoder()
    decoded = (
        "".join(
            decoder.feed(bytes(chunk)) for chunk in itertools.batched(data, chunk_size)
        )
        + decoder.finish()
    )
    assert decoded == data.decode(errors="replace")
