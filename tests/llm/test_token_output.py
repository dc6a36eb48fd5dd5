"""Test token file export and sequence packing against the tokenizers library."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from scoreloom.llm.packing import BestFitBins
from scoreloom.llm.queries import export_token_files, pack_corpus
from scoreloom.llm.tokenizing import tokenizer_file
from tests.llm.samples import sort_rows, edge_case_rows, read_table_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@cache
def library(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer_name: str, text: str | None, eos_id: int
) -> list[int]:
    return [
        *library(tokenizer_file(tokenizer_name))
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def noisy_rows() -> list[tuple]:
    rng = random.Random(0)
    noise = [
        "".join(rng.choices("aB e.,'s  \n\t  \x85é́1語", k=60)) for _ in range(200)
    ]
    return edge_case_rows() + list(enumerate(noise, start=1000))


def test_export_reports_offsets_and_checksums(spark, small_tables):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    ):
        token_ids = reference_token_ids(BYTE_BPE, text, 2)
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(map(tuple, export_token_files(spark, small_tables).collect()))
        == expected
    )


def test_segment_tree_finds_best_fit_bin():
    rng, bins, free_space = random.Random(0), BestFitBins(100), []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=100
        )
        bin_index, offset = bins.place(length)
        free_space += [100] * (bin_index + 1 - len(free_space))
        assert free_space[bin_index] == best_fit_space == 100 - offset
        free_space[bin_index] -= length


def test_packed_sequences_are_contiguous_and_nearly_full(spark, small_tables):
    layout = pack_corpus(spark, small_tables).orderBy("offset").collect()
    sequence_lengths = defaultdict(int)
    for row in layout:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        token_ids = reference_token_ids(WORD_BPE, text, 1)
        chunks = [
            token_ids[start : start + 4096] for start in range(0, len(token_ids), 4096)
        ]
        expected += [
            (doc_id, i, 4096 * i, len(chunk), checksum(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert sort_rows(row[:5] for row in layout) == sort_rows(expected)
