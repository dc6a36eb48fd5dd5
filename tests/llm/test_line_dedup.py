"""Test the reversible index of common lines against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm.cuckoo import CuckooFilter
from tests.llm.samples import ascii_lower, sort_rows


def brute_force_report(
    indexed_rows: list[tuple], rows: list[tuple], min_docs: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_counts = Counter(
        key
        for _, text in set(indexed_rows)
        for key in set(map(normalize, (text or "").split("\n")))
        if key
    )
    report = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_docs
        ]
        report.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return sort_rows(report)


def sample_rows(first_id: int, count: int) -> list[tuple]:
    rng = random.Random(first_id)
    lines = [
        "",
        " ",
        "É",
        "é",
        "\xa0é",
        "Footer",
        " footer\r",
        *(f"line {number}" for number in range(150)),
    ]
    return [
        (doc_id, "\n".join(rng.choices(lines, k=8)))
        for doc_id in range(first_id, first_id + count)
    ]


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 110_000)
    cuckoo_filter = CuckooFilter.holding(keys[:9_000])
    assert cuckoo_filter.insert(keys[9_000:14_000])
    cuckoo_filter.delete(keys[:5_000])
    restored = CuckooFilter(cuckoo_filter.to_bytes())
    assert restored.contains(keys[5_000:14_000]).all()
    assert restored.contains(keys[:5_000]).sum() < 5
    assert restored.contains(keys[14_000:]).mean() < 0.0005
    assert not restored.insert(keys[14_000:25_000])
