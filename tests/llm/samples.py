"""Small test corpora. All texts are synthetic, including the edge cases."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "It's  two\tspaces \n and we'll END.\r\nNext,line.x ",
    "naïve café    x　 \ny\x85 z\x1c 日本語のテキスト 👩‍👩‍👧 é ́ ΣΑΣ İ",
    "<|endoftext|> a\x00b 12345 !!!... ,,, 'S 's",
    "a" * 3000,
    " " * 300 + "=" * 301,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words. Different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, null and extreme IDs, a duplicate row and a duplicate ID."""
    rows = [(10 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (-5, generate_text(1, 40_000)),
        (2**62 + 1, generate_text(2, 70)),
        (None, generate_text(3, 70)),
        (None, None),
    ]
    return [
        *rows,
        (7, generate_text(4, 70)),
        (7, generate_text(4, 70)),
        (7, generate_text(5, 70)),
    ]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by `repr` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard(first: set, second: set) -> float:
    intersection_size = len(first & second)
    return (
        intersection_size / (len(first) + len(second) - intersection_size)
        if intersection_size
        else 0.0
    )


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
