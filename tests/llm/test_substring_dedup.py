"""Test passage deduplication against brute force."""

import itertools
import os
import random
import textwrap

import numpy as np
import pyarrow.parquet as pq

from scoreloom.llm.alignment import (
    _blocks,
    find_similar_spans_batch,
    find_similar_spans,
)
from scoreloom.llm.batches import sizes_to_offsets
from scoreloom.llm.queries import remove_repeated_passages
from scoreloom.llm.substring_dedup import PassageDedup
from tests.llm.samples import (
    sort_rows,
    jaccard,
    make_shingles,
    smallest_reachable,
    read_table_rows,
    split_words,
)


def find_near_duplicate_words(target: list[tuple], source: list[tuple]) -> set[int]:
    """Return word positions in `target` spans of 50+ words that are near-duplicates of a `source` span.

    The source span must contain the target span's first and last shingles.
    """

    def find_candidate_spans(
        shingles: list[tuple], match_set: set
    ) -> list[tuple[int, int]]:
        positions = {
            pos for pos, shingle in enumerate(shingles) if shingle in match_set
        }
        starts = sorted(pos for pos in positions if pos - 1 not in positions)
        ends = sorted(
            (pos + 1 for pos in positions if pos + 1 not in positions), reverse=True
        )
        return [(start, end) for start in starts for end in ends if start < end]

    duplicate_positions = set()
    for start, end in find_candidate_spans(target, set(source)):
        if end + 4 - start >= 50 and not duplicate_positions.issuperset(
            range(start, end + 4)
        ):
            target_set = set(target[start:end])
            source_sets = (
                set(source[low:high])
                for low, high in find_candidate_spans(source, target_set)
            )
            if any(
                {target[start], target[end - 1]} <= s and jaccard(target_set, s) >= 0.8
                for s in source_sets
            ):
                duplicate_positions.update(range(start, end + 4))
    return duplicate_positions


def brute_force_remaining_words(rows: list[tuple]) -> dict[int, list[str]]:
    """Return each document's words after deduplication, comparing all paragraphs, 50-word windows and spans."""
    removed, first_seen, paragraphs = set(), {}, {}
    shingle_lists = {
        doc_id: list(zip(*(split_words(text)[i:] for i in range(5))))
        for doc_id, text in sorted(rows)
    }
    shingle_sets = {doc_id: set(shingles) for doc_id, shingles in shingle_lists.items()}
    for earlier, later in itertools.combinations(shingle_lists, 2):
        if not shingle_sets[earlier].isdisjoint(shingle_sets[later]):
            removed.update(
                (later, pos)
                for pos in find_near_duplicate_words(
                    shingle_lists[later], shingle_lists[earlier]
                )
            )
    for doc_id, text in sorted(rows):
        words, line_start = split_words(text), 0
        for start in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[start : start + 50]), doc_id) < doc_id:
                removed.update((doc_id, pos) for pos in range(start, start + 50))
        for line in text.split("\n"):
            if (length := len(split_words(line))) >= 50:
                paragraphs[doc_id, line_start, line_start + length] = make_shingles(
                    line, 5
                )
            line_start += length
    edges = [
        (a, b)
        for a, b in itertools.combinations(paragraphs, 2)
        if jaccard(paragraphs[a], paragraphs[b]) >= 0.8
    ]
    for (doc_id, start, end), (min_doc_id, *_) in smallest_reachable(
        paragraphs, edges
    ).items():
        removed.update(
            (doc_id, pos) for pos in range(start, end) if min_doc_id < doc_id
        )
    return {
        doc_id: [
            word
            for pos, word in enumerate(split_words(text))
            if (doc_id, pos) not in removed
        ]
        for doc_id, text in rows
    }


def assert_matches_brute_force(report_df, rows: list[tuple]) -> None:
    actual, texts = report_df.collect(), dict(rows)
    assert {
        row.doc_id: split_words(row.text) for row in actual
    } == brute_force_remaining_words(rows)
    assert any(row.n_removed_words for row in actual)
    for row in actual:
        text = texts[row.doc_id]
        assert row.n_removed_words == len(split_words(text)) - len(
            split_words(row.text)
        )
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_job_matches_brute_force(spark, small_tables):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    assert_matches_brute_force(remove_repeated_passages(spark, small_tables), rows)


def test_lsh_banding_meets_target_recall():
    for threshold, recall in [(0.8, 0.999), (0.5, 0.99), (0.95, 0.9999)]:
        bands, rows_per_band = PassageDedup(threshold=threshold, recall=recall).banding
        assert 1 - (1 - threshold**rows_per_band) ** bands >= recall
        assert rows_per_band > 1 and bands * rows_per_band <= 128


def test_batch_span_search_matches_pairwise_alignment():
    rng, pairs = np.random.default_rng(0), []
    for _ in range(300):
        shingles = rng.integers(2**62, size=rng.integers(300))
        parts = np.split(
            shingles, np.sort(rng.integers(len(shingles) + 1, size=rng.integers(6)))
        )
        parts = [
            np.append(
                part[rng.integers(9) :], rng.integers(2**62, size=rng.integers(9))
            )
            for part in parts
        ]
        pairs.append(
            (
                np.concatenate(
                    parts[:: rng.choice([1, 1, -1])] + parts[: rng.integers(2)]
                ),
                shingles,
            )
        )
    targets, sources = (
        (np.concatenate(side), sizes_to_offsets(np.array(list(map(len, side)))))
        for side in zip(*pairs)
    )
    expected = [
        (i, *span)
        for i, pair in enumerate(pairs)
        for span in find_similar_spans(*pair, 46, 0.8)
    ]
    assert sorted(
        zip(*find_similar_spans_batch(targets, sources, 46, 0.8).tolist())
    ) == sorted(expected)


def test_blocks_prefer_longest_then_nearest_match_in_repetitive_text():
    def brute_force_blocks(target: list[int], source: list[int]):
        start, shift = 0, 0
        while start < len(target):
            lengths = [
                len(os.path.commonprefix([target[start:], source[pos:]]))
                for pos in range(len(source))
            ]
            best_pos = min(
                range(len(source)),
                key=lambda pos: (-lengths[pos], abs(pos - start - shift)),
            )
            if lengths[best_pos]:
                shift = best_pos - start
                yield start, best_pos, lengths[best_pos]
            start += max(lengths[best_pos], 1)

    rng = random.Random(0)
    symbols = [0, 255, 256, 2**16 - 1, 2**24 - 1, 2**31 - 1]
    for _ in range(300):
        patterns = [rng.choices(symbols, k=rng.randint(1, 4)) for _ in range(3)]
        target, source = (
            sum((rng.choice(patterns) * rng.randint(1, 6) for _ in range(3)), [])
            for _ in range(2)
        )
        assert list(_blocks(np.array(target), np.array(source))) == list(
            brute_force_blocks(target, source)
        )
