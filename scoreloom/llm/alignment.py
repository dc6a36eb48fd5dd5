"""Find near-duplicate spans between texts, regardless of line breaks.

A text is represented as a sequence of shingle hashes, and a span as a range within that sequence. A span starts and
ends with a shingle present in both texts, so a match never includes the surrounding words.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from scoreloom.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

# The flattened shingles of multiple texts, and the offsets that delimit each text.
RaggedArray = tuple[np.ndarray, np.ndarray]

GROUP_SIZE = 64

_BLOCKS_PER_STEP = 64
_SHINGLE_BYTES = 8
_EPSILON = 1e-9


def find_best_earlier_matches(
    shingles: np.ndarray,
    group_offsets: np.ndarray,
    num_earlier: np.ndarray,
    min_shared: int,
) -> np.ndarray:
    """Match each paragraph to the earlier ones in its group with the most shared shingles and the widest overlap.

    `shingles` has one row of 32-bit hashes per paragraph, where 0 means no shingle. `group_offsets` delimits groups of
    up to `GROUP_SIZE` paragraphs. Each paragraph is compared with the first `num_earlier` paragraphs of its group, and
    a match requires at least `min_shared` shared shingles. A bitmask per shingle records which paragraphs contain it,
    so a paragraph is compared with all candidates at once. The result has one column per (paragraph, match) pair.
    """
    group_ids = offsets_to_row_indices(group_offsets)
    bit_positions = np.arange(len(shingles)) - group_offsets[group_ids]
    shingle_ids = (
        pa.array((group_ids[:, None] << 32 | shingles).ravel())
        .dictionary_encode()
        .indices.to_numpy()
    )
    bitmasks = np.zeros(shingle_ids.max(initial=0) + 1, np.uint64)
    np.bitwise_or.at(
        bitmasks,
        shingle_ids,
        (
            (shingles > 0).astype(np.uint64) << bit_positions[:, None].astype(np.uint64)
        ).ravel(),
    )

    query_rows = np.flatnonzero(num_earlier)
    width = shingles.shape[1]
    mask_bytes = (
        bitmasks[shingle_ids.reshape(shingles.shape)[query_rows]]
        .view(np.uint8)
        .reshape(-1, width, 8)
    )
    queries, candidates = np.repeat(
        np.arange(len(query_rows)), num_earlier[query_rows]
    ), concat_ranges(0, num_earlier[query_rows])
    is_shared = (
        mask_bytes[queries, :, candidates // 8]
        & (1 << candidates % 8).astype(np.uint8)[:, None]
        > 0
    )
    num_shared = np.count_nonzero(is_shared, axis=1)
    queries, candidates, is_shared, num_shared = (
        values[num_shared >= min_shared]
        for values in (query_rows[queries], candidates, is_shared, num_shared)
    )
    extent = width - is_shared[:, ::-1].argmax(axis=1) - is_shared.argmax(axis=1)
    rankings = [
        np.lexsort([-secondary, -primary, queries])
        for primary, secondary in ((num_shared, extent), (extent, num_shared))
    ]
    best = np.unique([ranking[find_run_offsets(queries)[:-1]] for ranking in rankings])
    return np.stack(
        [queries[best], group_offsets[group_ids[queries[best]]] + candidates[best]]
    )


def find_similar_spans_batch(
    left: RaggedArray, right: RaggedArray, min_length: int, threshold: float
) -> np.ndarray:
    """Batch version of `find_similar_spans`. Return three rows: the pair index, start and end of each span.

    In most pairs the shared shingles appear in the same order, with no repeated shingles in the range they cover.
    Counting is sufficient for these pairs, so they are vectorized. Only the remaining pairs are aligned individually.
    """
    (left_shingles, left_offsets), (right_shingles, right_offsets) = left, right
    left_pairs = offsets_to_row_indices(left_offsets)
    right_pairs = offsets_to_row_indices(right_offsets)
    shingle_ids = (
        pa.array(np.append(right_shingles + right_pairs, left_shingles + left_pairs))
        .dictionary_encode()
        .indices.to_numpy()
    )
    right_ids, shingle_ids = np.split(shingle_ids, [len(right_shingles)])
    right_positions = np.full(len(right_shingles) + len(left_shingles), -1)
    right_positions[right_ids] = np.arange(len(right_shingles))

    matched = np.flatnonzero(right_positions[shingle_ids] >= 0)
    run_offsets = find_run_offsets(
        left_pairs[matched],
        matched - np.arange(len(matched)),
        right_positions[shingle_ids[matched]] - matched,
    )
    left_starts = matched[run_offsets[:-1]]
    sizes = np.diff(run_offsets)
    right_starts = right_positions[shingle_ids[left_starts]]
    needs_alignment = np.zeros(len(left_offsets), bool)
    needs_alignment[left_pairs[left_starts[1:][np.diff(right_starts) < 0]]] = True
    counts = [
        np.bincount(side, minlength=len(right_positions))
        for side in (shingle_ids, right_ids)
    ]
    for row_indices, side, side_counts, other_counts in (
        (left_pairs, shingle_ids, *counts),
        (right_pairs, right_ids, *counts[::-1]),
    ):
        needs_alignment[
            _find_rows_within_bounds(
                row_indices,
                np.flatnonzero(side_counts[side] > 1),
                np.flatnonzero(other_counts[side]),
            )
        ] = True

    is_monotonic = ~needs_alignment[left_pairs[left_starts]]
    spans = [
        _find_monotonic_chains(
            left_pairs[left_starts[is_monotonic]],
            left_starts[is_monotonic],
            right_starts[is_monotonic],
            sizes[is_monotonic],
            min_length,
            threshold,
        )
    ]
    has_min_overlap = (
        np.bincount(left_pairs[matched], minlength=len(left_offsets))
        >= threshold * min_length - _EPSILON
    )
    for pair in np.flatnonzero(needs_alignment & has_min_overlap).tolist():
        sequences = (
            shingle_ids[left_offsets[pair] : left_offsets[pair + 1]],
            right_ids[right_offsets[pair] : right_offsets[pair + 1]],
        )
        pair_spans = np.array(
            list(find_similar_spans(*sequences, min_length, threshold)), np.int64
        )
        spans.append(left_offsets[pair] + pair_spans.reshape(-1, 2).T)
    starts, ends = np.hstack(spans)
    return np.stack(
        [
            left_pairs[starts],
            starts - left_offsets[left_pairs[starts]],
            ends - left_offsets[left_pairs[starts]],
        ]
    )


def find_similar_spans(
    left: np.ndarray, right: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spans of `left` whose exact Jaccard similarity to a span of `right` is at least `threshold`.

    Each span has at least `min_length` shingles.
    """
    shingle_ids = (
        pa.array(np.append(left, right)).dictionary_encode().indices.to_numpy()
    )
    left, right = np.split(shingle_ids, [len(left)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(shingle_ids)) for side in (left, right)
    )
    if full_span := _find_full_overlap_span(
        left, right, left_counts * right_counts > 0, min_length, threshold
    ):
        yield full_span
        return
    yield from _find_similar_chains(left, right, min_length, threshold)
    # Also search in reverse: the correct occurrence of a repeated shingle may only be clear from later context.
    if left_counts[right_counts > 1].any():
        for start, end in _find_similar_chains(
            left[::-1], right[::-1], min_length, threshold
        ):
            yield len(left) - end, len(left) - start


def _find_rows_within_bounds(
    row_indices: np.ndarray, positions: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return the row index of each position that lies between its row's first and last anchor, inclusive."""
    anchor_rows = np.concatenate([[-1], row_indices[anchors], [-1]])
    prev_rows = anchor_rows[np.searchsorted(anchors, positions, "right")]
    next_rows = anchor_rows[np.searchsorted(anchors, positions) + 1]
    return prev_rows[(prev_rows == row_indices[positions]) & (prev_rows == next_rows)]


def _find_full_overlap_span(
    left: np.ndarray,
    right: np.ndarray,
    is_shared: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[int, int] | None:
    """Return the span from the first to the last shared shingle if it is a near-duplicate, otherwise None."""
    left_matches = np.flatnonzero(is_shared[left])
    right_matches = np.flatnonzero(is_shared[right])
    if not len(left_matches):
        return None
    start = int(left_matches[0])
    end = int(left_matches[-1]) + 1
    union_size = np.count_nonzero(
        np.bincount(
            np.append(left[start:end], right[right_matches[0] : right_matches[-1] + 1])
        )
    )
    is_similar = (
        end - start >= min_length
        and is_shared.sum() >= threshold * union_size - _EPSILON
    )
    return (start, end) if is_similar else None


def _find_monotonic_chains(
    pairs: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    sizes: np.ndarray,
    min_length: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Vectorized version of `_find_similar_chains` for blocks that appear in the same order in both texts.

    A chain meets the threshold if its end score is at least its start score.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**4).as_integer_ratio()
    )
    start_scores = (denominator + numerator) * sizes_to_offsets(sizes)[
        :-1
    ] - numerator * (left_starts + right_starts)
    end_scores = start_scores + (denominator - numerator) * sizes
    # Shift each pair's scores below those of the previous pair so that no chain crosses a pair boundary.
    shifts = pairs * (end_scores.max(initial=0) - start_scores.min(initial=0) + 1)
    ends = (left_starts + sizes)[::-1][
        np.searchsorted(
            np.maximum.accumulate((end_scores - shifts)[::-1]), start_scores - shifts
        )
    ]
    is_selected = (ends - left_starts >= min_length) & (
        ends > np.maximum.accumulate(np.append(0, ends))[:-1]
    )
    return left_starts[is_selected], ends[is_selected]


def _find_similar_chains(
    left: np.ndarray, right: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the longest similar chain starting at each block, skipping chains contained in an earlier result."""
    num_ids, covered_end = len(left) + len(right), 0
    for start, ends, lows, highs in _find_candidate_chains(
        left, right, min_length, threshold
    ):
        if ends[-1] <= covered_end:
            continue
        left_entries = set(left[start : ends[-1]].tolist())
        right_entries = set(right[lows[-1] : highs[-1]].tolist())
        if (
            len(left_entries & right_entries)
            < threshold * len(left_entries | right_entries) - _EPSILON
        ):
            left_entries = _entries(left, np.full_like(ends, start), ends, num_ids)
            right_entries = _entries(right, lows, highs, num_ids)
            first_spans = np.maximum(left_entries, right_entries), np.minimum(
                left_entries, right_entries
            )
            intersection_sizes, union_sizes = (
                np.bincount(indices, minlength=len(ends))[: len(ends)].cumsum()
                for indices in first_spans
            )
            ends = ends[
                (intersection_sizes >= threshold * union_sizes - _EPSILON)
                & (ends > covered_end)
            ]
        if len(ends):
            covered_end = int(ends[-1])
            yield start, covered_end


def _find_candidate_chains(
    left: np.ndarray, right: np.ndarray, min_length: int, threshold: float
) -> Iterator[tuple]:
    """Yield the start, ends and ranges in `right` of chains that would be similar if no shingles repeated."""
    left_starts, right_starts, sizes = (
        np.array(list(_blocks(left, right)), np.int64).reshape(-1, 3).T
    )
    ends = left_starts + sizes
    prefix_sums = sizes_to_offsets(sizes)
    for chunk_start in range(0, len(left_starts), _BLOCKS_PER_STEP):
        start_blocks = np.arange(len(left_starts))[
            chunk_start : chunk_start + _BLOCKS_PER_STEP, None
        ]
        lengths = ends - left_starts[start_blocks]
        num_matched = prefix_sums[1:] - prefix_sums[start_blocks]
        lows = np.minimum.accumulate(
            np.where(lengths > 0, right_starts, len(right)), axis=1
        )
        highs = np.maximum.accumulate(
            np.where(lengths > 0, right_starts + sizes, 0), axis=1
        )
        is_candidate = (
            num_matched >= threshold * (lengths + highs - lows - num_matched) - _EPSILON
        ) & (lengths >= min_length)
        for row in np.flatnonzero(is_candidate.any(axis=1)).tolist():
            yield int(left_starts[chunk_start + row]), *(
                values[is_candidate[row]] for values in (ends, lows[row], highs[row])
            )


def _entries(
    shingle_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, num_ids: int
) -> np.ndarray:
    """Map each shingle id to the index of the first expanding span that contains it, or to `len(lows)` if none does."""
    span_indices = np.arange(len(lows))
    prefix_spans = np.repeat(span_indices, -np.diff(lows, prepend=lows[0]))
    suffix_spans = np.repeat(span_indices, np.diff(highs, prepend=lows[0]))
    first_spans = np.full(num_ids, len(lows))
    np.minimum.at(
        first_spans,
        shingle_ids[lows[-1] : highs[-1]],
        np.append(prefix_spans[::-1], suffix_spans),
    )
    return first_spans


def _blocks(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield exact-match blocks that cover the shared shingles, as (left start, right start, size).

    Blocks are matched greedily by length. Ties go to the occurrence nearest to the previous block.
    """
    order = np.argsort(right, kind="stable")
    lows, highs = (
        np.searchsorted(right[order], left, side) for side in ("left", "right")
    )
    left_bytes = _encode_for_search(left)
    right_bytes = _encode_for_search(right)

    def get_block_bytes(start: int, size: int) -> bytes:
        return left_bytes[_SHINGLE_BYTES * start : _SHINGLE_BYTES * (start + size)]

    shared_positions = np.flatnonzero(lows < highs)
    end = 0
    shift = 0
    while (index := shared_positions.searchsorted(end)) < len(shared_positions):
        start = int(shared_positions[index])
        next_match = int(order[lows[start]])
        is_ambiguous = highs[start] - lows[start] > 1
        while next_match >= 0:
            right_start = next_match
            max_size = min(len(left) - start, len(right) - next_match)
            size, next_match = (
                int(
                    (
                        left[start : start + max_size]
                        != right[right_start : right_start + max_size]
                    ).argmax()
                )
                or max_size,
                -1,
            )
            if is_ambiguous and size < max_size:
                next_match = (
                    right_bytes.find(
                        get_block_bytes(start, size + 1), _SHINGLE_BYTES * right_start
                    )
                    // _SHINGLE_BYTES
                )
        if is_ambiguous:
            right_start = (
                _find_nearest_occurrence(
                    right_bytes,
                    get_block_bytes(start, size),
                    _SHINGLE_BYTES * (start + shift),
                )
                // _SHINGLE_BYTES
            )
        end, shift = start + size, right_start - start
        yield start, right_start, size


def _encode_for_search(shingle_ids: np.ndarray) -> bytes:
    """Encode shingle ids as bytes. Each ends in a 0 bit followed by 32 set bits, which prevents misaligned matches."""
    return (shingle_ids.astype("<i8") - 2**32).tobytes()


def _find_nearest_occurrence(data: bytes, pattern: bytes, target: int) -> int:
    """Return the position of `pattern` in `data` that is nearest to `target`, preferring the earlier one on a tie."""
    positions = data.rfind(pattern, 0, target + len(pattern)), data.find(
        pattern, target
    )
    return min(
        (position for position in positions if position >= 0),
        key=lambda position: abs(position - target),
    )
