"""Represent word spans as table rows or batch positions, and extract or remove them from texts.

A span is the half-open word range [`first`, `end`) of a document. Documents are keyed by `doc_id` and `version`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scoreloom.llm.batches import (
    sizes_to_offsets,
    iter_row_ranges,
    ragged_lists,
    offsets_to_row_indices,
    slices,
)
from scoreloom.llm.corpus import join_on_doc_version
from scoreloom.llm.words import Words

DOCUMENT_KEY = ("doc_id", "version")
SPAN_COLUMNS = (*DOCUMENT_KEY, "first", "end")
SPAN_SCHEMA = ", ".join(f"{name} long" for name in SPAN_COLUMNS)

# Bin size for the range join, in words. Spans are compared only if they overlap the same bin.
_WORDS_PER_CELL = 256

_EXCERPT_BYTES_PER_BATCH = 2**22

_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_removed_words": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


class Spans(NamedTuple):
    """Spans in a batch, each stored as a row index and start and end indices into the batch's `Words`."""

    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    @classmethod
    def listed(cls, batch: pa.RecordBatch, words: Words) -> Spans:
        """Build spans from a batch of `group_with_texts` output."""
        (firsts, offsets), (ends, _) = ragged_lists(batch["first"]), ragged_lists(
            batch["end"]
        )
        row_indices = offsets_to_row_indices(offsets)
        return cls(
            row_indices,
            firsts + words.offsets[row_indices],
            ends + words.offsets[row_indices],
        )

    def columns(
        self, batch: pa.RecordBatch, words: Words
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return the `SPAN_COLUMNS` arrays, with word indices relative to each document."""
        doc_starts = words.offsets[self.owners]
        bounds = {"first": self.firsts - doc_starts, "end": self.ends - doc_starts}
        return {name: batch[name].take(self.owners) for name in DOCUMENT_KEY} | bounds


def group_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per document, collecting the non-key columns of its distinct spans into aligned arrays."""
    value_columns = [name for name in spans.columns if name not in DOCUMENT_KEY]
    grouped = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct(*value_columns)).alias("spans")
    )
    return grouped.select(
        *DOCUMENT_KEY, *(F.col("spans")[name].alias(name) for name in value_columns)
    )


def group_with_texts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Group spans with `group_by_document` and join each document's `text`."""
    return join_on_doc_version(texts, group_by_document(spans), "inner")


def extract_span_texts(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct span with the `text` it covers. A span may extend past the end of its document."""
    grouped = group_with_texts(spans.select(*SPAN_COLUMNS), texts).sortWithinPartitions(
        *DOCUMENT_KEY
    )
    return grouped.mapInArrow(_extract_span_batches, f"{SPAN_SCHEMA}, text binary")


def mark_covered(spans: DataFrame, other_spans: DataFrame) -> DataFrame:
    """Add an `is_covered` column that flags spans fully contained in any one of `other_spans`."""
    bins = F.expr(
        f"explode(sequence(first DIV {_WORDS_PER_CELL}, (end - 1) DIV {_WORDS_PER_CELL})) AS cell"
    )
    doc_id, version, first, end = (
        F.col(f"own.{name}").outer() for name in SPAN_COLUMNS
    )
    covering_spans = (
        other_spans.select(*SPAN_COLUMNS, bins)
        .where((F.col("doc_id") == doc_id) & (F.col("version") == version))
        .where(F.col("cell") == F.floor(first / _WORDS_PER_CELL))
        .where((F.col("first") <= first) & (F.col("end") >= end))
    )
    return spans.alias("own").withColumn("is_covered", covering_spans.exists())


def remove_spans(text: Column, firsts: Column, ends: Column) -> Column:
    """Remove spans and return a struct of the remaining `text`, `n_removed_words` and `removed_spans` in code points.

    If `firsts` is null, the struct's `text` is null.
    """
    return F.arrow_udf(_remove_spans_from_texts, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        F.when(firsts.isNotNull(), text), firsts, ends
    )


def _extract_span_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last_key = None
    for batch in slices(batches, "text"):
        doc_keys = list(zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY)))
        batch = batch.filter(
            [
                key != previous_key
                for key, previous_key in zip(doc_keys, [last_key, *doc_keys])
            ]
        )
        words, last_key = Words(batch["text"]), doc_keys[-1]
        spans, data = Spans.listed(batch, words), words.data.tobytes()
        starts = words.starts[spans.firsts]
        ends = words.ends[np.minimum(spans.ends, words.offsets[spans.owners + 1]) - 1]
        span_batch = pa.record_batch(spans.columns(batch, words))
        for low, high in iter_row_ranges(
            sizes_to_offsets(ends - starts), _EXCERPT_BYTES_PER_BATCH
        ):
            excerpts = [
                data[start:end]
                for start, end in zip(
                    starts[low:high].tolist(), ends[low:high].tolist()
                )
            ]
            yield span_batch[low:high].append_column(
                "text", pa.array(excerpts, pa.binary())
            )


def _remove_spans_from_texts(
    texts: pa.Array, firsts: pa.Array, ends: pa.Array
) -> pa.Array:
    results = [(None, 0, [])] * len(texts)
    for row in np.flatnonzero(texts.is_valid()).tolist():
        words = Words(texts[row : row + 1])
        results[row] = _remove_spans_from_text(
            words, firsts[row].values.to_numpy(), ends[row].values.to_numpy()
        )
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans_from_text(
    words: Words, firsts: np.ndarray, ends: np.ndarray
) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove spans from one text, keeping the whitespace on whichever side of each span has more line breaks."""
    data = words.data.tobytes()
    n_words = len(words.starts)
    is_removed = (
        np.cumsum(
            np.bincount(firsts, minlength=n_words + 1)
            - np.bincount(ends, minlength=n_words + 1)
        )
        > 0
    )
    gap_starts = np.append(0, words.ends)
    gap_ends = np.append(words.starts, len(data))
    retained_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for first, end in (
        np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).tolist()
    ):
        newlines_before, newlines_after = (
            data.count(b"\n", gap_starts[gap], gap_ends[gap]) for gap in (first, end)
        )
        bounds = (
            gap_starts
            if end == n_words or (first > 0 and newlines_after > newlines_before)
            else gap_ends
        )
        retained_parts.append(
            data[byte_offset : bounds[first]].decode(errors="replace")
        )
        start = char_offset + len(retained_parts[-1])
        byte_offset = bounds[end]
        char_offset = start + len(
            data[bounds[first] : bounds[end]].decode(errors="replace")
        )
        removed_spans.append((start, char_offset))
    return (
        "".join(retained_parts) + data[byte_offset:].decode(errors="replace"),
        int(is_removed.sum()),
        removed_spans,
    )
