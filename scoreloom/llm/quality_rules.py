"""Filter documents using two basic quality rules and a minimum share of content lines.

A conditional random field (CRF) labels each line as content or boilerplate. It uses the line's features and its
neighbours' labels, so a short line counts as content within prose but as boilerplate within a menu. Evaluation takes
a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scoreloom.frames import column
from scoreloom.llm.batches import (
    to_binary_column,
    to_list_column,
    sizes_to_offsets,
    unpack_binary_column,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    slices,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.crf import LinearChainCrf
from scoreloom.llm.words import Words, mix64

CONTENT, BOILERPLATE = 0, 1

SYMBOLS = "#*$%&|<>"

# Line features and their weights before training. Positive weights favour boilerplate.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log words": -1.0,
    "is short": 1.0,
    "ends a sentence": -1.5,
    "log word length": 0.0,
    "symbols per word": 10.0,
    "punctuation per word": 1.0,
    "share of capitals": 4.0,
    "share of digits": 4.0,
    "repeats a line": 2.0,
    "share of repeated words": 1.0,
    "share of stuttered words": 4.0,
}
_PRIOR_CRF = LinearChainCrf(
    np.outer(list(_PRIOR_WEIGHTS.values()), [-0.5, 0.5]), np.eye(2)
)

# A training sequence concatenates blocks of consecutive lines, one block per document. These limits bound its size.
_BLOCKS_PER_SEQUENCE = 4
_LINES_PER_BLOCK = 4

_SHORT_LINE_WORDS = 5
_REPEAT_WINDOW_WORDS = 3

# Byte classes counted in each line. All other bytes map to class 0.
_BYTE_CLASSES = {
    "symbol": SYMBOLS.encode(),
    "punctuation": bytes(set(string.punctuation.encode()) - set(SYMBOLS.encode())),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "continuation": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = bytes(
    sum(
        class_id
        for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
        if byte in members
    )
    for byte in range(256)
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_TYPE = pa.struct(
    {name: pa.int64() for name in _COUNT_COLUMNS}
    | {"base_failed": pa.bool_(), "kept": pa.bool_(), "content_share": pa.float64()}
    | {"boilerplate_lines": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that keeps a text if at least `min_content_share` of its word characters are in content lines.

    Regardless of line labels, a text fails if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of them belong to trigrams repeated within the text. Words are split on ASCII whitespace and are case-sensitive.

    Each row is evaluated independently on its text, regardless of its id or any duplicates. A null or empty text has no
    words and fails. Empty input returns no rows. A worker needs memory of about 25 times the size of the longest text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5
    labeller: LinearChainCrf = _PRIOR_CRF

    def verdict(self, text: Column) -> Column:
        """Return a struct with all the columns of `report` except the id."""

        def evaluate_quality(texts: pa.Array) -> pa.Array:
            results = [
                self._judge(batch["text"])
                for batch in slices([pa.record_batch({"text": texts})], "text")
            ]
            return pa.concat_arrays(results or [pa.array([], _RESULT_TYPE)])

        return F.arrow_udf(evaluate_quality, from_arrow_type(_RESULT_TYPE))(text)

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, its quality metrics, whether a basic rule failed, and whether it is `kept`.

        `word_chars` counts the code points in words, `n_symbols` those in `SYMBOLS`, and `n_dup_lines` the non-blank
        lines that duplicate an earlier line. `boilerplate_lines` holds zero-based line numbers, counting blank lines.
        """
        texts = select_texts(docs, id_column, text_column)
        return texts.select(
            "doc_id", self.verdict(F.col("text")).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep_good(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that pass the filter, with all their columns."""
        return docs.where(self.verdict(column(text_column))["kept"])

    def trained(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 10_000,
        penalty: float = 1.0,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> QualityRules:
        """Return a copy with the CRF fitted to at most `max_examples` labelled documents, sampled by id hash.

        Lines count as boilerplate if their document's label is 0, and as content otherwise. Blocks of lines from
        several documents are concatenated so that the CRF also sees label transitions. Null ids and labels are
        ignored, and an id with multiple labels uses the lowest. Without examples, the CRF is unchanged.
        """
        doc_labels = labels.select(
            column(id_column).cast("long").alias("doc_id"),
            column(label_column).alias("label"),
        )
        sample = (
            doc_labels.dropna()
            .groupBy("doc_id")
            .agg((F.min("label").cast("double") == 0).alias("is_boilerplate"))
        )
        sample = (
            sample.withColumn("lot", F.xxhash64("doc_id"))
            .orderBy("lot")
            .limit(max_examples)
        )
        examples = select_texts(docs, id_column, text_column).join(
            F.broadcast(sample), "doc_id"
        )
        blocks = examples.mapInArrow(
            _sample_line_blocks, "lot long, is_boilerplate boolean, features binary"
        )
        blocks = (
            blocks.distinct().orderBy("lot", "features").limit(max_examples).toArrow()
        )

        values, offsets = unpack_binary_column(
            blocks["features"].combine_chunks(), np.float64
        )
        features = values.reshape(-1, len(_PRIOR_WEIGHTS))
        offsets = offsets // len(_PRIOR_WEIGHTS)
        line_labels = np.repeat(
            np.where(blocks["is_boilerplate"].to_numpy(), BOILERPLATE, CONTENT),
            np.diff(offsets),
        )
        sequence_offsets = np.append(offsets[::_BLOCKS_PER_SEQUENCE], offsets[-1])
        return replace(
            self,
            labeller=self.labeller.fitted(
                features, sequence_offsets, line_labels, penalty
            ),
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = Lines(texts)
        counts = {
            name: row_sums(lines.counts[name], lines.offsets) for name in _COUNT_COLUMNS
        }
        is_content = self.labeller.decode(lines.features, lines.offsets) == CONTENT
        content_share = row_sums(
            lines.counts["word_chars"] * is_content, lines.offsets
        ) / np.maximum(counts["word_chars"], 1)
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < self.min_words) | is_repetitive
        boilerplate_lines = to_list_column(
            lines.numbers[~is_content],
            sizes_to_offsets(row_sums(~is_content, lines.offsets)),
        )
        columns = [
            *counts.values(),
            base_failed,
            ~base_failed & (content_share >= self.min_content_share),
            content_share,
            boilerplate_lines,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))


class Lines:
    """The non-blank lines of a text column. The lines of text `i` range from `offsets[i]` to `offsets[i + 1]`.

    For each line, `numbers` holds its line number in the text, `counts` its metrics by name, and `features` its
    feature vector.
    """

    def __init__(self, texts: pa.Array):
        words = Words(texts, keep_case=True)
        line_offsets = words.line_offsets()
        self.offsets = np.searchsorted(line_offsets, words.offsets)
        word_counts = np.diff(line_offsets)
        self.numbers, is_duplicate = _line_numbers_and_duplicate_flags(
            words, words.starts[line_offsets[:-1]], offsets_to_row_indices(self.offsets)
        )

        class_ids = np.frombuffer(
            words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
        )
        positions = np.flatnonzero(class_ids)
        line_indices = offsets_to_row_indices(
            np.append(
                np.searchsorted(positions, words.starts[line_offsets[:-1]]),
                len(positions),
            )
        )
        histogram = np.bincount(
            line_indices * len(_BYTE_CLASSES) + class_ids[positions] - 1,
            minlength=len(word_counts) * len(_BYTE_CLASSES),
        )
        class_counts = dict(
            zip(_BYTE_CLASSES, histogram.reshape(-1, len(_BYTE_CLASSES)).T)
        )
        char_counts = (
            row_sums(words.ends - words.starts, line_offsets)
            - class_counts["continuation"]
        )
        repeat_counts = row_sums(_in_repeated_window(words), line_offsets)
        self.counts = dict(
            zip(
                _COUNT_COLUMNS,
                (
                    word_counts,
                    char_counts,
                    class_counts["symbol"],
                    is_duplicate,
                    repeat_counts,
                ),
            )
        )

        repeats_previous_word = words.hashes == np.roll(words.hashes, 1)
        repeats_previous_word[line_offsets[:-1]] = False
        char_counts = np.maximum(char_counts, 1)
        features = {
            "bias": np.ones(len(word_counts)),
            "log words": np.log(np.minimum(word_counts, 256)) / 4,
            "is short": word_counts < _SHORT_LINE_WORDS,
            "ends a sentence": np.isin(
                words.data[words.ends[line_offsets[1:] - 1] - 1], list(b'.!?"')
            ),
            "log word length": np.log(np.minimum(char_counts / word_counts, 20) / 5),
            "symbols per word": np.minimum(class_counts["symbol"] / word_counts, 1),
            "punctuation per word": np.minimum(
                class_counts["punctuation"] / (word_counts + 1), 2
            ),
            "share of capitals": class_counts["capital"] / (char_counts + 4),
            "share of digits": class_counts["digit"] / char_counts,
            "repeats a line": is_duplicate,
            "share of repeated words": repeat_counts / word_counts,
            "share of stuttered words": row_sums(repeats_previous_word, line_offsets)
            / word_counts,
        }
        self.features = np.column_stack([features[name] for name in _PRIOR_WEIGHTS])


def _line_numbers_and_duplicate_flags(
    words: Words, starts: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte offset's line number within its text, and whether that line duplicates an earlier one there."""
    is_newline = words.data == ord("\n")
    newlines = np.flatnonzero(is_newline)
    line_bounds = np.union1d(words.text_offsets, newlines + 1)
    lines = to_binary_column(
        words.data[~is_newline], line_bounds - np.searchsorted(newlines, line_bounds)
    )
    line_codes = lines.dictionary_encode().indices.to_numpy()[
        np.searchsorted(line_bounds, starts, "right") - 1
    ]
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(row_indices * len(lines) + line_codes, return_index=True)[1]
    ] = False
    return (
        np.searchsorted(newlines, starts)
        - np.searchsorted(newlines, words.text_offsets)[row_indices],
        is_duplicate,
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    window_counts = np.maximum(np.diff(words.offsets) - _REPEAT_WINDOW_WORDS + 1, 0)
    starts = concat_ranges(words.offsets[:-1], window_counts)
    window_hashes = words.span_hashes(
        starts, starts + _REPEAT_WINDOW_WORDS
    ) + np.repeat(mix64(np.arange(len(window_counts))), window_counts)
    window_codes = pa.array(window_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[np.bincount(window_codes)[window_codes] > 1, None]
        + np.arange(_REPEAT_WINDOW_WORDS)
    ] = True
    return is_repeated


def _sample_line_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the features of one block of consecutive lines per text.

    The `lot` hash selects a word, and the block starts at the line containing that word.
    """
    for batch in slices(batches, "text"):
        lines = Lines(batch["text"])
        line_offsets = sizes_to_offsets(lines.counts["n_words"])
        sampled_words = line_offsets[lines.offsets[:-1]] + batch[
            "lot"
        ].to_numpy() % np.maximum(np.diff(line_offsets[lines.offsets]), 1)
        block_starts = np.searchsorted(line_offsets, sampled_words, "right") - 1
        block_sizes = np.minimum(lines.offsets[1:] - block_starts, _LINES_PER_BLOCK)
        features = to_binary_column(
            lines.features[concat_ranges(block_starts, block_sizes)].ravel(),
            sizes_to_offsets(block_sizes * len(_PRIOR_WEIGHTS)),
        )
        yield batch.select(["lot", "is_boilerplate"]).append_column(
            "features", features
        )
