"""Remove long passages that duplicate an earlier document, leaving the rest of each text unchanged.

Paragraphs are bucketed with MinHash LSH, candidates are verified by exact Jaccard similarity, and each connected
component is kept only in its earliest document. A passage may be embedded in one line or wrapped over many, so three
kinds of paragraph are indexed:

- Lines of at least `min_words` words.
- Sliding windows of `min_words` words, using one band of one row: the minimum hash of their long shingles (the
  minimizer). Identical windows always collide, and adjacent windows usually share a minimizer and are shuffled as one
  span. No exact duplicate passage is missed.
- Runs of words at an anchor, which is the minimizer of half a window. An edit can change every window of a passage,
  but both copies still share an anchor. Runs with the same anchor are compared exactly in small blocks. Hot anchors
  that exceed one block, such as those in boilerplate lines, also go through tuned LSH and connected components.

Windows and runs each link a position in a text to at most a few positions in earlier texts. Only the words around two
linked positions are then aligned to find the passage boundaries, so the cost scales with the number of positions
rather than the number of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.frames import materialize
from scoreloom.llm.alignment import (
    GROUP_SIZE,
    find_best_earlier_matches,
    find_similar_spans_batch,
)
from scoreloom.llm.batches import (
    SLICE_BYTES,
    unpack_matrix_column,
    to_list_column,
    to_matrix_column,
    sizes_to_offsets,
    unpack_binary_column,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
    slices,
    align_batches_to_groups,
)
from scoreloom.llm.corpus import (
    join_on_doc_version,
    unwrap_rows,
    select_versioned_texts,
    wrap_rows,
)
from scoreloom.llm.grouping import (
    find_key_collisions,
    salted_join,
    with_group_aggregates,
)
from scoreloom.llm.linking import BLOCK_SHINGLES, cluster_sets, shared_buckets
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.spans import (
    DOCUMENT_KEY,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    Spans,
    group_by_document,
    remove_spans,
    extract_span_texts,
    mark_covered,
    group_with_texts,
)
from scoreloom.llm.words import Words, mix64, sketch_sets
from scoreloom.operators.skew import join_dimension

# Returns the paragraphs of a batch and their anchors. Only paragraphs with the same anchor can be linked.
_ParagraphExtractor = Callable[[pa.RecordBatch, Words], tuple[Spans, np.ndarray]]

# Anchors already separate most runs, so runs need fewer rows per band than lines do.
_HASHES_PER_LINE = 128
_HASHES_PER_RUN = 64

# Minimizer shingle length as a fraction of the window length. Longer shingles change more often between adjacent
# windows, and shorter ones collide more often by chance.
_WINDOW_FRACTION = 0.4
_ANCHOR_FRACTION = 0.65

# Target fill factor for hash-assigned blocks, so that few overflow and need to be split.
_BLOCK_FILL_FACTOR = 0.75

# Long texts are aligned in overlapping tiles of about this many words.
_TILE_WORDS = 4096

# Sentinel for null ids, which gives those rows the lowest priority.
_MAX_ID = 2**63 - 1

# Texts are smaller than 2 GB, so the high-volume stages store positions as 32-bit ints.
_POSITION_COLUMNS = ("version long", "first int", "end int")

# Estimated size of a key and its count in a hash table.
_BYTES_PER_COUNT = 64


def tune_lsh_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return (bands, rows per band) for the most selective LSH layout that meets the target recall."""
    layouts = [
        (math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows))), rows)
        for rows in range(1, 33)
    ]
    return [
        layouts[0],
        *((bands, rows) for bands, rows in layouts if bands * rows <= max_hashes),
    ][-1]


@dataclass(frozen=True)
class PassageDedup:
    """Removes passages of at least `min_words` words that also appear in a document with a smaller id.

    Three kinds of duplicate are removed:

    - Lines connected to a line of the earlier document by shingle similarities of at least `threshold`.
    - Exact runs of words, ignoring case and whitespace.
    - Runs of words, within or across lines, that start and end with a shingle of the earlier document and have a
      similarity of at least `threshold` to one of its runs.

    Each link between paragraphs is found with probability at least `recall`. A near-duplicate passage is aligned only
    with the few closest documents at each of its anchors, so it can be missed if none of them contains enough of it.
    Shorter duplicates and duplicates within a single document are kept.

    Null and empty texts are unchanged. Rows that share an id are treated as one document. Rows with a null id also
    form one document, which is ordered last. Empty input returns no rows. A worker needs about 25 times the size of
    the longest text in memory.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.min_words > 0
        ):
            raise ValueError(f"Parameters out of range: {self}")

    @property
    def banding(self) -> tuple[int, int]:
        """The LSH layout for line signatures, as (bands, rows per band)."""
        return tune_lsh_bands(self.threshold, self.recall, _HASHES_PER_LINE)

    @property
    def min_shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return max(self.min_words - self.shingle_words + 1, 1)

    @property
    def seed_words(self) -> int:
        """The length of an exact match that similar passages share, whether they differ by one edit or several."""
        shared_per_edit = (
            2 * (self.shingle_words - 1) * self.threshold / (1 - self.threshold)
        )
        seed_shingles = min(
            self.threshold * self.min_shingles / 2, 2 * shared_per_edit / 3
        )
        return min(
            max(math.ceil(seed_shingles), 1) + self.shingle_words - 1, self.min_words
        )

    @property
    def anchor_words(self) -> int:
        """The length of an anchor, which is the shingle with the minimum hash in a window of `seed_words` words."""
        return math.ceil(_ANCHOR_FRACTION * self.seed_words)

    @property
    def run_words(self) -> int:
        """The length of a run: from the last possible anchor position to the end of a minimum-length passage."""
        return max(self.min_words - self.seed_words, 0) + self.anchor_words

    @property
    def run_threshold(self) -> float:
        """The similarity threshold for runs. It is lower than for passages because edits affect short spans more."""
        return self.threshold**1.5

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, deduplicated `text`, `n_removed_words` and `removed_spans` (in code points)."""
        return self._cut(docs, id_column, text_column).select(
            "doc_id", "text", "n_removed_words", "removed_spans"
        )

    def remove(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove duplicate passages from the text column, preserving all rows and columns."""
        return unwrap_rows(
            self._cut(docs, id_column, text_column), docs.columns, text_column
        )

    def _cut(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        texts = select_versioned_texts(docs, id_column, text_column).withColumn(
            "doc_id", F.nvl("doc_id", F.lit(_MAX_ID))
        )
        with ScratchDirectory(texts.sparkSession) as scratch:
            line_links = self._link(
                scratch,
                texts,
                partial(_find_long_lines, self.min_words),
                self.threshold,
                _HASHES_PER_LINE,
            )
            anchors = find_key_collisions(
                texts,
                DOCUMENT_KEY,
                partial(_find_anchors, self),
                *_POSITION_COLUMNS,
                "place int",
            )
            anchors = scratch.keep(anchors.withColumnRenamed("owner", "doc_id"))
            # Identical windows have identical anchors, so texts with no shared anchor can skip the remaining stages.
            candidates = scratch.keep(
                join_on_doc_version(
                    texts, anchors.select(*DOCUMENT_KEY).distinct(), "left_semi"
                )
            )
            window_links, exact_spans = self._link_windows(scratch, candidates)
            run_links = self._link_runs(scratch, candidates, anchors, exact_spans)
            fuzzy_spans = self._grow(
                scratch, candidates, window_links.unionByName(run_links)
            )
            duplicate_spans = materialize(
                group_by_document(
                    line_links.select(*SPAN_COLUMNS)
                    .union(exact_spans)
                    .union(fuzzy_spans)
                )
            )
        duplicate_spans = duplicate_spans.withColumn(
            "doc_id", F.nullif("doc_id", F.lit(_MAX_ID))
        )
        return (
            join_on_doc_version(
                wrap_rows(docs, id_column, text_column), duplicate_spans, "left"
            )
            .withColumn(
                "cut", remove_spans(F.col("text"), F.col("first"), F.col("end"))
            )
            .selectExpr(
                "doc_id",
                "rest",
                "nvl(cut.text, text) AS text",
                "cut.n_removed_words",
                "cut.removed_spans",
            )
        )

    def _link(
        self,
        scratch: ScratchDirectory,
        texts: DataFrame,
        paragraphs: _ParagraphExtractor,
        threshold: float,
        max_hashes: int,
    ) -> DataFrame:
        """Return paragraphs whose cluster first appears in an earlier document, with that span as `source`."""
        bands, band_rows = tune_lsh_bands(threshold, self.recall, max_hashes)
        sketch_fn = partial(
            _compute_sketches, paragraphs, self.shingle_words, bands, band_rows
        )
        sketches = texts.mapInArrow(
            sketch_fn, f"{SPAN_SCHEMA}, anchor long, digest binary, signature binary"
        )

        def load_shingle_sets(candidates: DataFrame) -> DataFrame:
            candidate_texts = group_with_texts(
                candidates, texts.select(*DOCUMENT_KEY, "text")
            )
            return candidate_texts.mapInArrow(
                partial(_compute_shingles, self.shingle_words),
                "item long, shingles array<long>",
            )

        with ScratchDirectory(texts.sparkSession) as lsh_scratch:
            find_buckets = partial(shared_buckets, lsh_scratch, emit=_explode_band_keys)
            clustered = cluster_sets(
                lsh_scratch,
                sketches,
                find_buckets,
                load_shingle_sets,
                threshold,
                self.block_shingles,
                SPAN_COLUMNS,
            )
            source = F.col("earliest").dropFields("has_no_id").alias("source")
            return scratch.keep(
                clustered.filter("earliest.doc_id < doc_id").select(
                    *SPAN_COLUMNS, source
                )
            )

    def _link_windows(
        self, scratch: ScratchDirectory, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Link windows to the earliest ones in their bucket, and return the links and the exact duplicate spans.

        Adjacent windows that exactly match the earliest span are resolved together. The rest are checked individually.
        """
        band_fn = partial(
            _band_windows, self.min_words, math.ceil(_WINDOW_FRACTION * self.min_words)
        )
        collisions = find_key_collisions(
            texts, DOCUMENT_KEY, band_fn, *_POSITION_COLUMNS, "words long"
        ).withColumnRenamed("owner", "doc_id")
        aggregates = {
            "earliest": (F.min, F.struct(*SPAN_COLUMNS, "words")),
            "low": (F.min, "words"),
            "high": (F.max, "words"),
        }
        compared = scratch.keep(
            with_group_aggregates(
                scratch.keep(collisions), ["key"], "doc_id", **aggregates
            )
            .filter("earliest.doc_id < doc_id OR low < high")
            .withColumn(
                "is_copy", F.expr("earliest.doc_id < doc_id AND earliest.words = words")
            )
            .select(
                *SPAN_COLUMNS,
                F.col("earliest").dropFields("words").alias("source"),
                "is_copy",
            )
        )
        unresolved = group_with_texts(
            compared.filter("NOT is_copy").select(*SPAN_COLUMNS), texts
        )
        windows = find_key_collisions(
            unresolved,
            DOCUMENT_KEY,
            partial(_hash_windows, self.min_words),
            *_POSITION_COLUMNS,
        )
        duplicates = scratch.keep(
            windows.filter("is_later")
            .withColumnRenamed("owner", "doc_id")
            .select(*SPAN_COLUMNS)
        )
        links = compared.filter("source.doc_id < doc_id").drop("is_copy")
        return links, compared.filter("is_copy").select(*SPAN_COLUMNS).union(duplicates)

    def _link_runs(
        self,
        scratch: ScratchDirectory,
        texts: DataFrame,
        anchors: DataFrame,
        exact_spans: DataFrame,
    ) -> DataFrame:
        """Link runs at shared anchors, skipping later occurrences that lie well inside an exact duplicate span."""
        counts = anchors.groupBy("key").agg(F.count("*").alias("members"))
        hot_keys, n_hot_keys = scratch.keep_counted(
            counts.filter(F.col("members") > GROUP_SIZE)
        )
        anchors_with_counts = join_dimension(
            anchors, hot_keys, ["key"], "left", "doc_id", n_hot_keys * _BYTES_PER_COUNT
        )
        n_blocks_expr = f"nvl(ceil(members / {_BLOCK_FILL_FACTOR * GROUP_SIZE}D), 1)"
        blocked_anchors = mark_covered(anchors_with_counts, exact_spans).selectExpr(
            *DOCUMENT_KEY,
            "bigint(place) AS place",
            "nvl2(members, key, NULL) AS crowd",
            f"xxhash64(key, pmod(xxhash64(doc_id, bigint(place), key), {n_blocks_expr})) AS block",
            "is_later AND NOT is_covered AS seeks",
            "members IS NOT NULL AND NOT (is_later AND is_covered) AS is_banded",
        )
        # Runs are compared only with earlier ones, so truncate each block after the last document that needs a match.
        is_compared = F.col("doc_id") <= F.max(F.expr("if(seeks, doc_id, NULL)")).over(
            Window.partitionBy("block")
        )
        occurrences = scratch.keep(
            blocked_anchors.withColumn("is_compared", is_compared).filter(
                "is_compared OR is_banded"
            )
        )
        scratch.release(anchors)

        links = scratch.keep(
            self._link_blocks(texts, occurrences.filter("is_compared"))
        )
        if not n_hot_keys:
            return links
        backward_offset = self.anchor_words - self.run_words
        runs = (
            occurrences.filter("is_banded")
            .selectExpr(
                *DOCUMENT_KEY,
                f"stack(2, place, crowd, place + {backward_offset}, ~crowd) AS (first, anchor)",
            )
            .filter("first >= 0")
            .withColumn("end", F.col("first") + self.run_words)
        )
        runs_by_doc = scratch.keep(group_with_texts(runs, texts))
        return links.unionByName(
            self._link(
                scratch,
                runs_by_doc,
                _listed_paragraphs,
                self.run_threshold,
                _HASHES_PER_RUN,
            )
        )

    def _link_blocks(self, texts: DataFrame, occurrences: DataFrame) -> DataFrame:
        """Compare anchor contexts within each block. A context covers any minimum-length passage through its anchor."""
        radius = max(self.min_words - self.anchor_words, self.shingle_words)
        bounds = (
            f"place - {radius} AS first",
            f"place + {self.anchor_words + radius} AS end",
        )
        contexts = occurrences.selectExpr(*DOCUMENT_KEY, *bounds, "block", "seeks")
        shingle_fn = partial(
            _shingle_contexts, self.shingle_words, self.anchor_words + 2 * radius
        )
        schema = f"{SPAN_SCHEMA}, block long, seeks boolean, shingles binary"
        partitioned = (
            group_with_texts(contexts, texts)
            .mapInArrow(shingle_fn, schema)
            .repartition("block")
        )
        compare_fn = partial(
            _compare_contexts, math.ceil(self.threshold * self.min_shingles)
        )
        schema = f"{SPAN_SCHEMA}, source struct<{SPAN_SCHEMA}>"
        return partitioned.sortWithinPartitions("block", *SPAN_COLUMNS).mapInArrow(
            compare_fn, schema
        )

    def _grow(
        self, scratch: ScratchDirectory, texts: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Extend links into near-duplicate passages. Sources get a wider margin in case the content was reordered."""
        tiles = [
            F.expr(f"{side}.first DIV {_TILE_WORDS}") for side in ("own", "source")
        ]
        pairs = scratch.keep(
            links.filter("source.version != version")
            .select(F.struct(*SPAN_COLUMNS).alias("own"), "source")
            .groupBy(
                *(
                    f"{side}.{name}"
                    for side in ("own", "source")
                    for name in DOCUMENT_KEY
                ),
                *tiles,
            )
            .agg(self._surroundings("own", 1), self._surroundings("source", 2))
            .select("own", "source")
        )
        excerpts = scratch.keep(
            extract_span_texts(
                pairs.select("own.*").union(pairs.select("source.*")), texts
            )
        )
        source_excerpts = excerpts.select(
            F.struct(*SPAN_COLUMNS).alias("source"), F.col("text").alias("source_text")
        )
        joined = salted_join(pairs, source_excerpts, ["source"], "inner", "own").select(
            "own.*", "source_text"
        )
        return joined.join(
            excerpts.hint("shuffle_merge"), list(SPAN_COLUMNS)
        ).mapInArrow(partial(_align_passages, self), SPAN_SCHEMA)

    def _surroundings(self, side: str, scale: int) -> Column:
        """Aggregate spans into one padded span. Bounds are rounded so a heavily copied text yields few excerpts."""
        start = F.min(f"{side}.first")
        end = F.max(f"{side}.end")
        margin = scale * (self.min_words + (end - start) / 2)
        unit = F.ceil(F.pow(2, F.floor(F.log2(margin)) - 1))
        start = F.greatest(F.floor((start - margin) / unit), F.lit(0))
        end = F.ceil((end + margin) / unit)
        key_columns = [F.col(f"{side}.{name}").alias(name) for name in DOCUMENT_KEY]
        return F.struct(
            *key_columns, (start * unit).alias("first"), (end * unit).alias("end")
        ).alias(side)


def _find_long_lines(
    min_words: int, _rows: pa.RecordBatch, words: Words
) -> tuple[Spans, np.ndarray]:
    line_offsets = words.line_offsets()
    is_long = np.diff(line_offsets) >= min_words
    starts = line_offsets[:-1][is_long]
    ends = line_offsets[1:][is_long]
    return Spans(
        np.searchsorted(words.offsets, starts, "right") - 1, starts, ends
    ), np.zeros_like(starts)


def _listed_paragraphs(rows: pa.RecordBatch, words: Words) -> tuple[Spans, np.ndarray]:
    spans = Spans.listed(rows, words)
    in_bounds = spans.ends <= words.offsets[spans.owners + 1]
    return (
        Spans(*(field[in_bounds] for field in spans)),
        rows["anchor"].flatten().to_numpy()[in_bounds],
    )


def _anchored_shingle_sets(
    words: Words, spans: Spans, anchors: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, offsets = words.shingle_sets(spans.firsts, spans.ends, size)
    return shingles ^ np.repeat(anchors, np.diff(offsets)), offsets


def _compute_sketches(
    paragraphs: _ParagraphExtractor,
    shingle_words: int,
    bands: int,
    band_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a MinHash sketch for each paragraph, reducing its signature to one key per band."""
    n_hashes = bands * band_rows
    for rows in slices(batches, "text"):
        words = Words(rows["text"])
        spans, anchors = paragraphs(rows, words)
        sketches = sketch_sets(
            *_anchored_shingle_sets(words, spans, anchors, shingle_words), n_hashes
        )
        min_hashes = unpack_binary_column(sketches["signature"], np.uint32)[0].reshape(
            -1, n_hashes
        )
        band_keys = mix64(min_hashes + (np.arange(n_hashes) << 32)).reshape(
            -1, bands, band_rows
        ) @ np.ones(band_rows, np.uint64)
        sketches["signature"] = to_matrix_column(band_keys)
        yield pa.record_batch(
            spans.columns(rows, words) | {"anchor": anchors} | sketches
        )


def _compute_shingles(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        words = Words(rows["text"])
        shingle_sets = to_list_column(
            *_anchored_shingle_sets(
                words, *_listed_paragraphs(rows, words), shingle_words
            )
        )
        yield pa.record_batch(
            {"item": rows["item"].flatten(), "shingles": shingle_sets}
        )


def _explode_band_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "signature"):
        band_keys = unpack_matrix_column(rows["signature"], np.int64)
        yield pa.record_batch(
            {
                "key": band_keys.ravel(),
                "owner": np.repeat(rows["item"].to_numpy(), band_keys.shape[1]),
            }
        )


def _find_minimizers(
    words: Words, size: int, shingle_words: int
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return spans of consecutive `size`-word windows that share a minimizer, with its hash and position."""
    window_counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    shingles_per_window = size - shingle_words + 1
    if not window_counts.any():
        empty = np.zeros(0, np.int64)
        return Spans(empty, empty, empty), empty, empty
    hashes = words.span_hashes(
        slice(len(words.starts) + 1 - shingle_words), slice(shingle_words, None)
    )
    min_hashes, width = hashes, 1
    while step := min(width, shingles_per_window - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    windows = concat_ranges(words.offsets[:-1], window_counts)
    row_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    run_offsets = find_run_offsets(min_hashes[windows], row_indices)
    first_windows = windows[run_offsets[:-1]]
    last_windows = windows[run_offsets[1:] - 1]
    positions = first_windows + np.lib.stride_tricks.sliding_window_view(
        hashes, shingles_per_window
    )[first_windows].argmin(axis=1)
    return (
        Spans(row_indices[run_offsets[:-1]], first_windows, last_windows + size),
        mix64(hashes[positions]).view(np.int64),
        positions,
    )


def _build_keyed_batch(
    rows: pa.RecordBatch, words: Words, keys: np.ndarray, spans: Spans
) -> pa.RecordBatch:
    return pa.record_batch(
        [keys, *spans.columns(rows, words).values()],
        ["key", "owner", "version", "first", "end"],
    )


def _band_windows(
    size: int, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        words = Words(rows["text"])
        spans, keys, _ = _find_minimizers(words, size, shingle_words)
        content_hashes = words.span_hashes(spans.firsts, spans.ends).view(np.int64)
        yield _build_keyed_batch(rows, words, keys, spans).append_column(
            "words", pa.array(content_hashes)
        )


def _find_anchors(
    rule: PassageDedup, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's position (`place`) and the window around it."""
    margin = max(rule.min_words - rule.anchor_words, 0) // 2
    for rows in slices(batches, "text"):
        words = Words(rows["text"])
        (row_indices, _, _), keys, positions = _find_minimizers(
            words, rule.seed_words, rule.anchor_words
        )
        doc_starts = words.offsets[row_indices]
        doc_ends = words.offsets[row_indices + 1]
        bounds = np.maximum(positions - margin, doc_starts), np.minimum(
            positions + rule.anchor_words + margin, doc_ends
        )
        yield _build_keyed_batch(
            rows, words, keys, Spans(row_indices, *bounds)
        ).append_column("place", pa.array(positions - doc_starts))


def _shingle_contexts(
    shingle_words: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ordered shingles of each listed `size`-word span, zero-padded where it extends beyond its text."""
    for rows in slices(batches, "text", SLICE_BYTES // 4):
        words = Words(rows["text"])
        spans, (shingles, offsets) = Spans.listed(rows, words), _ordered_shingles(
            words, shingle_words
        )
        doc_starts = words.offsets[spans.owners]
        doc_ends = words.offsets[spans.owners + 1]
        positions = (spans.firsts - doc_starts)[:, None] + np.arange(
            size - shingle_words + 1
        )
        shingles32 = (
            np.append(shingles | 1, 0)
            .astype(np.uint32)
            .take(positions + offsets[spans.owners, None], mode="clip")
        )
        shingles32 *= (positions >= 0) & (
            positions < np.diff(offsets)[spans.owners, None]
        )
        clipped_spans = Spans(
            spans.owners,
            np.maximum(spans.firsts, doc_starts),
            np.minimum(spans.ends, doc_ends),
        )
        passthrough = {name: rows[name].flatten() for name in ("block", "seeks")}
        yield pa.record_batch(
            clipped_spans.columns(rows, words)
            | passthrough
            | {"shingles": to_matrix_column(shingles32)}
        )


def _compare_contexts(
    least: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in align_batches_to_groups(slices(batches, "shingles"), "block"):
        blocks = rows["block"].to_numpy()
        spans = rows.select(SPAN_COLUMNS)
        sub_blocks = concat_ranges(0, np.diff(find_run_offsets(blocks))) // GROUP_SIZE
        group_offsets = find_run_offsets(blocks, sub_blocks)
        doc_offsets = find_run_offsets(blocks, sub_blocks, rows["doc_id"].to_numpy())
        n_earlier = (
            doc_offsets[offsets_to_row_indices(doc_offsets)]
            - group_offsets[offsets_to_row_indices(group_offsets)]
        ) * np.array(rows["seeks"])
        target_indices, source_indices = find_best_earlier_matches(
            unpack_matrix_column(rows["shingles"], np.uint32),
            group_offsets,
            n_earlier,
            least,
        )
        yield spans.take(target_indices).append_column(
            "source", spans.take(source_indices).to_struct_array()
        )


def _hash_windows(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each window of the listed spans, merging identical windows that overlap, as in repetitive text."""
    for rows in slices(batches, "text"):
        words = Words(rows["text"])
        row_indices, starts, ends = Spans.listed(rows, words)
        windows = concat_ranges(starts, ends - starts - size + 1)
        row_indices = np.repeat(row_indices, ends - starts - size + 1)
        keys = words.span_hashes(windows, windows + size).view(np.int64)
        order = np.lexsort([windows, keys])
        keys = keys[order]
        windows = windows[order]
        row_indices = row_indices[order]
        run_offsets = find_run_offsets(
            keys, row_indices, np.cumsum(np.diff(windows, prepend=0) > size)
        )
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        yield _build_keyed_batch(
            rows,
            words,
            keys[first_idx],
            Spans(row_indices[first_idx], windows[first_idx], windows[last_idx] + size),
        )


def _ordered_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    return words.span_hashes(positions, positions + size).view(
        np.int64
    ), sizes_to_offsets(counts)


def _align_passages(
    rule: PassageDedup, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in slices(slices(batches, "text"), "source_text"):
        target, source = (
            _ordered_shingles(Words(rows[name]), rule.shingle_words)
            for name in ("text", "source_text")
        )
        pair_indices, starts, ends = find_similar_spans_batch(
            target, source, rule.min_shingles, rule.threshold
        )
        excerpt_starts = rows["first"].to_numpy()[pair_indices]
        key_columns = [rows[name].take(pair_indices) for name in DOCUMENT_KEY]
        yield pa.record_batch(
            [
                *key_columns,
                excerpt_starts + starts,
                excerpt_starts + ends + rule.shingle_words - 1,
            ],
            list(SPAN_COLUMNS),
        )
