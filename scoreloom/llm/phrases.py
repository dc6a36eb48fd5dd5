"""Mine collocations: frequent phrases whose words co-occur far more often than expected by chance.

The first pass runs all n-gram hashes through Misra-Gries summaries to find candidates, with no false negatives. The
second pass materializes only the candidates and counts them exactly by text. Every subphrase of a frequent phrase is
also frequent, so the resulting table contains all the counts needed for scoring.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import column, materialize
from scoreloom.llm.batches import (
    to_binary_column,
    coalesce_batches,
    to_list_column,
    sizes_to_offsets,
    ragged_bytes,
    offsets_to_row_indices,
    find_run_offsets,
    slices,
    stream_groups,
)
from scoreloom.llm.grouping import salted_join
from scoreloom.llm.misra_gries import FrequentKeyFilter, find_frequent_keys
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.words import Words, mix64
from scoreloom.operators.picking import top_per_key

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters.
BOUNDARIES = ".,;:!?\n\v\f\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + BOUNDARIES).encode(),
    (string.ascii_lowercase + "\n" * len(BOUNDARIES)).encode(),
)

_TEXT_BYTES_PER_PARTITION = 2**25
_MATERIALIZED_PHRASE_BYTES = 2**22
_PHRASES_PER_CHUNK = 2**20

# Exact counts are summed one hash bucket (`lot`) at a time, which fits in memory even if every phrase is a candidate.
_TEXT_BYTES_PER_GROUP = 2**22

_COUNT_SCHEMA = "lang string, phrase string, size int, hash long, count long"


@dataclass(frozen=True)
class PhraseMiner:
    """Finds, for each language, the phrases of up to `max_words` words that occur at least `min_count` times.

    ASCII letters are lowercased. Texts are split into segments at `BOUNDARIES`, then into words at spaces and tabs.
    Every occurrence counts, including overlapping ones and those in duplicate rows. A null text is treated as empty and
    a null language as 'und'; other columns are ignored. Empty input returns no rows. A worker needs memory of about 30
    times the size of the longest text.
    """

    min_count: int = 100
    max_words: int = 5
    subsumed_percent: int = 100
    language_column: str = "lang"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.max_words < 2 or self.subsumed_percent < 0:
            raise ValueError(f"Parameters out of range: {self}")

    def count(self, docs_df: DataFrame) -> DataFrame:
        """Return the `lang`, `phrase`, `size` in words and exact `count` of all frequent phrases, including unigrams.

        The empty phrase (size 0) holds the total word count for its language.
        """
        spark = docs_df.sparkSession
        texts_df = docs_df.select(
            F.nvl(
                column(self.language_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)
            ).alias("lang"),
            column(self.text_column).alias("text"),
        ).withColumn("seed", F.xxhash64("lang"))
        total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            total_bytes // _TEXT_BYTES_PER_PARTITION,
        )
        broadcast_filter = spark.sparkContext.broadcast(
            vars(
                find_frequent_keys(texts_df, self._hash, self.min_count, num_partitions)
            )
        )

        def count_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            key_filter = FrequentKeyFilter(**broadcast_filter.value)
            phrase_counts = (
                self._spell(batch, key_filter)
                for batch in slices(batches, "text", _MATERIALIZED_PHRASE_BYTES)
            )
            for chunk in coalesce_batches(
                chain.from_iterable(phrase_counts), _PHRASES_PER_CHUNK
            ):
                yield _packed(
                    _sum_counts([chunk]),
                    max(total_bytes // _TEXT_BYTES_PER_GROUP, num_partitions),
                )

        def aggregate_counts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, bucket_batches in stream_groups(batches, "lot"):
                totals = []
                for chunk in coalesce_batches(
                    map(_flatten_phrases, bucket_batches), _PHRASES_PER_CHUNK
                ):
                    totals = [_sum_counts([*totals, chunk])]
                yield totals[0].filter(
                    pc.greater_equal(totals[0]["count"], self.min_count)
                )

        partial_counts_df = texts_df.mapInArrow(
            count_candidates, f"lot long, phrases array<struct<{_COUNT_SCHEMA}>>"
        )
        partitioned_df = partial_counts_df.repartition(
            num_partitions, "lot"
        ).sortWithinPartitions("lot")
        return partitioned_df.mapInArrow(aggregate_counts, _COUNT_SCHEMA).drop("hash")

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `lang`, `phrase`, `a`, `l`, `r`, `n` and `score` for frequent phrases of two or more words.

        A phrase occurs `a` times in `n` words. A split whose left and right parts occur `l` and `r` times scores
        floor(1000 * a * n / (l * r)), with no intermediate rounding. The lowest-scoring split is used, the earliest on
        ties. A phrase is dropped if a longer phrase containing it has at least `subsumed_percent` percent of its count.
        """
        with ScratchDirectory(docs_df.sparkSession) as scratch:
            return materialize(self.score_counts(scratch.keep(self.count(docs_df))))

    def score_counts(self, counts_df: DataFrame) -> DataFrame:
        """Compute the same result as `score` from the materialized output of `count`."""
        phrases_df = counts_df.filter("size > 1").withColumnRenamed("count", "a")
        key_columns = ["lang", "phrase"]
        # Extending a phrase never increases its count, so only one-word extensions need checking.
        subphrase = F.explode(
            F.array(_take_words("size - 1"), _take_words("1 - size"))
        ).alias("phrase")
        extension_counts_df = (
            phrases_df.filter("size > 2")
            .select("lang", subphrase, "a")
            .groupBy(*key_columns)
            .agg(F.max("a").alias("longer"))
        )
        splits_df = (
            phrases_df.join(extension_counts_df, key_columns, "left")
            .filter(f"longer IS NULL OR 100 * longer < {self.subsumed_percent:d} * a")
            .withColumn("cut", F.expr("explode(sequence(1, size - 1))"))
        )
        parts = {
            "l": _take_words("cut"),
            "r": _take_words("cut - size"),
            "n": F.lit(""),
        }
        parts_df = splits_df.select(
            *key_columns,
            "a",
            "cut",
            F.posexplode(F.array(*parts.values())).alias("side", "part"),
        )
        part_counts_df = counts_df.selectExpr("lang", "phrase AS part", "count")
        return (
            salted_join(parts_df, part_counts_df, ["lang", "part"], "inner", "phrase")
            .repartition(*key_columns)
            .groupBy(*key_columns, "a", "cut")
            .agg(
                *(
                    F.expr(f"max(if(side = {side}, count, NULL)) AS {name}")
                    for side, name in enumerate(parts)
                )
            )
            .withColumn(
                "score",
                F.expr(
                    "(cast(a AS decimal(19)) * n * 1000) DIV (cast(l AS decimal(19)) * r)"
                ),
            )
            .groupBy(*key_columns, "a")
            .agg(F.min(F.struct("score", "cut", *parts)).alias("weakest"))
            .select(
                *key_columns, "a", *(f"weakest.{name}" for name in (*parts, "score"))
            )
        )

    def best(self, docs_df: DataFrame, limit: int) -> DataFrame:
        """Return the top `limit` rows of `score` per language, with their `rank` by score, count and UTF-8 bytes."""
        order_by = [F.desc("score"), F.desc("a"), "phrase"]
        num_salts = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_df = self.score(docs_df).withColumn(
            "salt", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
        )
        top_per_salt_df = top_per_key(
            salted_df, ["lang", "salt"], order_by, limit, "rank"
        )
        ranked_df = top_per_key(top_per_salt_df, ["lang"], order_by, limit, "rank")
        return ranked_df.select(
            "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
        )

    def _hash(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            words, remaining_words, hashes = _segment_texts(batch)
            for size in range(1, self.max_words + 1):
                last_word_hashes = words.hashes[size - 1 :]
                hashes = mix64(hashes[: len(last_word_hashes)] + last_word_hashes)
                yield hashes[remaining_words[: len(hashes)] >= size]

    def _spell(
        self, rows: pa.RecordBatch, key_filter: FrequentKeyFilter
    ) -> Iterator[pa.RecordBatch]:
        """Count the phrases of each size that pass `key_filter`, dictionary-encoding them by prefix and last word."""
        words, remaining_words, hashes = _segment_texts(rows)
        word_bytes = np.frombuffer(
            words.data.tobytes().translate(None, b" \t\n"), np.uint8
        )
        encoded_words = (
            to_binary_column(word_bytes, sizes_to_offsets(words.ends - words.starts))
            .view(pa.string())
            .dictionary_encode()
        )
        vocabulary = encoded_words.dictionary
        word_ids = encoded_words.indices.to_numpy()

        encoded = rows["lang"].dictionary_encode()
        languages = encoded.dictionary
        phrases = pa.repeat("", len(encoded.dictionary))
        positions = np.arange(len(remaining_words))
        phrase_ids = encoded.indices.to_numpy()[offsets_to_row_indices(words.offsets)]
        for size in range(self.max_words + 1):
            if size:
                in_bounds = np.flatnonzero(remaining_words[positions] >= size)
                hashes = mix64(
                    hashes[in_bounds] + words.hashes[positions[in_bounds] + size - 1]
                )
                is_candidate = key_filter.admits(hashes)
                positions = positions[in_bounds[is_candidate]]
                phrase_ids = phrase_ids[in_bounds[is_candidate]]
                hashes = hashes[is_candidate]
                encoded = pa.array(
                    phrase_ids.astype(np.int64) << 32 | word_ids[positions + size - 1]
                ).dictionary_encode()
                phrase_ids, (prefix_ids, last_word_ids) = (
                    encoded.indices.to_numpy(),
                    np.divmod(encoded.dictionary, 2**32),
                )
                languages = languages.take(prefix_ids)
                separator = " " if size > 1 else ""
                phrases = pc.binary_join_element_wise(
                    phrases.take(prefix_ids), vocabulary.take(last_word_ids), separator
                )
            counts = np.bincount(phrase_ids, minlength=len(phrases))
            phrase_hashes = np.zeros(len(phrases), np.int64)
            phrase_hashes[phrase_ids] = hashes.view(np.int64)
            phrase_columns = {
                "lang": languages,
                "phrase": phrases,
                "size": np.full(len(phrases), size, np.int32),
            }
            yield pa.record_batch(
                phrase_columns | {"hash": phrase_hashes, "count": counts}
            ).filter(counts > 0)


def _sum_counts(batches: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    *key_columns, count_column = batches[0].schema.names
    totals = (
        pa.Table.from_batches(batches)
        .group_by(key_columns, use_threads=False)
        .aggregate([(count_column, "sum")])
    )
    return pa.concat_batches(
        totals.rename_columns({f"{count_column}_sum": count_column})
        .select([*key_columns, count_column])
        .to_batches()
    )


def _packed(counts: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Pack the counts into one row per non-empty hash bucket, so that Spark shuffles only a few large rows."""
    bucket_ids = counts["hash"].to_numpy() % num_buckets
    order = np.argsort(bucket_ids)
    bucket_offsets = find_run_offsets(bucket_ids[order])
    phrases = to_list_column(counts.take(order).to_struct_array(), bucket_offsets)
    return pa.record_batch(
        {"lot": bucket_ids[order[bucket_offsets[:-1]]], "phrases": phrases}
    )


def _flatten_phrases(rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(rows["phrases"].flatten())


def _take_words(count_expr: str) -> Column:
    """Take `count_expr` words from the start of `phrase`, or from its end if the count is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count_expr})")


def _segment_texts(rows: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a batch's words and, for each, the number of words left in its segment (inclusive) and its language hash."""
    data, offsets = ragged_bytes(rows["text"])
    words = Words(
        to_binary_column(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )
    segment_offsets = words.line_offsets()
    remaining_words = np.repeat(
        segment_offsets[1:], np.diff(segment_offsets)
    ) - np.arange(len(words.starts))
    return (
        words,
        remaining_words,
        np.repeat(rows["seed"].to_numpy().view(np.uint64), np.diff(words.offsets)),
    )
