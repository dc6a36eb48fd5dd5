"""Remove lines that occur in many documents, using an index that supports incremental inserts and deletes.

A line's key is its 128-bit hash after trimming ASCII whitespace and lower-casing A to Z. Blank lines have no key and
are always kept. The index never modifies the source text, so lines that are no longer common after a deletion are
restored when the original documents are cleaned again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import (
    column,
    create_local_df,
    materialize,
    materialize_with_metrics,
)
from scoreloom.llm.batches import (
    SLICE_BYTES,
    to_list_column,
    cache_per_worker,
    concat_ranges,
    find_run_offsets,
    slices,
)
from scoreloom.llm.corpus import (
    join_on_doc_version,
    unwrap_rows,
    select_versioned_texts,
    wrap_rows,
)
from scoreloom.llm.cuckoo import CuckooFilter
from scoreloom.llm.grouping import salted_join
from scoreloom.operators.skew import (
    DEFAULT_MAX_BROADCAST_BYTES,
    MAX_BROADCAST_BYTES_SETTING,
)

_KEY_COLUMNS = ("high", "low")

_TABLE_SCHEMAS = {
    "members": "doc_id long, version long, keys array<struct<high: long, low: long>>",
    "counts": "high long, low long, refs long",
    "filters": "shard long, slots binary",
}
_SETTINGS = ("min_docs", "keys_per_shard", "shards")


@dataclass(frozen=True)
class LineIndex:
    """An index of common lines: those found in at least `min_docs` documents. Updates return a new index.

    `members` holds each document's keys, `counts` each key's document frequency, and `filters` one cuckoo filter of
    common keys per shard. A document is identified by its nullable id and its text: duplicate rows count once, and
    inserts and deletes are idempotent. To replace a text, delete its id first. Empty input leaves the index unchanged
    and returns no rows. A worker needs memory for several copies of the longest text and its lines.
    """

    members: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_docs: int
    keys_per_shard: int
    shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_docs: int = 10,
        keys_per_shard: int = 2**20,
        shards: int = 16,
    ) -> LineIndex:
        """Create an empty index. The shard count doubles whenever shards average over `keys_per_shard` common keys."""
        tables = {
            name: create_local_df(spark, [], schema)
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(
            **tables, min_docs=min_docs, keys_per_shard=keys_per_shard, shards=shards
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load a saved index."""
        settings = json.loads(files.read_text(spark, f"{path}/settings.json"))
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        return cls(**tables, **settings)

    def save(self, path: str) -> None:
        """Write the index to a new directory. Settings are written last, so a partial write cannot be loaded."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = json.dumps({name: getattr(self, name) for name in _SETTINGS})
        files.write_text(self.counts.sparkSession, f"{path}/settings.json", settings)

    def insert(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> LineIndex:
        """Add documents to the index. The texts of previously indexed documents are not needed."""
        doc_keys = select_versioned_texts(docs, id_column, text_column).mapInArrow(
            _extract_line_keys, _TABLE_SCHEMAS["members"]
        )
        indexed_docs = self.members.select("doc_id", "version")
        new_members = materialize(
            join_on_doc_version(
                doc_keys.dropDuplicates(["doc_id", "version"]),
                indexed_docs,
                "left_anti",
            )
        )
        return replace(
            self._recount(new_members, 1), members=self.members.union(new_members)
        )

    def delete(self, docs: DataFrame, id_column: str = "doc_id") -> LineIndex:
        """Delete all documents with the given ids from the index, as if they had never been inserted."""
        ids = docs.select(column(id_column).cast("long").alias("leaving")).distinct()
        join_condition = F.expr("doc_id <=> leaving")
        remaining_members = materialize(
            self.members.join(ids, join_condition, "left_anti")
        )
        return replace(
            self._recount(self.members.join(ids, join_condition, "left_semi"), -1),
            members=remaining_members,
        )

    def report(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_lines`, `n_dropped` and the cleaned `text` per row. Null text counts as one empty line."""
        cleaned = self._clean(docs, id_column, text_column)
        return cleaned.selectExpr(
            "doc_id", "n_lines", "n_dropped", "nvl(text, '') AS text"
        )

    def remove(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Remove common lines from each text, preserving all rows and columns. Null text stays null."""
        return unwrap_rows(
            self._clean(docs, id_column, text_column), docs.columns, text_column
        )

    def _recount(self, members: DataFrame, sign: int) -> LineIndex:
        """Increment or decrement the members' key counts, and update the filters for keys that cross the threshold."""
        deltas = members.select(
            F.inline("keys"), F.lit(0).alias("refs"), F.lit(sign).alias("change")
        )
        counts = (
            deltas.unionByName(self.counts.withColumn("change", F.lit(0)))
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.expr("sum(refs + change) AS refs"),
                (F.sum("refs") >= self.min_docs).alias("was_common"),
            )
            .withColumn("is_common", F.col("refs") >= self.min_docs)
        )
        counts, metrics = materialize_with_metrics(
            counts, common=F.count_if("is_common")
        )
        num_shards = self.shards
        while metrics["common"] > num_shards * self.keys_per_shard:
            num_shards *= 2
        keys = counts.filter("was_common OR is_common").withColumn(
            "shard", F.pmod("high", F.lit(num_shards))
        )
        reusable_filters = self.filters.filter(F.lit(num_shards == self.shards))
        filters = (
            keys.groupBy("shard")
            .cogroup(reusable_filters.groupBy("shard"))
            .applyInArrow(_update_shard_filter, _TABLE_SCHEMAS["filters"])
        )
        nonzero_counts = counts.filter("refs > 0").select(*_KEY_COLUMNS, "refs")
        return replace(
            self, counts=nonzero_counts, filters=materialize(filters), shards=num_shards
        )

    def _clean(self, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
        candidates = materialize(
            self._suspect_lines(select_versioned_texts(docs, id_column, text_column))
        )
        common_keys = self.counts.filter(F.col("refs") >= self.min_docs).select(
            *_KEY_COLUMNS
        )
        dropped_lines = (
            salted_join(candidates, common_keys, _KEY_COLUMNS, "left_semi", "doc_id")
            .groupBy("doc_id", "version")
            .agg(F.collect_set("line").alias("dropped"))
        )
        cleaned_text_sql = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i]), '\n')"
        return (
            join_on_doc_version(
                wrap_rows(docs, id_column, text_column), dropped_lines, "left"
            )
            .withColumn("lines", F.split(F.nvl("text", F.lit("")), "\n"))
            .selectExpr(
                "doc_id",
                "rest",
                "bigint(size(lines)) AS n_lines",
                "bigint(nvl(array_size(dropped), 0)) AS n_dropped",
                f"if(dropped IS NULL, text, {cleaned_text_sql}) AS text",
            )
        )

    def _suspect_lines(self, texts: DataFrame) -> DataFrame:
        """Return the small fraction of lines that must be checked against the exact counts.

        Filters are broadcast up to the session's size limit. Every line in the remaining shards is a candidate.
        """
        spark = texts.sparkSession
        num_shards = self.shards
        max_broadcast_bytes = int(
            spark.conf.get(
                MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )
        max_broadcast_shards = max_broadcast_bytes // (
            self.filters.select(F.max(F.length("slots"))).first()[0] or 1
        )
        serialized_filters = dict(
            self.filters.filter(F.col("shard") < max_broadcast_shards).collect()
        )
        get_filters = cache_per_worker(
            spark,
            serialized_filters,
            lambda slots: {shard: CuckooFilter(slots[shard]) for shard in slots},
        )

        def probe_filters(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 8 * SLICE_BYTES):
                row_indices, line_numbers, high, low = _hash_lines(batch["text"])
                shard_ids = high % num_shards
                is_candidate = shard_ids >= max_broadcast_shards
                for shard, shard_filter in get_filters().items():
                    is_candidate[shard_ids == shard] = shard_filter.contains(
                        low[shard_ids == shard]
                    )
                columns = {
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", "version")
                }
                columns |= {
                    "line": line_numbers.astype(np.int32),
                    "high": high,
                    "low": low,
                }
                yield pa.record_batch(columns).filter(is_candidate)

        return texts.mapInArrow(
            probe_filters, "doc_id long, version long, line int, high long, low long"
        )


def _hash_lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the row index, line number and high and low key halves of each non-blank line."""
    lines = pc.split_pattern(texts, "\n")
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten())).cast(
        pa.large_binary()
    )
    has_key = pc.binary_length(normalized).to_numpy() > 0
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            normalized.filter(has_key).to_numpy(zero_copy_only=False),
        )
    )
    row_indices = lines.value_parent_indices().to_numpy()
    line_numbers = concat_ranges(0, lines.value_lengths().to_numpy())
    return (
        row_indices[has_key],
        line_numbers[has_key],
        *np.frombuffer(digests, "<i8").reshape(-1, 2).T,
    )


def _extract_line_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 8 * SLICE_BYTES):
        row_indices, _, high, low = _hash_lines(batch["text"])
        order = np.lexsort([low, high, row_indices])
        distinct_indices = order[
            find_run_offsets(row_indices[order], high[order], low[order])[:-1]
        ]
        keys = pa.StructArray.from_arrays(
            [high[distinct_indices], low[distinct_indices]], _KEY_COLUMNS
        )
        offsets = np.searchsorted(
            row_indices[distinct_indices], np.arange(len(batch) + 1)
        )
        yield batch.drop_columns("text").append_column(
            "keys", to_list_column(keys, offsets)
        )


def _update_shard_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    """Update one shard's cuckoo filter, rebuilding it from the exact keys if it is missing or overflows."""
    low, was_common, is_common = (
        keys[name].to_numpy() for name in ("low", "was_common", "is_common")
    )
    shard_filter = CuckooFilter(stored["slots"][0].as_py()) if len(stored) else None
    if shard_filter:
        shard_filter.delete(low[was_common & ~is_common])
    if not (shard_filter and shard_filter.insert(low[is_common & ~was_common])):
        shard_filter = CuckooFilter.holding(low[is_common])
    return pa.table({"shard": keys["shard"][:1], "slots": [shard_filter.to_bytes()]})
