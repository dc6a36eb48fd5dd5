"""Train a hashed maximum-entropy language model on a corpus and score texts by log-likelihood.

Tokens are lower-cased words plus one end token per text, and all token counts are exact. Only the most frequent
tokens, the weights and one value per tree leaf are broadcast, each bounded in size. Rare token counts grow with the
corpus, so they stay in a DataFrame and are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import materialize, materialize_with_metrics
from scoreloom.llm.batches import (
    unpack_matrix_column,
    coalesce_batches,
    to_list_column,
    to_matrix_column,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    slices,
)
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.maxent import (
    NUM_CLASSES,
    NUM_HEAD_SYMBOLS,
    OTHER_WORDS,
    BRANCHING_FACTOR,
    HashedSoftmax,
    Lexicon,
    Tokens,
)
from scoreloom.operators.skew import lookup_join

_NUM_BLOCKS = 64
_UPDATE_SCHEMA = "block long, visits binary, change binary"

# Caps the weight table at 64 MiB.
_MAX_TABLE_BITS = 20

# Each shard returns a full table of weight deltas, so by default it gets enough tokens to update every row many times.
_SHARD_TOKENS_PER_ROW = 4

# Above this many tokens, updates are averaged in two stages: within salt buckets (lanes), then across them.
_TOKENS_PER_TASK = 2**32


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained model; see `train_language_model`."""

    lexicon: Callable[[], Lexicon]
    weights: np.ndarray
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row, regardless of its id.

        `n_known` counts the tokens seen in training. `score` is the text's log10 probability, and `base_score` is the
        same under an add-one unigram baseline. A null or empty text contains only the end token, and empty input
        returns no rows. A worker needs memory of about 40 times the size of the longest text.
        """
        lexicon = self.lexicon
        weights_bc = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = HashedSoftmax(lexicon(), weights_bc.value)
            for batch in slices(batches, "text"):
                tokens = Tokens.of(batch["text"])
                lexicon_indices, symbols = lexicon().look_up(tokens)
                log_per_count = model.log_probabilities(
                    symbols, tokens.hashes, tokens.offsets
                )
                log_per_count -= lexicon().log_mass(symbols)
                rare_indices = np.flatnonzero(lexicon_indices < 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(tokens.offsets),
                        "log_per_count": np.add.reduceat(
                            log_per_count, tokens.offsets[:-1]
                        ),
                        "log_common": np.add.reduceat(
                            lexicon().log_counts[lexicon_indices], tokens.offsets[:-1]
                        ),
                        "rare": to_list_column(
                            tokens.hashes[rare_indices],
                            np.searchsorted(rare_indices, tokens.offsets),
                        ),
                    }
                )

        # P(token) = (count + 1) * P(symbol) / mass(symbol).
        schema = "doc_id long, n_tokens long, log_per_count double, log_common double, rare array<long>"
        partial_scores = select_texts(docs, id_column, text_column).mapInArrow(
            score_batches, schema
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        rare_scores = (
            lookup_join(
                partial_scores.select("row", F.explode("rare").alias("token")),
                self.rare_counts,
                ["token"],
                "inner",
                "row",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"), F.sum(F.log1p("count")).alias("log_rare")
            )
        )
        log_counts = F.expr("log_common + nvl(log_rare, 0)")
        log_total = math.log(self.train_tokens + self.distinct_tokens + 1)
        return (
            partial_scores.withColumn("n_common", F.expr("n_tokens - size(rare)"))
            .join(rare_scores, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                F.expr("n_common + nvl(n_rare, 0) AS n_known"),
                ((log_counts - F.col("n_tokens") * log_total) / math.log(10)).alias(
                    "base_score"
                ),
                ((log_counts + F.col("log_per_count")) / math.log(10)).alias("score"),
            )
        )


def train_language_model(
    docs: DataFrame,
    *,
    table_bits: int | None = None,
    lexicon_size: int = 2**19,
    rare_leaves: int = 2**20,
    mixing_rounds: int = 2,
    shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train for one epoch over all rows, including duplicates. Empty input returns an untrained model.

    Rows are hash-partitioned into `mixing_rounds` rounds of `shards` shards. In each round, all shards start from the
    same `2**table_bits` rows of weights and run gradient descent on their texts in a fixed order. Their deltas are then
    averaged, weighted by each shard's visits to each row (McDonald, Hall and Mann, "Distributed Training Strategies for
    the Structured Perceptron", 2010). The model is therefore independent of how `docs` is partitioned. By default the
    table grows with the square root of the token count, up to 64 MiB, and each shard gets four tokens per table row.

    At most `lexicon_size` tokens are broadcast, each with its own leaf. Rarer tokens are hashed into as many leaves as
    there are rare tokens, capped at about `rare_leaves`. Tokens that collide split the leaf by their exact counts.
    """
    texts = select_texts(docs, id_column, text_column)
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token long, ending long, count long"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("count").alias("count")
        ),
        tokens=F.expr("nvl(sum(count), 0)"),
        distinct=F.count("*"),
    )
    is_common = F.col("count") > _rare_count_threshold(counts, lexicon_size)
    lexicon_args = _build_word_classes(
        counts,
        counts.filter(is_common).toArrow(),
        counts.filter(~is_common),
        rare_leaves,
    )
    lexicon = cache_per_worker(
        docs.sparkSession, lexicon_args, lambda args: Lexicon(*args)
    )

    if table_bits is None:
        table_bits = min(
            max(18, metrics["tokens"].bit_length() // 2 + 6), _MAX_TABLE_BITS
        )
    shards = (
        shards
        or metrics["tokens"] // (mixing_rounds * _SHARD_TOKENS_PER_ROW << table_bits)
        + 1
    )
    hashed_texts = texts.select(F.xxhash64("doc_id", "text").alias("lot"), "text")
    shard = F.pmod("lot", F.lit(mixing_rounds * shards)).cast("int")
    weights = np.zeros((2**table_bits, BRANCHING_FACTOR), np.float32)
    for round_index in range(mixing_rounds):
        round_texts = hashed_texts.filter(F.floor(shard / shards) == round_index)
        round_texts = round_texts.repartitionById(shards, shard).sortWithinPartitions(
            "lot"
        )
        weights = weights + _train_and_average_deltas(
            round_texts,
            lexicon,
            weights,
            lanes=metrics["tokens"] // _TOKENS_PER_TASK + 1,
        )
    rare_counts = counts.filter(~is_common).select("token", "count")
    return LanguageModel(
        lexicon, weights, rare_counts, metrics["tokens"], metrics["distinct"]
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sum_by_token(
        hashes: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        encoded = pa.array(hashes).dictionary_encode()
        indices = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        token_suffixes, totals = np.zeros((2, num_distinct), np.int64)
        token_suffixes[indices] = suffixes
        np.add.at(totals, indices, counts)
        return pa.record_batch(
            {"token": encoded.dictionary, "ending": token_suffixes, "count": totals}
        )

    tokenized = (Tokens.of(batch["text"]) for batch in slices(batches, "text"))
    slice_counts = (
        sum_by_token(tokens.hashes, tokens.endings, np.ones_like(tokens.hashes))
        for tokens in tokenized
    )
    for chunk in coalesce_batches(slice_counts, 2**20):
        yield sum_by_token(*(column.to_numpy() for column in chunk.columns))


def _rare_count_threshold(counts: DataFrame, lexicon_size: int) -> int:
    """Return a count exceeded by at most `lexicon_size` tokens, using a histogram of at most 512 bins."""
    histogram = (
        counts.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    cumulative_tokens = 0
    for _, max_count, num_tokens in sorted(histogram, reverse=True):
        cumulative_tokens += num_tokens
        if cumulative_tokens > lexicon_size:
            return max_count
    return 0


def _build_word_classes(
    counts: DataFrame, common_counts: pa.Table, rare_counts: DataFrame, rare_leaves: int
) -> tuple[np.ndarray, ...]:
    """Partition words by suffix into balanced classes, assign their leaves and return the `Lexicon` arguments."""
    common_counts = common_counts.sort_by(
        [("ending", "ascending"), ("token", "ascending")]
    )
    tokens, suffixes, frequencies = (
        common_counts[name].to_numpy() for name in ("token", "ending", "count")
    )
    # The exponent keeps the few most frequent words from taking up most of the classes.
    cumulative_weight = np.cumsum(frequencies**0.75)
    split_indices = np.searchsorted(
        cumulative_weight,
        cumulative_weight[-1:, None] * np.arange(1, NUM_CLASSES) / NUM_CLASSES,
    )
    bounds = np.unique(suffixes[split_indices])

    class_col = F.expr(_binary_search_sql(bounds.tolist(), 0)).alias("class")
    sizes, totals = np.zeros((2, NUM_CLASSES), np.int64)
    for class_id, size, total in (
        counts.groupBy(class_col).agg(F.count("*"), F.expr("sum(count + 1)")).collect()
    ):
        sizes[class_id], totals[class_id] = size, total

    classes = np.searchsorted(bounds, suffixes, "right")
    num_common = np.bincount(classes, minlength=NUM_CLASSES)
    ranks = np.empty_like(classes)
    ranks[np.lexsort([-frequencies, classes])] = concat_ranges(0, num_common)
    heads = classes * BRANCHING_FACTOR + np.minimum(ranks, OTHER_WORDS)
    in_tail = ranks >= OTHER_WORDS
    num_rare = sizes - num_common
    sizes = num_common + np.ceil(
        num_rare * min(1, rare_leaves / max(num_rare.sum(), 1))
    ).astype(np.int64)
    num_internal_nodes = (
        sizes - np.minimum(num_common, OTHER_WORDS) + BRANCHING_FACTOR - 2
    ) // (BRANCHING_FACTOR - 1)
    num_hash_leaves = (
        (BRANCHING_FACTOR - 1) * num_internal_nodes
        + 1
        - np.maximum(num_common - OTHER_WORDS, 0)
    )
    leaves = np.where(in_tail, num_internal_nodes[classes] + ranks - OTHER_WORDS, 0)

    # Apply add-one smoothing, with one extra count per class for unseen words.
    mass = (
        np.bincount(heads, frequencies + 1.0, NUM_HEAD_SYMBOLS)
        .astype(float)
        .reshape(NUM_CLASSES, BRANCHING_FACTOR)
    )
    mass[:, OTHER_WORDS] = (
        totals
        - mass[:, :OTHER_WORDS].sum(axis=1)
        + (np.arange(NUM_CLASSES) <= len(bounds))
    )

    tail_offsets = BRANCHING_FACTOR * sizes_to_offsets(num_internal_nodes)
    tail_mass = np.zeros(tail_offsets[-1])
    tail_mass[(tail_offsets[classes] + leaves - 1)[in_tail]] = frequencies[in_tail] + 1
    last_leaf, num_buckets = (
        F.lit(values.tolist())[F.col("class")]
        for values in (tail_offsets[1:] - 1, num_hash_leaves)
    )
    rare_by_leaf = rare_counts.select("*", class_col).groupBy(
        (last_leaf - F.pmod("token", num_buckets)).alias("place")
    )
    rare_mass = rare_by_leaf.agg(F.expr("sum(count + 1) AS mass")).toArrow()
    tail_mass[rare_mass["place"].to_numpy()] = rare_mass["mass"].to_numpy()
    tail_args = (
        num_internal_nodes,
        num_hash_leaves,
        _tail_log_mass(tail_mass, num_internal_nodes, num_hash_leaves),
    )
    return (
        tokens,
        frequencies,
        leaves * NUM_HEAD_SYMBOLS + heads,
        bounds,
        mass.ravel(),
        *tail_args,
    )


def _tail_log_mass(
    mass: np.ndarray, num_internal_nodes: np.ndarray, num_hash_leaves: np.ndarray
) -> np.ndarray:
    """Compute the log masses of each internal node's children bottom-up. Hash leaves share the unseen-word mass."""
    for tail, num_pending, num_buckets in zip(
        np.split(mass, BRANCHING_FACTOR * np.cumsum(num_internal_nodes)),
        num_internal_nodes.tolist(),
        num_hash_leaves.tolist(),
    ):
        tail[-num_buckets:] += 1 / num_buckets
        while num_pending > 1:
            start = (
                num_pending - 2
            ) // BRANCHING_FACTOR + 1  # Internal nodes from this index on have no pending children.
            tail[start - 1 : num_pending - 1] = tail.reshape(-1, BRANCHING_FACTOR)[
                start:num_pending
            ].sum(axis=1)
            num_pending = start
    return np.log(mass).astype(np.float32).reshape(-1, BRANCHING_FACTOR)


def _binary_search_sql(bounds: list[int], offset: int) -> str:
    """Build a SQL binary search that returns `offset` plus the number of sorted bounds that are at most `ending`."""
    if not bounds:
        return str(offset)
    middle = len(bounds) // 2
    lower_sql = _binary_search_sql(bounds[:middle], offset)
    return f"if(ending < {bounds[middle]}, {lower_sql}, {_binary_search_sql(bounds[middle + 1 :], offset + middle + 1)})"


def _train_and_average_deltas(
    texts: DataFrame, lexicon: Callable[[], Lexicon], weights: np.ndarray, lanes: int
) -> np.ndarray:
    """Train on each partition starting from `weights` and return the average of the weight deltas."""
    weights_bc = texts.sparkSession.sparkContext.broadcast(weights)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = HashedSoftmax(lexicon(), weights_bc.value)
        for batch in slices(batches, "text"):
            tokens = Tokens.of(batch["text"])
            model.learn(lexicon().look_up(tokens)[1], tokens.hashes, tokens.offsets)
        if model.visits.any():
            model.weights -= weights_bc.value
            yield _build_update_batch(
                np.arange(_NUM_BLOCKS), model.visits, model.weights
            )

    def average_by_block(df: DataFrame, *keys: Column) -> DataFrame:
        return (
            df.repartition("block", *keys)
            .sortWithinPartitions("block", update_hash)
            .mapInArrow(_average_updates, _UPDATE_SCHEMA)
        )

    updates = texts.select("text").mapInArrow(train_partition, _UPDATE_SCHEMA)
    update_hash = F.xxhash64("visits")
    if lanes > 1:
        updates = average_by_block(updates, F.pmod(update_hash, F.lit(lanes)))
    averaged_updates = average_by_block(updates).toArrow().sort_by("block")
    weights_bc.unpersist()
    if not len(averaged_updates):
        return np.zeros_like(weights)
    return unpack_matrix_column(
        averaged_updates["change"].combine_chunks(), np.float16
    ).reshape(weights.shape)


def _average_updates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each block's deltas, weighted by visit count. A task never holds more than one weight table."""
    visits, weighted_sums = {}, {}
    for batch in slices(batches, "change"):
        columns = unpack_matrix_column(
            batch["visits"], np.float32
        ), unpack_matrix_column(batch["change"], np.float16)
        for block, update_visits, delta in zip(batch["block"].to_pylist(), *columns):
            visits[block] = visits.get(block, 0) + update_visits
            weighted_sums[block] = (
                weighted_sums.get(block, 0)
                + delta.reshape(-1, BRANCHING_FACTOR) * update_visits[:, None]
            )
    for block, total_visits in visits.items():
        yield _build_update_batch(
            np.array([block]),
            total_visits,
            weighted_sums[block] / np.maximum(total_visits, 1)[:, None],
        )


def _build_update_batch(
    blocks: np.ndarray, visits: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": blocks,
            "visits": to_matrix_column(
                visits.astype(np.float32).reshape(len(blocks), -1)
            ),
            "change": to_matrix_column(
                delta.astype(np.float16).reshape(len(blocks), -1)
            ),
        }
    )
