"""Binary random forest training whose cost scales with the number of non-default feature values.

Spark ML stores and scans every feature of every example, even missing ones. Here each example stores only its
non-default bins. That is enough to evaluate a split: the counts on the default side are the node totals minus the
counts on the other side.

Each pass grows all trees by one level. Tasks compute partial class counts per node and bin, then Spark aggregates them
and selects each node's best split. The training rules and the resulting model type are the same as in Spark ML.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import COMPACT_PARQUET, create_local_df, materialize
from scoreloom.models.features import sql_number
from scoreloom.session import create_temp_folder

MIN_EXAMPLES_PER_NODE = 20

_BINS = 32
_QUANTILES = _BINS * (_BINS - 1)
_FEATURES_PER_CANDIDATE = 3

# A bin id encodes the feature index and the `step`: the bin's signed offset from the feature's default bin.
_CODES_PER_FEATURE = 2 * _BINS
_WHOLE_NODE = -_CODES_PER_FEATURE

# Maps a 16-bit hash to an example's bootstrap weight, using the quantiles of a Poisson distribution with mean 1.
_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    np.arange(2**16) / 2**16,
)

_VALUES_PER_BLOCK = 2**20
_STEPS_PER_BLOCK = 2**26

# Gains below this threshold are floating-point rounding errors.
_MIN_GAIN = 1e-13

_SAVED_NODE = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@dataclass
class _Node:
    """A tree node. Examples whose step in `feature` is at most `limit` go to node `left`, the rest to `left + 1`."""

    tree: int
    others: int = 0
    events: int = 0
    left: int | None = None
    feature: int = 0
    limit: int = _BINS
    gain: float = -1.0


def quantiles(value: str) -> Column:
    """Aggregate `value` into evenly spaced approximate quantiles from min to max, with the median in the middle."""
    probabilities = ", ".join(
        sql_number(rank / _QUANTILES) for rank in range(_QUANTILES + 1)
    )
    return F.percentile_approx(value, F.expr(f"array({probabilities})"))


def median(percentiles: Column) -> Column:
    """Extract the median from the result of `quantiles`."""
    return percentiles[_QUANTILES // 2]


def bin_centres(percentiles: Column, default: Column) -> Column:
    """Return sorted bin centres: the default plus all distinct `quantiles`, or an evenly spaced subset if too many."""
    distinct = F.array_union(percentiles, F.array(default))
    sampled = F.array_union(
        F.filter(percentiles, lambda _, rank: rank % _BINS == _BINS // 2),
        F.array(default),
    )
    return F.sort_array(F.when(F.size(distinct) <= _BINS, distinct).otherwise(sampled))


def fit_forest(
    examples: DataFrame, features: Sequence[Row], trees: int, depth: int, seed: int
) -> RandomForestClassificationModel:
    """Train a forest on all `examples`, which have a boolean `label` and an `entries` array of `key`/`value` structs.

    Each row in `features` has a `key`, a `default` and its bin `centres`. The model expects a vector of feature values
    minus their defaults. Each tree is trained on a bootstrap sample, and each node uses the split with the highest
    information gain among a random third of the features.
    """
    if trees < 1 or depth < 0:
        raise ValueError(f"A forest cannot have {trees} trees of depth {depth}")
    cuts = _cuts(features)
    binned_df = _bin_examples(examples, features, cuts).withColumn(
        "id", F.xxhash64("id", F.lit(seed))
    )
    nodes = [_Node(tree) for tree in range(trees)]
    active_ids = list(range(trees))
    for level in range(max(depth, 1)):
        counts = _class_counts(
            binned_df, _Frontier(nodes, active_ids, trees, len(features), seed), level
        )
        active_ids = []
        for split in sorted(_find_best_splits(counts).collect()):
            node = nodes[split.node]
            node.others, node.events = split.others, split.events
            if level < depth and split.gain > _MIN_GAIN:
                far_child = _Node(node.tree, split.far_others, split.far_events)
                default_child = _Node(
                    node.tree,
                    node.others - far_child.others,
                    node.events - far_child.events,
                )
                node.left, node.gain = len(nodes), split.gain
                node.feature, node.limit = split.feature, split.step - (split.step > 0)
                nodes += (
                    [default_child, far_child]
                    if split.step > 0
                    else [far_child, default_child]
                )
                active_ids += [
                    child_id
                    for child_id in (node.left, node.left + 1)
                    if _can_split(nodes[child_id])
                ]
        if not active_ids:
            break
    params = {
        "impurity": "entropy",
        "maxDepth": depth,
        "minInstancesPerNode": MIN_EXAMPLES_PER_NODE,
        "seed": seed,
    }
    return _to_spark_model(
        examples.sparkSession, nodes, cuts, trees, len(features), params
    )


def _can_split(node: _Node) -> bool:
    return (
        min(node.others, node.events) > 0
        and node.others + node.events >= 2 * MIN_EXAMPLES_PER_NODE
    )


def _cuts(features: Sequence[Row]) -> np.ndarray:
    """Return bin edges as complex numbers, which sort by feature index and then by offset from the default."""
    cuts = [
        complex(index, edge)
        for index, feature in enumerate(features)
        for low, high in zip(feature.centres, feature.centres[1:])
        if math.isfinite(
            edge := (low - feature.default) / 2 + (high - feature.default) / 2
        )
    ]
    return np.array(cuts, complex)


def _bin_examples(
    examples: DataFrame, features: Sequence[Row], cuts: np.ndarray
) -> DataFrame:
    """Return each example's `id`, `label` and `bins`, materialized so that ids are stable across passes."""
    feature_names = pa.array([feature.key for feature in features], pa.string())
    defaults = np.array([feature.default for feature in features], float)
    default_bins = np.searchsorted(cuts, np.arange(len(features)))

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = batch["entries"].flatten().flatten()
            indices = pc.index_in(keys, feature_names)
            deltas = pc.subtract(values, pc.take(defaults, indices)).to_numpy(
                zero_copy_only=False
            )
            is_valid = np.isfinite(deltas)
            indices = indices.filter(is_valid).to_numpy()
            rows = _parent_row_indices(batch["entries"])[is_valid]
            steps = (
                np.searchsorted(cuts, indices + 1j * deltas[is_valid])
                - default_bins[indices]
            )
            bins = (indices * _CODES_PER_FEATURE + _BINS + steps)[steps != 0]
            row_offsets = np.searchsorted(rows[steps != 0], np.arange(len(batch) + 1))
            bin_lists = pa.ListArray.from_arrays(
                row_offsets.astype(np.int32), bins.astype(np.int32)
            )
            yield batch.select(["label"]).append_column("bins", bin_lists)

    label = F.coalesce(
        F.col("label").cast("int"), F.raise_error("An example has no label")
    )
    binned_df = examples.select(label.alias("label"), "entries").mapInArrow(
        assign_bins, "label int, bins array<int>"
    )
    return materialize(
        binned_df.withColumn("id", F.monotonically_increasing_id()), **COMPACT_PARQUET
    )


def _parent_row_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


class _Frontier:
    """The forest state that tasks need to count examples in the active nodes (those still being split).

    Sampling is based on products of random 64-bit keys, so it is deterministic across tasks and passes.
    """

    def __init__(
        self,
        nodes: Sequence[_Node],
        active_ids: Sequence[int],
        trees: int,
        feature_count: int,
        seed: int,
    ):
        self._tree_keys, self._node_keys, self._feature_keys = (
            np.random.default_rng([stream, seed % 2**64]).integers(
                2**64, size=size, dtype=np.uint64
            )
            | 1
            for stream, size in enumerate((trees, len(nodes), max(feature_count, 1)))
        )
        self._draws = _DRAWS.astype(np.uint8)
        kth = (len(self._feature_keys) - 1) // _FEATURES_PER_CANDIDATE
        self._last_candidates = np.zeros(len(nodes), np.uint64)
        self._growing: dict[int, list[int]] = {}
        for node_id in active_ids:
            self._last_candidates[node_id] = np.partition(
                self._feature_keys * self._node_keys[node_id], kth
            )[kth]
            self._growing.setdefault(nodes[node_id].tree, []).append(node_id)
        self._tested, self._tests = np.unique(
            [node.feature for node in nodes], return_inverse=True
        )
        self._limits = np.array([node.limit for node in nodes], np.int8)
        self._lefts = np.array(
            [
                node_id if node.left is None else node.left
                for node_id, node in enumerate(nodes)
            ]
        )
        self.max_rows = max(_STEPS_PER_BLOCK // len(self._tested), 1)

    def count(self, block: pa.RecordBatch, level: int) -> Iterator[pa.RecordBatch]:
        """Yield class counts for each active node, both in total and per bin of its candidate features."""
        ids = block["id"].to_numpy().view(np.uint64)
        labels = block["label"].to_numpy()
        rows = _parent_row_indices(block["bins"])
        encoded = block["bins"].flatten().dictionary_encode()
        bins = encoded.dictionary.to_numpy()
        bin_indices = encoded.indices.to_numpy().astype(np.intp)
        steps = self._tested_steps(len(block), rows, bins[bin_indices])
        for tree, active_ids in self._growing.items():
            node_ids = np.array(active_ids)
            slot_by_node = np.full(len(self._lefts), len(active_ids))
            slot_by_node[node_ids] = np.arange(len(node_ids))
            slots = slot_by_node[self._descend(tree, steps, level)]
            weights = self._draws[
                (ids * self._tree_keys[tree] >> 48).view(np.int64)
            ].astype(float)
            totals = np.bincount(
                2 * slots + labels, weights, 2 * len(node_ids) + 2
            ).reshape(-1, 2)[:-1]
            yield _build_count_batch(
                node_ids, np.full(len(node_ids), _WHOLE_NODE), totals
            )

            weights[slots == len(node_ids)] = 0
            keys = (2 * len(bins) * slots + labels)[rows] + 2 * bin_indices
            cells, counts = _sums_by_class(
                keys, weights[rows], (len(node_ids) + 1) * len(bins)
            )
            cell_nodes = node_ids[cells // len(bins)]
            cell_bins = bins[cells % len(bins)]
            feature_hashes = (
                self._feature_keys[cell_bins // _CODES_PER_FEATURE]
                * self._node_keys[cell_nodes]
            )
            is_candidate = feature_hashes <= self._last_candidates[cell_nodes]
            yield _build_count_batch(
                cell_nodes[is_candidate], cell_bins[is_candidate], counts[is_candidate]
            )

    def _tested_steps(
        self, row_count: int, rows: np.ndarray, bins: np.ndarray
    ) -> np.ndarray:
        """Build a dense feature-by-example matrix of steps for the features used in splits."""
        features, codes = np.divmod(bins, _CODES_PER_FEATURE)
        is_tested = np.isin(features, self._tested)
        steps = np.zeros((len(self._tested), row_count), np.int8)
        steps[np.searchsorted(self._tested, features[is_tested]), rows[is_tested]] = (
            codes[is_tested] - _BINS
        )
        return steps

    def _descend(self, tree: int, steps: np.ndarray, level: int) -> np.ndarray:
        """Traverse `tree` down to `level` and return the id of the node each example reaches."""
        rows = np.arange(steps.shape[1])
        feature_offsets = self._tests * steps.shape[1]
        node_ids = np.full(len(rows), tree)
        for _ in range(level):
            node_ids = self._lefts[node_ids] + (
                steps.take(feature_offsets[node_ids] + rows) > self._limits[node_ids]
            )
        return node_ids


def _sums_by_class(
    keys: np.ndarray, weights: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty histogram cells and their weight sums per class. Each key is `2 * cell + label`."""
    if cell_count <= len(keys):
        cells = np.arange(cell_count)
    else:
        cells, cell_indices = np.unique(keys // 2, return_inverse=True)
        keys = 2 * cell_indices + keys % 2
    sums = np.bincount(keys, weights, 2 * len(cells)).reshape(-1, 2)
    nonzero = np.flatnonzero(sums[:, 0] + sums[:, 1])
    return cells[nonzero], sums[nonzero]


def _build_count_batch(
    nodes: np.ndarray, bins: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = [
        nodes.astype(np.int32),
        bins.astype(np.int32),
        *counts.T.astype(np.int64, order="C"),
    ]
    return pa.record_batch(columns, ["node", "bin", "others", "events"])


def _class_counts(binned_df: DataFrame, frontier: _Frontier, level: int) -> DataFrame:
    """Count the sampled negative (`others`) and positive (`events`) examples per `node` and `bin`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for offset in range(0, len(block), frontier.max_rows):
                yield from frontier.count(block.slice(offset, frontier.max_rows), level)

    partial_df = binned_df.mapInArrow(
        count_partition, "node int, bin int, others long, events long"
    )
    return partial_df.groupBy("node", "bin").agg(
        F.sum("others").alias("others"), F.sum("events").alias("events")
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches into blocks of bounded size, since a much larger block yields barely more count rows."""
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_size += len(batch) + len(batch["bins"].flatten())
        if buffer_size >= _VALUES_PER_BLOCK:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffer_size = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _find_best_splits(counts: DataFrame) -> DataFrame:
    """Return one row per node with its class counts and best split. The gain is zero if no split is valid.

    A split separates the bins at or beyond `step`, moving away from the default, from the rest. `far_*` counts them.
    """

    def entropy_sql(negatives: str, positives: str) -> str:
        total_term, neg_term, pos_term = (
            f"({n}) * log2(greatest({n}, 1))"
            for n in (f"{negatives} + {positives}", negatives, positives)
        )
        return f"({total_term} - ({neg_term} + {pos_term}))"

    node_window = Window.partitionBy("node")
    cumulative_window = Window.partitionBy("node", "side").orderBy(F.abs("step").desc())
    total = "(others + events)"
    far_total = "(far_others + far_events)"
    child_entropy = f"{entropy_sql('far_others', 'far_events')} + {entropy_sql('others - far_others', 'events - far_events')}"
    gain = f"({entropy_sql('others', 'events')} - ({child_entropy})) / {total}"
    return (
        counts.repartition("node")
        .selectExpr(
            "*",
            f"bin div {_BINS} AS side",
            f"bin % {_CODES_PER_FEATURE} - {_BINS} AS step",
        )
        .withColumns(
            {
                f"far_{name}": F.sum(name).over(cumulative_window)
                for name in ("others", "events")
            }
        )
        .withColumns(
            {name: F.max(name).over(node_window) for name in ("others", "events")}
        )
        .withColumn("feature", F.expr(f"bin div {_CODES_PER_FEATURE}"))
        .withColumn(
            "gain",
            F.expr(
                f"if(least({far_total}, {total} - {far_total}) < {MIN_EXAMPLES_PER_NODE}, 0D, {gain})"
            ),
        )
        .withColumn(
            "place", F.row_number().over(node_window.orderBy(F.desc("gain"), "bin"))
        )
        .filter("place = 1")
        .select(
            "node",
            "others",
            "events",
            "gain",
            "feature",
            "step",
            "far_others",
            "far_events",
        )
    )


def _serialize_subtree(
    nodes: Sequence[_Node], cuts: np.ndarray, node_id: int, first_id: int = 0
) -> list[dict[str, Any]]:
    """Serialize a subtree in Spark ML's format, merging sibling leaves that predict the same class."""
    node = nodes[node_id]
    total = node.others + node.events
    leaf = {
        "id": first_id,
        "prediction": float(node.events > node.others),
        "impurity": math.fsum(
            -n / total * math.log2(n / total) for n in (node.others, node.events) if n
        ),
        "impurityStats": [float(node.others), float(node.events)],
        "rawCount": total,
        "gain": -1.0,
        "leftChild": -1,
        "rightChild": -1,
        "split": {
            "featureIndex": -1,
            "leftCategoriesOrThreshold": [],
            "numCategories": -1,
        },
    }
    if node.left is None:
        return [leaf]
    left = _serialize_subtree(nodes, cuts, node.left, first_id + 1)
    right = _serialize_subtree(nodes, cuts, node.left + 1, first_id + 1 + len(left))
    if len(left) == len(right) == 1 and left[0]["prediction"] == right[0]["prediction"]:
        return [leaf]
    threshold = cuts[np.searchsorted(cuts, node.feature) + node.limit].imag
    split = leaf["split"] | {
        "featureIndex": node.feature,
        "leftCategoriesOrThreshold": [threshold],
    }
    parent = leaf | {
        "gain": node.gain,
        "leftChild": left[0]["id"],
        "rightChild": right[0]["id"],
        "split": split,
    }
    return [parent, *left, *right]


def _to_spark_model(
    spark: SparkSession,
    nodes: Sequence[_Node],
    cuts: np.ndarray,
    trees: int,
    feature_count: int,
    rules: Mapping[str, Any],
) -> RandomForestClassificationModel:
    """Convert the trees to a Spark ML model.

    Spark ML can only import trees from files. They are written in the Spark 4.1 format, which later versions also read.
    """

    def build_metadata(class_name: str, params: Mapping[str, Any], **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
        }
        settings = {
            "sparkVersion": "4.1.0",
            "timestamp": 0,
            "paramMap": {**rules, **params},
            "defaultParamMap": {},
        }
        return json.dumps(header | settings | sizes)

    model_dir = create_temp_folder(spark)
    params = {"numTrees": trees, "featureSubsetStrategy": "onethird"}
    sizes = {"numFeatures": max(feature_count, 1), "numClasses": 2, "numTrees": trees}
    forest_metadata = build_metadata("RandomForestClassificationModel", params, **sizes)
    tree_metadata = [
        (tree, build_metadata("DecisionTreeClassificationModel", {}), 1.0)
        for tree in range(trees)
    ]
    rows = [
        (tree, node)
        for tree in range(trees)
        for node in _serialize_subtree(nodes, cuts, tree)
    ]
    files.write_text(spark, f"{model_dir}/metadata/part-00000", forest_metadata)
    create_local_df(
        spark, tree_metadata, "treeID int, metadata string, weights double"
    ).write.parquet(f"{model_dir}/treesMetadata")
    create_local_df(spark, rows, _SAVED_NODE).write.parquet(f"{model_dir}/data")
    return RandomForestClassificationModel.load(model_dir)
