"""Detect faults in chat conversations and enforce role alternation with minimum-cost edits.

All turns are sorted once and split into segments of bounded length. Only one byte per turn is passed to the block
tables in `repair_tables`. If a conversation spans several segments, each is first reduced to a transition summary of a
few hundred bytes, and the summaries are chained. This handles skew: even a conversation with a third of all rows is
repaired by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.frames import column, materialize
from scoreloom.llm.batches import (
    unpack_matrix_column,
    iter_groups,
    cache_per_worker,
    ragged_bytes,
    concat_ranges,
    find_run_offsets,
    slices,
)
from scoreloom.llm.grouping import map_grouped_batches, with_group_aggregates
from scoreloom.llm.repair_tables import (
    AT_END,
    ROLE_INITIALS,
    START,
    UNUSABLE,
    EditCosts,
    BlockTransition,
    RepairTables,
    connect,
)
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.operators.nesting import collect_in_order
from scoreloom.operators.numbering import POSITION_COLUMN, with_positions

# A turn's type is encoded as role_index + len(ROLE_INITIALS) * fault_index, where fault_index refers to this tuple.
_FAULTS = (None, "truncated", "blank", "duplicate")

_VALID_TRANSITIONS = ("su", "ua", "au")
_IS_VALID_TRANSITION = np.array(
    [
        [source + target in _VALID_TRANSITIONS for target in ROLE_INITIALS]
        for source in ROLE_INITIALS
    ]
)

_WHITE_SPACE = " \t\n\v\f\r"
_SORTED_CHARACTERS = 128
_DIGESTS_PER_BATCH = 4096


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs each conversation to be either empty, or an optional system turn followed by user/assistant pairs.

    Roles are identified by their initial. A turn is assigned the first matching fault: `blank` if its text is null or
    ASCII whitespace, `duplicate` if an earlier turn has the same role and text, and `truncated` if the text does not
    end in a period, question mark or exclamation mark. Blank and duplicate turns are deleted. The repair is a
    minimum-cost script of Keep, Rerole, Delete and Insert edits, with ties broken lexicographically by edit initials.

    Turns are ordered by turn number (nulls first), then role, then the first 128 characters of the text, then its
    hash. Rows with a null id form one conversation, a null role is never kept as is, and a repeated row counts as a
    duplicate. Other columns are ignored. Empty input returns no rows. Text length is limited only by Spark.
    """

    costs: EditCosts = EditCosts()
    segment_turns: int = 2**16
    id_column: str = "conv_id"
    turn_column: str = "turn"
    role_column: str = "role"
    text_column: str = "text"

    def edits(self, turns: DataFrame) -> DataFrame:
        """Return one row per edit: `conv_id`, a sortable `position`, the `edit` initial, `cost`, `role` and `text`.

        Edits of an input turn also include its `turn`, `old_role` and `fault`, and `is_illegal`, which flags an
        invalid role transition from the previous input turn.
        """
        column_mapping = {
            self.id_column: "conv_id",
            self.turn_column: "turn",
            self.role_column: "role",
        }
        input_df = turns.select(
            *(column(old).alias(new) for old, new in column_mapping.items()),
            F.nvl(column(self.text_column), F.lit("")).alias("text"),
        ).withColumn("digest", F.unhex(F.sha2("text", 256)))
        # The last sort key lets range partitioning split even a long run of identical rows.
        sort_keys = [
            "conv_id",
            "turn",
            "role",
            F.substring("text", 1, _SORTED_CHARACTERS),
            "digest",
            "split",
        ]
        indexed_df = with_positions(
            input_df.withColumn("split", F.spark_partition_id())
            .orderBy(*sort_keys)
            .drop("split")
        )

        tables = cache_per_worker(turns.sparkSession, self.costs, RepairTables)
        with ScratchDirectory(turns.sparkSession) as scratch:
            segments_df = _with_segment_context(
                scratch.keep(self._segments(indexed_df)), tables
            )
            schema = f"{POSITION_COLUMN} long, edits string, initials string, fault string, is_illegal boolean"
            edit_scripts_df = materialize(
                segments_df.mapInArrow(partial(_trace_edits, tables), schema)
            )

        edit = F.col("edit")
        is_input_turn = F.col("edit") != "I"
        new_role = F.expr(
            "if(substring(initials, step + 1, 1) = 'u', 'user', 'assistant')"
        )
        return (
            indexed_df.join(edit_scripts_df.hint("shuffle_hash"), POSITION_COLUMN)
            .select("*", F.posexplode(F.split("edits", "")).alias("step", "edit"))
            .select(
                "conv_id",
                F.struct(F.col(POSITION_COLUMN).alias("place"), "step").alias(
                    "position"
                ),
                "edit",
                self._cost().alias("cost"),
                F.when(edit.isin("K", "D"), F.col("role"))
                .otherwise(new_role)
                .alias("role"),
                F.when(is_input_turn, F.col("text")).otherwise("").alias("text"),
                F.when(is_input_turn, F.col("role")).alias("old_role"),
                *(
                    F.when(is_input_turn, F.col(name)).alias(name)
                    for name in ("turn", "fault", "is_illegal")
                ),
            )
        )

    def repair(self, turns: DataFrame) -> DataFrame:
        """Return the repaired conversations: `conv_id`, a sortable `position`, `role` and `text`."""
        return (
            self.edits(turns)
            .filter("edit != 'D'")
            .select("conv_id", "position", "role", "text")
        )

    def audit(self, turns: DataFrame, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation: fault counts, total `cost`, the edit script `audit` and `repaired_sha256`.

        `gaps` counts missing turn numbers and is null on 64-bit overflow. The digest covers the `role:text` lines.
        They must be hashed in order, so this last step streams each conversation through a single task, which buffers
        one byte per edit. If `expected` is provided, its ids are reported even if they have no turns.
        """
        edits_df = materialize(self.edits(turns))
        turn_span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
        metrics = {
            "gaps": F.nvl(turn_span - F.count_distinct("turn"), F.lit(0)).try_cast(
                "long"
            ),
            **{
                fault: F.count_if(F.col("fault") == fault)
                for fault in ("blank", "duplicate", "truncated")
            },
            "illegal": F.count_if("is_illegal"),
            "cost": F.nvl(F.sum("cost"), F.lit(0)),
        }
        audit_input_df = edits_df
        if expected is not None:
            audit_input_df = edits_df.unionByName(
                expected.select(column(self.id_column).alias("conv_id")), True
            )
        metrics_df = audit_input_df.groupBy("conv_id").agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )

        join_key = F.to_json(F.struct("conv_id")).alias("key")
        line = F.when(
            F.col("edit") != "D", F.concat(F.lit("\n"), "role", F.lit(":"), "text")
        ).alias("line")
        sorted_df = (
            edits_df.select(join_key, "position", "edit", line)
            .repartition("key")
            .sortWithinPartitions("key", "position")
        )
        digests_df = sorted_df.drop("position").mapInArrow(
            _compute_digests, "key string, audit string, repaired_sha256 string"
        )
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        return (
            metrics_df.select("*", join_key)
            .join(digests_df.hint("shuffle_merge"), "key", "left")
            .drop("key")
            .fillna(defaults)
        )

    def _segments(self, indexed_df: DataFrame) -> DataFrame:
        """Split conversations into segments, each with its `first` position and `kinds` (one hex digit per turn)."""
        last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias(
            "last"
        )
        keyed_df = indexed_df.select(
            POSITION_COLUMN,
            F.struct("conv_id", "role", "digest").alias("said"),
            last_char,
        )
        fault_index = (
            F.when(F.col("last") == "", _FAULTS.index("blank"))
            .when(
                F.col("earliest") < F.col(POSITION_COLUMN), _FAULTS.index("duplicate")
            )
            .when(~F.col("last").isin(*".!?"), _FAULTS.index("truncated"))
            .otherwise(_FAULTS.index(None))
        )
        role_index = (
            F.nvl(
                F.array_position(
                    F.lit(list(ROLE_INITIALS)), F.substring("said.role", 1, 1)
                ),
                F.lit(0),
            )
            - 1
        )
        turn_type = F.hex(
            fault_index * len(ROLE_INITIALS)
            + F.pmod(role_index, F.lit(len(ROLE_INITIALS)))
        )
        return (
            with_group_aggregates(
                keyed_df, ["said"], POSITION_COLUMN, earliest=(F.min, POSITION_COLUMN)
            )
            .groupBy(
                "said.conv_id", F.expr(f"{POSITION_COLUMN} DIV {self.segment_turns:d}")
            )
            .agg(
                F.min(POSITION_COLUMN).alias("first"),
                F.array_join(
                    collect_in_order(turn_type, F.col(POSITION_COLUMN)), ""
                ).alias("kinds"),
            )
            .select("conv_id", "first", "kinds")
        )

    def _cost(self) -> Column:
        edit, costs = F.col("edit"), self.costs
        keep_cost = F.when(F.col("fault") == "truncated", costs.truncated).otherwise(0)
        edit_cost = F.when(edit == "D", costs.delete).when(edit == "I", costs.insert)
        return (
            edit_cost.when(edit == "R", keep_cost + costs.rerole)
            .otherwise(keep_cost)
            .cast("long")
        )


def _with_segment_context(
    segments_df: DataFrame, tables: Callable[[], RepairTables]
) -> DataFrame:
    """Add each segment's context from the rest of its conversation: `entry`, `after`, `previous` and `is_last`."""
    conversation_window = Window.partitionBy("conv_id")
    bounds = [
        F.min("first").over(conversation_window).alias("head"),
        F.max("first").over(conversation_window).alias("tail"),
    ]
    multi_segment_df = (
        segments_df.select("first", *bounds)
        .filter("head < tail")
        .join(segments_df.drop("conv_id"), "first")
    )
    schema = "head long, first long, before binary, exits binary, last long"
    summaries_df = multi_segment_df.mapInArrow(
        partial(_summarize_segments, tables), schema
    )
    schema = "first long, entry long, after long, previous long, is_last boolean"
    context_df = map_grouped_batches(summaries_df, ["head"], _chain, schema)
    single_segment_defaults = {
        "entry": START,
        "after": AT_END,
        "previous": -1,
        "is_last": True,
    }
    return (
        segments_df.drop("conv_id")
        .join(context_df, "first", "left")
        .fillna(single_segment_defaults)
    )


def _decode_turn_types(hex_digits: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged_bytes(hex_digits)
    return np.searchsorted(np.frombuffer(b"0123456789ABCDEF", np.uint8), data), offsets


def _summarize_segments(
    tables: Callable[[], RepairTables], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "kinds"):
        turn_types, offsets = _decode_turn_types(batch["kinds"])
        transitions = [
            tables().summarize(symbols)
            for symbols in np.split(np.minimum(turn_types, UNUSABLE), offsets[1:-1])
        ]
        packed = {
            name: [getattr(transition, name).tobytes() for transition in transitions]
            for name in BlockTransition._fields
        }
        yield pa.record_batch(
            {
                "head": batch["head"],
                "first": batch["first"],
                **packed,
                "last": turn_types[offsets[1:] - 1],
            }
        )


def _chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segments in (
        group.sort_by("first") for group in iter_groups(batches, ["head"])
    ):
        before = unpack_matrix_column(segments["before"], np.int32)
        exits = unpack_matrix_column(segments["exits"], np.uint8).reshape(
            *before.shape, -1
        )
        entry_states, after_states = connect(list(map(BlockTransition, before, exits)))
        previous_types = np.append(-1, segments["last"][:-1])
        is_last = np.arange(len(segments)) == len(segments) - 1
        columns = {
            "entry": entry_states,
            "after": after_states,
            "previous": previous_types,
            "is_last": is_last,
        }
        yield pa.record_batch({"first": segments["first"], **columns})


def _trace_edits(
    tables: Callable[[], RepairTables], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "kinds"):
        turn_types, offsets = _decode_turn_types(batch["kinds"])
        context = (np.array(batch[name]) for name in ("entry", "after", "is_last"))
        edits, initials = tables().trace(
            np.minimum(turn_types, UNUSABLE), offsets, *context
        )
        previous_types = np.roll(turn_types, 1)
        previous_types[offsets[:-1]] = batch["previous"]
        yield pa.record_batch(
            {
                POSITION_COLUMN: concat_ranges(
                    batch["first"].to_numpy(), np.diff(offsets)
                ),
                "edits": edits,
                "initials": initials,
                "fault": pa.array(_FAULTS).take(turn_types // len(ROLE_INITIALS)),
                "is_illegal": (previous_types >= 0)
                & ~_IS_VALID_TRANSITION[
                    previous_types % len(ROLE_INITIALS), turn_types % len(ROLE_INITIALS)
                ],
            }
        )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_chunks() -> Iterator[tuple]:
        for batch in filter(len, batches):
            keys = batch["key"].dictionary_encode()
            boundaries = find_run_offsets(keys.indices.to_numpy())[1:-1]
            columns = (ragged_bytes(batch[name]) for name in ("edit", "line"))
            yield from zip(
                keys.dictionary.to_pylist(),
                *(np.split(data, offsets[boundaries]) for data, offsets in columns),
            )

    def iter_conversation_digests() -> Iterator[dict]:
        for key, chunks in groupby(iter_chunks(), itemgetter(0)):
            audit = bytearray()
            digest = hashlib.sha256()
            is_empty = True
            for _, edits, lines in chunks:
                audit += edits.data
                digest.update(
                    lines[1:] if is_empty else lines
                )  # Every line has a leading newline; skip the first one.
                is_empty = is_empty and not len(lines)
            yield {
                "key": key,
                "audit": audit.decode(),
                "repaired_sha256": digest.hexdigest(),
            }

    for rows in batched(iter_conversation_digests(), _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))
