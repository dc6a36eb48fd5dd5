"""Block lookup tables for the minimum-cost edits that make conversation roles alternate.

A conversation is well formed if its role initials match `(s?(ua)+)?`, a four-state automaton. A cost vector holds the
cost of repairing the remaining turns from each state. After subtracting each vector's minimum, only a few dozen are
distinct, so the Method of Four Russians applies (Masek and Paterson, "A Faster Algorithm Computing String Edit
Distances", 1980). For each block of turns and the vector after it, one table gives the vector before the block, and
another gives its exit states.

A backward pass computes the cost vectors, and the traceback then visits the turns in conversation order. Breaking ties
alphabetically at each turn therefore gives the lexicographically smallest minimum-cost edit script.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.batches import (
    iter_indices_by_position,
    sizes_to_offsets,
    concat_ranges,
)

# A turn's symbol is the index of its role initial here ("?" for any other role), plus TRUNCATED if it is truncated.
ROLE_INITIALS = "sua?"
TRUNCATED = len(ROLE_INITIALS)
UNUSABLE = 2 * len(ROLE_INITIALS)
_PADDING = UNUSABLE + 1
_NUM_SYMBOLS = _PADDING + 1

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)

# Indexed by state: the expected role initial, the next state, and the roles needed to complete the conversation.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)
_MISSING_ROLES = ("", "ua", "a", "")

# The id of the cost vector at the end of a conversation.
AT_END = 0

_MAX_TABLE_ENTRIES = 2**20
_MAX_COST = 20


@dataclass(frozen=True)
class EditCosts:
    """Costs of changing a turn's role, deleting a turn, inserting an empty turn, and keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert == 0 or not all(
            cost in range(_MAX_COST + 1) for cost in astuple(self)
        ):
            raise ValueError(
                f"Costs must be whole numbers from 0 to {_MAX_COST}, and inserting not free: {self}"
            )


class BlockTransition(NamedTuple):
    """Transition tables for a segment of turns, indexed by the id of the cost vector after it.

    `before` holds the id of the cost vector before the segment, and `exits` the exit state for each entry state.
    """

    before: np.ndarray
    exits: np.ndarray


class RepairTables:
    """Lookup tables for the given edit costs, using the largest block size that fits a fixed table size limit."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        vectors = [tuple(costs.insert * len(missing) for missing in _MISSING_ROLES)]
        vector_to_id = {vectors[AT_END]: AT_END}
        before = []
        moves = []
        for suffix_costs in vectors:
            for symbol in range(_NUM_SYMBOLS):
                best_moves = [
                    self._cheapest(suffix_costs, symbol, state) for state in _STATES
                ]
                vector = tuple(move[0] - min(best_moves)[0] for move in best_moves)
                if vector_to_id.setdefault(vector, len(vectors)) == len(vectors):
                    vectors.append(vector)
                before.append(vector_to_id[vector])
                moves += best_moves
        _, edits, initials, exits = zip(*moves)
        self._edits = pa.array(edits)
        self._initials = pa.array(initials)
        shape = len(vectors), _NUM_SYMBOLS
        self._turn = BlockTransition(
            np.array(before, np.int32).reshape(shape),
            np.array(exits, np.uint8).reshape(*shape, -1),
        )

        # A block id has the first symbol as its least significant digit. Each iteration prepends a turn to all blocks.
        self.block_turns, self._block = 1, self._turn
        while self._block.before.size * _NUM_SYMBOLS <= _MAX_TABLE_ENTRIES:
            before, exits = (table[self._block.before] for table in self._turn)
            exits = np.take_along_axis(self._block.exits[:, :, None, :], exits, axis=-1)
            self._block = BlockTransition(
                before.reshape(len(vectors), -1),
                exits.reshape(len(vectors), -1, len(_STATES)),
            )
            self.block_turns += 1

    def summarize(self, symbols: np.ndarray) -> BlockTransition:
        """Compute the transition of one segment of turns for every entry state and following cost vector."""
        before = np.arange(len(self._block.before), dtype=np.int32)
        exits = np.tile(np.array(_STATES, np.uint8), (len(before), 1))
        for block_id in self._blocks(symbols, np.array([0, len(symbols)]))[1][
            ::-1
        ].tolist():
            exits = np.take_along_axis(
                exits, self._block.exits[before, block_id], axis=1
            )
            before = self._block.before[before, block_id]
        return BlockTransition(before, exits)

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        entry_states: np.ndarray,
        suffix_vector_ids: np.ndarray,
        is_last: np.ndarray,
    ) -> tuple[pa.Array, pa.Array]:
        """Return the edit codes and resulting role initials for each turn of the given non-empty segments.

        Each segment has an entry state and a following cost vector. A turn's edits include the insertions before it.
        If a segment `is_last` in its conversation, its final turn also includes any trailing insertions.
        """
        padded, block_ids, block_offsets = self._blocks(symbols, offsets)
        vector_ids, states = np.empty((2, *padded.shape), np.int64)
        vector_ids[block_offsets[1:] - 1, -1], states[block_offsets[:-1], 0] = (
            suffix_vector_ids,
            entry_states,
        )
        for idx in iter_indices_by_position(block_offsets, backwards=True):
            vector_ids[idx - 1, -1] = self._block.before[
                vector_ids[idx, -1], block_ids[idx]
            ]
        for idx in iter_indices_by_position(block_offsets):
            states[idx, 0] = self._block.exits[
                vector_ids[idx - 1, -1], block_ids[idx - 1], states[idx - 1, 0]
            ]

        for turn in range(self.block_turns - 1, 0, -1):
            vector_ids[:, turn - 1] = self._turn.before[
                vector_ids[:, turn], padded[:, turn]
            ]
        for turn in range(self.block_turns - 1):
            states[:, turn + 1] = self._turn.exits[
                vector_ids[:, turn], padded[:, turn], states[:, turn]
            ]
        move_ids = np.ravel_multi_index(
            (vector_ids, padded, states), self._turn.exits.shape
        )[padded != _PADDING]

        final_states = np.full(len(move_ids), START)
        final_states[offsets[1:][is_last] - 1] = self._turn.exits.ravel()[
            move_ids[offsets[1:][is_last] - 1]
        ]
        trailing_inserts = [
            pa.array(["I" * len(missing) for missing in _MISSING_ROLES]),
            pa.array(_MISSING_ROLES),
        ]
        lookups = zip((self._edits, self._initials), trailing_inserts)
        return tuple(
            pc.binary_join_element_wise(
                codes.take(move_ids), trailing.take(final_states), ""
            )
            for codes, trailing in lookups
        )

    def _blocks(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split segments into blocks. Return the padded symbols, the block ids, and each segment's block offsets."""
        block_offsets = sizes_to_offsets(-(-np.diff(offsets) // self.block_turns))
        padded = np.full((block_offsets[-1], self.block_turns), _PADDING)
        padded.ravel()[
            concat_ranges(block_offsets[:-1] * self.block_turns, np.diff(offsets))
        ] = symbols
        return (
            padded,
            padded @ _NUM_SYMBOLS ** np.arange(self.block_turns),
            block_offsets,
        )

    def _cheapest(
        self, suffix_costs: Sequence[int], symbol: int, state: int
    ) -> tuple[int, str, str, int]:
        """Return the minimum-cost move for one turn as (total remaining cost, edits, role initials, next state)."""
        if symbol == _PADDING:
            return suffix_costs[state], "", "", state
        costs, initial, moves, inserted = (
            self._costs,
            ROLE_INITIALS[symbol % len(ROLE_INITIALS)],
            [],
            "",
        )
        for _ in _STATES:  # Any further insertions would revisit a state.
            options = [(costs.delete, "D", "?", state)]
            if symbol != UNUSABLE:
                truncation_cost = costs.truncated * (symbol >= TRUNCATED)
                options.append(
                    (
                        truncation_cost + costs.rerole,
                        "R",
                        _EXPECTED_ROLE[state],
                        _NEXT_STATE[state],
                    )
                )
                if initial == _EXPECTED_ROLE[state] or (initial, state) == ("s", START):
                    options.append(
                        (
                            truncation_cost,
                            "K",
                            initial,
                            _AFTER_SYSTEM if initial == "s" else _NEXT_STATE[state],
                        )
                    )
            moves += [
                (
                    costs.insert * len(inserted) + cost + suffix_costs[next_state],
                    "I" * len(inserted) + edit,
                    inserted + role,
                    next_state,
                )
                for cost, edit, role, next_state in options
            ]
            inserted, state = inserted + _EXPECTED_ROLE[state], _NEXT_STATE[state]
        return min(moves)


def connect(transitions: Sequence[BlockTransition]) -> tuple[list[int], list[int]]:
    """Return the entry state and following cost vector id for each consecutive segment of one conversation."""
    suffix_vector_ids = [AT_END]
    entry_states = [START]
    for transition in transitions[:0:-1]:
        suffix_vector_ids.append(int(transition.before[suffix_vector_ids[-1]]))
    suffix_vector_ids.reverse()
    for transition, vector_id in zip(transitions[:-1], suffix_vector_ids):
        entry_states.append(int(transition.exits[vector_id, entry_states[-1]]))
    return entry_states, suffix_vector_ids
