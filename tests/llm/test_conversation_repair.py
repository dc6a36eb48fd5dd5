"""Test conversation repair against the reference implementation. All chat turns are synthetic."""

import itertools
import random

import numpy as np
import pytest

from scoreloom.frames import create_local_df
from scoreloom.llm.batches import sizes_to_offsets
from scoreloom.llm.conversation_repair import ConversationRepair
from scoreloom.llm.repair_tables import (
    AT_END,
    ROLE_INITIALS,
    START,
    TRUNCATED,
    UNUSABLE,
    EditCosts,
    RepairTables,
    connect,
)
from tests.helpers import settings
from tests.llm.plain_repair import expected_audits, min_cost_edit_script
from tests.llm.samples import sort_rows, generate_text


def make_turns_df(spark, rows: list[tuple]):
    turns = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return turns.selectExpr(
        "*",
        *(
            f"1 AS {name}"
            for name in ("edit", "digest", "_place", "cost", "split", "key")
        ),
    )


def reference_edit_script(symbols: tuple, costs: EditCosts) -> str:
    defects = [
        "blank" if symbol == UNUSABLE else "truncated" if symbol >= TRUNCATED else None
        for symbol in symbols
    ]
    return min_cost_edit_script(
        "".join(ROLE_INITIALS[symbol % len(ROLE_INITIALS)] for symbol in symbols),
        defects,
        costs,
    )[1]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(7, 2, 5, 1)]
)
def test_block_tables_return_first_min_cost_script(costs):
    rng = random.Random(0)
    symbols = range(UNUSABLE + 1)
    sequences = [
        sequence
        for size in (1, 2, 3)
        for sequence in itertools.product(symbols, repeat=size)
    ]
    sequences += [tuple(rng.choices(symbols, k=rng.randint(4, 30))) for _ in range(150)]
    offsets = sizes_to_offsets(np.array(list(map(len, sequences))))
    count = len(sequences)
    boundary_conditions = (
        np.full(count, START),
        np.full(count, AT_END),
        np.ones(count, bool),
    )
    tables = RepairTables(costs)
    edits = tables.trace(np.concatenate(sequences), offsets, *boundary_conditions)[
        0
    ].to_pylist()
    assert tables.block_turns >= 3
    for sequence, (start, end) in zip(sequences, itertools.pairwise(offsets)):
        assert "".join(edits[start:end]) == reference_edit_script(sequence, costs)


def test_separately_summarized_segments_match_unsegmented_script():
    tables = RepairTables(EditCosts())
    symbols = np.random.default_rng(0).integers(UNUSABLE + 1, size=200)
    offsets = np.array([0, 1, 2, 9, 64, 65, 130, 199, 200])
    entry_states, suffix_states = connect(
        [tables.summarize(segment) for segment in np.split(symbols, offsets[1:-1])]
    )
    edits, _ = tables.trace(
        symbols,
        offsets,
        np.array(entry_states),
        np.array(suffix_states),
        offsets[1:] == 200,
    )
    assert "".join(edits.to_pylist()) == reference_edit_script(
        tuple(symbols), EditCosts()
    )


@pytest.mark.parametrize("segment_turns", [7, 2**16])
def test_audit_matches_reference_on_edge_cases_and_hot_key(spark, segment_turns):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "admin",
        "User",
        "tool",
        "?",
        "",
        None,
    ]
    texts = [None, "", " \n\v", "Again.", "Why?\t\r\n", "Cut of", "\xa0", "é!"]

    def make_turn(conv_id: int | None, number: int) -> tuple:
        text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}."
        return (
            conv_id,
            rng.choice([number] * 8 + [number + 2, None]),
            rng.choice(roles),
            text,
        )

    sizes = {conv_id: rng.randint(1, 9) for conv_id in [*range(150), None]} | {-7: 400}
    rows = [
        make_turn(conv_id, number)
        for conv_id, size in sizes.items()
        for number in range(size)
    ]
    rows += [
        *rows[:9],
        (200, 0, "user", generate_text(1, 200_000)),
        (201, -(2**61), "system", "A."),
        (201, 2**61, "user", "B"),
    ]
    expected_turns = make_turns_df(spark, [*rows, (999, 0, "user", "Lost.")])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = (
            ConversationRepair(segment_turns=segment_turns)
            .audit(make_turns_df(spark, rows), expected_turns)
            .collect()
        )
    assert sort_rows(actual) == sort_rows(expected_audits(rows, [999]))


def test_repaired_roles_alternate_with_custom_column_names(spark):
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "assistant", "Hi.")]
    rows += [("c", 2, "user", " "), ("c", 3, "user", "Bye.")]
    turns = create_local_df(
        spark, rows, "`chat.id` string, text int, who string, turn string"
    )
    repair = ConversationRepair(
        id_column="chat.id", turn_column="text", role_column="who", text_column="turn"
    )
    assert [
        tuple(row)
        for row in repair.repair(turns)
        .orderBy("position")
        .select("role", "text")
        .collect()
    ] == [
        ("system", "Be kind."),
        ("user", ""),
        ("assistant", "Hi."),
        ("user", "Bye."),
        ("assistant", ""),
    ]


def test_audit_returns_no_rows_for_empty_input(spark):
    assert ConversationRepair().audit(make_turns_df(spark, [])).collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="not free"):
        EditCosts(insert=0)
