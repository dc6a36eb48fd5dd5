"""Reference implementation of conversation repair, using a simple search over edit scripts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

from scoreloom.llm.repair_tables import EditCosts

ROLES = {"u": "user", "a": "assistant"}


def min_cost_edit_script(
    initials: str, defects: Sequence[str | None], costs: EditCosts
) -> tuple[int, str, str]:
    """Return the cheapest script's cost, edits and resulting role initials. Ties are broken lexicographically."""

    def prune(scripts: Iterable[tuple]) -> list[tuple]:
        valid = sorted(
            script for script in scripts if re.fullmatch("a?(ua)*|s(ua)+", script[2])
        )
        return list(
            {
                roles[:1]: (cost, edits, roles)
                for cost, edits, roles in reversed(valid)
            }.values()
        )

    def with_insertions(scripts: list[tuple]) -> list[tuple]:
        for _ in range(4):
            extended = [
                (cost + costs.insert, "I" + edits, role + roles)
                for cost, edits, roles in scripts
                for role in "ua"
            ]
            scripts = prune(scripts + extended)
        return scripts

    scripts = with_insertions([(0, "", "")])
    for initial, defect in zip(reversed(initials), reversed(defects)):
        steps = [(costs.delete, "D", "")]
        if defect in (None, "truncated"):
            penalty = costs.truncated if defect else 0
            steps += [
                (penalty, "K", initial),
                *((penalty + costs.rerole, "R", role) for role in "ua"),
            ]
        extended = (
            tuple(head + tail for head, tail in zip(step, suffix))
            for step in steps
            for suffix in scripts
        )
        scripts = with_insertions(prune(extended))
    return min(script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2]))


def expected_audits(
    rows: Sequence[tuple], expected_ids: Iterable = (), costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Return the expected `ConversationRepair.audit` output for `(id, turn, role, text)` rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row[1:]]
    ):
        conversations[conv_id].append(turn)
    return [
        (conv_id, *_audit_conversation(turns, costs))
        for conv_id, turns in conversations.items()
    ]


def _audit_conversation(turns: list, costs: EditCosts) -> tuple:
    seen, defects = set(), []
    for _, role, text in turns:
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        defects.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))
    initials = "".join((role or "?")[0] for _, role, _ in turns)
    cost, edits, roles = min_cost_edit_script(initials, defects, costs)
    source_turns = iter(turns)
    target_roles = iter(roles)
    lines = []
    for edit in edits:
        _, role, text = (None, None, "") if edit == "I" else next(source_turns)
        if edit != "D":
            initial = next(target_roles)
            lines.append(f"{role if edit == 'K' else ROLES[initial]}:{text}")
    turn_numbers = {number for number, _, _ in turns} - {None}
    counts = Counter(defects)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        first + second not in ("su", "ua", "au") for first, second in pairwise(initials)
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        counts["blank"],
        counts["duplicate"],
        counts["truncated"],
        invalid_transitions,
        cost,
        edits,
        digest,
    )
