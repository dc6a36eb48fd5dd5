"""Portable SQL predicates that range-partition a query result into slices at given boundary rows."""

from __future__ import annotations

from collections.abc import Sequence

# A slice boundary: one SQL literal per column in the database's dialect, or None for null, which sorts lowest.
Cut = Sequence[str | None]


def slice_boundaries(row_count: int, num_slices: int) -> list[int]:
    """Return the 1-based starting row number of each equal-sized slice after the first."""
    return sorted({row_count * i // num_slices + 1 for i in range(1, num_slices)} - {1})


def order_by_sql(sort_keys: Sequence[tuple[str, bool]]) -> str:
    """Build an ORDER BY list from (column name, is_descending) pairs, with null sorting lowest."""
    terms = (
        (expr, " DESC" * is_descending)
        for name, is_descending in sort_keys
        for expr in (_not_null_flag_sql(name), name)
    )
    return ", ".join(expr + direction for expr, direction in terms)


def build_range_predicates(columns: Sequence[str], bounds: Sequence[Cut]) -> list[str]:
    """Build a predicate for the range below the first of the ascending `bounds`, and for the range starting at each."""
    distinct = list(dict.fromkeys(map(tuple, bounds)))
    lower = [_lower_bound_predicate(columns, bound) for bound in distinct]
    upper = [_before(columns, bound) for bound in distinct]
    return (
        [
            " AND ".join(filter(None, pair))
            for pair in zip([None, *lower], [*upper, None])
        ]
        if distinct
        else []
    )


def _not_null_flag_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NULL THEN 0 ELSE 1 END"


def _before(columns: Sequence[str], bound: Cut) -> str:
    name, value = columns[0], bound[0]
    less = "1 = 0" if value is None else f"{name} IS NULL OR {name} < {value}"
    return (
        f"({less} OR {_equality_predicate(name, value)} AND {_before(columns[1:], bound[1:])})"
        if bound[1:]
        else f"({less})"
    )


def _lower_bound_predicate(columns: Sequence[str], bound: Cut) -> str:
    name, value = columns[0], bound[0]
    if not bound[1:]:
        return "1 = 1" if value is None else f"{name} >= {value}"
    greater = f"{name} IS NOT NULL" if value is None else f"{name} > {value}"
    return f"({greater} OR {_equality_predicate(name, value)} AND {_lower_bound_predicate(columns[1:], bound[1:])})"


def _equality_predicate(name: str, value: str | None) -> str:
    return f"{name} IS NULL" if value is None else f"{name} = {value}"
