"""Query definitions for loading by id, and the join of fetched rows to their input records."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.frames import column
from scoreloom.operators.numbering import (
    POSITION_COLUMN,
    number_rows,
    number_per_key,
    with_positions,
)
from scoreloom.operators.picking import top_per_key
from scoreloom.operators.skew import find_hot_join_keys, salted_join
from scoreloom.records import ROW_NO

# The join key and sort tiebreaker columns of fetched rows.
MATCH, TIE = "_match", "_tie"

_PLACEHOLDER = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*(?s:.*?)\*/|(?P<key>(?<!:):common_id\b)"""
)


def bind_key(query: str, replacement: str) -> tuple[str, int]:
    """Replace each `:common_id` outside quotes and comments, and return the SQL and the number of replacements."""
    placeholder_count = sum(
        bool(match["key"]) for match in _PLACEHOLDER.finditer(query)
    )
    return (
        _PLACEHOLDER.sub(
            lambda match: replacement if match["key"] else match[0], query
        ),
        placeholder_count,
    )


@dataclass(frozen=True)
class KeyedQuery:
    """A pass-through query in the database's SQL dialect, and how it is bound to a key.

    Either the query uses the `:common_id` placeholder, or it selects the rows for all keys and `key_column` names the
    result column to use as the join key. The second form lets a connection fetch keys in batches.

    Each key's rows are sorted by the result columns in `order_by` ('-name' is descending, and null sorts lowest) and
    then capped at `limit`. If `numbered` is false, records have no `meta.row`, which avoids a global sort.
    """

    sql: str
    key_column: str | None = None
    order_by: Sequence[str] = ()
    limit: int | None = None
    numbered: bool = True

    def __post_init__(self) -> None:
        if (bind_key(self.sql, "")[1] > 0) == (self.key_column is not None):
            raise ValueError(
                "A query by id needs either the placeholder :common_id or a key_column"
            )
        if isinstance(self.order_by, str):
            raise ValueError("order_by must be a list of column names")
        if self.limit is not None and not (
            isinstance(self.limit, int) and self.limit > 0
        ):
            raise ValueError(
                f"The limit must be a whole number above 0, not {self.limit!r}"
            )

    @property
    def sort_keys(self) -> list[tuple[str, bool]]:
        """The `order_by` entries as (column name, is_descending) pairs."""
        return [
            (name.removeprefix("-"), name.startswith("-")) for name in self.order_by
        ]

    def matches(self, inputs: DataFrame, fetched: DataFrame) -> DataFrame:
        """Join each (`_key`, `_input`) to its fetched rows, salting hot keys on both sides. The result is unordered."""
        if self.limit is not None:
            fetched = top_per_key(
                fetched, [MATCH], self._order(fetched), self.limit, "_rank"
            ).drop("_rank")
        keys = inputs.withColumn(
            MATCH, F.col("_key").try_cast(fetched.schema[MATCH].dataType)
        )
        hot_input_keys, hot_fetched_keys = find_hot_join_keys(
            keys, fetched if self.limit is None else None, [MATCH]
        )
        salt_options = {
            "left_id": "_input",
            "left_hot": hot_input_keys,
            "right_id": TIE,
            "right_hot": hot_fetched_keys,
        }
        return salted_join(keys, fetched, [MATCH], "inner", **salt_options)

    def answer(self, inputs: DataFrame, fetched: DataFrame) -> DataFrame:
        """Materialize `matches` with a `ROW_NO` column that orders rows by input and then by `order_by`.

        If `numbered` is false, `ROW_NO` is a struct of the sort keys instead of a number.
        """
        if self.numbered:
            return number_rows(
                self.matches(inputs, fetched), ["_input", *self._order(fetched)], ROW_NO
            )
        if any(is_descending for _, is_descending in self.sort_keys):
            fetched, keys = number_per_key(
                fetched, [MATCH], self._order(fetched), "_rank"
            ), ["_rank"]
        else:
            keys = [
                *(
                    column(resolve_column_name(fetched, name))
                    for name, _ in self.sort_keys
                ),
                TIE,
            ]
        return with_positions(self.matches(inputs, fetched)).withColumn(
            ROW_NO, F.struct("_input", *keys, POSITION_COLUMN)
        )

    def _order(self, df: DataFrame) -> list[Column]:
        keys = [
            (column(resolve_column_name(df, name)), is_descending)
            for name, is_descending in self.sort_keys
        ]
        return [
            *(key.desc() if is_descending else key for key, is_descending in keys),
            F.col(TIE),
        ]


def resolve_column_name(df_or_columns: DataFrame | Sequence[str], name: str) -> str:
    """Resolve a column name case-insensitively, since databases may change its case. An exact match takes precedence."""
    columns = (
        df_or_columns.columns
        if isinstance(df_or_columns, DataFrame)
        else list(df_or_columns)
    )
    matches = (
        [name]
        if name in columns
        else [candidate for candidate in columns if candidate.lower() == name.lower()]
    )
    if len(matches) != 1:
        raise ValueError(f"The query has no column {name!r}; its columns are {columns}")
    return matches[0]
