"""Load CSV extracts as keyed text records.

Cell values are preserved exactly. Spark's CSV reader cannot guarantee that: it drops NULs from quoted
cells, conflates empty and missing cells, discards extra cells, and reads a multiline file in a single
task. Files are therefore read as text lines, which are splittable, and parsed with column expressions.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import materialize
from scoreloom.functions.payloads import ALWAYS_PRESENT, Payload
from scoreloom.operators.nesting import collect_in_order
from scoreloom.operators.numbering import (
    POSITION_COLUMN,
    Chunk,
    attach_to_chunks,
    describe_chunks,
    with_positions,
)
from scoreloom.records import ROW_NO, to_source_records

EXTRA_CELLS = "_extra_cells"

_SPLIT_COLUMNS = ("_file", "_offset")
_IS_NON_EMPTY = r"text NOT IN ('', '\r')"
_PARSE_STATE_SCHEMA = "outside_begun bigint, inside_begun bigint, outside_continues boolean, inside_continues boolean"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class _Dialect:
    """CSV dialect with optional quoting and doubled inner quotes. Backslashes, and quotes in unquoted cells, are literal."""

    delimiter: str

    @property
    def _separator(self) -> str:
        # This form lets `split` skip regex compilation.
        return self.delimiter if self.delimiter.isalnum() else "\\" + self.delimiter

    @property
    def _cell(self) -> str:
        return rf'(?:"(?:[^"]++|"")*+"|(?!"))[^{self._separator}]*+'

    def ends_inside_quotes(self, text: Column) -> Column:
        record_pattern = rf"\A{self._cell}(?:{self._separator}{self._cell})*+\z"
        return text.contains('"') & ~text.rlike(record_pattern)

    def cells(self, text: Column) -> Column:
        record = F.when(
            text.endswith("\r"), F.left(text, F.length(text) - 1)
        ).otherwise(text)

        def unquote(cell: Column) -> Column:
            inner = F.regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1")
            return F.when(
                cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
            ).otherwise(cell)

        terminated = F.concat(record, F.lit(self.delimiter))
        parsed_cells = F.transform(
            F.regexp_extract_all(terminated, F.lit(f"({self._cell}){self._separator}")),
            unquote,
        )
        return F.when(record.contains('"'), parsed_cells).otherwise(
            F.split(record, self._separator)
        )


def load_file(
    spark: SparkSession,
    path: str,
    key: str,
    *,
    file_type: str = "csv",
    delimiter: str = ",",
    snapshot: bool = True,
) -> DataFrame:
    """Load a UTF-8 file with a header, or a directory or glob of such files, as records keyed by column `key`.

    Every cell is an untrimmed string, and the key is also kept in the payload. Missing trailing cells are null,
    and cells beyond the header are collected in `_extra_cells`. Empty lines are skipped. `meta.row` is the 1-based
    record number, ordered by file name and then by line.

    With `snapshot`, records are read from a snapshot in the shared directory. Callers that save them immediately can
    disable it, ideally within `steady_splits`: lines are then only counted up front, and the read fails if they shift.
    """
    check_file_format(file_type, delimiter)
    dialect = _Dialect(delimiter)
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _offset",
        "value AS text",
    )
    header = _read_header(lines, dialect, path)
    if key not in header:
        raise ValueError(f"{path} has no column {key!r}; its columns are {header}")

    cells = {name: F.col(f"cell_{index}") for index, name in enumerate(header)}
    fields = {
        name: cell.alias(name, metadata=ALWAYS_PRESENT) for name, cell in cells.items()
    }
    fields[EXTRA_CELLS] = F.col("extra").alias(EXTRA_CELLS)
    records = to_source_records(
        _rows(lines, dialect, header, snapshot),
        cells[key],
        F.struct(*map(fields.get, sorted(fields))),
    )
    if len({name.lower() for name in fields}) < len(fields):
        # A table cannot store fields whose names differ only in case.
        return records.withColumn("data", Payload.of(records).json())
    return records


def check_file_format(file_type: str, delimiter: str) -> None:
    """Raise ValueError if `load_file` does not support the file type or delimiter."""
    if file_type != "csv":
        raise ValueError(
            f"Cannot load files of type {file_type!r}; only 'csv' is supported"
        )
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"The delimiter must be one character, and no quote or line break: {delimiter!r}"
        )


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file split boundaries stable across scans. By default they depend on the number of live executors."""
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    ):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_SETTING)


def _read_header(lines: DataFrame, dialect: _Dialect, path: str) -> list[str]:
    first_line = lines.where(f"_offset = 0 AND {_IS_NON_EMPTY}").first()
    if first_line is None:
        raise ValueError(f"{path} has no header")
    header = next(
        csv.reader([first_line.text.removesuffix("\r")], delimiter=dialect.delimiter)
    )
    if EXTRA_CELLS in header:
        raise ValueError(f"{path} has a column with the reserved name {EXTRA_CELLS!r}")
    return header


def _cell_columns(num_columns: int) -> list[str]:
    """Build SQL expressions that expand the `cells` array into columns, with any overflow in `extra`."""
    extra = f"if(size(cells) > {num_columns}, slice(cells, {num_columns + 1}, size(cells)), NULL) AS extra"
    return [
        *(f"get(cells, {index}) AS cell_{index}" for index in range(num_columns)),
        extra,
    ]


def _is_header(dialect: _Dialect, header: list[str]) -> Column:
    text = F.col("text")
    return text.contains(header[0].replace('"', '""')) & (
        dialect.cells(text) == F.lit(header)
    )


def _rows(
    lines: DataFrame, dialect: _Dialect, header: list[str], snapshot: bool
) -> DataFrame:
    """Parse one record per line without a shuffle. Only files with multiline records are read again."""
    text = F.col("text")
    parsed = (
        lines.where(_IS_NON_EMPTY)
        .withColumns(
            {"opens": dialect.ends_inside_quotes(text), "cells": dialect.cells(text)}
        )
        .withColumn("is_header", _is_header(dialect, header))
        .selectExpr(*_SPLIT_COLUMNS, "opens", "is_header", *_cell_columns(len(header)))
    )
    indexed = (
        with_positions(parsed)
        if snapshot
        else parsed.withColumn(POSITION_COLUMN, F.monotonically_increasing_id())
    )
    end_state_aggs = map(
        F.expr,
        (
            "max(opens) AS has_open_line",
            "count(*) AS outside_begun",
            "false AS outside_ends_open",
        ),
    )
    splits = describe_chunks(
        indexed, _SPLIT_COLUMNS, _starts_with_header("true"), *end_state_aggs
    )
    multiline_files = {chunk.key[0] for chunk, stats in splits if stats.has_open_line}
    single_line_splits = {
        chunk.key: (chunk.first_place, chunk.rows)
        for chunk, _ in splits
        if chunk.key[0] not in multiline_files
    }
    if multiline_files:
        marked, marked_splits = _mark_record_boundaries(
            lines.where(F.col("_file").isin(multiline_files)), dialect, header
        )
        splits = sorted(
            [*(s for s in splits if s[0].key in single_line_splits), *marked_splits],
            key=lambda split: split[0].key,
        )

    starts = _resolve_split_starts(splits)
    split_stats = [
        (*key, *single_line_splits[tuple(key)], rows_before)
        for *key, _, rows_before in starts
        if tuple(key) in single_line_splits
    ]
    df = _parse_single_line_rows(
        indexed.where(~F.col("_file").isin(multiline_files)), split_stats
    )
    return (
        df.unionByName(_parse_multiline_rows(marked, starts, dialect, len(header)))
        if multiline_files
        else df
    )


def _parse_single_line_rows(
    indexed: DataFrame, split_stats: Sequence[tuple]
) -> DataFrame:
    """Assign row numbers from the per-split counts and offsets in `split_stats`, and drop header lines."""
    stat_columns = ["first_place", "lines", "rows_before"]
    line_no = F.col(POSITION_COLUMN) - F.col("first_place") + 1
    split_changed_error = F.raise_error(
        "The files, or the way they are split, changed after their lines were counted"
    )
    return (
        attach_to_chunks(indexed, _SPLIT_COLUMNS, split_stats, stat_columns)
        .withColumn(
            "line_no",
            F.when(line_no.between(1, F.col("lines")), line_no).otherwise(
                split_changed_error
            ),
        )
        .where("_offset > 0 OR line_no > 1")
        .withColumn(ROW_NO, F.expr("rows_before + line_no"))
        .drop(
            *_SPLIT_COLUMNS,
            POSITION_COLUMN,
            "opens",
            "is_header",
            "line_no",
            *stat_columns,
        )
    )


def _mark_record_boundaries(
    lines: DataFrame, dialect: _Dialect, header: list[str]
) -> tuple[DataFrame, list[tuple[Chunk, Row]]]:
    """Find the boundaries of records that may span lines and file splits.

    A task cannot tell whether its split starts `outside` or `inside` a quoted cell, so it scans from both states. The
    end states are then used to resolve the actual start state, split by split.
    """
    text = F.col("text")
    flags = {
        "is_filled": F.expr(_IS_NON_EMPTY),
        "is_header": _is_header(dialect, header),
        "opens": dialect.ends_inside_quotes(text),
        "stays_open": ~text.contains('"')
        | dialect.ends_inside_quotes(F.concat(F.lit('"'), text)),
    }
    quote_state_udf = F.pandas_udf(
        _scan_quote_states, _PARSE_STATE_SCHEMA
    ).asNondeterministic()
    quote_states = quote_state_udf(
        F.xxhash64(*_SPLIT_COLUMNS), "is_filled", "opens", "stays_open"
    ).alias("readings")
    indexed = with_positions(
        lines.withColumns(flags)
        .select("*", quote_states)
        .select(*lines.columns, *flags, "readings.*")
    )

    end_state_aggs = [
        F.expr(agg_sql)
        for state in ("outside", "inside")
        for agg_sql in (
            f"max({state}_begun) AS {state}_begun",
            f"max_by(if({state}_continues, stays_open, opens), {POSITION_COLUMN}) AS {state}_ends_open",
        )
    ]
    return indexed, describe_chunks(
        indexed, _SPLIT_COLUMNS, _starts_with_header("is_filled"), *end_state_aggs
    )


def _parse_multiline_rows(
    marked: DataFrame, starts: Sequence[tuple], dialect: _Dialect, num_columns: int
) -> DataFrame:
    """Reassemble and parse records from marked lines. Only the lines of multiline records are shuffled."""
    text = F.col("text")
    numbered = (
        attach_to_chunks(
            marked, _SPLIT_COLUMNS, starts, ["starts_inside", "rows_before"]
        )
        .withColumn(
            "begun", F.expr("if(starts_inside = 1, inside_begun, outside_begun)")
        )
        .withColumn(
            "continues",
            F.expr("if(starts_inside = 1, inside_continues, outside_continues)"),
        )
        .where("(is_filled OR continues) AND (_offset > 0 OR begun > 1)")
        .selectExpr(
            f"rows_before + begun AS {ROW_NO}",
            "text",
            "continues OR opens AS is_broken",
            "_offset",
            POSITION_COLUMN,
        )
    )
    record_text = F.array_join(
        collect_in_order(text, F.struct("_offset", POSITION_COLUMN)), "\n"
    ).alias("text")
    reassembled = numbered.where("is_broken").groupBy(ROW_NO).agg(record_text)
    records = (
        numbered.where("NOT is_broken").select(ROW_NO, "text").unionByName(reassembled)
    )
    return materialize(
        records.withColumn("cells", dialect.cells(text)).selectExpr(
            ROW_NO, *_cell_columns(num_columns)
        )
    )


def _scan_quote_states(
    batches: Iterator[tuple[pd.Series, ...]],
) -> Iterator[pd.DataFrame]:
    """Compute each line's running record count and continuation flag for both possible start states of its split."""
    current_split = None
    for split_ids, *flags in batches:
        parts = []
        for indices in np.split(
            np.arange(len(split_ids)), np.flatnonzero(np.diff(split_ids)) + 1
        ):
            if split_ids.iat[indices[0]] != current_split:
                current_split = split_ids.iat[indices[0]]
                prev_counts = np.zeros((2, 1), int)
                is_open = np.c_[[False, True]]
            is_non_empty, opens, stays_open = (
                flag.to_numpy()[indices] for flag in flags
            )
            ends_open = _ends_open(is_open, opens, stays_open)
            is_continuation = np.c_[is_open, ends_open[:, :-1]]
            counts = prev_counts + np.cumsum(is_non_empty & ~is_continuation, axis=1)
            parts.append(pd.DataFrame(dict(enumerate([*counts, *is_continuation]))))
            prev_counts = counts[:, -1:]
            is_open = ends_open[:, -1:]
        yield pd.concat(parts, ignore_index=True)


def _ends_open(
    starts_open: np.ndarray, opens: np.ndarray, stays_open: np.ndarray
) -> np.ndarray:
    """Return whether each line ends inside a quoted cell.

    A line preserves, toggles or resets the quote state, so each state follows from the last reset and the toggles since.
    """
    toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return (
        np.where(last_reset < 0, starts_open, (opens ^ toggle_parity)[last_reset])
        ^ toggle_parity
    )


def _resolve_split_starts(splits: Sequence[tuple[Chunk, Row]]) -> list[tuple]:
    """For each split: its key, 1 if it starts inside a quoted cell, and what to add to its records' numbers."""
    starts, rows_before = [], 0
    for file, file_splits in groupby(splits, key=lambda split: split[0].key[0]):
        state = "outside"
        for chunk, stats in file_splits:
            rows_before -= _count_headers(chunk.key, stats)
            starts.append((*chunk.key, int(state == "inside"), rows_before))
            rows_before += stats[f"{state}_begun"]
            state = "inside" if stats[f"{state}_ends_open"] else "outside"
        if state == "inside":
            raise ValueError(f"{file} ends inside a quoted cell")
    return starts


def _starts_with_header(non_empty_sql: str) -> Column:
    return F.expr(
        f"min_by(is_header, if({non_empty_sql}, {POSITION_COLUMN}, NULL)) AS starts_with_header"
    )


def _count_headers(split_key: tuple, stats: Row) -> int:
    """Return 1 for a file's first split, which must start with the shared header, and 0 for any other split."""
    file, offset = split_key
    if offset == 0 and not stats.starts_with_header:
        raise ValueError(
            f"{file} does not start with the same header as the other files"
        )
    return int(offset == 0)
