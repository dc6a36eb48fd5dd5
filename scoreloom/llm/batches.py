"""Process Arrow batches as NumPy arrays, in chunks small enough to bound worker memory.

A ragged array is a pair of flat values and `offsets`, such that row `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import gc
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")

SLICE_BYTES = 2**20

# Environment variable holding the worker's module count at the last `gc.freeze()`. A global would not persist,
# because functions are deserialized again for each task.
_FROZEN_MODULES = "SCORELOOM_FROZEN_MODULES"


def ragged_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column as a ragged byte array, treating nulls as empty."""
    if column.null_count:
        column = column.fill_null(pa.scalar("", column.type))
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offset_buffer, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw_offsets = np.frombuffer(
        offset_buffer,
        np.int64 if is_large else np.int32,
        column.offset + len(column) + 1,
    )
    offsets = raw_offsets[column.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unpack_binary_column(
    column: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """View a binary column as a ragged numeric array. Inverse of `to_binary_column`."""
    data, offsets = ragged_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged numeric array into one binary value per row."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def ragged_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a numeric list column as a ragged array, treating nulls as empty."""
    return column.flatten().to_numpy(), sizes_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column. Inverse of `ragged_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def to_matrix_column(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def unpack_matrix_column(column: pa.Array, dtype: type | str) -> np.ndarray:
    """View a binary column as a matrix. Inverse of `to_matrix_column`; requires at least one row."""
    return unpack_binary_column(column, dtype)[0].reshape(len(column), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array."""
    return np.diff(sizes_to_offsets(values)[offsets])


def iter_indices_by_position(
    offsets: np.ndarray, backwards: bool = False
) -> Iterator[np.ndarray]:
    """Yield the flat indices of the second value in every row of a ragged array, then the third, and so on."""
    order = np.argsort(offsets[:-1] - offsets[1:])
    starts = offsets[order]
    sizes = np.diff(offsets)[order]
    positions = np.arange(1, sizes.max(initial=0))[:: -1 if backwards else 1]
    for position, num_rows in zip(positions, np.searchsorted(-sizes, -positions)):
        yield starts[:num_rows] + position


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all `columns`."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split a ragged array into row ranges of up to `max_size` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes of a string or binary column, or values of a list column."""
    _freeze_modules()
    for batch in batches:
        to_ragged = (
            ragged_lists if pa.types.is_list(batch[column].type) else ragged_bytes
        )
        for start, end in iter_row_ranges(to_ragged(batch[column])[1], size):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach `target_rows` rows. Never yields an empty batch."""
    _freeze_modules()
    pending, num_rows = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= target_rows:
            combined = pa.concat_batches(pending)
            pending = []
            num_rows = 0
            yield combined
    if pending:
        yield pa.concat_batches(pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by non-null integer `keys` into one batch per key. Each group must fit in memory."""
    pending, current_key = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in keys]
        run_offsets = find_run_offsets(*columns).tolist()
        for start, end in zip(run_offsets, run_offsets[1:]):
            key = [column[start] for column in columns]
            if pending and key != current_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = key
    if pending:
        yield pa.concat_batches(pending)


def stream_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Like `iter_groups`, but for groups of any size: yield each key value with an iterator over its batch slices."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_offsets = find_run_offsets(batch[key].to_numpy()).tolist()
            yield from (
                batch[start:end] for start, end in zip(run_offsets, run_offsets[1:])
            )

    return groupby(split_by_key(), lambda batch_slice: batch_slice[key][0].as_py())


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Like `iter_groups`, but only adjust batch boundaries so that no group is split across batches."""
    pending, current_key = [], None
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in keys]
        last_group_start = int(find_run_offsets(*columns)[-2])
        key = [column[-1] for column in columns]
        if key != current_key and (pending or last_group_start):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        current_key = key
    if pending:
        yield pa.concat_batches(pending)


def cache_per_worker(
    spark: SparkSession, source: S, build: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast plain data of a fixed size, and build an object from it once per worker rather than per task."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def _freeze_modules() -> None:
    """Exclude imported modules, which outlive tasks, from the garbage collection PySpark runs after every task."""
    if TaskContext.get() is not None and os.environ.get(_FROZEN_MODULES) != str(
        len(sys.modules)
    ):
        os.environ[_FROZEN_MODULES] = str(len(sys.modules))
        gc.freeze()
