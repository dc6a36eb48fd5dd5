"""Write payloads as human-readable, indented JSON arrays, or as JSON Lines for loading into databases.

An output is a folder of files that executors write in parallel, either unordered or in arrival order. The files can
optionally be concatenated into a single file. Large folder outputs are gzipped by default.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from scoreloom import files
from scoreloom.frames import with_column_no_inline
from scoreloom.functions import variants
from scoreloom.functions.payloads import Payload
from scoreloom.operators.numbering import FILE_SPLIT_COLUMNS, number_in_file_order
from scoreloom.operators.skew import known_source_bytes
from scoreloom.sinks.outputs import replacing
from scoreloom.sinks.single_file import (
    join_parts,
    choose_part_compression,
    parts_folder,
    read_part,
    write_part,
    list_part_files,
)

INDENT = 4

# A JSON array has to be parsed in full, so a task rolls over to a new file after roughly this many bytes.
ARRAY_FILE_BYTES = 64 * 2**20

# Workers emit text in parts of roughly this size, so they never hold a whole file in memory.
_PART_BYTES = 4 * 2**20

# Repeated keys and indentation make JSON output dozens of times larger than its source tables.
MAX_PLAIN_SOURCE_BYTES_SETTING = "spark.scoreloom.maxPlainJsonSourceBytes"
DEFAULT_MAX_PLAIN_SOURCE_BYTES = 2 * 2**20

# Gzip is not splittable, so each file is read by a single task.
_LINES_PER_GZIP = 100_000

# Indent in chunks of at most this many payloads, or roughly this many bytes, so the arrays fit in the CPU cache.
_PAYLOADS_PER_PIECE = 256
_BYTES_PER_PIECE = 2**18

_IS_PUNCTUATION = bytes(byte in b'"[]{},:' for byte in range(256))


def check_file_type(file_type: str) -> None:
    """Raise ValueError if `write_file` does not support the file type."""
    if file_type != "JSON":
        raise ValueError(
            f"Cannot write files of type {file_type!r}; only 'JSON' is supported"
        )


def check_compression(compression: str | None, single_file: bool) -> None:
    """Raise ValueError for an unknown compression codec or for compressed single-file output."""
    if compression not in (None, "none", "gzip"):
        raise ValueError(
            f"Unknown compression {compression!r}; only 'none' and 'gzip' are supported"
        )
    if single_file and compression == "gzip":
        raise ValueError("A single file is never compressed")


def write_file(
    records: DataFrame,
    path: str,
    *,
    file_type: str = "JSON",
    fields: Sequence[str] | None = None,
    ordered: bool = False,
    single_file: bool = False,
    file_bytes: int = ARRAY_FILE_BYTES,
    compression: str | None = None,
) -> None:
    """Write the payloads as one JSON array per file, with sorted keys and indent 4, overwriting any previous output.

    `fields` selects the top-level keys to keep in each object. A null or unparsable payload is written as null.

    With `ordered`, reading the files in name order yields the payloads in arrival order. With `single_file`, the
    output is one ASCII file containing an ordered array, and is byte-for-byte deterministic for the same records.

    `compression` applies to folder output and is 'none' or 'gzip'. It defaults to gzip if the source data exceeds
    the size in bytes configured by `MAX_PLAIN_SOURCE_BYTES_SETTING`.
    """
    check_file_type(file_type)
    check_compression(compression, single_file)
    texts = _serialize_payloads(records, fields, ordered or single_file, finished=False)
    parts_per_file = max(1, math.ceil(file_bytes / _PART_BYTES))
    part_bytes = file_bytes // parts_per_file
    if single_file:
        _write_single_array(texts, path, part_bytes)
        return

    def iter_array_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        part = None
        for index, (part, next_part) in enumerate(
            pairwise(chain(_iter_indented_parts(batches, part_bytes), [None]))
        ):
            starts_file = index % parts_per_file == 0
            ends_file = next_part is None or (index + 1) % parts_per_file == 0
            yield b"".join(
                (b"[\n" if starts_file else b"", part, b"\n]" if ends_file else b",")
            )
        if part is None and TaskContext.get().partitionId() == 0:
            yield b"[]"

    # This placeholder row is never written. It guarantees a task to write the empty array if there are no records.
    null_row = records.sparkSession.sql("SELECT string(NULL) AS value")
    contents = _build_file_contents(
        texts.unionByName(null_row, allowMissingColumns=True), iter_array_parts
    )
    writer = replacing(contents, path).option("maxRecordsPerFile", parts_per_file)
    writer.text(path, compression or _choose_compression(records))


def write_json_lines(
    records: DataFrame,
    path: str,
    fields: Sequence[str] | None = None,
    ordered: bool = False,
    single_file: bool = False,
    compression: str | None = None,
) -> None:
    """Write one compact payload per line, overwriting any previous output. See `write_file` for the options."""
    check_compression(compression, single_file)
    spark = records.sparkSession
    lines = _serialize_payloads(records, fields, ordered or single_file)
    if not single_file:
        compression = compression or _choose_compression(records)
        options = (
            {"maxRecordsPerFile": _LINES_PER_GZIP} if compression == "gzip" else {}
        )
        replacing(lines, path).options(**options).text(path, compression)
        return
    with parts_folder(spark, path) as folder:
        lines.write.text(folder, choose_part_compression(spark, folder))
        join_parts(spark, folder, list_part_files(spark, folder), path)


def read_json_arrays(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read `write_file` output as one compact JSON `payload` per array element, adding `element_no` if `numbered`."""
    elements = F.explode(F.split("elements", f",\n {{{INDENT}}}(?! )")).alias("text")
    texts = (
        _read_json_chunks(spark, path)
        .filter("elements <> ''")
        .select("_file", "_offset", elements)
    )
    payloads = texts.withColumn("payload", variants.compact(F.col("text"))).drop("text")
    return (
        number_in_file_order(payloads, "element_no")
        if numbered
        else payloads.select("payload")
    )


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read `write_file` output, parsing each array element into a row with the given `schema`."""
    options = variants.STRICT_READER_OPTIONS | {
        "mode": "FAILFAST",
        "allowNonNumericNumbers": "true",
    }
    elements = F.from_json(
        F.expr("concat('[', elements, ']')"), f"array<struct<{schema}>>", options
    )
    return (
        _read_json_chunks(spark, path)
        .select(F.explode(elements).alias("element"))
        .select("element.*")
    )


def indent_elements(compact_json: bytes) -> bytes:
    """Pretty-print comma-separated compact JSON values as the elements of an indented array.

    The implementation is vectorized over the bytes and preserves string and number literals exactly.
    """
    raw = np.frombuffer(compact_json, np.uint8)
    # Mask escapes and empty containers, so every remaining quote delimits a string and every bracket needs a newline.
    masked = compact_json
    for token in (b"\\\\", b'\\"', b"[]", b"{}"):
        masked = masked.replace(token, b"..")
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(masked.translate(_IS_PUNCTUATION), np.bool_)
    )
    is_quote = raw[delimiter_offsets] == ord('"')
    delimiter_offsets = delimiter_offsets[
        ~(np.logical_xor.accumulate(is_quote) | is_quote)
    ]

    delimiters = raw[delimiter_offsets]
    is_opening = (delimiters == ord("[")) | (delimiters == ord("{"))
    is_closing = (delimiters == ord("]")) | (delimiters == ord("}"))
    needs_newline = delimiters != ord(":")
    depth = 1 + np.cumsum(is_opening.astype(np.int64) - is_closing)
    padding_sizes = np.where(needs_newline, 1 + INDENT * depth, 1)
    padding_offsets = delimiter_offsets + ~is_closing

    # The output alternates between runs of whitespace and input text, starting with the first element's indent.
    run_lengths = np.column_stack(
        [np.r_[INDENT, padding_sizes], np.diff(np.r_[0, padding_offsets, len(raw)])]
    ).ravel()
    is_text = np.repeat(np.tile([False, True], len(delimiter_offsets) + 1), run_lengths)
    output = np.full(len(is_text), ord(" "), np.uint8)
    output[is_text] = raw
    output[np.cumsum(run_lengths)[1:-1:2][needs_newline]] = ord("\n")
    return output.tobytes()


def _choose_compression(records: DataFrame) -> str:
    threshold = records.sparkSession.conf.get(
        MAX_PLAIN_SOURCE_BYTES_SETTING, str(DEFAULT_MAX_PLAIN_SOURCE_BYTES)
    )
    return "gzip" if known_source_bytes(records) > int(threshold) else "none"


def _read_json_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Split the files after each top-level object into chunks of `elements`, to avoid parsing a whole file at once.

    Every chunk starts with a bracket, a comma or a newline. A file's last chunk ends with its closing bracket.
    """
    chunks = spark.read.text(path, lineSep="\n" + " " * INDENT + "}")
    is_last = r"endswith(value, '\n') OR endswith(value, '\n]') OR value = '[]'"
    chunk_expr = (
        rf"if({is_last}, regexp_replace(value, '\n?]\n?\\z', ''), value || '}}')"
    )
    return chunks.selectExpr(
        *FILE_SPLIT_COLUMNS, f"substring({chunk_expr}, 2) AS elements"
    )


def _serialize_payloads(
    records: DataFrame,
    fields: Sequence[str] | None,
    ordered: bool,
    finished: bool = True,
) -> DataFrame:
    """Serialize each payload as compact JSON in a `value` column.

    If `finished` is False, an `unusual` column may hold payloads left for `_build_file_contents` to serialize.
    """
    records = records.orderBy("seq") if ordered else records
    payload = (
        Payload.of(records) if fields is None else Payload.of(records).only(fields)
    )

    def to_value_column(text: Column) -> Column:
        return F.coalesce(text, F.lit("null")).alias("value")

    if payload.stored_text is not None:
        serialized = variants.compact_with_fallback(payload.stored_text)
    elif isinstance(payload.dtype, VariantType):
        records = with_column_no_inline(records, "_text", payload.json())
        serialized = variants.sort_json_keys(F.col("_text"))
    else:
        return records.select(to_value_column(payload.json()))
    if finished:
        return records.select(to_value_column(serialized.finished()))
    return records.select(
        to_value_column(serialized.value), serialized.unusual.alias("unusual")
    )


def _write_single_array(texts: DataFrame, path: str, part_bytes: int) -> None:
    """Write the payloads to a single file as one JSON array.

    Tasks write parts with a trailing comma. Only the last part is rewritten, to end with the closing bracket instead.
    """

    def iter_ascii_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for part in _iter_indented_parts(batches, part_bytes):
            yield re.sub(
                rb"[\x7f-\xff]+",
                lambda m: json.dumps(m[0].decode(errors="replace"))[1:-1].encode(),
                part,
            )

    spark = texts.sparkSession
    with parts_folder(spark, path) as folder:
        writer = _build_file_contents(texts, iter_ascii_parts).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder, choose_part_compression(spark, folder), lineSep=",\n")
        parts, last_text = list_part_files(spark, folder), ""
        while (
            parts and not last_text
        ):  # An empty gzipped part still has a nonzero file size.
            last_text = read_part(spark, parts.pop())
        head_and_tail = ("[\n", f"{last_text[:-2]}\n]") if last_text else "[]"
        head, tail = (
            write_part(spark, folder, name, text)
            for name, text in zip(("head", "tail"), head_and_tail)
        )
        join_parts(spark, folder, [head, *parts, tail], path)


def _build_file_contents(
    texts: DataFrame, build_parts: Callable[[Iterator[pa.RecordBatch]], Iterable[bytes]]
) -> DataFrame:
    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in build_parts(map(_finalize_json_batch, batches)):
            yield pa.record_batch(
                [pa.array([content], pa.binary()).view(pa.string())], ["value"]
            )

    return texts.mapInArrow(format_partition, "value string")


def _finalize_json_batch(texts: pa.RecordBatch) -> pa.RecordBatch:
    if "unusual" not in texts.schema.names:
        return texts
    fallback_json = variants.compact_all(texts["unusual"]).cast(texts["value"].type)
    return pa.record_batch({"value": pc.coalesce(fallback_json, texts["value"])})


def _split_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks by count and size, so that large payloads are indented one at a time."""
    offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    start = 0
    while start < len(texts):
        end = min(
            start + _PAYLOADS_PER_PIECE,
            int(np.searchsorted(offsets, offsets[start] + _BYTES_PER_PIECE)),
        )
        yield texts[start:end]
        start = end


def _iter_indented_parts(
    batches: Iterator[pa.RecordBatch], part_bytes: int
) -> Iterator[bytes]:
    """Yield the payloads as indented array elements, in parts of roughly `part_bytes` bytes."""
    chunks, buffered_bytes = [], 0
    for texts in (batch.column(0).drop_null().cast(pa.binary()) for batch in batches):
        for payloads in _split_batch(texts):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([0, len(payloads)], payloads), b","
            )
            chunks.append(indent_elements(joined[0].as_py()))
            buffered_bytes += len(chunks[-1])
            if buffered_bytes >= part_bytes:
                yield b",\n".join(chunks)
                chunks, buffered_bytes = [], 0
    if chunks:
        yield b",\n".join(chunks)
