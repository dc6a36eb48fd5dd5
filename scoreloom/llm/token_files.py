"""Store a tokenized corpus as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains shards named `<task>-<part>.arrows` and a Parquet table, `manifest`, with one row per shard. Read in
file name order, the shards contain the token ids of all documents by ascending document id. Each row is a sequence:

- `input_ids`: a fixed-size list of 16-bit token ids, or 32-bit ids if the vocabulary requires them.
- `mask`: a fixed-size list of booleans, false for the padding at the end of a shard.
- `doc_ids`, `doc_starts`: the ids and offsets of the documents that start in the sequence. Documents never span shards.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.llm.batches import to_binary_column, iter_row_ranges, slices
from scoreloom.llm.corpus import select_texts
from scoreloom.llm.tokenizing import (
    ID_TYPE,
    TEXT_SLICE_BYTES,
    max_token_id,
    broadcast_tokenizer,
    append_end_id,
)

MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_sequences long"

_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_shard: int = 2**26,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the shards to a new `folder`, and return the manifest.

    A null or empty text produces only `end_id`. Null ids sort first, and rows with the same id are ordered by text.
    Shards get their final names only when complete, and task retries are idempotent. The manifest is written last and
    serves as the success marker. The folder may be on any file system that PyArrow supports. Empty input produces an
    empty manifest. A worker needs enough memory for several copies of the longest text and its token ids.
    """
    spark = docs.sparkSession
    if files.exists(spark, files.resolve_path(folder, "*")):
        raise FileExistsError(f"{folder} is not empty")
    folder_uri = _qualified_uri(spark, folder)
    get_encoder = broadcast_tokenizer(spark, tokenizer_path)
    id_type = (
        np.uint16
        if max(end_id, max_token_id(spark, tokenizer_path)) < 2**16
        else np.uint32
    )

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(folder_uri)
        batch_iter = slices(batches, "text", min(TEXT_SLICE_BYTES, tokens_per_shard))
        for part, first_batch in enumerate(batch_iter):
            file_name = f"{first_batch['task'][0].as_py():07d}-{part:05d}.arrows"
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as sink:
                writer = _ShardWriter(sink, id_type, sequence_length)
                for batch in itertools.chain([first_batch], batch_iter):
                    writer.add(
                        batch["doc_id"],
                        *append_end_id(*get_encoder().encode(batch["text"]), end_id),
                    )
                    if writer.n_tokens >= tokens_per_shard:
                        break
                stats = writer.close()
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.RecordBatch.from_pylist([{"file": file_name, **stats}])

    sorted_docs = (
        select_texts(docs, id_column, text_column)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", F.spark_partition_id())
    )
    sorted_docs.mapInArrow(write_shards, MANIFEST_SCHEMA).write.parquet(
        files.resolve_path(folder, "manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each shard's cumulative offsets, `first_token` and `first_sequence`."""
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(
        files.resolve_path(folder, "manifest")
    )
    return shards.select(
        "*",
        F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias(
            "first_token"
        ),
        F.coalesce(F.sum("n_sequences").over(preceding_shards), F.lit(0)).alias(
            "first_sequence"
        ),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents as `doc_id`, `start` (the global token offset, excluding padding) and binary `ids`."""
    folder_uri = _qualified_uri(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from TokenShard(f"{folder_uri}/{entry['file']}").documents(
                entry["first_token"]
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, folder)
        .repartition(n_partitions)
        .mapInArrow(read_shards, "doc_id long, start long, ids binary")
    )


class TokenShard:
    """Random-access reader for the sequences of a shard, given its absolute path or URI. Local reads are zero-copy."""

    def __init__(self, path: str):
        file_system, file_path = fs.FileSystem.from_uri(path)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(file_path)
            if is_local
            else file_system.open_input_stream(file_path)
        ) as source:
            self._sequences = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of one sequence's token ids and mask."""
        return (
            self._sequences["input_ids"][index].values.to_numpy(),
            self._sequences["mask"][index].values,
        )

    def documents(self, first_token: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield the shard's documents in batches, with start offsets shifted by `first_token`."""
        table = self._sequences
        token_ids = pc.list_flatten(table["input_ids"])
        doc_ids = pc.list_flatten(table["doc_ids"]).combine_chunks()
        doc_starts = table["doc_starts"].combine_chunks()
        sequence_starts = (
            doc_starts.value_parent_indices().to_numpy()
            * table["input_ids"].type.list_size
        )
        n_tokens = pc.sum(pc.list_flatten(table["mask"])).as_py()
        offsets = np.append(sequence_starts + doc_starts.flatten().to_numpy(), n_tokens)
        for start, end in iter_row_ranges(offsets, _TOKENS_PER_BATCH):
            bounds = offsets[start : end + 1]
            packed = to_binary_column(
                token_ids.slice(bounds[0], bounds[-1] - bounds[0])
                .to_numpy()
                .astype(ID_TYPE),
                bounds - bounds[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": bounds[:-1] + first_token,
                    "ids": packed,
                }
            )


class _ShardWriter:
    """Writes sequences as soon as they are full, buffering only the trailing partial sequence."""

    def __init__(self, sink: pa.NativeFile, id_type: type, length: int):
        self.n_documents = self.n_tokens = 0
        self._length = length
        self._ids = np.zeros(0, id_type)
        self._doc_ids = pa.array([], pa.int64())
        self._starts = np.zeros(0, np.int64)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "mask": pa.list_(pa.bool_(), length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_starts": pa.list_(pa.int32()),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._starts = np.concatenate([self._starts, offsets[:-1] + len(self._ids)])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, token_ids.astype(self._ids.dtype)])
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._write(len(self._ids) // self._length)

    def close(self) -> dict[str, int]:
        self._write(-(-len(self._ids) // self._length))
        self._stream.close()
        n_sequences = -(-self.n_tokens // self._length)
        return {
            "n_documents": self.n_documents,
            "n_tokens": self.n_tokens,
            "n_sequences": n_sequences,
        }

    def _write(self, n_sequences: int) -> None:
        if not n_sequences:
            return
        size = n_sequences * self._length
        token_ids = self._ids[:size]
        padding = (0, size - len(token_ids))
        list_offsets = np.searchsorted(
            self._starts, np.arange(n_sequences + 1) * self._length
        ).astype(np.int32)
        n_docs = int(list_offsets[-1])
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(token_ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(token_ids), bool), padding), self._length
            ),
            pa.ListArray.from_arrays(list_offsets, self._doc_ids[:n_docs]),
            pa.ListArray.from_arrays(
                list_offsets, (self._starts[:n_docs] % self._length).astype(np.int32)
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids, self._starts = (
            self._ids[size:],
            self._doc_ids[n_docs:],
            self._starts[n_docs:] - size,
        )


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = files.get_filesystem_and_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
