"""Concatenate part files written in parallel into a single file, without loading it all into memory."""

from __future__ import annotations

import gzip
import os
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate
from typing import BinaryIO

import pyarrow as pa
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

from scoreloom import files
from scoreloom.frames import create_local_df

_BUFFER_BYTES = 2**20

_PART_NAME = re.compile(r"part-(?P<task>\d+)-.*c(?P<file>\d+)(\.\w+)+")


@contextmanager
def parts_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder next to `path` for its part files, and delete it on exit.

    Raise FileExistsError if `path` is a folder.
    """
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    if fs.isDirectory(hadoop_path):
        raise FileExistsError(f"{path} is a folder, so it is not replaced by a file")
    folder = f"{fs.makeQualified(hadoop_path).getParent().toString()}/.parts-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs.delete(files.get_filesystem_and_path(spark, folder)[1], True)


def choose_part_compression(spark: SparkSession, folder: str) -> str:
    """Return the compression codec for part files.

    On a local file system, tasks copy the parts anyway, so gzip avoids writing the uncompressed text twice.
    """
    return (
        "gzip"
        if _is_local_file_system(files.get_filesystem_and_path(spark, folder)[0])
        else "none"
    )


def read_part(spark: SparkSession, part_path: str) -> str:
    """Read a small part file into a string."""
    fs, hadoop_path = files.get_filesystem_and_path(spark, part_path)
    if not _is_local_file_system(fs):
        return files.read_text(spark, part_path)
    with _open_part(hadoop_path.toUri().getPath()) as source:
        return source.read().decode()


def write_part(spark: SparkSession, folder: str, name: str, text: str) -> str:
    """Write a small part file with the same compression as the Spark-written parts, and return its path."""
    fs, hadoop_path = files.get_filesystem_and_path(spark, f"{folder}/{name}")
    if not _is_local_file_system(fs):
        files.write_text(spark, f"{folder}/{name}", text)
        return f"{folder}/{name}"
    with gzip.open(f"{hadoop_path.toUri().getPath()}.gz", "xb") as sink:
        sink.write(text.encode())
    return f"{folder}/{name}.gz"


def list_part_files(spark: SparkSession, folder: str) -> list[str]:
    """List the Spark part files in `folder` in row order, skipping zero-byte files."""
    fs, hadoop_path = files.get_filesystem_and_path(spark, folder)
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.getLen()
    )
    matches = filter(None, map(_PART_NAME.fullmatch, names))
    return [
        f"{folder}/{match[0]}"
        for match in sorted(matches, key=lambda m: (int(m["task"]), int(m["file"])))
    ]


def join_parts(
    spark: SparkSession, folder: str, parts: Sequence[str], path: str
) -> None:
    """Concatenate the files in a `parts_folder` in order, then atomically replace `path` with the result.

    On a local or mounted file system, tasks decompress each part to its offset in the output. File systems with native
    concat, such as HDFS, copy no data. All others fall back to streaming the parts through a buffer.
    """
    fs, target = files.get_filesystem_and_path(spark, path)
    sources = [files.get_filesystem_and_path(spark, part)[1] for part in parts]
    _, merged_path = files.get_filesystem_and_path(spark, f"{folder}/whole")
    is_local = _is_local_file_system(fs)
    if len(sources) == 1 and not is_local:
        merged_path = sources[0]
    elif not sources:
        fs.create(merged_path, False).close()
    elif is_local:
        _copy_parts_in_parallel(spark, fs, sources, merged_path)
    else:
        try:
            fs.concat(
                sources[0],
                _to_java_array(spark, "org.apache.hadoop.fs.Path", sources[1:]),
            )
            merged_path = sources[0]
        except UnsupportedOperationException:
            _stream(spark, fs, sources, merged_path)

    if is_local:
        os.replace(
            merged_path.toUri().getPath(), fs.makeQualified(target).toUri().getPath()
        )
    elif fs.exists(target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        options = _to_java_array(
            spark,
            "org.apache.hadoop.fs.Options$Rename",
            [hadoop.Options.Rename.OVERWRITE],
        )
        file_context.rename(merged_path, target, options)
    elif not fs.rename(merged_path, target):
        raise OSError(f"Cannot write {path}")


def _is_local_file_system(fs) -> bool:
    return fs.getUri().getScheme() == "file"


def _open_part(path: str) -> BinaryIO:
    return gzip.open(path) if path.endswith(".gz") else open(path, "rb")


def _copy_parts_in_parallel(
    spark: SparkSession, fs, sources: Sequence, merged_path
) -> None:
    target = merged_path.toUri().getPath()
    fs.getRawFileSystem().create(merged_path, False).close()

    def get_part_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_part(path) as source:
                yield pa.record_batch(
                    {"path": [path], "size": [source.seek(0, os.SEEK_END)]}
                )

    def copy_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            with _open_part(part["path"]) as source, open(target, "r+b") as sink:
                sink.seek(part["offset"])
                shutil.copyfileobj(source, sink, _BUFFER_BYTES)
        yield from ()

    paths = [source.toUri().getPath() for source in sources]
    sizes = dict(
        create_local_df(spark, zip(paths), "path string")
        .mapInArrow(get_part_sizes, "path string, size long")
        .collect()
    )
    parts_df = create_local_df(
        spark,
        zip(paths, accumulate(map(sizes.get, paths), initial=0)),
        "path string, offset long",
    )
    parts_df.mapInArrow(copy_parts, "done boolean").collect()


def _stream(spark: SparkSession, fs, sources: Sequence, merged_path) -> None:
    with closing(fs.create(merged_path, False)) as sink:
        for source in sources:
            with closing(fs.open(source)) as part:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    part, sink, _BUFFER_BYTES
                )


def _to_java_array(spark: SparkSession, class_name: str, items: Sequence):
    array = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, class_name), len(items)
    )
    for index, item in enumerate(items):
        array[index] = item
    return array
