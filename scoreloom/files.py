"""File utilities for the cluster's configured Hadoop file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_ABSOLUTE = re.compile(r"/|[A-Za-z][A-Za-z0-9+.-]*:/")


def resolve_path(root: str, name: str) -> str:
    """Resolve `name` relative to `root`. Absolute paths and URIs are returned unchanged."""
    return name if _ABSOLUTE.match(name) else f"{root.rstrip('/')}/{name}"


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of paths matching a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and directories matching a path or glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a flow definition."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise FileExistsError if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString() or '.'}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
