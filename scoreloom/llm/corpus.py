"""Corpus column helpers for operators, and table readers for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import files
from scoreloom.frames import column


def select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        F.coalesce(column(text_column), F.lit("")).alias("text"),
    )


def compute_version_hash(text: Column) -> Column:
    """Hash the text to distinguish rows with null or duplicate ids."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def select_versioned_texts(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select `doc_id`, the `version` hash and `text`."""
    return select_texts(docs, id_column, text_column).select(
        "doc_id", compute_version_hash(F.col("text")).alias("version"), "text"
    )


def join_on_doc_version(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id` (null-safe) and `version`. A shuffle hash join streams the text side without sorting it."""
    renamed_df = results_df.withColumnsRenamed(
        {"doc_id": "_doc_id", "version": "_version"}
    ).hint("shuffle_hash")
    return docs.join(
        renamed_df, F.expr("doc_id <=> _doc_id AND version = _version"), how
    ).drop("_doc_id", "_version")


def wrap_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select `doc_id`, `version` and unmodified `text`, nesting other columns in `rest` to avoid name collisions."""
    return docs.select(
        column(id_column).cast("long").alias("doc_id"),
        compute_version_hash(column(text_column)).alias("version"),
        column(text_column).alias("text"),
        F.struct(*(column(name) for name in docs.columns if name != text_column)).alias(
            "rest"
        ),
    )


def unwrap_rows(
    wrapped_df: DataFrame, columns: Sequence[str], text_column: str
) -> DataFrame:
    """Restore the original columns after `wrap_rows`, keeping any changes to `text`."""
    return wrapped_df.select(
        *(
            (F.col("text") if name == text_column else F.col("rest")[name]).alias(name)
            for name in columns
        )
    )


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the id string modulo `num_folds`. A null id is treated as an empty string."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % num_folds


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(files.resolve_path(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, which has at least `doc_id` and `text`."""
    return read_table(spark, data_dir, "documents")
