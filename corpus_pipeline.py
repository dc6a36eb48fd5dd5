"""Corpus pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory described in
`scoreloom.llm.queries`. All stages except the last preserve the input columns. Every stage handles empty
tables, null ids, duplicate rows and texts of any length that fits in worker memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.frames import materialize
from scoreloom.llm.corpus import read_documents
from scoreloom.llm.line_dedup import LineIndex
from scoreloom.llm.near_dedup import ChosenPathJoin
from scoreloom.llm.queries import (
    COMMON_LINE_DOCUMENTS,
    packing_layout,
    train_quality_model,
)
from scoreloom.llm.scratch import ScratchDirectory
from scoreloom.llm.substring_dedup import PassageDedup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by a quality model trained on the `labels` table.

    Null text is treated as empty, and identical texts get the same prediction.
    """
    return train_quality_model(spark, sf_dir, docs).keep_good(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents, counting duplicate rows once.

    No rows are dropped, and null and empty texts are unchanged.
    """
    return _update_char_counts(
        LineIndex.empty(spark, COMMON_LINE_DOCUMENTS).insert(docs).remove(docs)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity (threshold 0.8) and keep the smallest id per cluster.

    Null ids sort last, and duplicate rows are reduced to one. Texts with no words never match, so all are kept.
    """
    return ChosenPathJoin().drop_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words from all but the first document containing them. Null ids sort last.

    No rows are dropped, and null and empty texts are unchanged.
    """
    return _update_char_counts(PassageDedup().remove(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 4096 tokens.

    Each row is chunked separately. Null or empty text produces one chunk containing only the end token.
    """
    return packing_layout(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Each intermediate output is deleted once the next is written, so at most two exist at a time.
    """
    docs, (*cleaning_stages, (_, final_stage)) = read_documents(spark, sf_dir), STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in cleaning_stages:
            docs, previous_docs = scratch.keep(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.nvl(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
