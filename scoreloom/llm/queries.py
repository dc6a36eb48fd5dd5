"""Predefined jobs that apply each operator to a whole corpus.

Each takes a session and a folder of Parquet tables: `documents` (doc_id, text, lang), `labels` (doc_id, quality) and
`embeddings` (vec_id, embedding, label). Vocabularies are loaded from `tokenizer_dir`, by default `TOKENIZER_DIR`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.byte_bpe import ByteBpe
from scoreloom.llm.corpus import assign_fold, read_documents, read_table
from scoreloom.llm.embedding_dedup import CosineRangeJoin
from scoreloom.llm.language_model import train_language_model
from scoreloom.llm.line_dedup import LineIndex
from scoreloom.llm.near_dedup import ChosenPathJoin
from scoreloom.llm.packing import tokenize_and_chunk, pack_chunks
from scoreloom.llm.phrases import PhraseMiner
from scoreloom.llm.quality import QualityModel, learn_from_labels
from scoreloom.llm.quality_rules import QualityRules
from scoreloom.llm.substring_dedup import PassageDedup
from scoreloom.llm.token_files import read_token_files, write_token_files
from scoreloom.llm.tokenizing import tokenizer_file
from scoreloom.session import new_output_path

SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
COMMON_LINE_DOCUMENTS = 10
PHRASES_PER_LANGUAGE = 2000


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality. One fifth are `held_out`, with their labels reserved for model evaluation."""
    docs = read_documents(spark, folder)
    score = train_quality_model(spark, folder, docs).score(F.col("text"))
    scored_docs = docs.select(
        "doc_id", _has_held_out_label().alias("held_out"), score.alias("score")
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(
    spark: SparkSession, folder: str, docs: DataFrame
) -> QualityModel:
    """Train on the folder's labelled documents that are not held out, and calibrate the threshold on all of `docs`."""
    model = learn_from_labels(
        read_documents(spark, folder), _read_training_labels(spark, folder)
    )
    return model.cut_at_quantile(docs, QUALITY_THRESHOLD)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document on its length, repetition and share of content lines."""
    docs = read_documents(spark, folder)
    return (
        QualityRules().trained(docs, _read_training_labels(spark, folder)).report(docs)
    )


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top collocations among phrases of two to five words that occur at least 100 times."""
    return PhraseMiner().best(read_documents(spark, folder), PHRASES_PER_LANGUAGE)


def score_by_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds. The remaining fold is `held_out`."""
    docs = read_documents(spark, folder)
    held_out = assign_fold("doc_id", 7) == 2
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and report a digest of each document's remaining text."""
    docs = read_documents(spark, folder)
    report = LineIndex.empty(spark, COMMON_LINE_DOCUMENTS).insert(docs).report(docs)
    return report.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    return ChosenPathJoin(shingle_words=4).cluster(read_documents(spark, folder))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return PassageDedup().report(read_documents(spark, folder))


def group_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that share a label and are linked by a cosine similarity of at least 0.93."""
    return CosineRangeJoin(threshold=0.93).cluster(
        read_table(spark, folder, "embeddings"), label_column="label"
    )


def export_token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to report each document's offset and checksum."""
    output = output or new_output_path(spark, "tokens")
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_documents(spark, folder), tokenizer, output, end_id=2)
    return read_token_files(spark, output).select(
        "doc_id", "start", _token_count(), F.crc32("ids").alias("ids_crc32")
    )


def verify_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and report digests of the token ids and the decoded text for verification."""
    tokenizer = ByteBpe(
        spark, tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return tokenizer.round_trip(read_documents(spark, folder)).select(
        "doc_id",
        _token_count(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def pack_corpus(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the whole corpus into as few training sequences as possible."""
    return packing_layout(read_documents(spark, folder), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each chunk of `docs`, with a checksum in place of its token ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer, capacity=SEQUENCE_TOKENS, end_id=1)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _token_count() -> Column:
    return F.expr("octet_length(ids) DIV 4 AS n_tokens")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~_has_held_out_label())


def _has_held_out_label() -> Column:
    return assign_fold("doc_id", 5) == 0
