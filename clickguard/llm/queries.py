"""Named queries of ``(spark, folder)`` over the documents, vectors, pages and dialogues of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import (
    chat_perspectives,
    decontamination,
    language_id,
    lm_scores,
    near_duplicates,
    personal_data,
    piece_codec,
    token_alignment,
    token_counts,
    toxicity,
    vector_search,
    whitening,
)
from clickguard.llm.workers import prepare_workers
from clickguard.sources import read_table


def piece_model() -> str:
    """The sentencepiece model of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_model() -> str:
    """The byte-level model of the tokenizers library in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether these exceed 4096."""
    prepare_workers(spark)
    return token_counts.count_tokens(read_table(spark, folder, "documents"), piece_model())


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number and digest of its token ids, and the digest of the text decoded from them."""
    prepare_workers(spark)
    return piece_codec.round_trip_digests(read_table(spark, folder, "documents"), piece_model())


def id_remainder(parts: int):
    """A document's part of ``parts``, by a checksum of its id; fixes which rows a model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of those with a known one."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents")
    known = docs.where(id_remainder(3) != 1).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    model = language_id.fit_language_model(known)
    rows = docs.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "text")
    return language_id.identify_languages(rows, model).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_remainder(5) != 0).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity_model(labels, docs.select(F.col("doc_id").alias("id"), "text"))
    rows = docs.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "text")
    return toxicity.score_toxicity(rows, model).drop("text")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    prepare_workers(spark)
    return near_duplicates.duplicate_classes(spark, read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and the words that differ."""
    prepare_workers(spark)
    return decontamination.find_leaks(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the personal data found: counts by kind, a digest of the spans of fixed form, and all spans."""
    found = personal_data.find_personal_data(spark, read_table(spark, folder, "documents"))
    counts = [personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.span_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is a multiple of 100."""
    prepare_workers(spark)
    return vector_search.nearest_vectors(spark, read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as seen by each of its speakers, with masks over what that speaker said."""
    return chat_perspectives.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Per document how the tokens of two tokenizers line up, and how common their links are in all documents."""
    prepare_workers(spark)
    return token_alignment.alignment_digests(spark, read_table(spark, folder, "documents"), byte_model(), piece_model())


def document_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under word counts and a language model, learned from nine tenths of them."""
    prepare_workers(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", (id_remainder(10) == 0).alias("held_out"), "text")
    return lm_scores.score_texts(spark, docs, docs.where("held_out is distinct from true")).drop("text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding whitened by the covariance of all of them, a row for each of the first 32 components."""
    prepare_workers(spark)
    return whitening.whiten(spark, read_table(spark, folder, "embeddings"))
