"""From raw documents to token ids for training.

Each stage takes the session, the documents its predecessor kept, and the folder of tables.
It returns documents with the same columns; the last one returns token ids.  ``run`` writes
each result to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontamination, language_id, near_duplicates, personal_data, piece_codec
from clickguard.llm.queries import piece_model
from clickguard.llm.workers import prepare_workers
from clickguard.session import run_folder
from clickguard.sources import read_table


def _row_key() -> Column:
    """Tells documents apart where an id is missing or belongs to several texts."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language the model rejects: no letters, or no language clearly ahead."""
    prepare_workers(spark)
    model = language_id.fit_language_model(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    return language_id.identify_languages(docs, model).where("not rejected").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; one without an id only if none has any.

    Different texts under one id, or without an id, are documents of their own.
    """
    prepare_workers(spark)
    keyed = docs.withColumn("_key", _row_key())
    classes = near_duplicates.duplicate_classes(spark, keyed, "_key")
    first = keyed.select("_key", "doc_id").join(classes.distinct(), "_key").groupBy("class_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")).select("first._key")
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    prepare_workers(spark)
    keyed = docs.withColumn("_key", _row_key())
    leaks = decontamination.find_leaks(spark, keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    masked = personal_data.mask_personal_data(spark, docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with an end id."""
    prepare_workers(spark)
    encoded = piece_codec.encode_texts(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the token ids of the documents that remain."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
