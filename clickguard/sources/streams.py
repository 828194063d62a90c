"""Streaming sources.

The jobs consume two kinds of input: text lines stamped on arrival (``value, timestamp``)
and records of a message topic (``key, value`` bytes plus topic coordinates).  Production
deployments read them from Kafka or from a folder of text files; a folder of Parquet
files with the same columns replays recorded input, one or more files per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the Parquet table ``name`` of ``folder`` as a stream.

    The table may be one file or a folder of part files.  Files are picked up in order of
    modification time; new ones that appear later are read by later micro-batches.
    """
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The stream source lists a single file only if its path is a pattern; this one matches the table alone.
    return reader.parquet(table_path(folder, name).removesuffix("t") + "[t]")


def line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None,
                **options: str) -> DataFrame:
    """Text lines as ``(value, timestamp)``, stamped with the processing time on arrival.

    ``fmt="text"`` watches a folder of text files; ``fmt="socket"`` reads a line server
    (``host``, ``port``), which runs on the driver only and suits demos; ``fmt="kafka"``
    takes ``kafka.bootstrap.servers`` and ``subscribe`` and uses the record timestamp.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "socket":
        reader = reader.option("includeTimestamp", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        return df.select(F.col("value").cast("string").alias("value"), "timestamp")
    if fmt == "socket":
        return df
    return df.select("value", F.current_timestamp().alias("timestamp"))


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Records of ``topic`` with Kafka's columns (key, value, topic, partition, offset, ...)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
