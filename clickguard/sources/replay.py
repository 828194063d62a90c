"""Replay of recorded rows in order of arrival, as a stream whose micro-batches are known steps.

Lateness, bans and expiry depend on what had arrived before, so a replay must not hand over
everything at once.  The rows are laid down once, divided by step; then each step's folder is moved
under the stream's source in turn, and the running queries process it before the next one follows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

#: A file is read by few tasks, so a long step is divided into files of so many rows.
ROWS_PER_FILE = 200_000


def replay_in_steps(rows: DataFrame, step: Column, path: str,
                    start: Callable[[DataFrame], StreamingQuery | list[StreamingQuery]]) -> None:
    """Run the queries that ``start`` makes of a stream of ``rows``, one micro-batch for each value of ``step``.

    ``step`` is a whole number, for example the minute in which a row was received; rows without one come first.
    ``start`` gets the stream and returns started queries, those that feed others first.  They are stopped at the end.
    ``path`` is a new folder on storage that moves folders at once, such as HDFS.  A step may hold many files.
    """
    spark = rows.sparkSession
    staged, feed = f"{path}/staged", f"{path}/feed"
    numbered = rows.withColumn("step", step.cast("long"))
    numbered.repartitionByRange("step", *rows.columns[:1]).write.option("maxRecordsPerFile", ROWS_PER_FILE) \
        .partitionBy("step").parquet(staged)
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(staged).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(hadoop.Path(feed))
    found = [s.getPath().getName() for s in files.listStatus(hadoop.Path(staged)) if s.isDirectory()]
    numbers = {name: name.removeprefix("step=") for name in found}
    order = sorted(found, key=lambda name: int(numbers[name]) if numbers[name].lstrip("-").isdigit() else -(1 << 63))
    queries = start(spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(feed))
    queries = queries if isinstance(queries, list) else [queries]
    try:
        for name in order:
            if not files.rename(hadoop.Path(f"{staged}/{name}"), hadoop.Path(f"{feed}/{numbers[name]}")):
                raise OSError(f"could not move step {name} of {staged}")
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
