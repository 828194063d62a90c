"""What the Python workers of these operators need from a session."""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickguard.session import ship_package

ROWS_PER_BATCH = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers, and keep their batches small.

    Whole documents are long: Spark's default of 10,000 rows a batch would hold tens of
    megabytes of text, several times over, in every worker.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
