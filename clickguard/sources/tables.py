"""Batch reads of the service's Parquet tables.

Each table lives in a folder as ``<name>.parquet``.  Callers select the columns they use,
so the scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
