"""Blacklists: a folder of text files, or a database table of banned users.

A text list holds one user name per line, taken whole: no trimming, case folding or
deduplication, so an empty line lists the empty name.  A table holds
``(black_id, black_name)`` rows; only its non-null names block visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_list_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Every line of the text files under ``path`` as ``blackName``.

    The folder is listed when this is called; call it again (for example inside
    ``foreachBatch``) to see files added since.
    """
    return (spark.read.option("recursiveFileLookup", str(recursive).lower())
            .text(path).select(F.col("value").alias("blackName")))


def read_list_table(spark: SparkSession, url: str, table: str, **properties: str) -> DataFrame:
    """The banned-user table of a database, through JDBC, as ``(black_id, black_name)``.

    ``properties`` carries ``user``, ``password``, ``driver`` and the like.  The read is
    not cached, so a stream that joins with it sees rows added while it runs.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load()


def list_names(table: DataFrame, name_col: str = "black_name") -> DataFrame:
    """The names a blacklist table blocks, as ``blackName``: its non-null names."""
    return table.where(F.col(name_col).isNotNull()).select(F.col(name_col).alias("blackName"))


def table_rows(table: DataFrame) -> DataFrame:
    """The ``(black_id, black_name)`` rows of a blacklist table."""
    return table.select("black_id", "black_name")


class BanTable:
    """A blacklist table that jobs read afresh and append bans to.

    ``ParquetBanTable`` keeps it as a Parquet folder; ``JdbcBanTable`` as a database table.
    Jobs see rows as ``(black_id int, black_name string)``; the stored columns may have other names.
    """

    def read(self, spark: SparkSession) -> DataFrame:
        raise NotImplementedError

    def append(self, rows: DataFrame) -> None:
        raise NotImplementedError


class ParquetBanTable(BanTable):
    def __init__(self, path: str, id_column: str = "black_id", name_column: str = "black_name"):
        self.path, self.columns = path, (id_column, name_column)

    def read(self, spark: SparkSession) -> DataFrame:
        stored = spark.read.schema("{} int, {} string".format(*self.columns)).parquet(self.path)
        return stored.toDF("black_id", "black_name")

    def append(self, rows: DataFrame) -> None:
        rows.select("black_id", "black_name").toDF(*self.columns).write.mode("append").parquet(self.path)


class JdbcBanTable(BanTable):
    """A database table through Spark's JDBC source and writer.

    Inserts go through the JDBC writer in batches, from at most ``write_partitions``
    connections.
    """

    def __init__(self, url: str, table: str, write_partitions: int = 4, id_column: str = "black_id",
                 name_column: str = "black_name", **properties: str):
        self.url, self.table, self.write_partitions, self.properties = url, table, write_partitions, properties
        self.columns = (id_column, name_column)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_list_table(spark, self.url, self.table, **self.properties).select(*self.columns).toDF("black_id", "black_name")

    def append(self, rows: DataFrame) -> None:
        (rows.select("black_id", "black_name").toDF(*self.columns).coalesce(self.write_partitions)
         .write.mode("append").jdbc(self.url, self.table, properties=self.properties))


def ban_table(table: "BanTable | str") -> BanTable:
    """A ``BanTable``; a plain string names a Parquet folder."""
    return ParquetBanTable(table) if isinstance(table, str) else table
