"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.session import run_folder


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Each round hangs all larger neighbours of a node on its smallest neighbour, then does
    the same among the smaller ones.  The rounds needed grow with the logarithm of the
    longest chain.  Each round's links are written to the shared folder, so a lost
    executor costs one round at most.  Links are never gathered by node: only the smallest
    neighbour is, which combines before the shuffle, so a hub does not fill a task.
    """
    folder = run_folder(spark, "components")
    stars = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        stars.write.parquet(path)
        stars = spark.read.parquet(path)
        size = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before, turn = size, turn + 1
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        stars = hung.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                           F.col("m").alias("v")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(stars.select(F.col("v"), F.col("v")).distinct())
