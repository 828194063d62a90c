"""Word counts, over all time or per tumbling window of line time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_WINDOW = "5 seconds"


def word_counts(words: DataFrame, window: str | None = None, time_col: str = "timestamp",
                flat: bool = True) -> DataFrame:
    """``word, count``; with ``window``, per tumbling window as well.

    ``flat=False`` keeps the window as a struct, which streaming aggregations need for
    watermark eviction.
    """
    if window is None:
        return words.groupBy("word").count()
    counted = words.groupBy(F.window(time_col, window).alias("window"), "word").count()
    if not flat:
        return counted
    return counted.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "word", "count")


def frequent(summary: DataFrame, share: float = 0.001) -> DataFrame:
    """``word, count`` of the words that may have at least ``share`` of all occurrences, from a summary's parts.

    A part's rows carry its occurrences in ``seen``; one without a word is there for these alone.
    """
    seen = summary.where("word is null").agg(F.sum("seen").alias("all_seen"))
    return summary.where("word is not null").join(F.broadcast(seen)).where(F.col("count") >= share * F.col("all_seen")).select("word", "count")
