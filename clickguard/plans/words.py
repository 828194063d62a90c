"""Word queries over the table ``word_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators import parsing, words
from clickguard.plans.sql import WORDS_SQL, bucket_sql
from clickguard.sources.tables import read_table


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """``line_no, position, word, timestamp`` for every word of every line."""
    lines = read_table(spark, folder, "word_lines").select("line_no", "value", "timestamp")
    return parsing.tokenize(lines)


TOKENIZE_WORDS_SQL = WORDS_SQL


def running_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``word, count`` over all lines."""
    lines = read_table(spark, folder, "word_lines").select("value")
    return words.word_counts(parsing.tokenize(lines))


RUNNING_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({WORDS_SQL}) GROUP BY word"


def windowed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, word, count`` per 5-second window."""
    lines = read_table(spark, folder, "word_lines").select("value", "timestamp")
    return words.word_counts(parsing.tokenize(lines), window=words.DEFAULT_WINDOW)


WINDOWED_WORD_COUNTS_SQL = f"""
SELECT {bucket_sql('"timestamp"', 5)} AS window_start,
       {bucket_sql('"timestamp"', 5)} + INTERVAL 5 SECOND AS window_end,
       word, count(*)::BIGINT AS count
FROM ({WORDS_SQL}) GROUP BY ALL
"""
