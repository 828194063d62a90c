from pyspark.sql import functions as F

from clickguard.operators import parsing, words
from tests.helpers import at


def test_window_and_running_counts(spark):
    rows = [(0, "a,b,,", at(0)), (1, "a,,b", at(4)), (2, ",a", at(5)), (3, ",,", at(6)), (4, "", at(7))]
    lines = spark.createDataFrame(rows, "line_no long, value string, timestamp timestamp")
    tokens = parsing.tokenize(lines)
    windowed = words.word_counts(tokens, window="5 seconds")
    windowed = windowed.withColumn("sec", F.unix_seconds("window_start") - int(at(0).timestamp()))
    got = sorted((r.sec, r.word, r["count"]) for r in windowed.collect())
    assert got == [(0, "", 1), (0, "a", 2), (0, "b", 2), (5, "", 2), (5, "a", 1)]
    running = {r.word: r["count"] for r in words.word_counts(tokens).collect()}
    assert running == {"a": 3, "b": 2, "": 3}
    assert sum(running.values()) == tokens.count()
