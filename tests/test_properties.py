"""Laws that hold for any input, checked on generated data."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickguard.operators import attention, blacklist, rates
from tests.helpers import at, names, visits

# Composed and decomposed forms of the same accented name are different names.
NAMES = st.sampled_from(["ann", "Ann", "bo", "bo ", "", "cy", "\u00e9", "e\u0301"])
VISITS = st.lists(st.tuples(st.integers(0, 5), NAMES, st.integers(0, 200)), min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None)


@SETTINGS
@given(rows=VISITS, listed=st.lists(NAMES, max_size=5))
def test_exclusion_is_flag_then_null_filter(spark, rows, listed):
    v, n = visits(spark, rows), names(spark, listed)
    excluded = sorted(r.line_no for r in blacklist.exclude_blacklisted(v, n).collect())
    flagged = blacklist.flag_blacklisted(v, n).where(F.col("blackName").isNull())
    assert excluded == sorted(r.line_no for r in flagged.collect())
    assert excluded == sorted(i for i, (_, name, _) in enumerate(rows) if name not in set(listed))


@SETTINGS
@given(rows=VISITS, seconds=st.sampled_from([5, 30, 60]))
def test_window_counts_add_up(spark, rows, seconds):
    counts = rates.visit_counts(visits(spark, rows), window=f"{seconds} seconds")
    total = counts.agg(F.sum("count")).first()[0] or 0
    assert total == len(rows)
    expected = defaultdict(int)
    for uid, name, sec in rows:
        expected[(sec // seconds * seconds, uid, name)] += 1
    got = {(int(r.s), r.id, r.name): r["count"]
           for r in counts.withColumn("s", F.unix_seconds("window_start") - int(at(0).timestamp())).collect()}
    assert got == dict(expected)


EVENTS = st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["g1", "g2", "g3"]),
                            st.integers(-50, 500), st.integers(0, 600)), min_size=1, max_size=30)


@SETTINGS
@given(rows=EVENTS)
def test_last_total_is_the_sum_of_scores(spark, rows):
    data = [(b, g, r / 10.0, at(t)) for b, g, r, t in rows]
    scored = spark.createDataFrame(data, "batch long, goodID string, rank double, times timestamp")
    hist = attention.attention_history(scored, "batch").collect()
    last = {}
    for r in sorted(hist, key=lambda r: r.batch):
        last[r.goodID] = r
    for g, row in last.items():
        assert row.total == pytest.approx(sum(r / 10.0 for b, gg, r, t in rows if gg == g), abs=1e-9)
        first_batch = min(b for b, gg, _, _ in rows if gg == g)
        first_time = min(t for b, gg, _, t in rows if gg == g and b == first_batch)
        got = spark.createDataFrame([(row.times,)], "t timestamp").select(F.unix_seconds("t")).first()[0]
        assert got == int(at(first_time).timestamp())
