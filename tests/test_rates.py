"""Bursts and late visits that fixed windows miss."""

from pyspark.sql import functions as F

from clickguard.operators import rates
from tests.helpers import at, visits


def test_burst_over_a_window_boundary_is_found(spark):
    rows = [(1, "ann", s) for s in [25] * 6 + [35] * 6]           # 12 in ten seconds, 6 in each window
    rows += [(2, "bo", s) for s in range(10)]                     # all in one window
    rows += [(3, "cy", s) for s in [0] * 5 + [30] * 5]            # exactly 30 seconds apart
    got = rates.split_bursts(visits(spark, rows)).withColumn("first_start", F.unix_seconds("first_start")).collect()
    assert [tuple(r) for r in got] == [(1, "ann", 12, int(at(25).timestamp()))]


def test_offender_with_late_visits_is_missed(spark):
    rows = [(1, "ann", s, 20) for s in range(6)] + [(1, "ann", 10 + s, 200) for s in range(4)]
    rows += [(2, "bo", s, 20) for s in range(10)] + [(2, "bo", 11, 200)]          # found in time
    rows += [(3, "cy", s, 20) for s in range(5)] + [(3, "cy", s, 70) for s in range(5)]  # second batch, still open
    rows += [(4, "di", 70, 70)]                                   # moves the watermark to 40 seconds
    received = spark.createDataFrame([(i, n, at(s), at(r)) for i, n, s, r in rows],
                                     "id int, name string, timestamp timestamp, received timestamp")
    got = rates.missed_offenders(rates.arrival_counts(received)).collect()
    assert [(r.name, r["count"], r.late) for r in got] == [("ann", 10, 4)]
    assert rates.missed_offenders(rates.arrival_counts(received.where("false"))).count() == 0
