"""Bursts, late visits, frequent words and timers on streams, cut into batches in different ways; all rows are made up for the tests."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickguard.operators import blacklist, parsing, rates, words
from clickguard.session import ship_package
from clickguard.sources.replay import replay_in_steps
from clickguard.streaming import jobs
from clickguard.streaming.bursts import burst_alerts, completes_burst
from clickguard.streaming.frequent_words import fold
from tests.helpers import at, names, table

FEED = "value string, timestamp timestamp, received timestamp"


def minute(cut=1):
    return F.floor(F.unix_seconds("received") / (60 * cut))


@pytest.fixture(scope="module")
def feed(spark):
    """Seven minutes of visits of 12 users: bursts in time, bursts that come minutes late, and one that a window boundary splits."""
    rng, rows = random.Random(6), []
    for second in range(420):
        rows.append((f"{rng.randrange(12)} u", second, second + 1))
    for user, start, delay in ((20, 30, 1), (21, 60, 200), (22, 95, 70), (23, 200, 1), (24, 200, 150), (25, 55, 1)):
        rows += [(f"{user} burst", start + i, start + i + delay) for i in range(12)]
    rows += [("30 listed", 100 + i, 101 + i) for i in range(20)] + [("bad line here", 5, 6)]
    return spark.createDataFrame([(v, at(t), at(r)) for v, t, r in rows], FEED)


def test_late_offenders_are_those_the_stream_misses(spark, scratch, feed):
    listed = names(spark, ["listed"])
    replay_in_steps(feed, minute(), f"{scratch}/in", lambda lines: jobs.offenders_stream(lines, listed, f"{scratch}/out", f"{scratch}/ckpt"))
    streamed = {(r.window_start, r.id) for r in spark.read.parquet(f"{scratch}/out").collect()}
    visits = blacklist.exclude_blacklisted(parsing.parse_visits(feed), listed)
    missed = {(r.window_start, r.id) for r in rates.missed_offenders(rates.arrival_counts(visits)).collect()}
    every = {(r.window_start, r.id) for r in rates.offenders(visits).collect()}
    assert missed and streamed and not missed & streamed
    closed = {w for w in every if w[0] < at(330).replace(tzinfo=None)}
    assert {w for w in every if w in closed} == {w for w in missed | streamed if w in closed}


def alerts_by_hand(rows):
    """Every user's visits in order of receipt; the first after which some ten lie within 30 seconds."""
    seen, raised = {}, {}
    for user, when, received in sorted(rows, key=lambda r: r[2]):
        times = sorted(seen.setdefault(user, []) + [when])
        seen[user] = times
        if user not in raised and any(b - a < 30 for a, b in zip(times, times[9:])):
            raised[user] = received
    return raised


@pytest.mark.parametrize("steps", [1, 3])
def test_alerts_after_restarts(spark, scratch, feed, steps):
    ship_package(spark)
    listed = names(spark, ["listed"])
    for turn in range(steps):  # each turn is a new query on the same checkpoint
        part = feed.where(F.pmod(F.lit(turn) - F.floor((F.unix_seconds("received") - int(at(0).timestamp())) * steps / 440), F.lit(steps)) == 0)
        part.coalesce(1).write.parquet(f"{scratch}/in/{turn}")
        lines = spark.readStream.schema(FEED).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        jobs.alert_bursts(lines, listed, f"{scratch}/out", f"{scratch}/ckpt", trigger={"availableNow": True}).awaitTermination()
    got = {(r.id, r.name): r.s for r in spark.read.parquet(f"{scratch}/out").withColumn("s", F.unix_seconds("raised") - int(at(0).timestamp())).collect()}
    visits = parsing.parse_visits(feed).where("name != 'listed'").collect()
    start = at(0).replace(tzinfo=None)
    rows = [((r.id, r.name), (r.timestamp - start).total_seconds(), (r.received - start).total_seconds()) for r in visits]
    assert got == alerts_by_hand(rows) and len(got) >= 6


def test_burst_edges():
    times = []
    assert not any(completes_burst(times, t, 3, 30) for t in (0, 30, 59, 100))
    assert completes_burst(times, 31, 3, 30) and not completes_burst([0, 1], 30, 3, 30)


def test_counters_lose_no_more_than_they_state():
    rng, counts, taken = random.Random(1), Counter(), 0
    true = Counter()
    for _ in range(200):
        new = Counter(rng.choices(range(500), [1 / (i + 1) for i in range(500)], k=50))
        true += new
        counts.update(new)
        taken += fold(counts, 20)
        assert len(counts) <= 20
    assert taken <= true.total() / 21 and all(true[w] - taken <= counts[w] <= true[w] for w in true)


def test_users_of_one_group_raise_their_own_alerts():
    state, got = SimpleNamespace(exists=False, get=None), []
    state.update = lambda value: vars(state).update(exists=True, get=value)
    for start in (0, 2, 4):
        rows = [(user, "u", start * gap + i * gap, start + i) for i in range(2) for user, gap in ((1, 5), (2, 20))]
        visits = pd.DataFrame(rows, columns=["id", "name", "at", "received"])
        got += [tuple(r) for out in burst_alerts(3, 30)((9,), iter([visits]), state) for r in out.itertuples(index=False)]
    assert got == [(1, "u", 2)]


def test_archive_reads_only_the_days_of_a_batch(spark, scratch):
    """The events, and the damage to the first day's files, are made up for the test."""
    schema = "partition int, offset long, timestamp timestamp, key binary, value binary"
    for turn in range(2):
        events = [f"a::1::2::0::0::{(turn + 1) * 86_400_000}".encode()] * 2 + [b"made up"]
        rows = [(0, 3 * turn + i, at(turn * 86400 + i), None, value) for i, value in enumerate(events)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{turn}")
        records = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        jobs.archive_products(records, f"{scratch}/out", f"{scratch}/bad", f"{scratch}/ckpt", {"availableNow": True}).awaitTermination()
        if not turn:
            for file in Path(scratch, "out/epoch=0/event_day=1970-01-02").glob("*.parquet"):
                file.with_name(f".{file.name}.crc").unlink()
                file.write_bytes(b"damaged")
    assert [r.offset for r in spark.read.schema(jobs.ARCHIVE).parquet(f"{scratch}/out/epoch=1").collect()] == [3]
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/bad").collect()) == [2, 5]
