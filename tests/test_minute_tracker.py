"""Published tracker states against a plain loop over the minutes of each product."""

import json
from itertools import groupby
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickguard.operators import attention
from clickguard.plans import attention as tables
from clickguard.plans import streams
from clickguard.streaming.product_timers import timed_attention
from clickguard.streaming.state import minute_tracker, tracker
from tests.conftest import data_folder


def test_messages_match_a_loop_over_minutes(spark):
    folder = data_folder("0.001")
    scored = tables.scored_events(spark, folder, keep=("timestamp",)).withColumn("minute", F.floor(F.unix_seconds("timestamp") / 60))
    per_minute = attention.batch_summary(scored, "minute").orderBy("goodID", "minute").collect()
    want = {}
    for good, rows in groupby(per_minute, key=lambda r: r.goodID):
        start, total, kept = None, 0.0, False
        for r in rows:
            if start is None or (not kept and r.minute - start > 5):
                start, total = r.minute, 0.0
            total, kept = total + r.nowData, kept or r.minute != start
            want[good, r.minute] = total, r.nowData
    sent = streams.attention_tracker_publish_job(spark, folder)
    assert sent.columns == ["batch_start", "key", "value"]
    rows = sent.select((F.unix_seconds("batch_start") / 60).cast("long").alias("minute"), "value").collect()
    got = {(m["key"], r.minute): (float(m["avg"]), float(m["now"])) for r in rows for m in [json.loads(r.value)]}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for k, pair in want.items():
        assert got[k] == pytest.approx(pair, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("minutes, totals", [([0, 5, 50], [1, 2, 3]), ([0, 6, 7, 90], [1, 1, 2, 3])])
def test_state_restarts_only_without_events_in_time(minutes, totals):
    state = SimpleNamespace(exists=False, get=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    got = []
    for minute in minutes:                            # one micro-batch each
        rows = pd.DataFrame({"minute": [minute], "rank": [1.0], "times": [pd.Timestamp("2024-01-01")]})
        got += [t for out in minute_tracker(5)(("a",), iter([rows]), state) for t in out["total"]]
    assert got == totals


def test_products_of_one_group_keep_their_own_states():
    """Products and minutes are made up for the test."""
    state = SimpleNamespace(exists=False, get=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    got = []
    for minutes in ({"a": 0, "b": 0}, {"a": 5, "b": 6}, {"a": 50, "b": 90}):
        rows = pd.DataFrame({"goodID": list(minutes), "minute": list(minutes.values()), "rank": 1.0, "times": 7})
        got += [(r.goodID, r.total) for out in minute_tracker(5)((3,), iter([rows]), state) for r in out.itertuples()]
    assert got == [("a", 1), ("b", 1), ("a", 2), ("b", 1), ("a", 3), ("b", 1)]


def test_one_call_tracks_and_expires_many_products():
    """Products are made up for the test; the clock is in milliseconds."""
    state = SimpleNamespace(exists=False, get=None, hasTimedOut=False, waits=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    state.remove = lambda: vars(state).update(exists=False, get=None)
    state.setTimeoutDuration = lambda wait: vars(state).update(waits=wait)
    got = []
    for clock, goods in ((0, "ab"), (400, "bc"), (1000, "b"), (1400, "")):
        state.getCurrentProcessingTimeMs, state.hasTimedOut = lambda clock=clock: clock, not goods
        rows = pd.DataFrame({"goodID": list(goods), "rank": 1.0, "times": 7})
        got.append([(r.goodID, r.total) for out in tracker(1000)((3,), iter([rows]), state) for r in out.itertuples()])
    assert got == [[("a", 1), ("b", 1)], [("b", 2), ("c", 1)], [("b", 3), ("a", 0)], [("c", 0)]]
    assert state.get[0] == ["b"] and state.waits == 400


def test_one_call_times_many_products():
    """Products and minutes are made up for the test; each step has the minutes of its products and the clock of the step before."""
    state = SimpleNamespace(exists=False, get=None, waits=None)
    state.update = lambda value: vars(state).update(exists=True, get=value)
    state.remove = lambda: vars(state).update(exists=False, get=None)
    state.setTimeoutTimestamp = lambda at: vars(state).update(waits=at)
    got = []
    steps = [([("a", 0), ("b", 0), ("c", 0), ("c", 9), (None, 0)], 0), ([("a", 10), ("a", 15), ("d", 12)], 9), ([("a", 90)], 16), ([], 17)]
    for seen, clock in steps:
        state.getCurrentWatermarkMs, state.hasTimedOut = lambda clock=clock: clock * 60_000, not seen
        rows = pd.DataFrame({"goodID": [g for g, _ in seen], "minute": [m for _, m in seen], "rank": 1.0, "times": [m for _, m in seen]})
        got.append([tuple(r)[:4] for out in timed_attention(5)((3,), iter([rows]), state) for r in out.itertuples(index=False)])
    assert got == [[("a", 0, 1, 1), ("b", 0, 1, 1), ("c", 0, 1, 1), ("c", 9, 1, 1)],
                   [("a", 10, 1, 1), ("a", 15, 1, 2), ("d", 12, 1, 1), ("b", 5, 0, 0)],
                   [("a", 90, 1, 3), ("c", 14, 0, 0)], [("d", 17, 0, 0)]]
    assert state.get == (["a"], [1], [3], [10], [90], [True]) and state.waits == 17 * 60_000 - 1
