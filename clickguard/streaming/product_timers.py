"""Attention state per product that expires by a timer, on the clock of the topic.

The state's batches are minutes of broker time, and so is the timer's clock: the latest record of
earlier batches, valid or not.  An idle product expires when other records move that clock, or at the end
of the stream, without a record of its own.  The state can be read from the checkpoint once the job has stopped.
A key of the state is a group of products, whose timer is set to the earliest deadline among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TIMED_STATE = "goodIDs array<string>, nows array<double>, totals array<double>, times array<long>, minutes array<long>, kept array<boolean>"
TIMED_INPUT = "goodID string, minute long, rank double, times long, clock long"
TIMED_OUTPUT = "goodID string, minute long, nowData double, total double, times long"
MINUTE_MS = 60_000


def combine_minutes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: per Arrow batch a row for each product and minute, and one without a product for the clock.

    Invalid records have no rank; they only move the clock, which is the latest ``clock`` of the batch.
    """
    for batch in batches:
        if len(batch):
            summed = batch.dropna(subset=["rank"]).groupby(["goodID", "minute"], sort=False) \
                .agg(rank=("rank", "sum"), times=("times", "min")).reset_index()
            tick = pd.DataFrame({"goodID": [None], "minute": [0], "rank": [0.0], "times": [0]})
            rows = pd.concat([summed, tick]) if len(summed) else tick
            yield rows.assign(clock=batch["clock"].max())[["goodID", "minute", "rank", "times", "clock"]]


def timed_attention(timeout: int):
    """The state function for ``applyInPandasWithState`` over groups of products, with an event-time timeout.

    A product's state starts with its first minute and expires ``timeout`` minutes later unless the product is seen
    again by then; in that case it is kept for good.  Minutes must arrive in order, each in one batch.
    """

    def track(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        clock, columns = state.getCurrentWatermarkMs(), ["goodID", "now", "total", "times", "minute", "kept"]
        rows = pd.DataFrame(dict(zip(columns, state.get if state.exists else [[]] * 6))).assign(new=False)
        if not state.hasTimedOut:
            seen = pd.concat(list(chunks)).dropna(subset=["goodID"]).groupby(["goodID", "minute"]) \
                .agg(now=("rank", "sum"), times=("times", "min")).reset_index()
            seen = seen.assign(total=seen["now"], kept=False, new=True)
            rows = pd.concat([rows, seen]) if len(rows) else seen
        # The state so far comes first, as if it were one minute; each minute of a product that is not kept starts a new state.
        rows = rows.sort_values(["goodID", "new", "minute"], ignore_index=True)
        again = rows["goodID"].eq(rows["goodID"].shift())
        rows["kept"] = (rows["kept"].astype(bool) | (again & (rows["minute"].diff() <= timeout))).groupby(rows["goodID"]).cummax()
        states = rows.groupby((~rows["kept"] | ~again).cumsum())
        rows["total"], rows["times"] = states["total"].cumsum(), states["times"].transform("first")
        held = rows.drop_duplicates("goodID", keep="last")
        expired = ~held["kept"] & ((held["minute"] + timeout) * MINUTE_MS <= clock)
        gone, held = held[expired], held[~expired]
        if len(held):
            state.update(tuple(held[c].tolist() for c in columns))
        elif state.exists:
            state.remove()
        waiting = held.loc[~held["kept"], "minute"]
        if len(waiting):
            # A timeout is due once the clock has passed it, a deadline as soon as the clock reaches it.
            state.setTimeoutTimestamp((int(waiting.min()) + timeout) * MINUTE_MS - 1)
        for part in (rows[rows["new"]], gone.assign(minute=gone["minute"] + timeout, now=0.0, total=0.0, times=None)):
            if len(part):
                yield part[["goodID", "minute", "now", "total", "times"]].rename(columns={"now": "nowData"}).astype({"times": "Int64"})

    return track


def saved_attention(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``goodID, nowData, total, times`` of every product that a stopped job still tracks, from its checkpoint, which stays as it is."""
    groups = spark.read.format("statestore").load(checkpoint).select("value.groupState.*")
    products = groups.selectExpr("inline(arrays_zip(goodIDs, nows, totals, times))")
    return products.selectExpr("goodIDs AS goodID", "nows AS nowData", "totals AS total", "timestamp_micros(times) AS times")
