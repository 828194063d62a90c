"""Per-product attention state for ``applyInPandasWithState``.

For each product and micro-batch the tracker emits ``(nowData, total, goodID, times)``:
the batch's summed score, the running total since the state was created, and the
earliest event time of the product's first batch, kept unchanged afterwards even when
earlier events arrive later.

Expiry policies (processing time):

* ``"first_batch"`` sets a deadline only when the state is created, and clears it when the
  product is seen in a later batch, which then keeps its state for good; one seen in a
  single batch expires ``timeout`` after it.
* ``"lifetime"`` keeps a deadline of first sight plus ``timeout`` and re-arms to it on
  it; at the deadline the state is dropped and the running total restarts.
* ``"none"`` never expires state.

An expired product emits ``(0.0, 0.0, goodID, null)`` and loses its state.  Rows are
combined per product before the shuffle (``combine_batches``), so a hot product reaches its
state with few rows.  A key of the state is a group of products, which times out at the
earliest deadline among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

OUTPUT_SCHEMA = "nowData double, total double, goodID string, times long"
PARTIAL_SCHEMA = "goodID string, rank double, times long"
STATE_SCHEMA = "goodIDs array<string>, totals array<double>, times array<long>, deadlines array<long>"
MINUTE_OUTPUT_SCHEMA = "minute long, nowData double, total double, goodID string, times long"
MINUTE_STATE_SCHEMA = "goodIDs array<string>, totals array<double>, times array<long>, starts array<long>, kept array<boolean>"
EXPIRY_POLICIES = ("first_batch", "lifetime", "none")


def combine_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine for ``mapInPandas``: per Arrow batch, one row per product with the
    summed rank and the earliest time.

    Streaming queries allow no aggregation before the state operator, so this stateless
    step stands in for partial aggregation (per product and minute, if rows have one): a product with a large share of the events
    reaches its state task as about one row per input batch instead of one per event.
    """
    for pdf in batches:
        if len(pdf):
            keys = [c for c in pdf.columns if c not in ("rank", "times")]
            yield (pdf.groupby(keys, sort=False)
                   .agg(rank=("rank", "sum"), times=("times", "min"))
                   .reset_index()[[*keys, "rank", "times"]])


def minute_tracker(timeout: int):
    """A state function whose batches are minutes of broker time, so that a replay gives what the live run gave.

    Follows the ``"first_batch"`` policy: a product with no events in the ``timeout`` minutes after
    its first one starts anew; one seen again in time is kept for good.  Minutes must arrive
    in order; one split over two micro-batches gives a row for each part.  The key is a product, or a group of
    products if rows have a ``goodID``.
    """

    def track(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks))
        if "goodID" not in rows:
            rows = rows.assign(goodID=key[0])
        rows = rows.groupby(["goodID", "minute"]).agg(rank=("rank", "sum"), times=("times", "min")).reset_index()
        held = {good: rest for good, *rest in zip(*state.get)} if state.exists else {}
        out = []
        for good, minute, now, seen in zip(*(rows[c].tolist() for c in ("goodID", "minute", "rank", "times"))):
            total, times, start, kept = held.get(good, (0.0, None, None, False))
            if start is None or (not kept and minute > start + timeout):
                total, times, start = 0.0, seen, minute
            held[good] = total, times, start, kept = total + now, times, start, kept or minute > start
            out.append((minute, now, total, good, times))
        state.update(tuple(map(list, zip(*((good, *rest) for good, rest in held.items())))))
        yield pd.DataFrame(out, columns=["minute", "nowData", "total", "goodID", "times"])

    return track


def tracker(timeout_ms: int, expiry: str = "first_batch"):
    """The state function for ``applyInPandasWithState`` over groups of products."""
    if expiry not in EXPIRY_POLICIES:
        raise ValueError(f"expiry must be one of {EXPIRY_POLICIES}")

    def track(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        held = {good: tuple(rest) for good, *rest in zip(*state.get)} if state.exists else {}
        now_ms, out = state.getCurrentProcessingTimeMs(), []
        if not state.hasTimedOut:
            rows = pd.concat(list(chunks)).groupby("goodID").agg(rank=("rank", "sum"), times=("times", "min")).reset_index()
            for good, now, first in zip(*(rows[c].tolist() for c in ("goodID", "rank", "times"))):
                total, times, deadline = held.get(good, (0.0, None, None))
                if good not in held or (expiry == "lifetime" and now_ms >= deadline):
                    total, times, deadline = 0.0, first, None if expiry == "none" else now_ms + timeout_ms
                elif expiry == "first_batch":
                    deadline = None
                held[good] = total + now, times, deadline
                out.append((now, total + now, good, times))
        for good in [good for good, (_, _, deadline) in held.items() if deadline is not None and deadline <= now_ms]:
            del held[good]
            out.append((0.0, 0.0, good, None))
        if held:
            state.update(tuple(map(list, zip(*((good, *rest) for good, rest in held.items())))))
        else:
            state.remove()
        deadlines = [deadline for _, _, deadline in held.values() if deadline is not None]
        if deadlines:
            state.setTimeoutDuration(max(min(deadlines) - now_ms, 1))
        yield pd.DataFrame(out, columns=["nowData", "total", "goodID", "times"]).astype(
            {"nowData": float, "total": float, "goodID": object, "times": "Int64"})

    return track
