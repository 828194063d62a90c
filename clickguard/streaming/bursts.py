"""Alerts for users who make many visits within a short span, wherever the span starts.

State holds the times of each user's visits until the alert, after which only the alert is left.  Visits
are taken in the order in which they were received, so the result doesn't depend on how the stream is cut into batches.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd

VISITS = "id int, name string, at long, received long"
ALERTS = "id int, name string, raised long"
ALERT_STATE = "ids array<int>, names array<string>, times array<array<long>>, raised array<long>"


def completes_burst(times: list[int], at: int, threshold: int, span: int) -> bool:
    """Add a visit to the sorted times; whether ``threshold`` of them now lie within less than ``span``, this one included."""
    insort(times, at)
    place = bisect_left(times, at)
    firsts = range(max(0, place - threshold + 1), min(place, len(times) - threshold) + 1)
    return any(times[i + threshold - 1] - times[i] < span for i in firsts)


def until_alert(threshold: int, span: int):
    """For ``mapInPandas``: drop what a user's visits in one Arrow batch add after they complete a burst by themselves.

    The alert comes no later than that, so the dropped visits can't matter.  A busy user
    thus reaches its state task with few visits, however many it made.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("received", kind="stable").reset_index(drop=True)
            times: dict = {}
            kept = np.zeros(len(batch), bool)
            for i, user in enumerate(zip(batch["id"], batch["name"], batch["at"])):
                held = times.setdefault(user[:2], [])
                if held is not None:
                    kept[i] = True
                    if completes_burst(held, user[2], threshold, span):
                        times[user[:2]] = None
            yield batch[kept]

    return keep


def burst_alerts(threshold: int, span: int, memory: int | None = None):
    """The state function for ``applyInPandasWithState`` over groups of users: one row for each user whose burst is complete.

    With ``memory``, visits more than this before the user's latest one are forgotten.
    """
    def alert(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        users = {(user, name): (list(times), raised) for user, name, times, raised in zip(*state.get)} if state.exists else {}
        visits, alerts, seen = pd.concat(list(chunks)).sort_values("received", kind="stable"), [], set()
        for user, name, at, received in zip(*(visits[c].tolist() for c in ("id", "name", "at", "received"))):
            times, raised = users.setdefault((user, name), ([], None))
            if raised is None:
                seen.add((user, name))
                if completes_burst(times, at, threshold, span):
                    users[user, name] = [], received
                    alerts.append((user, name, received))
        if memory is not None:
            for user in seen:
                times, raised = users[user]
                users[user] = times[bisect_left(times, times[-1] - memory):] if times else times, raised
        state.update(tuple(map(list, zip(*((*user, *rest) for user, rest in users.items())))))
        yield pd.DataFrame(alerts, columns=["id", "name", "raised"]).astype({"id": "int32", "name": object, "raised": "int64"})

    return alert
