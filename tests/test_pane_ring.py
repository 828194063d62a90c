"""Windows from rings of panes against sums over all events of each window; the events are made up for the tests."""

import random
from types import SimpleNamespace

import pandas as pd
import pytest

from clickguard.streaming.pane_ring import combine_panes, pane_ring


def run(batches, length=5, memory=60):
    """The latest row of each window, and the state, after some batches of ``pane, rank`` of one product."""
    state, latest = SimpleNamespace(exists=False, get=None), {}
    state.update = lambda value: vars(state).update(exists=True, get=value)
    for batch in batches:
        rows = pd.DataFrame({"goodID": "a", "pane": [p for p, _ in batch], "rank": [r for _, r in batch]})
        chunks = combine_panes(iter([rows[:3], rows[3:]]))
        for out in pane_ring(length, memory)(("a",), chunks, state):
            latest |= {r.first: (r.avg, r.sum) for r in out.itertuples(index=False)}
    return latest, state


def brute_force(events, length=5):
    found = {}
    for first in {p - k for p, _ in events for k in range(length)}:
        ranks = [r for p, r in events if first <= p < first + length]
        found[first] = sum(ranks) / len(ranks), sum(ranks)
    return found


@pytest.mark.parametrize("size", [1, 7, 400])
def test_windows_match_sums_over_all_events(size):
    draw = random.Random(2)
    events = [(i // 2 - draw.randrange(40), draw.uniform(-3, 9)) for i in range(400)]
    got, state = run([events[i:i + size] for i in range(0, 400, size)])
    want = brute_force(events)
    assert got.keys() == want.keys()
    for first, pair in want.items():
        assert got[first] == pytest.approx(pair, abs=1e-9)
    assert len(state.get[0]) <= 60 + 5 - 1


def test_events_older_than_the_ring_change_nothing():
    kept, _ = run([[(100, 1.0)], [(40, 5.0), (41, 2.0)]])
    assert kept == {**brute_force([(100, 1.0)]), **brute_force([(41, 2.0)])}
    assert run([[(100, 1.0)], [(40, 5.0)]])[0] == brute_force([(100, 1.0)])


def test_products_of_one_group_keep_their_own_windows():
    draw = random.Random(5)
    events = [(draw.choice("abc"), i // 3 - draw.randrange(9), draw.uniform(-3, 9)) for i in range(300)]
    state, latest, calls = SimpleNamespace(exists=False, get=None), {}, 0
    state.update = lambda value: vars(state).update(exists=True, get=value)
    for i in range(0, 300, 100):
        rows = pd.DataFrame(events[i:i + 100], columns=["goodID", "pane", "rank"])
        for out in pane_ring(5, 60)((7,), combine_panes(iter([rows])), state):
            latest |= {(r.goodID, r.first): (r.avg, r.sum) for r in out.itertuples(index=False)}
            calls += 1
    want = {(g, first): pair for g in "abc" for first, pair in brute_force([e[1:] for e in events if e[0] == g]).items()}
    assert calls == 3 and latest.keys() == want.keys()
    for window, pair in want.items():
        assert latest[window] == pytest.approx(pair, abs=1e-9)
