"""Sliding windows over product scores from a ring of short sums, or panes, in keyed state.

Spark's sliding ``window`` copies each event to every window that holds it, and keeps each window for good.
Here an event is added once, to the sum of its pane, and a window is the sum of the panes in it.
Panes older than the ring are forgotten, so a product's state has a fixed size however long the stream runs.
A key of the state is a group of products, whose windows are computed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

PANES = "goodID string, pane long, sum double, n long"
RING_STATE = "goodIDs array<string>, panes array<long>, sums array<double>, counts array<long>"
WINDOW_ROWS = "goodID string, first long, avg double, sum double"


def combine_panes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: a row per product and pane of each Arrow batch, so a hot product reaches its state with few rows."""
    for batch in batches:
        if len(batch):
            yield batch.groupby(["goodID", "pane"], sort=False)["rank"].agg(["sum", "count"]).reset_index() \
                .rename(columns={"count": "n"})[["goodID", "pane", "sum", "n"]]


def pane_ring(length: int, memory: int):
    """The state function for ``applyInPandasWithState`` over groups of products: the windows that new events change.

    A window has ``length`` panes and moves on by one.  An event counts if its pane is less than ``memory`` panes before the
    product's latest one of earlier batches; an older one is dropped, since its windows are no longer whole.
    """
    def update(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        goods, panes, sums, counts = state.get if state.exists else ([], [], [], [])
        held = pd.DataFrame({"goodID": np.array(goods, object), "pane": np.array(panes, np.int64), "sum": np.array(sums, float),
                             "n": np.array(counts, np.int64), "new": 0})
        new = pd.concat(list(chunks))[["goodID", "pane", "sum", "n"]].assign(new=1)
        if len(held):
            new = new[~(new["pane"] <= new["goodID"].map(held.groupby("goodID")["pane"].max()) - memory)]
        if not len(new):
            return
        held = (pd.concat([held, new]) if len(held) else new).groupby(["goodID", "pane"])[["sum", "n", "new"]].sum().reset_index()
        # Each product has a stretch of whole numbers, one for each pane, with room for the windows at both ends.
        product, names = pd.factorize(held["goodID"])
        base, width = held["pane"].min() - length, held["pane"].max() - held["pane"].min() + 2 * length + 1
        places = product * width + (held["pane"].to_numpy() - base)
        firsts = np.unique(places[held["new"] > 0][:, None] - np.arange(length))
        values, windows = held[["sum", "n"]].to_numpy(float), np.zeros((len(firsts), 2))
        for k in range(length):
            at = np.minimum(np.searchsorted(places, firsts + k), len(places) - 1)
            windows += np.where((places[at] == firsts + k)[:, None], values[at], 0)
        # The oldest event still to come changes windows that reach back by up to a window's length.
        held = held[held["pane"] > held.groupby("goodID")["pane"].transform("max") - memory - length + 1]
        state.update(tuple(held[c].tolist() for c in ("goodID", "pane", "sum", "n")))
        yield pd.DataFrame({"goodID": np.asarray(names)[firsts // width], "first": firsts % width + base,
                            "avg": windows[:, 0] / windows[:, 1], "sum": windows[:, 0]})

    return update
