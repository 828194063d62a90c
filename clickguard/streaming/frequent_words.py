"""The most frequent words of an endless stream, in state of fixed size.

Words are dealt by hash to a fixed number of groups.  Each group keeps at most ``places`` counters.  When
new words need room, the count that fills the last place is taken from all counters, and those at zero leave.
A count is then too low by at most what was taken in all, which is under the group's occurrences divided by ``places``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd

PARTIAL_COUNTS = "part int, word string, n long"
SUMMARY_STATE = "words array<string>, counts array<long>, taken long, seen long"
SUMMARY_ROWS = "part int, word string, count long, seen long"


def combine_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For ``mapInPandas``: one row per word of each Arrow batch, so a frequent word never fills a task."""
    for batch in batches:
        yield batch.groupby(["part", "word"], sort=False).size().rename("n").reset_index()


def fold(counts: Counter, places: int) -> int:
    """Shrink the counters to ``places`` by taking the same from each; returns what was taken."""
    if len(counts) <= places:
        return 0
    least = sorted(counts.values(), reverse=True)[places]
    for word, n in list(counts.items()):
        if n <= least:
            del counts[word]
        else:
            counts[word] = n - least
    return least


def frequent_words(places: int, share: float):
    """The state function for ``groupBy("part").applyInPandasWithState``.

    Emits the group's words that may have at least ``share`` of its occurrences, with their highest possible
    counts, and a row without a word; all carry ``seen``, the group's occurrences so far.
    """
    def summarize(key: tuple, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        words, held, taken, seen = state.get if state.exists else ([], [], 0, 0)
        counts = Counter(dict(zip(words, held)))
        for chunk in chunks:
            for word, n in zip(chunk["word"].tolist(), chunk["n"].tolist()):
                counts[word] += n
                seen += n
            taken += fold(counts, places)
        state.update((list(counts), list(counts.values()), int(taken), int(seen)))
        found = {w: n + taken for w, n in counts.items() if n + taken >= share * seen}
        yield pd.DataFrame({"part": key[0], "word": [*found, None], "count": [*found.values(), 0], "seen": seen})

    return summarize
