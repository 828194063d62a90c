"""Passages of evaluation benchmarks inside documents, found up to small edits.

**Embedding.** A random walk over a sequence of words repeats or moves on at each step, as a
random function of the step and the word there decides.  Two sequences that differ by few
edits soon fall into step again, so their walks agree in most places: edit distance becomes
Hamming distance.

**Candidates.** For each of ``REPETITIONS`` walks, ``SAMPLED`` places of the walk are hashed
to a key.  A window of a document is a candidate for an item of its size if they share a key.
With a share ``h`` of places differing, an item is missed with the chance
``(1 - (1 - h)^SAMPLED)^REPETITIONS``.  Windows start at every word, except where too few
three-word runs of any item lie ahead: each edit destroys three runs at most, so such a
window cannot be within the allowed edits of an item.

**Verification.** The edit distance in words between the item and the best-fitting stretch of
text around the window, computed exactly.

An item may differ by a fifth of its words, fewer for short ones.  Items under five words
say too little to prove a leak and are left out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm.word_arrays import mix, runs, word_hashes

RUN = 3
LEAST_WORDS = 5
SAMPLED = 4
REPETITIONS = 16
#: Items per pass over the documents; a larger benchmark is searched in several passes.
ITEMS_PER_PASS = 20_000
_END = np.uint64(0x5851F42D4C957F2D)
_WALKS = np.random.default_rng(5).integers(1, 1 << 63, REPETITIONS, dtype=np.uint64) | np.uint64(1)


def allowed_edits(words):
    """Edits within which a stretch of text counts as an item of so many words."""
    return np.minimum(words // 5, (words - RUN) // 4)


def window_size(words: np.ndarray) -> np.ndarray:
    """The window length for an item: the largest step of a coarse scale that it fills."""
    scale = np.unique(np.round(LEAST_WORDS * 1.15 ** np.arange(80)).astype(int))
    return scale[np.searchsorted(scale, words, side="right") - 1]


def walk_keys(words: np.ndarray, starts: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Keys of the windows at ``starts``, for each window size one column per repetition.

    Windows of all sizes share their walks, and the shorter ones sample earlier places.  Word
    ``w`` moves the walk on at step ``s`` if bit ``s`` of its hash is set.  ``words`` must go
    on for 1.5 times the largest size after the last start.
    """
    places = {size: np.random.default_rng(size).integers(0, size + size // 2, (REPETITIONS, SAMPLED)) for size in sizes}
    out = {size: np.empty((len(starts), REPETITIONS), np.uint64) for size in sizes}
    for r, walk in enumerate(_WALKS):
        sampled = {step for p in places.values() for step in p[r].tolist()}
        moves, at, visited = mix(words * walk), starts.copy(), {}
        for step in range(max(sampled) + 1):
            if step % 64 == 63:
                moves = mix(moves + walk)
            if step in sampled:
                visited[step] = words[at]
            at += ((moves[at] >> np.uint64(step % 64)) & np.uint64(1)).view(np.int64)
        for size, p in places.items():
            key = np.full(len(starts), np.uint64(size))
            for step in p[r].tolist():
                key = mix(key * walk + visited[step])
            out[size][:, r] = key
    return out


def fitting_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Edits between the item and the stretch of ``text`` that fits it best, and where that ends."""
    along = np.arange(len(text) + 1)
    row, new = np.zeros(len(text) + 1, np.int64), np.empty(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new[0] = i
        np.minimum(row[1:] + 1, row[:-1] + (text != word), out=new[1:])
        row = np.minimum.accumulate(new - along) + along
    return int(row.min()), int(row.argmin())


def _stretches(hits: list[tuple[int, int]], near: int):
    """``item, first start, last start`` for each row of starts of an item that lie within ``near`` words."""
    first = 0
    for i in range(1, len(hits) + 1):
        if i == len(hits) or hits[i][0] != hits[first][0] or hits[i][1] - hits[i - 1][1] > near:
            yield hits[first][0], hits[first][1], hits[i - 1][1]
            first = i


@dataclass
class ItemIndex:
    """A bounded set of benchmark items, ready to be matched against texts."""

    ids: list
    items: list[np.ndarray]

    def __post_init__(self):
        lengths = np.array([len(w) for w in self.items])
        self.sizes = window_size(lengths)
        self.edits = allowed_edits(lengths)
        self.needed = int(max(1, (lengths - RUN + 1 - RUN * self.edits).min()))
        self.reach = int((lengths + self.edits).max())
        self.runs = item_runs = np.unique(np.concatenate([runs(w, RUN) for w in self.items]))
        self.bits = int(32 * len(item_runs)).bit_length()
        self.has_run = np.zeros(1 << self.bits, bool)
        self.has_run[item_runs >> np.uint64(64 - self.bits)] = True
        self.keys = {}
        for size in np.unique(self.sizes).tolist():
            of = np.flatnonzero(self.sizes == size)
            keys = np.concatenate([walk_keys(np.r_[self.items[i], np.full(2 * size, _END)], np.zeros(1, int), [size])[size]
                                   for i in of])
            order = np.argsort(keys, axis=None)
            self.keys[size] = keys.ravel()[order], of[order // REPETITIONS]

    def window_starts(self, words: np.ndarray) -> np.ndarray:
        """Starts of windows with enough runs of words that some item has."""
        own = runs(words, RUN)
        found = self.has_run[own >> np.uint64(64 - self.bits)]
        hits = np.flatnonzero(found)
        found[hits] = self.runs[np.minimum(np.searchsorted(self.runs, own[hits]), len(self.runs) - 1)] == own[hits]
        if found.sum() < self.needed:
            return np.zeros(0, int)
        ahead = np.r_[0, np.cumsum(found)]
        starts = np.arange(len(found))
        return starts[ahead[np.minimum(starts + self.reach, len(found))] - ahead[starts] >= self.needed]

    def leaks(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
        """``text, item, first word, edits`` of every item found in the texts, once per text."""
        starts = [self.window_starts(w) for w in texts]
        chosen = [t for t, s in enumerate(starts) if len(s)]
        if not chosen:
            return []
        # The texts with windows are laid end to end, with gaps no item can match across.
        gap = np.full(2 * self.reach, _END)
        begins = np.cumsum([0, *[len(texts[t]) + len(gap) for t in chosen]])
        words = np.concatenate([x for t in chosen for x in (texts[t], gap)])
        starts = np.concatenate([starts[t] + b for t, b in zip(chosen, begins)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        found_keys = walk_keys(words, starts, list(self.keys))
        for size, (keys, of) in self.keys.items():
            found = found_keys[size]
            low, high = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
            at, r = np.nonzero(high > low)
            hits = {(int(i), int(starts[w])) for w, first, last in zip(at, low[at, r], high[at, r]) for i in of[first:last]}
            for item, begin, end in _stretches(sorted(hits), size):
                place = int(np.searchsorted(begins, begin, side="right")) - 1
                target, slack = self.items[item], int(self.edits[item])
                floor = max(int(begins[place]), begin - slack)
                edits, stop = fitting_distance(target, words[floor:end + len(target) + slack])
                if edits <= slack:
                    found_at = (edits, max(0, floor + stop - len(target) - int(begins[place])))
                    best[place, item] = min(best.get((place, item), found_at), found_at)
        return [(chosen[p], i, start, edits) for (p, i), (edits, start) in best.items()]


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """``doc_id, item_id, word, edits``: every benchmark item in a document, where and how closely it matches.

    ``benchmark`` has ``item_id, text``.  It is read in passes of about ``ITEMS_PER_PASS`` items,
    each matched against all documents.  Null and empty texts on either side match nothing;
    a repeated item or document gives a row for each.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    passes = 1 + items.count() // ITEMS_PER_PASS
    texts = docs.where(F.length(text_column) > 0).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, word int, edits int"
    found = spark.createDataFrame([], schema)
    for part in range(passes):
        rows = [(r.item_id, word_hashes(r.text)) for r in
                items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == part).collect()]
        rows = [r for r in rows if len(r[1]) >= LEAST_WORDS]
        if rows:
            found = found.union(texts.mapInPandas(_matcher(*map(list, zip(*rows))), schema))
    return found.withColumnRenamed("id", id_column)


def _matcher(ids: list, items: list[np.ndarray]):
    def match(batches):
        index = ItemIndex(ids, items)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                leaks = index.leaks([word_hashes(t) for t in part["text"]])
                yield pd.DataFrame({"id": part["id"].iloc[[x[0] for x in leaks]].to_numpy(),
                                    "item_id": [ids[x[1]] for x in leaks],
                                    "word": [x[2] for x in leaks], "edits": [x[3] for x in leaks]})

    return match
