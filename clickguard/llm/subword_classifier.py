"""A text classifier on averaged embeddings of hashed subwords, trained in numpy.

A text is the bag of the byte n-grams of its words.  Each n-gram is hashed to a row of an
embedding table, the rows are averaged over the whole text, and a linear softmax gives the
class probabilities.  Misspelt and unseen words share most n-grams with known ones, so
they share their vectors too.

Embeddings and softmax are trained together by stochastic gradient descent on a bounded
sample.  For prediction they collapse into one table of class scores per n-gram, so a text
of any length costs one pass over its bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 16
#: Bytes per n-gram; a word's n-grams include the space on either side of it.
SIZES = (2, 3, 4)
#: An averaged vector is short where few n-grams matter, so it is stretched before the softmax.
STRETCH = 128.0
BLOCK = 1 << 20

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def letters(text: str) -> bytes:
    """A text's words in lower case, single spaces around them; digits and signs separate words."""
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


def _rows(data: np.ndarray) -> list[np.ndarray]:
    """Table rows of all n-grams of a byte array, one array per n-gram size."""
    mixed, out = data.astype(np.uint32), []
    for size in range(2, max(SIZES) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) + data[size - 1:]
        if size in SIZES:
            hashed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
            out.append(hashed >> np.uint32(32 - BITS))
    return out


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram rows of a text and the share of the text's n-grams in each."""
    data = np.frombuffer(letters(text), np.uint8)
    counts = np.zeros(1 << BITS, np.int64)
    if len(data) >= max(SIZES):
        counts += sum(np.bincount(r, minlength=1 << BITS) for r in _rows(data))
    rows = np.flatnonzero(counts)
    return rows.astype(np.int32), (counts[rows] / max(1, counts.sum())).astype(np.float32)


@dataclass
class SubwordClassifier:
    labels: list
    scores: np.ndarray  # one row of class scores per n-gram row
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Class scores of a whole text, read in blocks that overlap by less than one n-gram."""
        data = np.frombuffer(letters(text), np.uint8)
        total, seen = np.zeros(len(self.bias)), 0
        for start in range(0, len(data), BLOCK):
            for size, rows in zip(SIZES, _rows(data[start:start + BLOCK + max(SIZES) - 1])):
                rows = rows[:BLOCK]
                total += [column[rows].sum(dtype=np.float64) for column in self.scores.T]
                seen += len(rows)
        return (total * (STRETCH / max(1, seen)) + self.bias) / self.temperature

    def probabilities(self, texts) -> np.ndarray:
        """One row of class probabilities per text."""
        return softmax(np.array([self.logits(t) for t in texts]).reshape(-1, len(self.bias)))


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def train(texts, targets, labels: list, weights_of=None, dimensions: int = 4, epochs: int = 6,
          rate: float = 0.3, batch: int = 32, held_back: float = 0.1, seed: int = 7) -> SubwordClassifier:
    """Fit embeddings and softmax; a held-back share of the sample sets the temperature.

    ``targets`` holds each text's position in ``labels``.  ``weights_of`` gives each text's
    weight, where a class was sampled more thinly than the others.  Step sizes are scaled per weight
    by the gradients seen so far, so rare n-grams learn as fast as common ones.  Without texts
    the model has no labels.
    """
    if not len(texts):
        return SubwordClassifier([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    draw = np.random.default_rng(seed)
    bags, targets = [bag(t) for t in texts], np.asarray(targets)
    order = draw.permutation(len(bags))
    kept = order[int(held_back * len(order)):]
    vectors = (draw.standard_normal((1 << BITS, dimensions)) * 0.05).astype(np.float32)
    weights = (draw.standard_normal((dimensions, len(labels))) * 0.5).astype(np.float32)
    worth = np.ones(len(bags)) if weights_of is None else np.asarray(weights_of, float) / np.mean(weights_of)
    bias = np.log(np.bincount(targets, worth, len(labels)) + 1.0)
    bias -= bias.mean()
    seen_v, seen_w, seen_b = np.full_like(vectors, 1e-6), np.full_like(weights, 1e-6), np.full_like(bias, 1e-6)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        draw.shuffle(kept)
        for start in range(0, len(kept), batch):
            chosen = kept[start:start + batch]
            rows = np.concatenate([bags[i][0] for i in chosen])
            share = np.concatenate([bags[i][1] for i in chosen]) * STRETCH
            owner = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
            mean = np.stack([np.bincount(owner, share * vectors[rows, d], len(chosen)) for d in range(dimensions)], 1)
            slope = softmax(mean @ weights + bias)
            slope[np.arange(len(chosen)), targets[chosen]] -= 1
            slope *= worth[chosen][:, None] / len(chosen)
            pull = slope @ weights.T
            to_weights, to_bias = mean.T @ slope, slope.sum(axis=0)
            for d in range(dimensions):
                change = np.bincount(rows, share * pull[owner, d], 1 << BITS)
                seen_v[:, d] += change ** 2
                vectors[:, d] -= step * 0.2 * change / np.sqrt(seen_v[:, d])
            seen_w += to_weights ** 2
            weights -= (step * to_weights / np.sqrt(seen_w)).astype(np.float32)
            seen_b += to_bias ** 2
            bias -= step * to_bias / np.sqrt(seen_b)
    model = SubwordClassifier(labels, (vectors @ weights).astype(np.float32), bias)
    back = order[:int(held_back * len(order))]
    if len(back):
        logits = np.array([STRETCH * (bags[i][1][:, None] * model.scores[bags[i][0]]).sum(axis=0) + bias for i in back])
        options = np.geomspace(0.25, 8, 26)
        losses = [-(worth[back] * np.log(softmax(logits / t)[np.arange(len(back)), targets[back]] + 1e-12)).sum() for t in options]
        model.temperature = float(options[int(np.argmin(losses))])
    return model


def sample_per_class(labels: DataFrame, texts: DataFrame, per_class: dict | int, most_chars: int = 200_000,
                     most_classes: int = 1000):
    """About ``per_class`` texts of each class as a pandas table of ``text, label, weight``.

    ``labels`` has ``id, label`` and ``texts`` has ``id, text``.  Ids are taken by a hash, so a
    rerun takes the same ones; a class with fewer rows is taken whole.  As ``per_class`` bounds
    how many are taken, they can be sent to every task that reads texts.  Null labels, and null,
    empty and over ``most_chars`` long texts are left out.  ``weight`` is the number of rows of
    the class that a sampled row stands for.  Over ``most_classes`` distinct labels are an error,
    as the table of scores has a column for each.
    """
    labels = labels.where(F.col("label").isNotNull())
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().limit(most_classes + 1).collect()}
    if len(counts) > most_classes:
        raise ValueError(f"over {most_classes} distinct labels; raise the bound on classes or merge labels")
    want = {k: per_class if isinstance(per_class, int) else per_class.get(k, 0) for k in counts}
    share = {k: min(1.0, want[k] / n) for k, n in counts.items() if want[k]}
    kept: Column = F.lit(0.0)
    for label, fraction in share.items():
        kept = F.when(F.col("label") == F.lit(label), F.lit(fraction)).otherwise(kept)
    chosen = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < kept * (1 << 20))
    sample = texts.where(F.length("text").between(1, most_chars)).join(F.broadcast(chosen), "id").select("text", "label").toPandas()
    sample["weight"] = sample["label"].map(lambda k: 1 / share[k])
    return sample
