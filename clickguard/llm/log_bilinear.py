"""A log-bilinear language model, trained in numpy with noise-contrastive estimation.

The vector predicted for a word is the sum of its two predecessors' vectors, each through a matrix of
its place.  A word's score is its product with the word's output vector, plus a bias.  Training tells true
words from words drawn by frequency, which needs no sum over the vocabulary.

As scores are sums of one term per predecessor, the normaliser of every pair of predecessors comes from a
single product of two matrices.  After that a token costs three look-ups, and its probability is exact.

The model knows the most common words.  Each other word belongs to a class of its ending, which the
model predicts like a word; within the class it has its share of the counts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np

END = b"\n"
#: Classes of the words outside the vocabulary, by their last bytes.
CLASSES = 128
ENDING = 2


def ending_class(word: bytes) -> int:
    """The class of a word outside the vocabulary."""
    return zlib.crc32(word[-ENDING:].rjust(ENDING, b"^")) % CLASSES


def tokens_of(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and one end."""
    words = text.encode("utf-8", "replace").lower().split()
    words.append(END)
    return words


@dataclass
class BilinearModel:
    """Parameters by symbol: first the classes, then the common words in the order given."""

    words: list[bytes]
    vectors: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    places: np.ndarray  # one matrix for each of the two preceding words, nearest first
    number: dict[bytes, int] = field(default_factory=dict, repr=False)
    _tables: tuple | None = field(default=None, repr=False)

    def __post_init__(self):
        self.number = {w: CLASSES + i for i, w in enumerate(self.words)}

    def __getstate__(self):
        return {**self.__dict__, "number": None, "_tables": None}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def symbols(self, words: list[bytes]) -> np.ndarray:
        """The symbol of each word."""
        number, classes = self.number, {}
        out = np.fromiter(map(lambda w: number.get(w, -1), words), np.int32, len(words))
        for i in np.flatnonzero(out < 0).tolist():
            ending = words[i][-ENDING:]
            if ending not in classes:
                classes[ending] = ending_class(ending)
            out[i] = classes[ending]
        return out

    @property
    def end(self) -> int:
        return self.number.get(END, ending_class(END))

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each predecessor adds to each word's score, nearest first, and the normaliser of each pair of them."""
        if self._tables is None:
            near = (self.vectors @ self.places[0]) @ self.outputs.T + self.bias
            far = (self.vectors @ self.places[1]) @ self.outputs.T
            tops = near.max(axis=1, keepdims=True), far.max(axis=1, keepdims=True)
            total = np.exp(near - tops[0]) @ np.exp(far - tops[1]).T
            self._tables = near, far, np.log(np.maximum(total, 1e-37)) + tops[0] + tops[1].T
        return self._tables

    def log_probabilities(self, symbols: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each symbol after its two predecessors."""
        by_near, by_far, normaliser = self.tables()
        return (by_near[near, symbols] + by_far[far, symbols] - normaliser[near, far]).astype(np.float64)


def predecessors(symbols: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; before a text's first word stand ends."""
    near, far = np.r_[end, symbols[:-1]], np.r_[end, end, symbols[:-2]][:len(symbols)]
    near[starts], far[starts] = end, end
    second = starts + 1
    far[second[second < len(symbols)]] = end
    return near, far


def new_model(words: list[bytes], counts: np.ndarray, dimensions: int = 24, seed: int = 5) -> BilinearModel:
    """An untrained model that gives every symbol its frequency; ``counts`` has one entry per symbol."""
    draw, size = np.random.default_rng(seed), CLASSES + len(words)
    vectors, outputs = (draw.standard_normal((2, size, dimensions)) * 0.1).astype(np.float32)
    bias = np.log((counts + 0.1) / (counts + 0.1).sum()).astype(np.float32)
    places = np.stack([np.eye(dimensions), 0.5 * np.eye(dimensions)]).astype(np.float32)
    return BilinearModel(words, vectors, outputs, bias, places)


class Trainer:
    """Stochastic gradient steps on a model's own copy of the parameters.

    Each step scores a batch of true words and ``noise`` words drawn by frequency, shared by the batch, against
    all its contexts.  Step sizes shrink per parameter with the gradients seen so far.
    """

    def __init__(self, model: BilinearModel, counts: np.ndarray, noise: int = 48, rate: float = 0.1, seed: int = 11):
        self.model, self.noise, self.rate = model, noise, rate
        self.parts = [model.vectors.copy(), model.outputs.copy(), model.bias.copy(), model.places.copy()]
        self.seen = [np.full(len(p) if p.ndim == 2 else p.shape, 1e-2, np.float32) for p in self.parts]
        self.small = np.min_scalar_type(len(counts))
        chance = (counts + 0.1) / (counts + 0.1).sum()
        self.log_expected = np.log(noise * chance).astype(np.float32)
        self.reach, self.draw = np.cumsum(chance), np.random.default_rng(seed)

    def learn(self, symbols: np.ndarray, near: np.ndarray, far: np.ndarray, batch: int = 2048) -> None:
        """One pass over the given tokens."""
        for at in range(0, len(symbols), batch):
            self._step(symbols[at:at + batch], near[at:at + batch], far[at:at + batch])

    def _step(self, true: np.ndarray, near: np.ndarray, far: np.ndarray) -> None:
        vectors, outputs, bias, places = self.parts
        drawn = np.minimum(np.searchsorted(self.reach, self.draw.random(self.noise)), len(bias) - 1)
        by_near, by_far = vectors[near], vectors[far]
        expected = by_near @ places[0] + by_far @ places[1]
        target, noise = outputs[true], outputs[drawn]
        pull = 1 - _logistic((expected * target).sum(axis=1) + bias[true] - self.log_expected[true])
        push = -_logistic(expected @ noise.T + bias[drawn] - self.log_expected[drawn])
        back = pull[:, None] * target + push @ noise
        self._add(1, np.r_[true, drawn], np.concatenate([pull[:, None] * expected, push.T @ expected]))
        self._add(2, np.r_[true, drawn], np.r_[pull, push.sum(axis=0)])
        self._add(0, np.r_[near, far], np.concatenate([back @ places[0].T, back @ places[1].T]))
        change = np.stack([by_near.T @ back, by_far.T @ back])
        self.seen[3] += change ** 2
        places += 0.1 * self.rate * change / np.sqrt(self.seen[3])

    def _add(self, part: int, rows: np.ndarray, change: np.ndarray) -> None:
        """Add up the changes of each row, then take one step for it."""
        order = np.argsort(rows.astype(self.small), kind="stable")  # 16-bit numbers are sorted by counting
        rows = rows[order]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        change, rows = np.add.reduceat(change[order], first, axis=0), rows[first]
        self.seen[part][rows] += change ** 2 if change.ndim == 1 else (change ** 2).mean(axis=1)
        size = self.rate / np.sqrt(self.seen[part][rows])
        self.parts[part][rows] += change * (size if change.ndim == 1 else size[:, None])

    def resumed(self) -> Trainer:
        """A copy that goes on from here, with step sizes as they are now."""
        other = Trainer.__new__(Trainer)
        other.__dict__.update(self.__dict__, parts=[p.copy() for p in self.parts], seen=[s.copy() for s in self.seen])
        return other

    def lines(self) -> np.ndarray:
        """All parameters as one matrix: a line per symbol, then those of the two places."""
        vectors, outputs, bias, places = self.parts
        wide = np.concatenate([vectors, outputs, bias[:, None]], axis=1)
        return np.concatenate([wide, np.pad(np.concatenate(places, axis=1), [(0, 0), (0, 1)])]).astype(np.float64)

    def take(self, lines: np.ndarray) -> None:
        """Replace all parameters by those of a matrix like that of ``lines``."""
        size, width = self.parts[0].shape
        lines = lines.astype(np.float32)
        self.parts = [lines[:size, :width], lines[:size, width:-1], lines[:size, -1], np.stack([lines[size:, :width], lines[size:, width:-1]])]

    def trained(self) -> BilinearModel:
        return BilinearModel(self.model.words, *self.parts)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
