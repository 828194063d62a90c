"""Byte-pair merges of a sentencepiece vocabulary, for many words at once in numpy.

A text is normalised by the model's own rules and cut into words: a run of word marks
(``▁``, standing for a space) and what follows up to the next mark.  No piece of a usable
vocabulary holds a mark after another character, so no merge crosses from word to word and
each distinct word needs encoding once.

The symbols of all words lie in one flat array.  Each round finds every word's
best-ranked pair by a segmented minimum, merges the leftmost such pair of all words at
once, and drops the words that have no pair left.  One merge per word and round keeps the
order that a queue of pairs would give, ties included.
"""

from __future__ import annotations

import heapq
import re

import numpy as np

MARK = "▁"
CODE_POINTS = 0x110000
NO_PAIR = np.iinfo(np.int32).max
#: A round costs a whole word, so the few words longer than this take a queue of pairs instead.
LONG_WORD = 512


class PieceVocabulary:
    """The pieces of a byte-pair model with byte fallback, as lookup arrays."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        size = self.size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
                   for i in range(size)]
        is_byte = [self.model.is_byte(i) for i in range(size)]
        if sum(is_byte) != 256:
            raise ValueError("the vocabulary has no byte pieces for unknown characters")
        ids = {p: i for i, p in enumerate(pieces) if not special[i] and not is_byte[i]}
        self.byte_ids = np.zeros(256, np.int64)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[int(pieces[i][1:-1], 16)] = i
        #: What each id stands for in the decoded text.
        self.bytes_of = [b"" if special[i] else bytes([int(p[1:-1], 16)]) if is_byte[i]
                         else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        self.end_id = self.model.eos_id()

        crossing = any(re.search(f"[^{MARK}]{MARK}", p) for p in ids)
        self.word = re.compile("(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+")

        #: Characters outside the vocabulary keep numbers of their own, which no pair holds.
        self.char_ids = np.arange(size, size + CODE_POINTS, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        order = {s: r for r, s in enumerate(sorted({self.model.get_score(i) for i in ids.values()}, reverse=True))}
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[self._key(left, right)] = (order[self.model.get_score(i)], i)
        self.pairs = pairs
        self._build_table(pairs)

    def _key(self, left, right):
        return left * (self.size + CODE_POINTS) + right

    def _build_table(self, pairs: dict) -> None:
        """Place the pairs in a table at ``(offset of the left symbol + right symbol) mod size``.

        Each left symbol gets an offset at which its pairs fall on free places, those with
        many pairs first; a pair is then found by one look, without a search.
        """
        keys = np.array(sorted(pairs), np.int64)
        lefts, rights = np.divmod(keys, self.size + CODE_POINTS)
        self.mask = (1 << int(4 * len(keys)).bit_length()) - 1
        self.offsets = np.zeros(self.size + CODE_POINTS, np.int32)
        self.keys = np.full(self.mask + 1, -1, np.int64)
        draw = np.random.default_rng(0)
        groups = np.split(np.arange(len(keys)), np.flatnonzero(np.diff(lefts)) + 1)
        for group in sorted(groups, key=len, reverse=True):
            while (self.keys[at := (rights[group] + (offset := draw.integers(self.mask))) & self.mask] >= 0).any():
                pass
            self.keys[at], self.offsets[lefts[group[0]]] = keys[group], offset
        full = self.keys >= 0
        self.ranks, self.merged = np.zeros((2, len(full)), np.int64)
        self.ranks[full], self.merged[full] = np.array([pairs[k] for k in self.keys[full].tolist()], np.int64).T

    def words(self, text: str) -> list[str]:
        """The words of a text after the model's normalisation."""
        return self.word.findall(self.model.normalize(text)) if text else []

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word starts (one more entry at the end)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, owner = self.char_ids[points], np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        if (long := lengths > LONG_WORD).any():
            starts = np.cumsum(lengths) - lengths
            for w in np.flatnonzero(long):
                ids = self._merge_by_queue(symbols[starts[w]:starts[w] + lengths[w]].tolist())
                done.append((np.full(len(ids), w), np.array(ids, np.int64)))
            symbols, owner = symbols[~long[owner]], owner[~long[owner]]
        while len(symbols):
            ranks, merged = self._pair_ranks(symbols, owner)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            over = best == NO_PAIR
            if over.any():
                done.append((owner[over], symbols[over]))
            at = np.flatnonzero((ranks == best) & ~over)
            at = at[np.r_[True, owner[at][1:] != owner[at][:-1]]] if len(at) else at
            symbols[at] = merged[at]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        owner, symbols = self._unknown_as_bytes(owner[order], symbols[order])
        return symbols, np.searchsorted(owner, np.arange(len(words) + 1))

    def _pair_ranks(self, symbols, owner):
        """Rank and result of the pair that starts at each symbol."""
        keys = self._key(symbols[:-1], symbols[1:])
        at = (self.offsets[symbols[:-1]] + symbols[1:]) & self.mask
        found = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
        return np.r_[np.where(found, self.ranks[at], NO_PAIR), NO_PAIR], np.r_[self.merged[at], 0]

    def _unknown_as_bytes(self, owner, symbols):
        unknown = symbols >= self.size
        if not unknown.any():
            return owner, symbols
        points = np.where(unknown, symbols - self.size, 0)
        sizes = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        raw = "".join(map(chr, points[unknown])).encode("utf-8", "surrogatepass")
        out = np.repeat(symbols, sizes)
        out[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        return np.repeat(owner, sizes), out

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """The same merges for one long word, from a queue ordered by rank and place."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue = []

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) >= 0:
                if pair := self.pairs.get(self._key(symbols[left], symbols[right])):
                    heapq.heappush(queue, (pair[0], left, right, symbols[left], symbols[right], pair[1]))

        for i in range(len(symbols) - 1):
            offer(i)
        while queue:
            _, left, right, a, b, merged = heapq.heappop(queue)
            if after[left] != right or symbols[left] != a or symbols[right] != b:
                continue
            symbols[left], symbols[right] = merged, -1
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            after[right] = -1
            offer(before[left])
            offer(left)
        return [s for s in symbols if s >= 0]

    def decode(self, ids) -> str:
        """The text of a sequence of ids; control ids add nothing."""
        raw = b"".join([self.bytes_of[i] for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


class WordMemo:
    """Keeps what ``describe`` makes of each distinct word, for a bounded number of words."""

    def __init__(self, vocabulary: PieceVocabulary, describe, most_words: int = 150_000):
        self.vocabulary, self.describe, self.most_words = vocabulary, describe, most_words
        self.known: dict = {}

    def of(self, texts_words: list[list[str]]) -> dict:
        """A mapping that has every word of the given texts."""
        new = set().union(*texts_words).difference(self.known)
        if len(self.known) + len(new) > self.most_words and self.known:
            self.known = {}
            new = set().union(*texts_words)
        if new:
            words = list(new)
            ids, starts = self.vocabulary.encode_words(words)
            self.known.update(zip(words, self.describe(ids, starts)))
        return self.known


_loaded: dict[str, PieceVocabulary] = {}


def vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of a model file, read once per Python process."""
    if model_file not in _loaded:
        _loaded[model_file] = PieceVocabulary(model_file)
    return _loaded[model_file]


def chunks(texts, most_chars: int = 1_000_000):
    """Consecutive texts in lists of about ``most_chars`` characters; a longer text stands alone."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > most_chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk
