"""Texts as numpy arrays of word hashes, and the five-word shingles over them.

A word is a run of letters and digits, in lower case.  Unicode punctuation, signs and spaces
separate words as those of ASCII do.  In scripts written without spaces between words, such as
Chinese, Japanese and Thai, each character is a word.  Words are hashed without a loop over
them: a running sum of byte values times powers of an odd number gives each word's polynomial
as a difference of two sums, modulo 2^64.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np

SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_draw = np.random.default_rng(2024)
_BYTES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _draw.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Thai, Lao, Myanmar, Khmer, kana and Han characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff" \
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_BETWEEN_WORDS = {"Cc", "Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Sm", "Sc", "So", "Zs", "Zl", "Zp"}
_UNSPACED_CHARACTER, _SIGN = re.compile(f"([{_UNSPACED}])"), re.compile(r"[^\w\x00-\x7f]")
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        size = 1 << int(size).bit_length()
        for table, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[table] = np.cumprod(steps)
    return _powers


def _separated(sign: re.Match) -> str:
    """A space for punctuation, signs and spaces; accents and joiners stay part of their word."""
    character = sign[0]
    return " " if character == "\u200b" or unicodedata.category(character) in _BETWEEN_WORDS else character


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, in order."""
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED_CHARACTER.sub(r" \1 ", _SIGN.sub(_separated, text))
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; a shorter text gives none."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total += words[place:place + count] * _PLACES[place]
    return mix(total)


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """The text's shingles in order, each told apart from its earlier occurrences.

    The k-th occurrence of a shingle gets a hash of its own, so no value repeats.  A text of
    fewer than five words is one shingle; a text without words has none.
    """
    words = words.astype(np.uint64)
    if len(words) < SHINGLE:
        return runs(words, len(words)) if len(words) else words
    shingles = runs(words, SHINGLE)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    if first.all():
        return shingles
    places = np.arange(len(order))
    occurrence = places - np.maximum.accumulate(np.where(first, places, 0))
    shingles[order] = np.where(occurrence, mix(ranked + occurrence.astype(np.uint64) * _PLACES[-1]), ranked)
    return shingles
