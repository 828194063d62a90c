"""Word counts and the log-bilinear model; all texts are made up for the tests."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import lm_scores, log_bilinear, queries

ODD = ["The Cat\tsat\x0bon", None, "", "É é x   y", "the " * 5000, "never seen 🙂", "same same", "same same"]


def split(text):
    """Words between the six ASCII white-space characters, A-Z in lower case, and an end."""
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w] + [None]


def base_scores(texts, training):
    c = Counter(w for t in training for w in split(t or ""))
    n, v = sum(c.values()), len(c)
    for t in texts:
        words = split(t or "")
        yield len(words), sum(w in c for w in words), n, sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)


@pytest.mark.parametrize("most_common", [200_000, 3, 0])
def test_base_scores_match_counts_by_hand(spark, scratch, most_common):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices("abcdefghijkl", k=20)) for _ in range(30)]
    docs = spark.createDataFrame([(min(i, 36), t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    training = docs.where("doc_id not in (3, 5)")
    got = lm_scores.score_texts(spark, docs, training, most_common=most_common, vocabulary=6)
    assert got.columns == ["doc_id", "text", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    got = sorted(got.collect(), key=lambda r: (r.doc_id, r.text or "", r.text is None))
    rows = sorted([(min(i, 36), t) for i, t in enumerate(texts)], key=lambda r: (r[0], r[1] or "", r[1] is None))
    expected = base_scores([t for _, t in rows], [t for i, t in rows if i not in (3, 5)])
    for row, (tokens, known, n, base) in zip(got, expected, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens) == (tokens, known, n)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score < 0


def test_probabilities_add_up_to_one(spark, scratch):
    """Over every known word and one unseen word of each class, after any two words."""
    texts = [(" ".join(random.Random(i).choices(["ab", "cd", "ef", "gab", "hcd", "xy", "zz", "q"], k=30)),) for i in range(50)]
    docs = spark.createDataFrame(texts, "text string")
    words = lm_scores.WordTable(lm_scores.count_words(spark, docs), 1000, 4)
    model = lm_scores.fit_model(spark, docs, words)
    size = len(model.bias)
    chance = np.exp(model.log_probabilities(np.arange(size), np.full(size, 3), np.full(size, size - 1)))
    total = chance[log_bilinear.CLASSES:].sum()
    for k in range(log_bilinear.CLASSES):
        inside = [n for w, n in zip(words.words[4:], words.n[4:]) if log_bilinear.ending_class(w) == k]
        total += chance[k] * (sum(n + 0.1 for n in inside) + 0.1) / words.class_mass[k]
    assert total == pytest.approx(1, abs=1e-4)


def test_context_beats_counts_on_unseen_texts(spark, scratch):
    rng, follows = random.Random(3), {}
    names = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
    for name in names:
        follows[name] = rng.sample(names, 4)

    def text():
        out = [rng.choice(names)]
        while len(out) < 120:
            out.append(rng.choice(follows[out[-1]]))
        return " ".join(out)

    spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_lm_scores(spark, scratch)
    assert got.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = got.collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 10 == 0) for r in rows)
    assert sum(r.n_tokens for r in rows if not r.held_out) == rows[0].train_tokens
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_without_training_texts(spark, scratch):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    got = lm_scores.score_texts(spark, docs, docs.limit(0)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert lm_scores.score_texts(spark, docs.limit(0), docs).count() == 0
    assert lm_scores.score_texts(spark, docs.limit(0), docs.limit(0)).where(F.col("score") > 0).count() == 0
