"""Whitened vectors against numpy over all rows; the vectors are made up for the tests."""

import math

import numpy as np
import pytest

from clickguard.llm import queries, whitening


def by_hand(vectors):
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for v in vectors], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    centred = (x - sums / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    return n, deviation, centred @ axes[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300)), values[::-1] / values.sum()


def test_matches_all_rows_at_once(spark, scratch):
    draw = np.random.default_rng(2)
    vectors = (draw.standard_normal((400, 40)) * np.linspace(0.2, 2, 40)).tolist()
    vectors += [vectors[0]] * 300 + [vectors[1]] * 2
    odd = [None, [], [None] + vectors[0][1:], [float("nan")] + vectors[0][1:], [float("inf")] + vectors[0][1:]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[5], "x")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").write.parquet(f"{scratch}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, scratch)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = got.collect()
    n, deviation, whitened, explained = by_hand(vectors + [vectors[5]])
    assert len(rows) == 32 * n and {r.n for r in rows} == {n}
    found = np.zeros((n, 32))
    for r in rows:
        i = n - 1 if r.vec_id is None else r.vec_id
        found[i, r.component - 1] = r.whitened
        assert r.deviation == deviation[i] and r.explained == pytest.approx(explained[r.component - 1], rel=1e-9) and r.identity_error < 1e-9
    signs = np.sign((found * whitened[:, :32]).sum(axis=0))
    assert np.allclose(found * signs, whitened[:, :32], atol=1e-6)


@pytest.mark.parametrize("vectors, count", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [1.0, 5.0]], 2), ([None], 0)])
def test_few_vectors(spark, scratch, vectors, count):
    data = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = whitening.whiten(spark, data)
    rows = got.collect()
    assert len(rows) == count and all(abs(abs(r.whitened) - 1) < 1e-9 and r.explained == 1 for r in rows)


def test_lengths_must_agree(spark, scratch):
    data = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten(spark, data)


def test_distances_beyond_64_bits_are_an_error(spark, scratch):
    data = spark.createDataFrame([(1, [1e9]), (2, [-1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="(?i)overflow|too large|int"):
        whitening.whiten(spark, data).collect()
