"""Whitened embeddings against numpy on the distinct rounded vectors."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from keyflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, length int"


def table(spark, rows):
    """Embeddings with extra columns that clash with inner names."""
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(4)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20)) / 9).astype(np.float32)
    vectors[100:250] = vectors[0]
    # Made up for the test: vectors without a place in the result, and one of another length.
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] + [0.0] * 19), (903, [float("inf")] * 20), (904, []), (905, [1.0, 2.0])]
    rows = [*enumerate(vectors.astype(float).tolist()), (None, vectors[7].astype(float).tolist()), *odd]
    found = whitening.whitened_embeddings(table(spark, rows)).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    v = np.cov(fit.T.astype(float), bias=True)
    values, axes = np.linalg.eigh(v)
    assert len(found) == 401 * 16 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    white = np.full((400, 16), np.nan)
    named = found[found["vec_id"].notna()]
    white[named["vec_id"].astype(int), named["component"] - 1] = named["whitened"]
    expected = (x - mean) @ (axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    expected *= np.sign((expected * white).sum(axis=0))
    assert np.abs(white - expected).max() < 1e-6
    explained = named.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(explained, values[::-1][:16] / np.trace(v), rtol=1e-9)
    total = [sum(int(c) for c in column) for column in fit.T]
    for i in (0, 100, 399):
        exact = sum((n * int(a) - s) ** 2 for a, s in zip(x[i], total))
        assert set(named[named["vec_id"] == i]["deviation"]) == {exact}


def test_sums_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(2**40 * (i + 1)), float(i % 3), 1.0]) for i in range(50)]
    fit = whitening.fit_whitening(whitening.whole_vectors(table(spark, rows), "vec_id", "embedding"))[3]
    x = [[int(64 * c) for c in v] for _, v in rows]
    mean = [Fraction(sum(column), 50) for column in zip(*x)]
    variance = sum((v[0] - mean[0]) ** 2 for v in x) / 50
    assert fit.axes.shape[1] <= 2 and abs(fit.axes[0, 0]) * float(variance) ** 0.5 - 1 < 1e-12


def test_tables_without_a_spread(spark):
    assert whitening.whitened_embeddings(table(spark, [])).count() == 0
    assert whitening.whitened_embeddings(table(spark, [(1, None)])).count() == 0
    assert whitening.whitened_embeddings(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
