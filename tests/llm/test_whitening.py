"""Whitening against numpy's own covariance and eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopfloor.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_embeddings, whitening_report

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (7, 7), (12, 5), (33, 33), (6, 0)])
def test_factor_gives_eigenvectors(size, rank):
    rng = np.random.default_rng(size)
    root = rng.normal(size=(size, rank)) * np.logspace(0, -3, rank)
    matrix = root @ root.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, atol=1e-12)
    rotated = orthogonal_columns(factor)
    gram = rotated.T @ rotated
    assert np.allclose(gram, np.diag(np.diag(gram)), atol=1e-14) and np.allclose(rotated @ rotated.T, matrix, atol=1e-12)
    values = np.sort(np.diag(gram))[::-1][:rank]
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:rank], rtol=1e-6)


def _check(rows: list, vectors: dict) -> None:
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)) for i, v in vectors.items()}
    distinct = np.unique(np.stack(list(whole.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0).astype(int)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert {r["vec_id"] for r in rows} == set(vectors)
    for r in rows:
        x, k = whole[r["vec_id"]], r["component"] - 1
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert abs(abs(r["whitened"]) - abs((x - sums / n) @ axes[:, k] / np.sqrt(values[k]))) < 1e-8
        assert abs(r["explained"] - values[k] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9


def test_embeddings_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=6) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist() for i in range(80)}
    vectors |= {100 + i: vectors[i % 2] for i in range(60)}  # copies add no weight
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, []), (905, [1.0])]
    rows = [(i, v, 0) for i, v in [*vectors.items(), *odd]]
    found = whitened_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert len(found) == 4 * len(vectors)
    _check(found, vectors)


def test_few_or_equal_vectors(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_embeddings(spark.createDataFrame([(1, [1.0, 2.0], 0), (None, [1.0, 2.0], 0)], SCHEMA)).count() == 0
    line = whitened_embeddings(spark.createDataFrame([(1, [0.0, 2.0], 0), (1, [0.0, 3.0], 0), (None, [0.0, 3.0], 0)], SCHEMA))
    assert sorted((r["component"], abs(round(r["whitened"], 9))) for r in line.collect()) == [(1, 1.0)] * 3


def test_deviation_that_no_long_holds_is_null(spark):
    found = whitened_embeddings(spark.createDataFrame([(1, [1e12, 0.0], 0), (2, [-1e12, 0.0], 0)], SCHEMA)).collect()
    assert [r["deviation"] for r in found] == [None, None]


def test_report(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/embeddings.parquet").where("embedding is not null")
    _check(whitening_report(spark, sf0001).collect(), {r["vec_id"]: r["embedding"] for r in stored.collect()})
