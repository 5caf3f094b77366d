"""Whitened embeddings against numpy's own eigenvalues.  All vectors are made up for the test."""

import numpy as np
import pytest

from cohortlab.llm.whitening import eigenvalues_above, leading_components, tridiagonal, whiten


def test_counts_equal_the_eigenvalues_above():
    rng = np.random.default_rng(1)
    for size in [*range(1, 12)] * 20:
        matrix = rng.standard_normal((size, size))
        matrix = matrix + matrix.T
        values = np.linalg.eigvalsh(matrix)
        for shift in rng.standard_normal(4) * 3:
            assert eigenvalues_above(*tridiagonal(matrix), shift) == (values > shift).sum()


@pytest.mark.parametrize("equal", [False, True])
def test_leading_components(equal):
    rng = np.random.default_rng(2)
    for size in [*range(1, 12)] * 15:
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        values = np.sort(rng.integers(0, 3, size).astype(float) if equal else rng.random(size))[::-1] * 10.0 ** rng.integers(-3, 4)
        matrix = (turn * values) @ turn.T
        found, vectors = leading_components((matrix + matrix.T) / 2, 4)
        some = min(4, int((values > 0).sum()))
        assert np.allclose(found, values[:some], rtol=1e-9)
        assert np.allclose(vectors @ vectors.T, np.eye(some), atol=1e-12)
        assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-11 * values.sum()


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0.5) for i, v in rows], "vec_id long, embedding array<double>, whitened double").repartition(3)


def test_rows_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(6) * [9, 5, 3, 2, 1, 1]).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [rows[5]]  # many copies of one vector, and a repeated row
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6)]
    got = whiten(table(spark, rows + odd)).toPandas()
    assert sorted(got["vec_id"]) == sorted(i for i, _ in rows for _ in range(4))
    x = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, mean = len(fit), fit.mean(0)
    values, vectors = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-12
    for k, part in got.groupby("component"):
        want = np.array([(x[i] - mean) @ vectors[:, -k] / values[-k] ** 0.5 for i in part["vec_id"]])
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-9
        assert np.allclose(part["explained"], values[-k] / values.sum())
        assert list(part["deviation"]) == [int(((n * x[i] - fit.sum(0)) ** 2).sum()) for i in part["vec_id"]]


def test_lengths_are_whitened_apart_and_constant_ones_have_no_component(spark):
    rows = [(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [3.0]), (4, [5.0]), (5, [9.0]), (6, [1.0, 2.0, 3.0]), (7, [1e17, 0.0, 0.0, 0.0]), (8, [0.0] * 4)]
    got = whiten(table(spark, rows)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, r.n) for r in got] == [(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 3), (5, 1, 3), (7, 1, 2), (8, 1, 2)]
    assert got[-1].deviation is None and got[0].deviation == 2 * 256 ** 2  # beyond 64 bits, and within
    assert whiten(table(spark, rows).limit(0)).count() == 0
