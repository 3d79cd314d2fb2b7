"""Whitening against plain sums and numpy; all vectors are made up."""

import numpy as np
import pytest

from orderlake.llm.whitening import cross_products, squared_deviations, whiten_vectors

VECTORS = "vec_id bigint, embedding array<float>, n int, whitened int"


@pytest.mark.parametrize("spread", [0, 1, 1000, 2 ** 49])
def test_cross_products_are_exact(spread):
    rows = np.random.default_rng(1).integers(-spread, spread + 1, (131, 5)) + 7
    exact = [[sum(int(x) * int(y) for x, y in zip(rows[:, a], rows[:, b])) for b in range(a, 5)] for a in range(5)]
    assert cross_products(rows) == exact


def test_squared_deviations_are_exact_or_null():
    x, sums = np.array([[5, 7], [9, 2 ** 40]]), np.array([3, 2], object)
    assert squared_deviations(x[:1], 2, sums) == [7 ** 2 + 12 ** 2]
    assert squared_deviations(x, 2, sums) == [7 ** 2 + 12 ** 2, None]


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5]).astype("f4")
    vectors[200:] = vectors[0]  # many copies of one
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(k, v, 1, 2) for k, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[1].tolist(), 1, 2)]
    found = whiten_vectors(spark.createDataFrame(rows, VECTORS), components=4).collect()

    x = np.floor(1024 * np.vstack([vectors, vectors[1]]).astype("f8")) + 100_000
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(found) == 301 * 4
    for r in found:
        place = 300 if r.vec_id is None else r.vec_id
        assert r.n == 301 and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(abs(white[place, r.component - 1]), abs=1e-6)
        assert r.explained == pytest.approx(variances[::-1][r.component - 1] / variances.sum(), rel=1e-9)
        assert r.deviation == sum((301 * int(v) - int(s)) ** 2 for v, s in zip(x[place], x.sum(axis=0)))


@pytest.mark.parametrize("rows", [[], [(1, None, 1, 1)], [(1, [], 1, 1)], [(1, [1.0, 2.0], 1, 1)] * 3])
def test_nothing_varies(spark, rows):
    assert whiten_vectors(spark.createDataFrame(rows, VECTORS)).isEmpty()
