"""Exact whitening against numpy and hand-made matrices."""

from fractions import Fraction

import numpy as np
import pytest

from comptoir.llm import whitening


def determinant(rows):
    """By exact elimination."""
    rows, result = [[Fraction(x) for x in row] for row in rows], Fraction(1)
    while rows:
        pivot = next((row for row in rows if row[0]), None)
        if pivot is None:
            return 0
        result *= pivot[0] * (-1) ** rows.index(pivot)
        rows.remove(pivot)
        rows = [[x - row[0] / pivot[0] * y for x, y in zip(row[1:], pivot[1:])] for row in rows]
    return result


@pytest.mark.parametrize("seed", range(4))
def test_characteristic_polynomial_and_roots(spark, seed):
    """Matrices of full rank, of low rank, with a repeated eigenvalue, and diagonal."""
    rng = np.random.default_rng(seed)
    factor = rng.integers(-9, 9, (7, 7 if seed == 0 else 3))
    matrix = [factor @ factor.T, factor @ factor.T, np.eye(7, dtype=int) * 5 + 2 * np.ones((7, 7), dtype=int),
              np.diag([3, 3, 0, 8, 8, 8, 10**12])][seed].tolist()
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for x in range(-3, 5):
        rows = [[(x if a == b else 0) - matrix[a][b] for b in range(7)] for a in range(7)]
        assert sum(c * x**k for k, c in enumerate(polynomial)) == determinant(rows)
    found = [x / 2**96 for x in whitening.largest_roots(polynomial, 5)]
    expected = np.linalg.eigvalsh(np.array(matrix, dtype=float))[::-1][:5]
    assert np.allclose(found, expected, atol=1e-9 * max(expected))


def by_hand(vectors, wanted):
    x = np.floor(64 * np.array(vectors))
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True).reshape(x.shape[1], -1))
    values, axes = values[::-1], axes[:, ::-1]
    some = min(wanted, int((values > 1e-9 * values.sum()).sum()))
    whitened = (x - distinct.mean(axis=0)) @ axes[:, :some] / np.sqrt(values[:some])
    deviation = ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1)
    return len(distinct), deviation, whitened, values[:some] / values.sum()


def test_whitening(spark):
    """Repeated vectors, a constant and a doubled dimension, and vectors that do not count."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) * [3, 2, 1, 1, 0.5, 0]
    vectors[:, 4] = vectors[:, 3]
    vectors[50:150] = vectors[50]
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0], [1e300] * 6]
    rows = [(k, x, "x", 1) for k, x in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist(), "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string, x int")
    result = whitening.whiten(table, 16).toPandas()
    n, deviation, whitened, explained = by_hand(vectors, 16)
    assert len(explained) == 4 and len(result) == 301 * 4
    assert set(result["n"]) == {n} and max(result["identity_error"]) < 1e-12
    own = result[result["vec_id"].notna()].sort_values(["vec_id", "component"])
    found = own["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(found * np.sign((found * whitened).sum(axis=0)), whitened, atol=1e-8)
    assert own["deviation"].tolist() == np.repeat(deviation, 4).astype(int).tolist()
    assert np.allclose(own["explained"].to_numpy().reshape(300, 4), explained)


def test_nearly_equal_and_repeated_variances(spark):
    """The corners of a box: all of equal variance, or different in the last place only."""
    signs = np.array(np.meshgrid(*[[-1, 1]] * 4)).reshape(4, -1).T
    for sizes in ([1000, 1000, 1000, 1000], [1000, 1000, 1001, 7]):
        rows = list(enumerate((signs * sizes / 64.0).tolist()))
        result = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
        assert len(result) == 64 and max(result["identity_error"]) < 1e-12
        if sizes[3] == 7:
            first = result[result["component"] == 1]["whitened"].abs()
            assert np.allclose(first, 1)


def test_large_values_and_nothing_to_whiten(spark):
    frame = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    large = whitening.whiten(frame([(1, [1e12, 0.0]), (2, [-1e12, 1.0]), (3, [5e11, 2.0])])).toPandas()
    assert len(large) == 6 and large["deviation"].isna().all() and max(large["identity_error"]) < 1e-9
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, [])]):
        assert whitening.whiten(frame(rows)).count() == 0
