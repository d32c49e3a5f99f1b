"""Whitened vectors against numpy and the definition; all vectors are made up for the tests."""

from decimal import Decimal

import numpy as np
import pytest

from courselake.llm.whitening import characteristic_polynomial, largest_roots, null_space, polynomial_mod, roots_above, whiten


def rows_of(spark, vectors, kind="float"):
    return spark.createDataFrame([(i, v, "n") for i, v in enumerate(vectors)], f"vec_id long, embedding array<{kind}>, n string")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) * 0.2 + draw.normal(size=12)
    good = x.astype(np.float32).tolist()
    return good, [*good, None, [], [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0] * 5]


def test_whitened_vectors_equal_the_definition(spark, vectors):
    good, table = vectors
    rows = sorted(whiten(rows_of(spark, table), 8).collect())
    x = np.floor(np.array(good) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    cov = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - sums / n) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in rows])
    assert [r.vec_id for r in rows] == list(range(n)) and {r.n for r in rows} == {n}
    assert [int(r.deviation) for r in rows] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(got * np.sign((got * want).sum(0)), want, atol=1e-8)
    assert np.allclose(rows[0].explained, values / np.trace(cov), rtol=1e-12)
    assert rows[0].identity_error < 1e-9


def test_few_directions_and_equal_eigenvalues(spark):
    """Two directions of equal variance, the rest constant."""
    rows = whiten(rows_of(spark, [[1.0, 0.0, 3.0], [-1.0, 0.0, 3.0], [0.0, 1.0, 3.0], [0.0, -1.0, 3.0]])).collect()
    x = np.array([r.whitened for r in rows])
    assert x.shape == (4, 2) and np.allclose(x.T @ x / 4, np.eye(2)) and np.allclose(rows[0].explained, 0.5)


def test_vectors_without_variance_or_rows(spark):
    assert [r.whitened for r in whiten(rows_of(spark, [[1.0, 2.0]] * 3)).collect()] == [[]] * 3
    assert whiten(rows_of(spark, [[1.0, 2.0]]).limit(0)).count() == 0


def test_large_entries_stay_exact(spark):
    table = [[2.0 ** 37, 1.5], [-(2.0 ** 37), 0.25], [3.0, 7.0]]
    x = (np.floor(np.array(table) * 1024).astype(int) + 100_000).astype(object)
    want = ((3 * x - x.sum(0)) ** 2).sum(1).tolist()
    assert [int(r.deviation) for r in sorted(whiten(rows_of(spark, table, "double"), 2).collect())] == want


def test_characteristic_polynomial(spark):
    x = np.random.default_rng(6).integers(-10 ** 6, 10 ** 6, (9, 6)).astype(object)
    matrix = x.T @ x
    found = characteristic_polynomial(spark, matrix)
    for at in (0, 1, 10 ** 9):
        rest = at * np.eye(6, dtype=int).astype(object) - matrix
        # Laplace expansion, exact in whole numbers.
        assert sum(c * at ** i for i, c in enumerate(found)) == determinant(rest.tolist())


def determinant(rows):
    if not rows:
        return 1
    return sum((-1) ** j * v * determinant([r[:j] + r[j + 1:] for r in rows[1:]]) for j, v in enumerate(rows[0]) if v)


def test_polynomial_of_a_matrix_with_zero_pivots():
    matrix = np.array([[0, 0, 1], [0, 0, 0], [1, 0, 0]])
    assert polynomial_mod(matrix, 101).tolist() == [0, 100, 0, 1]


def test_roots_with_repeats():
    # (x - 2)^2 (x - 5) x
    polynomial = [0, -20, 24, -9, 1]
    assert [roots_above(polynomial, a) for a in (-1, 0, 1, 2, 4, 5)] == [4, 3, 3, 1, 1, 0]
    assert sorted(largest_roots(polynomial, 8, 4)) == [(32, 2), (80, 1)]
    assert np.allclose(null_space(np.diag([1, 3]).astype(object), Decimal(3), 1).ravel() ** 2, [0, 1])
