"""Whitening against a dense eigendecomposition, on vectors built here."""

import numpy as np
import pytest

from proxylens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "clash", None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute(vectors):
    x = np.floor(np.array(vectors) * 1024) + 100_000
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    return x, values[::-1], directions[:, ::-1]


def test_whitened_vectors_match_dense_decomposition(spark):
    dice = np.random.default_rng(3)
    good = (dice.standard_normal((400, 12)) * np.linspace(1, 3, 12)).tolist()
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 5, [2.0**41] * 12]
    got = whitening.whitened_vectors(table(spark, good + odd + [good[0]])).collect()
    good.append(good[0])
    ids = [*range(400), 407]
    x, values, directions = brute(good)
    assert len(got) == 401 * 8 and {r["vec_id"] for r in got} == set(ids)
    found = {(r["vec_id"], r["component"]): r for r in got}
    sums = x.sum(axis=0)
    for c in range(8):
        wanted = (x - x.mean(axis=0)) @ directions[:, c] / np.sqrt(values[c])
        have = np.array([found[i, c + 1]["whitened"] for i in ids])
        assert np.allclose(have * np.sign(have @ wanted), wanted, atol=1e-9)
        assert found[0, c + 1]["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
    for i, row in zip(ids, x):
        assert found[i, 1]["deviation"] == sum(int(401 * a - b) ** 2 for a, b in zip(row, sums))
    assert {r["n"] for r in got} == {401} and max(r["identity_error"] for r in got) < 1e-9


@pytest.mark.parametrize("squares", [[9.0, 9.0, 9.0, 4.0, 4.0, 1.0, 1.0, 0.0], [5.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0], [1.0] * 8, [1e8, 1e4, 1.0, 1e-2, 0, 0, 0, 0]])
def test_equal_and_missing_variances_are_found(squares):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((8, 8)))
    gram = turn @ np.diag(squares) @ turn.T
    vectors, values = whitening.leading_directions(lambda q: gram @ q, 8, sum(squares), 4)
    assert np.allclose(values, squares[:4], atol=1e-9 * squares[0])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-9)
    assert np.allclose(gram @ vectors.T, vectors.T * values, atol=1e-7 * squares[0])


def test_vectors_without_variance_give_no_rows(spark):
    assert whitening.whitened_vectors(table(spark, [])).count() == 0
    assert whitening.whitened_vectors(table(spark, [None, [float("nan")]])).count() == 0
    assert whitening.whitened_vectors(table(spark, [[1.0, 2.0]] * 5)).count() == 0
    line = whitening.whitened_vectors(table(spark, [[1.0, float(i)] for i in range(5)])).collect()
    assert {r["component"] for r in line} == {1} and len(line) == 5


def test_deviation_beyond_long_is_null(spark):
    far = whitening.whitened_vectors(table(spark, [[2.0**30], [0.0]])).collect()
    assert [r["deviation"] for r in far] == [None, None]
