"""Whitening against NumPy's own eigenvalue solver."""

import numpy as np
import pytest

from grouprank.llm.whitening import eigenvalues_above, leading_eigenpairs, whitened_components


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_leading_eigenpairs(size):
    rng = np.random.default_rng(size)
    root = rng.standard_normal((size, 2 * size))
    matrix = root @ root.T
    known = np.linalg.eigvalsh(matrix)[::-1]
    for shift in rng.uniform(0, known[0] * 1.1, 20):
        assert eigenvalues_above(matrix, shift) == (known > shift).sum()
    values, vectors = leading_eigenpairs(matrix, 4)
    assert np.allclose(values, known[:4], rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * known[0])


def test_equal_and_close_eigenvalues_keep_their_numbers():
    turn = np.linalg.qr(np.random.default_rng(0).standard_normal((30, 30)))[0]
    known = np.array([5, 5, 5 * (1 - 1e-9), 4] + [0.5] * 10 + [0.0] * 16)
    matrix = (turn * known) @ turn.T
    values, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 6)
    assert np.allclose(values, known[:6], rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-12)
    assert len(leading_eigenpairs(np.zeros((3, 3)), 2)[0]) == 0


def test_whitened_components(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, 0.5, 0.1] + 40).tolist()
    odd = [None, [], [1.0], [None, 1.0, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0] * 5 + [float("inf")]]
    rows = [(n, vector, 7) for n, vector in enumerate(vectors + vectors[:1] * 50 + odd)] + [(None, vectors[3], 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(3)
    found = {(row.vec_id, row.component): row for row in whitened_components(table).collect()}

    steps = np.floor(np.array(vectors) * 256).astype(int)
    covariance = np.cov(steps.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert len(found) == 4 * (200 + 50 + 1)
    for (vec_id, component), row in found.items():
        x = steps[3 if vec_id is None else vec_id if vec_id < 200 else 0]
        place = (x - steps.mean(axis=0)) @ directions[:, -component] / values[-component] ** 0.5
        assert abs(row.whitened) == pytest.approx(abs(place), abs=1e-9)
        assert row.n == 200 and int(row.deviation) == sum((200 * int(a) - int(b)) ** 2 for a, b in zip(x, steps.sum(axis=0)))
        assert row.explained == pytest.approx(values[-component] / values.sum()) and row.identity_error < 1e-9
    assert whitened_components(table.limit(0)).isEmpty()
    assert whitened_components(table.where("vec_id >= 200")).isEmpty()  # one distinct vector has no variance
