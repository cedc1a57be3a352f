import numpy as np
import pytest

from sealedger.llm.whitening import jacobi_davidson, whiten


@pytest.mark.parametrize("size, count", [(5, 32), (64, 32), (200, 12)])
def test_components_like_a_full_decomposition(size, count):
    rows = np.random.default_rng(1).standard_normal((400, size)) * np.linspace(1, 2, size)
    matrix = rows.T @ rows / len(rows)
    values, vectors = jacobi_davidson(lambda x: matrix @ x, size, count)
    expected = np.linalg.eigvalsh(matrix)[::-1][:count]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * expected[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_eigenvalues_are_all_found():
    matrix = np.diag([5.0] * 10 + [1.0] * 90)
    values, _ = jacobi_davidson(lambda x: matrix @ x, 100, 12)
    assert np.allclose(values, [5.0] * 10 + [1.0] * 2)


def test_whitened_far_from_zero(spark):
    rng = np.random.default_rng(2)
    rows = (rng.standard_normal((500, 6)) * [9, 5, 4, 3, 2, 1]).round() + 1_000_000
    nan = float("nan")
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [nan] * 6, [float("inf")] * 6, [1.0]]
    data = [(i, v, "x") for i, v in enumerate(rows.tolist() + odd)]
    df = spark.createDataFrame(data, "id int, embedding array<double>, whitened string")
    out = whiten(df, count=4).orderBy("id").collect()
    assert [r.id for r in out] == list(range(500))
    z = np.array([r.whitened for r in out])
    assert np.allclose(np.cov(z.T, bias=True), np.eye(4), atol=1e-10)
    values = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(out[0].explained, values[:4] / values.sum(), rtol=1e-10)
    assert out[0].identity_error < 1e-10


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [2.0, 3.0])] * 3, "id int, embedding array<double>")
    assert [r.whitened for r in whiten(same).collect()] == [[]] * 3
    assert whiten(same.limit(0)).isEmpty()
