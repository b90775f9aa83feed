"""Whitening against a plain eigendecomposition, with odd rows among the vectors."""

import numpy as np
import pytest

from beatwise.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<float>, Whitened string"  # a name that clashes with an added one


def unit(x):
    return x / np.linalg.norm(x)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: two equal dimensions, a constant one, repeated rows and one row that is far off."""
    x = np.random.default_rng(5).normal(size=(300, 7)).astype(np.float32)
    x[100:120], x[7] = x[0], 300
    x[:, 3], x[:, 5] = x[:, 2], 0.25
    return x


def test_components_and_exact_deviation(spark, vectors):
    odd = [None, [], [1.0], [None, *[1.0] * 6], [float("nan")] * 7, [float("inf"), *[1.0] * 6]]
    rows = [(i, x.tolist(), "s") for i, x in enumerate(vectors)] + [(-i, x, "s") for i, x in enumerate(odd, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = whitening.fit(docs)
    grid = np.floor(64 * vectors.astype(np.float64))
    covariance = np.cov(grid.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert model.n == 300 and len(model.values) == 5  # seven dimensions, of which two tell nothing new
    assert np.allclose(model.values, values[:1:-1], rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes.T[:1:-1]).sum(1)), 1, atol=1e-9)
    assert np.allclose(model.explained, values[:1:-1] / covariance.trace())
    found = {r.vec_id: r for r in whitening.apply(docs, model).collect()}
    assert sorted(found) == list(range(300))
    white = np.array([found[i].whitened for i in range(300)])
    assert np.allclose(white, (grid - grid.mean(0)) @ (model.components / np.sqrt(model.values)[:, None]).T)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-9 and model.error < 1e-9
    whole = grid.astype(int).astype(object)
    assert [found[i].deviation for i in range(300)] == ((300 * whole - whole.sum(0)) ** 2).sum(1).tolist()


def test_equal_variances_have_perpendicular_components(spark):
    rows = [(i, [float(s) if i == j else 0.0 for j in range(4)]) for i in range(4) for s in (1, -1)]
    model = whitening.fit(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert np.allclose(model.components @ model.components.T, np.eye(4), atol=1e-12)
    assert np.allclose(model.values, 1024)


def test_huge_entries_are_summed_exactly(spark):
    rows = [[1e30, 1.0], [-1e30, 2.0], [5e29, -4.0]]
    model = whitening.fit(spark.createDataFrame([(r,) for r in rows], "embedding array<double>"))
    assert model.sums == tuple(sum(int(64 * r[i]) for r in rows) for i in range(2))
    assert len(model.values) == 2


def test_without_usable_vectors_there_is_no_model(spark, tmp_path):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit(table) is None and whitening.fit(table.limit(0)) is None
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_vectors(spark, str(tmp_path)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert len(whitening.fit(one).values) == 0  # a single vector doesn't vary


def test_polynomial_modulo_primes():
    whole = np.array([[2, 0, 0], [0, 3, 4], [0, 4, 9]], object)  # x**3 - 14 x**2 + 35 x - 22
    for p in (7, 101, 2147483647):
        assert whitening.polynomials(whole, np.array([p]))[0].tolist() == [1, -14 % p, 35 % p, -22 % p]
