"""Whitening: components equal those of an explicitly built covariance matrix."""

import math

import numpy as np
import pytest

from cumulo.llm.whitening import largest_eigenpairs, whiten, whitened_embeddings


@pytest.mark.parametrize("dimensions,wanted,spread", [(80, 6, "even"), (300, 8, "close"), (40, 6, "low rank"), (3, 16, "even"), (1, 2, "even")])
def test_eigenpairs_from_products_alone(dimensions, wanted, spread):
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
    values = {"even": np.linspace(9, 1, dimensions), "close": 1 + np.linspace(1e-3, 0, dimensions) ** 2,
              "low rank": np.where(np.arange(dimensions) < 4, 2.0, 0.0)}[spread]
    matrix = (axes * values) @ axes.T
    found, vectors = largest_eigenpairs(lambda block: matrix @ block, dimensions, wanted)
    assert np.allclose(found, values[:wanted], rtol=0, atol=1e-12 * values[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def _expected(vectors, components):
    """n, and per vector its deviation and whitened components, by the whole covariance matrix."""
    x = np.floor(np.array(vectors, dtype=float) * 64).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviations, (x - sums / n) @ axes / np.sqrt(values), values / (centred ** 2).sum() * n


def _check(rows, vectors, components):
    n, deviations, whitened, explained = _expected(list(vectors.values()), components)
    places = {vec_id: i for i, vec_id in enumerate(vectors)}
    got = np.zeros(whitened.shape)
    for r in rows:
        assert r.n == n and int(r.deviation) == deviations[places[r.vec_id]] and r.identity_error < 1e-9
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9)
        got[places[r.vec_id], r.component - 1] = r.whitened
    signs = np.sign(np.sum(got * whitened, axis=0))
    assert np.allclose(got, whitened * signs, atol=1e-8)


def test_components_of_a_table(spark, sf_dir):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf_dir}/embeddings.parquet").collect()}
    rows = whitened_embeddings(spark, sf_dir).collect()
    assert len(rows) == 16 * len(vectors)
    _check(rows, vectors, 16)


def test_unusable_and_repeated_vectors(spark):
    rng = np.random.default_rng(2)
    good = {i: [float(c) for c in rng.standard_normal(5) * [9, 5, 3, 2, 1]] for i in range(60)}
    good |= {100 + i: good[i] for i in range(20)}
    bad = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [math.inf] + [0.0] * 4), (205, [1.0] * 4)]
    rows = [*good.items(), (0, good[0]), *bad]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as n", "2 as component", "3 as id", "4 as x")
    found = whiten(table, components=3).collect()
    assert len(found) == 3 * (len(good) + 1)
    _check(found, good, 3)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_no_variance_no_components(spark, rows):
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert found.collect() == [] and found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 3.0, float(i % 7)]) for i in range(30)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.component for r in found} == {1} and len(found) == 30 and math.isclose(found[0].explained, 1.0)
