"""Whitening against a dense eigenvalue solver, on vectors made up for these tests."""

import numpy as np
import pytest

from ordermart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, whitened string, n string, steps string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x", "x", "x") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    cloud = random.standard_normal((300, 40)) * np.exp(-np.arange(40) / 30)
    same = np.repeat(cloud[:1], 100, 0)
    return [*np.vstack([cloud, same]).astype(np.float32).tolist()]


def test_components_match_dense_solution(spark, vectors):
    odd = [None, [], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [1.0, 2.0]]
    found = whitening.whitened_components(table(spark, vectors + odd)).toPandas()
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64)
    n = len(x)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    expected = centred @ directions / np.sqrt(values)
    assert len(found) == n * 32 and set(found.vec_id) == set(range(n)) and set(found.n) == {n}
    whitened = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(whitened * np.sign((whitened * expected).sum(0)) - expected).max() < 1e-9
    first = found[found.component == 1].sort_values("vec_id")
    assert (first.deviation == ((n * x - x.sum(0)) ** 2).sum(1)).all()
    shares = found[found.vec_id == 0].sort_values("component").explained
    assert np.allclose(shares, values / np.trace(centred.T @ centred / n))
    assert found.identity_error.max() < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_spread_there_are_no_components(spark, rows):
    assert whitening.whitened_components(table(spark, rows)).count() == 0


def test_directions_without_spread_are_left_out(spark):
    rows = [[float(i), float(i % 3), 7.0, float(2 * i)] for i in range(20)]
    assert {r.component for r in whitening.whitened_components(table(spark, rows)).collect()} == {1, 2}


@pytest.mark.parametrize("decay", [5.0, 1000.0])
def test_filtered_iteration_finds_few_of_many_directions(decay):
    random = np.random.default_rng(2)
    x = random.standard_normal((1500, 300)) * np.exp(-np.arange(300) / decay)
    matrix = x.T @ x / len(x)
    passes = []
    values, vectors = whitening.leading_eigenvectors(lambda q: (passes.append(1), matrix @ q)[1], 300, 16)
    expected = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert len(passes) < 150


def test_deviation_stays_exact_beyond_a_long(spark):
    far = 3_000_000_000
    rows = spark.createDataFrame([(0, [far, 0]), (1, [-far, 1]), (2, [0, 5])], "vec_id long, v array<long>")
    fit = whitening.fit_whitening(rows, "v")
    found = {r.vec_id: int(r.deviation) for r in fit.transform(rows, "vec_id", "v").collect()}
    assert found == {0: (3 * far) ** 2 + 36, 1: (3 * far) ** 2 + 9, 2: 81}
