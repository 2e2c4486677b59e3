"""Whitening against a dense eigenvalue solver, on vectors made up here."""

import numpy as np
import pytest

from counterline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int"


def _vectors():
    draw = np.random.default_rng(4)
    spread = np.diag([9, 5, 3, 1, 0.5, 0.2]) @ np.linalg.qr(draw.normal(size=(6, 6)))[0]
    vectors = (draw.normal(size=(400, 6)) @ spread + 2).astype(np.float32).tolist()
    return [*vectors, *[vectors[0]] * 300]


def test_whitened_vectors_equal_a_dense_solver(spark):
    vectors = _vectors()
    odd = [(9000, None, 1), (9001, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (9002, [float("nan")] * 6, 1), (9003, [float("-inf")] * 6, 1)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)] + odd, SCHEMA).repartition(5)
    steps = whitening.in_steps(frame)
    model = whitening.fit(steps, 3)
    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.count == n and (model.sums == sums).all() and model.error < 1e-9
    assert np.allclose(model.variances, values[::-1][:3]) and np.isclose(model.total, values.sum())
    found = whitening.whiten(steps, model).toPandas().sort_values(["component", "vec_id"])
    for c in range(3):
        part = found[found.component == c + 1]
        want = (x - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        assert part.vec_id.tolist() == list(range(len(vectors)))
        assert np.allclose(part.whitened * np.sign(part.whitened.iloc[0] * want[0]), want)
        assert [int(d) for d in part.deviation] == ((n * x - sums) ** 2).sum(1).tolist()


@pytest.mark.parametrize("rank", [0, 1, 3, 8])
def test_components_of_matrices_of_any_rank(rank):
    half = np.random.default_rng(rank).normal(size=(8, rank)) * np.logspace(0, 4, rank)
    matrix = half @ half.T
    axes, values = whitening.principal_components(matrix)
    assert axes.shape == (8, rank) and np.allclose(axes.T @ axes, np.eye(rank))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank])
    assert np.allclose(matrix, (axes * values) @ axes.T)


def test_directions_without_variance_and_empty_tables(spark):
    flat = whitening.in_steps(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0, 2.0], 0), (2, [3.0, 2.0], 0)], SCHEMA))
    found = whitening.whiten(flat, whitening.fit(flat)).collect()
    assert len(found) == 6 and {(r.component, r.whitened is None) for r in found} == {(1, False), (2, True)}
    assert {abs(round(r.whitened, 9)) for r in found if r.component == 1} == {1.0}
    one = flat.where("vec_id = 1")
    assert [r.whitened for r in whitening.whiten(one, whitening.fit(one)).collect()] == [None, None]
    assert whitening.fit(flat.limit(0)) is None


def test_vectors_of_different_lengths_are_refused(spark):
    mixed = whitening.in_steps(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [3.0], 0)], SCHEMA))
    with pytest.raises(ValueError, match="length"):
        whitening.fit(mixed)
