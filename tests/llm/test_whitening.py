"""Whitened embeddings against numpy in double and exact arithmetic."""

import math

import numpy as np

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, vector string"


def test_vectors_of_close_values_are_orthogonal():
    basis = np.linalg.qr(np.random.default_rng(2).normal(size=(40, 40)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (1.5 * np.eye(40) - 0.5 * basis.T @ basis)
    values = np.r_[[1 + i * 1e-9 for i in range(10)], np.arange(2, 32)].astype(np.longdouble)
    vectors = whitening.eigenvectors((basis * values) @ basis.T)[1]
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14


def test_components_equal_a_plain_computation(spark):
    random = np.random.default_rng(7)
    vectors = (random.normal(size=(700, 12)) @ random.normal(size=(12, 12)) * 0.1).astype(np.float32)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [math.inf] + [0.0] * 11, [1.0] * 5, [3e38] * 12]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), 0, "x"), (1, vectors[1].tolist(), 0, "x")] + [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    used = np.array([r[1] for r in rows[:702]], np.float32).astype(np.float64)
    x = np.floor(1024 * used).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5), 8).collect()
    assert len(got) == 702 * 8 and {r.n for r in got} == {702} and {r.vec_id for r in got} == {None, *range(700)}
    scores = (x - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for r in got:
        i = 700 if r.vec_id is None else r.vec_id
        assert r.deviation == sum((702 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(0)))
        assert math.isclose(abs(r.whitened), abs(scores[i, r.component - 1]), rel_tol=1e-6, abs_tol=1e-8)
        assert math.isclose(r.explained, values[::-1][r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    one = [[r for r in got if r.component == 1 and r.vec_id == i][0].whitened for i in range(50)]
    assert len({np.sign(a * b) for a, b in zip(one, scores[:50, 0])}) == 1


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 0, "")], [(1, [1.0, 2.0], 0, "")] * 3):
        assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
