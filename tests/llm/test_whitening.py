"""Whitening against numpy over all vectors at once."""

import numpy as np
import pytest

from reelflow.llm import whitening


@pytest.mark.parametrize("low, high", [(-70, 90), (5, 6), (-(2**33), 2**33)])
def test_cross_products_are_exact(low, high):
    x = np.random.default_rng(1).integers(low, high, (130, 5))
    exact = x.astype(object)
    assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).round(3)
    rows = [(i, v.tolist(), 1, 2) for i, v in enumerate(vectors)]
    rows += [(i, vectors[0].tolist(), 1, 2) for i in range(1000, 1200)]  # copies count once
    left_out = [None, [], [1.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("-inf")] * 6]
    rows += [(2000 + i, v, 1, 2) for i, v in enumerate(left_out)] + [(5, vectors[5].tolist(), 1, 2), (None, vectors[6].tolist(), 1, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int, n int").repartition(4)
    got = whitening.whiten_embeddings(table, str(tmp_path / "distinct")).collect()
    x = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert len(got) == 4 * 502
    signs = {r.component: np.sign(r.whitened * white[7, r.component - 1]) for r in got if r.vec_id == 7}
    for r in got:
        i = 6 if r.vec_id is None else 0 if r.vec_id >= 1000 else r.vec_id
        assert abs(r.whitened * signs[r.component] - white[i, r.component - 1]) < 1e-9
        assert r.n == n and int(r.deviation) == ((n * x[i] - sums) ** 2).sum() and r.identity_error < 1e-9
        assert abs(r.explained - variances[::-1][r.component - 1] / variances.sum()) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_without_variance_there_are_no_components(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten_embeddings(table, str(tmp_path / "distinct")).count() == 0
