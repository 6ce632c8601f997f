import numpy as np
import pytest

from tagpulse.llm import whitening

INPUT = "vec_id long, embedding array<float>"


def symmetric(rng, values):
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 4, 3.9, 1, 0.5], [5, 5, 5, 5, 1, 0], [4, 3, 2, 2, 2, 1], [1, 0, 0, 0, 0], [3], [2, 1], [1] * 6,
    [1000, 1, 0.9, 0.8, 0.79] + [0.1] * 60])
def test_leading_components_are_eigenvectors(values):
    matrix = symmetric(np.random.RandomState(1), np.array(values, float))
    found, vectors = whitening.leading_components(matrix, 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    np.testing.assert_allclose(found, want, atol=1e-11 * want[0])
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * want[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_pivots_count_eigenvalues():
    matrix = symmetric(np.random.RandomState(2), np.arange(20.0))
    assert [whitening.count_above(matrix, v) for v in (-1, 0.5, 7.5, 18.5, 30)] == [20, 19, 12, 1, 0]


def test_whitened_rows_equal_a_plain_version(spark, tmp_path):
    rng = np.random.RandomState(3)
    vectors = (rng.normal(size=(300, 9)) * [5, 3, 2, 1, .5, .4, .3, .2, .1]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(50)]
    odd = [(2000, None), (2001, []), (2002, [None] * 9), (2003, [float("nan")] * 9), (2004, [1.0] * 8 + [float("-inf")]), (None, vectors[1].tolist())]
    frame = spark.createDataFrame(rows + odd, INPUT).repartition(3)
    got = whitening.whiten(frame, f"{tmp_path}/w").collect()
    assert len(got) == 4 * 351
    x = np.floor(vectors.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in got:
        if r.vec_id is None:
            continue
        own = x[0 if r.vec_id >= 1000 else r.vec_id]
        k = -r.component
        assert (r.n, r.deviation) == (n, ((n * own - total) ** 2).sum())
        assert abs(r.whitened) == pytest.approx(abs((own - total / n) @ axes[:, k]) / values[k] ** .5, abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9


def test_tables_without_variance(spark, tmp_path):
    assert whitening.whiten(spark.createDataFrame([], INPUT), f"{tmp_path}/a").count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], INPUT), f"{tmp_path}/b").count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], INPUT), f"{tmp_path}/c").collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
    with pytest.raises(ValueError, match="dimensions"):
        whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], INPUT), f"{tmp_path}/d")
