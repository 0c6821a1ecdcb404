"""Whitening against numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salestally.llm import whitening


def _plain(vectors: list[list[int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    distinct = np.unique(np.array(vectors), axis=0).astype(float)
    x = distinct - distinct.mean(0)
    values, q = np.linalg.eigh(x.T @ x / len(x))
    return values[::-1][:k], q[:, ::-1][:, :k]


@pytest.mark.parametrize("size, decay", [(5, 1.0), (120, 0.9), (90, 1.0)])
def test_leading_eigenvectors(size, decay):
    """A steep spectrum converges in a thin block, a flat one after the block has grown."""
    rng = np.random.default_rng(4)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    spectrum = 100 * decay ** np.arange(size) + np.linspace(1, 0, size)
    v, widths = (q * spectrum) @ q.T, []

    def times(block):
        widths.append(block.shape[1])
        return v @ block

    values, found = whitening.leading_eigenvectors(times, size, 4)
    assert np.allclose(values, spectrum[:4], rtol=1e-12)
    assert np.allclose(np.abs(np.sum(found * q[:, :4], 0)), 1, atol=1e-10)
    assert decay == 1.0 or max(widths) == 4 + whitening.SPARE


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 50 + 10 ** 6).astype(int).tolist()
    vectors += [vectors[0]] * 200  # copies must not weigh more
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, codes array<long>").repartition(7)
    model = whitening.fit(df, "codes", 4)
    values, q = _plain(vectors, 4)
    n, sums = 300, np.unique(np.array(vectors), axis=0).sum(0)
    assert (model.n, model.sums) == (n, sums.tolist()) and model.identity_error < 1e-9
    assert np.allclose(model.variances, values)
    for row in whitening.whiten(df, "codes", model).collect():
        x = np.array(vectors[row.vec_id])
        assert row.deviation == ((n * x - sums) ** 2).sum()
        assert np.allclose(np.abs(row.whitened), np.abs((x - sums / n) @ q / np.sqrt(values)))


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], "a"), (2, None, "a"), (3, [1.0, None], "a"), (4, [float("nan"), 1.0], None),
            (5, [float("inf"), 1.0], "b"), (6, [1.0], "b"), (7, [], "b"), (8, [3.0, 2.0], "c"), (8, [3.0, 2.0], "c"),
            (None, [-2.51, 2.0], "c")]
    df = spark.createDataFrame(rows, "vec_id int, v array<double>, deviation string").select(
        "*", whitening.fixed_point(F.col("v"), 10).alias("codes"), F.lit(1).alias("found"))
    model = whitening.fit(df, "codes")
    assert (model.n, model.sums, len(model.variances)) == (3, [14, 60], 1)  # the second entry never varies
    out = whitening.whiten(df, "codes", model).collect()
    assert sorted((r.vec_id or 0, r.found) for r in out) == [(0, 1), (1, 1), (8, 1), (8, 1)]
    one = whitening.whiten(df.limit(1), "codes", whitening.fit(df.limit(1), "codes")).collect()
    assert [(r.deviation, r.whitened) for r in one] == [(0, [])]
    none = df.where("vec_id > 9")
    assert whitening.whiten(none, "codes", whitening.fit(none, "codes")).collect() == []


def test_distances_beyond_a_long_are_null(spark):
    df = spark.createDataFrame([([2 ** 35],), ([0],), ([1],)], "codes array<long>")
    out = whitening.whiten(df, "codes", whitening.fit(df, "codes")).collect()
    assert all(r.deviation is None for r in out)
