"""Whitened vectors against a plain eigendecomposition, on small rows that include odd ones."""

import numpy as np
from pyspark.sql import functions as F

from cabflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA).repartition(3)


def whitened(df, **options):
    return whitening.whiten(df, "vec_id", whitening.on_grid(F.col("embedding"), 64, 1000), **options).collect()


def test_equals_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(300, 6)) * [9, 5, 3, 1, 0.5, 0] + 40).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    copies = [(1000 + i, values[7].tolist()) for i in range(200)]
    odd = [(-1, None), (-2, []), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6),
           (-6, [1e30] * 6), (-7, [1.0, 2.0])]
    got = whitened(vectors(spark, rows + copies + odd), components=4)
    assert sorted(r.vec_id for r in got) == sorted(i for i, _ in rows + copies)

    x = np.floor(64 * values.astype(float)).astype(np.int64) + 1000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1][:4], directions[:, ::-1][:, :4]
    by_id = {r.vec_id: r for r in got}
    ours = np.array([by_id[i].whitened for i in range(300)])
    plain = (x - sums / n) @ directions / np.sqrt(variances)
    signs = np.sign((ours * plain).sum(axis=0))
    assert np.allclose(ours, plain * signs, rtol=0, atol=1e-9)
    assert by_id[1000].whitened == by_id[7].whitened
    for i in range(300):
        assert by_id[i].n == n and by_id[i].identity_error < 1e-9
        assert by_id[i].deviation == sum(int(d) ** 2 for d in n * x[i] - sums)
    assert np.allclose(by_id[0].explained, variances / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_small_variances_keep_their_precision(spark):
    rng = np.random.default_rng(6)
    turn, _ = np.linalg.qr(rng.normal(size=(5, 5)))
    values = (rng.normal(size=(400, 5)) * [1e6, 1e4, 100, 1, 0.1]) @ turn
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    got = whitened(df)
    assert len(got) == 400 and len(got[0].whitened) == 5
    assert got[0].identity_error < 1e-4


def test_tables_without_variance(spark):
    assert whitened(vectors(spark, [])) == []
    assert whitened(vectors(spark, [(1, None)])) == []
    assert whitened(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])) == []
    assert [len(r.whitened) for r in whitened(vectors(spark, [(1, [1.0, 2.0]), (None, [3.0, 2.0])]))] == [1, 1]


def test_distances_beyond_a_long_are_null():
    one = whitening.Whitening(1 << 20, np.array([0]), np.eye(1), np.ones(1), np.ones(1))
    assert one.deviation(np.array([[3], [1 << 40]])) == [9 << 40, None]
