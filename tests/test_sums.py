"""Sums that any order of the rows leaves the same, against exact fractions."""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from cabflow.functions.sums import steady_sum


def test_any_order_gives_the_same_bits(spark):
    rng = np.random.default_rng(8)
    values = [*(rng.random(5000) * 100).round(2).tolist(), *(-rng.random(500)).tolist(), 1e-9, 3e7, None, -0.1]
    exact = float(sum(Fraction(v) for v in values if v is not None))
    results = set()
    for seed in range(4):
        mixed = [values[i] for i in np.random.default_rng(seed).permutation(len(values))]
        df = spark.createDataFrame([(v,) for v in mixed], "x double").repartition(1 + 3 * seed)
        results.add(df.agg(steady_sum(F.col("x"))).first()[0])
    assert len(results) == 1 and math.isclose(results.pop(), exact, rel_tol=1e-15)


def test_odd_values(spark):
    inf, nan = math.inf, math.nan
    for values, expected in (([1.5, inf], inf), ([1.5, nan], nan), ([-inf, inf], nan), ([None], None), ([], None), ([1e300, 1.0], 1e300), ([-0.5], -0.5)):
        got = spark.createDataFrame([(v,) for v in values], "x double").agg(steady_sum(F.col("x"))).first()[0]
        assert repr(got) == repr(expected)
