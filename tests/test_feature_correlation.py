"""Correlation of long feature vectors against numpy."""

import numpy as np
from pyspark.sql import functions as F

from sparkmine.operators.scaling import feature_correlation


def test_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 7)) @ rng.normal(size=(7, 7)) + 1e6
    x[:, 5], x[:, 6] = 0.1, np.where(rng.random(400) < 0.99, np.nan, x[:, 6])
    x[rng.random(x.shape) < 0.1] = np.nan
    rows = [(["a", "b", None][k % 3], [None if np.isnan(v) else float(v) for v in r]) for k, r in enumerate(x)] + [("a", None), ("c", [1.0] * 7)]
    got = {(r.g, r.a, r.b): (r.pearson, r.n_rows) for r in feature_correlation(spark.createDataFrame(rows, "g string, v array<double>").repartition(4), "v", "g").collect()}
    assert len(got) == 4 * 21
    for (g, a, b), (pearson, n) in got.items():
        pair = np.array([[np.nan if r[1][k] is None else r[1][k] for k in (a, b)] for r in rows if r[0] == g and r[1]], float)
        pair = pair[~np.isnan(pair).any(axis=1)]
        assert n == len(pair)
        if n < 2 or (pair == pair[0]).all(axis=0).any():
            assert pearson is None
        else:
            assert abs(pearson - np.corrcoef(pair.T)[0, 1]) < (1e-8 if n > 10 else 1e-5)


def test_no_rows(spark):
    assert feature_correlation(spark.createDataFrame([], "g string, v array<double>"), "v", "g").count() == 0
    one = spark.range(5).select(F.lit("x").alias("g"), F.array(F.col("id")).alias("v"))
    assert feature_correlation(one, "v", "g").count() == 0
