"""Trainers against a direct row-by-row NumPy version of the same update, on rows built here."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featureflow.operators.linalg import collect_moments, moment_sums
from featureflow.operators.linear import gradient_descent


def _descent(x, y, iterations, step, reg, intercept=True):
    if intercept:
        x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    if intercept:
        w[-1] = 1.0
    for t in range(1, iterations + 1):
        e = step / np.sqrt(t)
        w = (1 - e * reg) * w - e * ((x @ w - y)[:, None] * x).mean(axis=0)
    return w


def test_gradient_fixtures():
    x = np.array([[3.0, 1.0, 4.0]]); y = np.array([2.0]); w = np.ones(3)
    assert np.allclose((x @ w - y) * x[0], [18, 6, 24])
    x = np.array([[-1.4, 4.2, 2.1]]); y = np.array([3.0]); w = np.array([0.24, 1.2, -1.4])
    assert np.allclose((x @ w - y) * x[0], [1.7304, -5.1912, -2.5956])


def test_ridge_from_moments_matches_row_by_row(spark):
    rng = np.random.RandomState(7)
    x = rng.rand(300, 5)
    y = x @ np.array([3.0, -2.0, 1.0, 0.5, 4.0]) + rng.normal(0, 0.1, 300) + 2
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                               "label double, features array<double>").withColumn("g", F.lit("train"))
    for intercept in (True, False):
        m = collect_moments(moment_sums(df.repartition(4), "features", "g", "label", intercept=intercept), "g")["train"]
        got = gradient_descent(m, 40, step=0.5, reg=0.01, intercept=intercept).weights[40]
        assert np.allclose(got, _descent(x, y, 40, 0.5, 0.01, intercept), rtol=1e-9, atol=1e-12)


def test_interaction_moments(spark):
    rng = np.random.RandomState(3)
    x = rng.rand(50, 3); y = rng.rand(50)
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                               "label double, features array<double>").withColumn("g", F.lit("s"))
    m = collect_moments(moment_sums(df, "features", "g", "label", interactions=True, intercept=True), "g")["s"]
    full = np.hstack([x, (x[:, :, None] * x[:, None, :]).reshape(50, 9), np.ones((50, 1))])
    assert np.allclose(m.xtx, full.T @ full) and np.allclose(m.xty, full.T @ y)
