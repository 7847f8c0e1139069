"""Approximate jobs checked against exact answers within their stated error bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureflow.plans import ads, text
from featureflow.sources.adlog import feature_pairs, parse_ad_lines
from featureflow.session import read_table


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_unique_words_within_five_percent(spark, path):
    exact = text.unique_words(spark, path).collect()[0].n_unique
    est = text.approx_unique_words(spark, path).collect()[0].estimate
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, path):
    counts = {r.word: r["count"] for r in text.word_count(spark, path).collect()}
    n = sum(counts.values())
    got = text.approx_top_words(spark, path).collect()
    for r in got:
        assert abs(r.est_count - counts[r.word]) <= 0.001 * n
    fifteenth = sorted(counts.values(), reverse=True)[14]
    present = {r.word for r in got}
    for w, c in counts.items():
        if c > fifteenth + 0.002 * n:
            assert w in present


def test_approx_field_cardinality_bounds(spark, path):
    pairs = feature_pairs(parse_ad_lines(read_table(spark, path, "ad_log_lines")))
    exact = {r.field: r.n for r in pairs.groupBy("field").agg(F.count_distinct("value").alias("n")).collect()}
    for r in ads.approx_field_cardinality(spark, path).collect():
        if exact[r.field] <= 100:
            assert r.estimate == exact[r.field]
        else:
            assert abs(r.estimate - exact[r.field]) <= 0.05 * exact[r.field]


def test_approx_quartiles_rank_error(spark, path):
    pairs = feature_pairs(parse_ad_lines(read_table(spark, path, "ad_log_lines"))).where(F.col("field") < 13)
    values = {}
    for r in pairs.select("field", F.col("value").try_cast("bigint").alias("v")).where("v IS NOT NULL").collect():
        values.setdefault(r.field, []).append(r.v)
    for r in ads.approx_int_field_quantiles(spark, path).collect():
        v = np.sort(np.array(values[r.field]))
        assert r.n == len(v)
        for q, target in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert q in set(v.tolist())
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            t = target * len(v)
            assert lo - 0.01 * len(v) <= t <= hi + 0.01 * len(v)
