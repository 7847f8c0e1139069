"""Line endings, exact integers, keyed tables without markers, streams with overlapping files, plans."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureflow.functions.hashing import split_of
from featureflow.operators.udfs import flat_map_rows, fold_by_key, map_rows
from featureflow.plans import ads, points, songs
from featureflow.session import job_folder, read_table
from featureflow.sources import keyed_table as K
from featureflow.sources.adlog import parse_ad_lines
from featureflow.sources.songs import parse_song_lines
from featureflow.streaming import jobs

SONG = "2001.0," + ",".join(["0.5"] * 12)


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("ending", ["\n", "\r", "\r\n", "\u0085"])
def test_song_lines_end_with_their_last_number(spark, ending):
    rows = spark.createDataFrame([(1, SONG), (2, SONG + ending)], "record_id long, line string")
    assert [r.record_id for r in parse_song_lines(rows).collect()] == [1]


def test_integers_stay_exact_in_user_functions(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([("a", big), ("a", None), ("a", 1), ("b", None)], "k string, v long")
    assert dict(fold_by_key(rows, ["k"], "v", max, "bigint").collect()) == {"a": big, "b": None}
    assert fold_by_key(rows, [], "v", max, "bigint").first().v == big
    assert {r.w for r in map_rows(rows, lambda v: v and v + 1, ["v"], "w", "long").collect()} == {big + 1, None, 2}
    twice = flat_map_rows(rows, lambda v: [(v,), (v,)], ["v"], ["k"], "w long")
    assert [r.w for r in twice.collect()].count(big) == 2


def test_keyed_table_needs_no_success_marker(spark):
    path = f"{job_folder(spark, 'markers')}/t"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        for _ in range(2):
            K.insert_new(spark.range(5).withColumnRenamed("id", "k"), path, "k")
            K.replace_by_key(spark.range(3).withColumnRenamed("id", "k"), f"{path}_v", "k", _)
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert K.read_table(spark, path).count() == 5 and K.read_table(spark, f"{path}_v").count() == 3


@pytest.mark.parametrize("files", [1, 3, 8])
def test_streams_count_every_line_once(spark, small, files):
    log = read_table(spark, small, "ad_log_lines")
    middle = log.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    base = job_folder(spark, "overlap")
    models = read_table(spark, small, "linear_models")
    for part in (F.unix_micros("received_at") <= middle, F.unix_micros("received_at") > middle):
        log.where(part).repartition(files).write.mode("append").parquet(f"{base}/landing")
        jobs.click_rate_hourly(spark, f"{base}/landing", f"{base}/a", f"{base}/a_progress")
        jobs.daily_log_loss(spark, f"{base}/landing", models, f"{base}/b", f"{base}/b_progress")
    valid = parse_ad_lines(log).count()
    assert K.read_table(spark, f"{base}/a/hourly").agg(F.sum("n_lines")).first()[0] == valid
    assert K.read_table(spark, f"{base}/b/daily").agg(F.sum("n_lines")).first()[0] == valid


def test_small_sides_are_broadcast_whatever_the_threshold(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (points.center_vectors, points.pca_scores):
            plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
            assert "CartesianProduct" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _song_rows(spark, small):
    lines = dict(read_table(spark, small, "song_lines").select("record_id", "line").collect())
    good = {}
    for k, line in lines.items():
        try:
            v = [float(x) for x in line.split(",")]
        except ValueError:
            continue
        if len(v) == 13 and np.isfinite(v).all():
            good[k] = v
    ids = spark.createDataFrame([(k,) for k in good], "k long").select("k", split_of(F.col("k")).alias("s"))
    split = dict(ids.collect())
    data = np.array(list(good.values()))
    x, y = data[:, 1:], data[:, 0] - data[:, 0].min()
    x = np.hstack([x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1), np.ones((len(x), 1))])
    return x, y, np.array([split[k] for k in good])


def test_song_models_match_row_wise_numpy(spark, small):
    x, y, split = _song_rows(spark, small)
    a, b = x[split == "train"], y[split == "train"]
    w = np.zeros(157)
    w[-1] = 1.0
    for t in range(1, 501):
        e = 0.1 / np.sqrt(t)
        w = (1 - e * 1e-10) * w - e * a.T @ (a @ w - b) / len(a)
    want = {s: np.sqrt(np.mean((y[split == s] - x[split == s] @ w) ** 2)) for s in set(split)}
    got = {r.split: r.rmse for r in songs.song_year_regression(spark, small).collect() if r.model == "interactions"}
    assert all(np.isclose(got[s], want[s], rtol=1e-8) for s in want)
    exact = {(r.split, r.solver): r.rmse for r in songs.song_ridge_closed_form(spark, small).collect()}
    best = np.sqrt(np.mean((b - a @ np.linalg.lstsq(a, b, rcond=None)[0]) ** 2))
    assert np.isclose(exact["train", "steps"], want["train"], rtol=1e-8)
    assert exact["train", "exact"] <= exact["train", "steps"] and np.isclose(exact["train", "exact"], best, rtol=1e-3)


def test_pruned_dictionary(spark, small):
    full = {(r.field, r.value): (r.idx, r.n_rows) for r in ads.ohe_dictionary_prune(spark, small, k=1).collect()}
    assert sorted(i for i, _ in full.values()) == list(range(len(full)))
    rows = sorted(ads.ohe_dictionary_prune(spark, small).collect(), key=lambda r: r.idx)
    assert [r.idx for r in rows] == list(range(len(rows))) and [r.old_idx for r in rows] == sorted(r.old_idx for r in rows)
    assert {(r.field, r.value) for r in rows} == {k for k, (_, n) in full.items() if n >= 10}
