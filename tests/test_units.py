"""Inline cases for the expressions and operators, on small rows built here."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featureflow.functions import hashing as H
from featureflow.functions import text as X
from featureflow.functions import vectors as V
from featureflow.operators import encoding as E
from featureflow.operators.linalg import center, collect_moments, moment_sums, unit_eigvectors
from featureflow.operators.ordering import global_index, top_k, top_k_per_group
from featureflow.sources.adlog import field_parts, parse_ad_lines
from featureflow.sources.songs import parse_song_lines
from featureflow.sources.points import valid_points


def one(df):
    return df.collect()[0][0]


def test_range_sums(spark):
    df = spark.range(100000)
    assert one(df.agg(F.sum("id"))) == 4999950000
    assert one(df.where(F.pmod("id", F.lit(7)) == 0).agg(F.sum("id"))) == 714264285


def test_map_filter_reduce(spark):
    df = spark.range(10).select((F.col("id") * 5).alias("x"))
    assert one(df.where(F.pmod("x", F.lit(2)) == 0).agg(F.sum("x"))) == 100


def test_clean_text_fixture_and_laws(spark):
    rows = [(" The Elephant's 4 cats. ",), ("Hi, you!",), (" No under_score!",), (" \tA|b+=c`— ",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(X.clean_text(F.col("t")).alias("c"))
    got = [r.c for r in df.collect()]
    assert got == ["the elephants 4 cats", "hi you", "no underscore", "a|b+=c`—", None]
    twice = spark.createDataFrame([(g,) for g in got], "t string").select(X.clean_text(F.col("t")).alias("c"))
    assert [r.c for r in twice.collect()] == got


def test_words_split_on_unicode_white_space(spark):
    df = spark.createDataFrame([("a b\tc  d　e",), ("",)], "t string")
    got = [r.w for r in df.select(X.words(F.col("t")).alias("w")).collect()]
    assert got == [["a", "b", "c", "d", "e"], []]


def test_space_tokens_keep_empties(spark):
    df = spark.createDataFrame([("a  b",), ("",)], "t string")
    got = [r.w for r in df.select(X.space_tokens(F.col("t")).alias("w")).collect()]
    assert got == [["a", "", "b"], [""]]


def test_word_counts_fixture(spark):
    from featureflow.operators.words import word_counts, word_totals
    rows = [(i, 1, w) for i, w in enumerate(["cat", "elephant", "rat", "rat", "cat"])]
    corpus = spark.createDataFrame(rows + rows[:2], "line_id long, work_id int, text string")
    counts = {r.word: r["count"] for r in word_counts(corpus).collect()}
    assert counts == {"cat": 2, "elephant": 1, "rat": 2}
    t = word_totals(corpus).collect()[0]
    assert (t.n_words, t.n_unique, round(t.mean_frequency, 2)) == (5, 3, 1.67)


def _md5_mod(token: str, b: int) -> int:
    return int(hashlib.md5(token.encode()).hexdigest(), 16) % b


@pytest.mark.parametrize("b", [4, 16, 100, 32768, 2**31 - 1])
def test_md5_bucket_matches_128_bit_modulo(spark, b):
    tokens = ["mouse0", "black1", "cat0", "tabby1", "mouse2", "bear0", "salmon2", "", "11", "é3"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [r.b for r in df.select(H.md5_bucket(F.col("t"), b).alias("b")).collect()]
    assert got == [_md5_mod(t, b) for t in tokens]


@pytest.mark.parametrize("share", [0.0, 0.1, 0.5, 1.0])
def test_draws_compare_like_numbers(spark, share):
    key = F.col("id").cast("string")
    df = spark.range(2000).select((H.split_unit(key) < share).alias("want"), H.falls_under(key, share).alias("got"))
    assert df.where("want IS DISTINCT FROM got").count() == 0


def test_hashed_fixture_rows(spark):
    # The three categorical sample rows; bold values in the fixture list are {2:1, 3:1}
    # for the first row with 4 buckets and {5:1, 14:1, 72:1} for the third with 100.
    rows = [
        (0, [(0, "mouse"), (1, "black")]),
        (1, [(0, "cat"), (1, "tabby"), (2, "mouse")]),
        (2, [(0, "bear"), (1, "black"), (2, "salmon")]),
    ]
    df = spark.createDataFrame(rows, "line_id long, features array<struct<field:int,value:string>>")
    four = {r.line_id: dict(zip(r.f.indices, r.f.values))
            for r in E.with_hashed_features(df, out="f", num_buckets=4).collect()}
    hundred = {r.line_id: dict(zip(r.f.indices, r.f.values))
               for r in E.with_hashed_features(df, out="f", num_buckets=100).collect()}
    assert four[0] == {2: 1.0, 3: 1.0}
    assert four[1] == {0: 2.0, 2: 1.0}
    assert hundred[2] == {5: 1.0, 14: 1.0, 72: 1.0}


def test_each_row_is_hashed_on_its_own(spark):
    pair = [(0, "cat"), (12, "1"), (2, "11"), (1, None)]  # fields 12 and 2 give the same token "112", which counts once
    df = spark.createDataFrame([(1, pair), (1, pair), (2, []), (3, None)],
                               "line_id long, features array<struct<field:int,value:string>>")
    got = sorted((r.line_id, r.f.size, r.f.indices, r.f.values) for r in E.with_hashed_features(df, out="f", num_buckets=1000).collect())
    want = sorted([_md5_mod("cat0", 1000), _md5_mod("112", 1000)])
    assert got == [(1, 1000, want, [1.0, 1.0])] * 2 + [(2, 1000, [], []), (3, 1000, [], [])]


def test_lines_split_at_tabs_and_commas_without_a_trailing_carriage_return(spark):
    lines = ["1\ta,b\r", "\r", "a\rb\t", "a\r\r", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, line string")
    got = [r.parts for r in df.select("i", field_parts(F.col("line")).alias("parts")).orderBy("i").collect()]
    assert got == [["1", "a", "b"], [""], ["a\rb", ""], ["a\r"], [""], None]


def test_one_hot_dictionary_and_encoders(spark):
    rows = [
        (0, 1.0, [(0, "mouse"), (1, "black")]),
        (1, 0.0, [(0, "cat"), (1, "tabby"), (2, "mouse")]),
        (2, 1.0, [(0, "bear"), (1, "black"), (2, "salmon")]),
    ]
    df = spark.createDataFrame(rows, "line_id long, label double, features array<struct<field:int,value:string>>")
    pairs = df.select("line_id", F.inline("features"))
    d = E.one_hot_dictionary(pairs)
    got = sorted((r.field, r.value, r.idx) for r in d.collect())
    assert got == [(0, "bear", 0), (0, "cat", 1), (0, "mouse", 2), (1, "black", 3), (1, "tabby", 4),
                   (2, "mouse", 5), (2, "salmon", 6)]
    enc = {r.line_id: r.features.indices for r in E.encode_one_hot(df, d, strict=True).collect()}
    assert enc == {0: [2, 3], 1: [1, 4, 5], 2: [0, 3, 6]}
    unseen = spark.createDataFrame([(9, 0.0, [(0, "dog"), (1, "black")]), (8, 0.0, [(0, "dog")])],
                                   "line_id long, label double, features array<struct<field:int,value:string>>")
    ign = {r.line_id: r.features.indices for r in E.encode_one_hot(unseen, d).collect()}
    assert ign == {9: [3], 8: []}
    with pytest.raises(Exception):
        E.encode_one_hot(unseen, d, strict=True).collect()


def test_lines_are_encoded_in_chunks(spark, monkeypatch, capsys):
    monkeypatch.setattr(E, "CHUNK_LINES", 7)
    lines = {i: [(0, f"v{i % 5}"), (1, ""), (2, f"v{i}")] for i in range(40)} | {40: []}
    dictionary = [(1, "", 0), *[(0, f"v{k}", k + 1) for k in range(5)], *[(2, f"v{i}", i + 6) for i in range(0, 40, 2)]]
    encoded = E.encode_one_hot(
        spark.createDataFrame(list(lines.items()), "line_id long, features array<struct<field:int,value:string>>"),
        spark.createDataFrame(dictionary, "field int, value string, idx long"))
    index = {(f, v): i for f, v, i in dictionary}
    got = {r.line_id: r.features for r in encoded.collect()}
    assert {i: f.indices for i, f in got.items()} == {i: sorted(index[p] for p in pairs if p in index) for i, pairs in lines.items()}
    assert all(f.size == len(dictionary) and f["values"] == [1.0] * len(f.indices) for f in got.values())
    encoded.explain()
    assert "collect_list" not in capsys.readouterr().out  # a task would hold every entry of its lines at once


def test_dictionary_merge_keeps_indices(spark):
    existing = spark.createDataFrame([(0, "a", 0), (0, "b", 1)], "field int, value string, idx long")
    pairs = spark.createDataFrame([(1, 0, "b"), (2, 0, "c"), (3, 1, "a")], "line_id long, field int, value string")
    fresh = sorted(tuple(r) for r in E.merge_into_dictionary(existing, pairs).collect())
    assert fresh == [(0, "c", 2), (1, "a", 3)]


def test_vector_expressions(spark):
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0], [1.0, 2.0, 3.0, 4.0], [x / 2 for x in range(10)], [5 + x / 2 for x in range(10)])],
        "a array<double>, b array<double>, u array<double>, v array<double>",
    )
    r = df.select(
        V.scale(F.col("a"), 5).alias("s"), V.tail(F.col("b"), 3).alias("t"), V.tail(F.col("a"), 9).alias("t9"),
        V.multiply(F.col("u"), F.col("v")).alias("m"), V.dot(F.col("u"), F.col("v")).alias("d"),
        V.two_way_interactions(F.array(F.lit(2.0), F.lit(3.0))).alias("i"),
    ).collect()[0]
    assert r.s == [5.0, 10.0, 15.0] and r.t == [2.0, 3.0, 4.0] and r.t9 == [1.0, 2.0, 3.0]
    assert r.m[:3] == [0.0, 2.75, 6.0] and r.m[-1] == 42.75 and r.d == 183.75
    assert r.i == [2.0, 3.0, 4.0, 6.0, 6.0, 9.0]
    with pytest.raises(Exception):
        df.select(V.multiply(F.col("a"), F.col("b"))).collect()


def test_sparse_dot_equals_dense(spark):
    df = spark.createDataFrame(
        [((4, [1, 3], [3.0, 4.0]),), ((4, [3], [1.0]),)],
        "sv struct<size:int,indices:array<int>,values:array<double>>",
    )
    w = F.array(*[F.lit(x) for x in [0.4, 3.1, -1.4, -0.5]])
    got = [round(r.d, 10) for r in df.select(V.sparse_dot_dense(F.col("sv"), w).alias("d")).collect()]
    assert got == [7.3, -0.5]
    dense = [r.x for r in df.select(V.sparse_to_dense(F.col("sv")).alias("x")).collect()]
    assert dense == [[0.0, 3.0, 0.0, 4.0], [0.0, 0.0, 0.0, 1.0]]


def test_split_is_key_based(spark):
    df = spark.range(2000).select(F.col("id").alias("k"))
    a = {r.k: r.s for r in df.select("k", H.split_of(F.col("k")).alias("s")).collect()}
    b = {r.k: r.s for r in df.repartition(7).union(df).select("k", H.split_of(F.col("k")).alias("s")).collect()}
    assert a == b
    u = lambda k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 2**32
    for k in (0, 17, 1999):
        want = "train" if u(k) < 0.8 else "validation" if u(k) < 0.9 else "test"
        assert a[k] == want


def test_global_index_is_gap_free_and_partition_independent(spark):
    df = spark.createDataFrame([(i % 37, i, float(i % 2)) for i in range(500)], "k int, id long, y double")
    first = global_index(df, [F.col("k"), F.col("id")], "ix", running_sums={"cum": "y"})
    second = global_index(df.repartition(13), [F.col("k"), F.col("id")], "ix", num_partitions=5)
    rows = sorted((r.k, r.id, r.ix, r.cum) for r in first.collect())
    assert [r[2] for r in rows] == list(range(500))
    expect_cum = np.cumsum([float(r[1] % 2) for r in rows])
    assert np.allclose([r[3] for r in rows], expect_cum)
    assert {(r.id, r.ix) for r in second.collect()} == {(r[1], r[2]) for r in rows}


def test_top_k_per_group_handles_a_hot_group(spark):
    rows = [(1, f"w{i:04d}", 1000 - i) for i in range(1000)] + [(2, "a", 5), (2, "b", 5), (2, "c", 1)]
    df = spark.createDataFrame(rows, "g int, word string, count long")
    ranked = top_k_per_group(df, ["g"], 3, [F.col("count").desc(), F.col("word").asc()], tie_key="word")
    got = sorted((r.g, r.rank, r.word) for r in ranked.collect())
    assert got == [(1, 1, "w0000"), (1, 2, "w0001"), (1, 3, "w0002"), (2, 1, "a"), (2, 2, "b"), (2, 3, "c")]


def test_parsers_reject_malformed_lines(spark):
    # Made-up raw lines for the test: valid, carriage return, too few fields, bad label, header.
    ok = "1," + ",".join(["5"] * 13) + "," + ",".join(["a1b2c3d4"] * 26)
    rows = [(1, ok), (2, ok.replace(",", "\t") + "\r"), (3, "1,2,3"), (4, "NA" + ok[1:]), (5, "label,i1"), (1, ok)]
    parsed = parse_ad_lines(spark.createDataFrame(rows, "line_id long, line string"))
    got = sorted((r.line_id, r.label, len(r.features)) for r in parsed.collect())
    assert got == [(1, 1.0, 39), (2, 1.0, 39)]
    songs = spark.createDataFrame(
        [(1, "2001.0," + ",".join(["0.5"] * 12)), (2, "2001," + ",".join(["1e-3"] * 12)),
         (3, "2001," + ",".join(["0.5"] * 11)), (4, "2001,NaN," + ",".join(["0.5"] * 11)),
         (5, "2001;" + ";".join(["0.5"] * 12)), (6, "2001,," + ",".join(["0.5"] * 11)),
         (7, "2001,1e999," + ",".join(["0.5"] * 11))],
        "record_id long, line string",
    )
    assert sorted(r.record_id for r in parse_song_lines(songs).collect()) == [1, 2]


def test_valid_points_rules(spark):
    rows = [(1, "planar", [1.0, 2.0]), (2, "planar", [1.0]), (3, "planar", [1.0, None]),
            (4, "planar", [float("nan"), 1.0]), (5, "planar", None), (1, "planar", [1.0, 2.0]),
            (6, "other", [1.0, 2.0])]
    df = spark.createDataFrame(rows, "point_id long, set_name string, features array<double>")
    assert [r.point_id for r in valid_points(df).collect()] == [1]


def test_pca_rank_one_and_correlated_points(spark):
    rows = [(i, "s", [float(4 * i + j) for j in range(4)]) for i in range(5)]
    df = spark.createDataFrame(rows, "point_id long, set_name string, features array<double>")
    centred = center(df, "features", ["set_name"])
    m = collect_moments(moment_sums(centred, "centred", "set_name"), "set_name")["s"]
    vals, vecs = unit_eigvectors(m.xtx / m.n)
    assert np.allclose(vals, [128.0, 0, 0, 0], atol=1e-9)
    assert np.allclose(vecs[:, 0], [0.5] * 4)
    rng = np.random.RandomState(142)
    pts = rng.multivariate_normal([50, 50], [[1, 0.9], [0.9, 1]], 100)
    df = spark.createDataFrame([(i, "s", [float(a), float(b)]) for i, (a, b) in enumerate(pts)],
                               "point_id long, set_name string, features array<double>")
    m = collect_moments(moment_sums(center(df, "features", ["set_name"]), "centred", "set_name"), "set_name")["s"]
    cov = m.xtx / m.n
    assert np.allclose(cov, [[0.99558386, 0.90148989], [0.90148989, 1.08607497]], rtol=1e-5)
    vals, vecs = unit_eigvectors(cov)
    assert np.allclose(vals, [1.94345403, 0.13820481], rtol=1e-5)
    assert np.allclose(np.abs(vecs[:, 0]), [0.68915649, 0.72461254], rtol=1e-5)


def test_fold_by_key_matches_a_plain_fold(spark):
    from featureflow.operators.udfs import fold_by_key
    rows = [("hot", i) for i in range(500)] + [("a", 3), ("a", None), ("b", None), ("c", -2)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    got = {r.k: r.v for r in fold_by_key(df, ["k"], "v", lambda x, y: x + y, "bigint").collect()}
    assert got == {"hot": sum(range(500)), "a": 3, "b": None, "c": -2}
    total = fold_by_key(df, [], "v", max, "bigint").collect()
    assert [r.v for r in total] == [499]
