"""Model jobs against NumPy on small tables built here; all records and log lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
import pytest

from featureflow.operators.calibration import apply_curve, rising_curve
from featureflow.operators.reach import add_daily_sketches, reach_of_spans
from featureflow.operators.resampling import rmse_differences
from featureflow.operators.similarity import most_similar
from featureflow.operators.speeches import speeches
from featureflow.plans import points, songs
from featureflow.sources.keyed_table import read_table as read_keyed

UTC = dt.timezone.utc


def unit(key: str) -> float:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32


def split(key) -> str:
    u = unit(key)
    return "train" if u < 0.8 else "validation" if u < 0.9 else "test"


def descent(x, y, steps, step, reg, start, link=lambda m: m, batch=None):
    w = np.zeros(x.shape[1])
    w[-1] = start
    for t in range(1, steps + 1):
        own = np.ones(len(x), dtype=bool) if batch is None else batch(t)
        if own.any():
            e = step / np.sqrt(t)
            w = (1 - e * reg) * w - e * ((link(x[own] @ w) - y[own])[:, None] * x[own]).mean(axis=0)
    return w


def sigmoid(m):
    return 1 / (1 + np.exp(-m))


def interactions(x):
    return np.hstack([x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1), np.ones((len(x), 1))])


@pytest.fixture(scope="module")
def song_tables(spark, tmp_path_factory):
    rng = np.random.default_rng(1)
    x = rng.random((400, 12)).round(4)
    year = np.clip(1960 + 30 * x[:, 0] + 15 * x[:, 1] * x[:, 2] + rng.normal(0, 1, 400), 1922, 2011).round()
    lines = [(i, ",".join(map(str, [y, *row]))) for i, (y, row) in enumerate(zip(year, x))]
    artist = [None if i % 20 == 0 else i // 4 for i in range(390)]  # the last ten have no credit
    folder = str(tmp_path_factory.mktemp("songs"))
    spark.createDataFrame([*lines, lines[3], (999, "1990,x")], "record_id long, line string").write.parquet(f"{folder}/song_lines.parquet")
    spark.createDataFrame([*enumerate(artist), (5, 1)], "record_id long, artist_id long").write.parquet(f"{folder}/song_credits.parquet")
    parts = np.array([split(i) for i in range(400)])
    return folder, x, year, parts, artist + [None] * 10


def weights(df):
    found = {r.feature_index: r.weight for r in df.collect()}
    return np.array([found[i] for i in range(len(found) - 1)] + [found[-1]] if -1 in found else [found[i] for i in range(len(found))])


def test_song_models(spark, song_tables):
    folder, x, year, parts, _ = song_tables
    y, train = year - year.min(), parts == "train"
    one = np.hstack([x, np.ones((400, 1))])
    ridge = descent(one[train], y[train], 500, 1.0, 0.1, 1.0)
    assert np.allclose(weights(songs.ridge_sgd(spark, folder)), ridge)
    assert np.allclose(weights(songs.ridge_sgd_minibatch(spark, folder, iterations=30, fraction=1.0)),
                       weights(songs.ridge_sgd(spark, folder, iterations=30)))
    ids = np.arange(400)[train]
    drawn = descent(one[train], y[train], 60, 1.0, 0.1, 1.0, batch=lambda t: np.array([unit(f"{t}:{i}") < 0.1 for i in ids]))
    assert np.allclose(weights(songs.ridge_sgd_minibatch(spark, folder, iterations=60)), drawn)
    predicted = {r.record_id: r for r in songs.song_year_predictions(spark, folder).collect()}
    assert len(predicted) == 400 and all(predicted[i].split == parts[i] and predicted[i].year == year[i] for i in range(400))
    assert np.allclose([predicted[i].predicted_year for i in range(400)], one @ ridge + year.min())
    plain = np.zeros(12)
    for i in range(1, 51):
        plain -= x[train].T @ (x[train] @ plain - y[train]) / (train.sum() * np.sqrt(i))
    assert np.allclose(weights(songs.linreg_gradient_descent(spark, folder)), plain)
    curve = songs.training_curve(spark, folder).orderBy("iteration").collect()
    assert len(curve) == 50 and np.isclose(curve[0].rmse, np.sqrt((y[train] ** 2).mean()))


def test_song_grids(spark, song_tables):
    folder, x, year, parts, _ = song_tables
    y, train, val = year - year.min(), parts == "train", parts == "validation"
    one = np.hstack([x, np.ones((400, 1))])

    def rmse(steps, step, reg):
        return np.sqrt(((one[val] @ descent(one[train], y[train], steps, step, reg, 1.0) - y[val]) ** 2).mean())

    grid = songs.grid_regularization(spark, folder).orderBy("ordinal").collect()
    assert np.allclose([r.val_rmse for r in grid], [rmse(500, 1.0, r.reg_param) for r in grid])
    best = min(grid, key=lambda r: r.val_rmse)
    assert [r for r in grid if r.chosen] == [best]
    sweep = {(r.step, r.iterations): r for r in songs.sweep_step_iterations(spark, folder).collect()}
    assert np.isclose(sweep[1e-5, 500].val_rmse, rmse(500, 1e-5, best.reg_param)) and sweep[10.0, 500].diverged
    surface = {(r.iterations, r.reg_param): r.val_rmse for r in songs.regression_tuning_surface(spark, folder).collect()}
    assert len(surface) == 36 and np.isclose(surface[100, 1e-2], rmse(100, 1.0, 1e-2))
    wide = interactions(x)
    steps = descent(wide[train], y[train], 500, 0.1, 1e-10, 1.0)
    found = {(r.split, r.model): r for r in songs.song_year_regression(spark, folder).collect()}
    for p in ("train", "validation", "test"):
        own = parts == p
        assert found[p, "interactions"].n_rows == own.sum()
        assert np.isclose(found[p, "interactions"].rmse, np.sqrt(((wide[own] @ steps - y[own]) ** 2).mean()), rtol=1e-6)


def test_songs_split_by_artist(spark, song_tables):
    folder, x, year, _, artist = song_tables
    y, wide = year - year.min(), interactions(x)
    # Record 5 has two credits in the table: it counts once for each of them, under its own split.
    rows = [(i, artist[i]) for i in range(400)] + [(5, 1)] * (artist[5] != 1)
    i = np.array([r[0] for r in rows])
    found = {(r.split_by, r.split): r for r in songs.song_year_artist_split(spark, folder).collect()}
    for by in ("record", "artist"):
        part = np.array([split(r if by == "record" or a is None else a) for r, a in rows])
        own = i[part == "train"]
        w = np.linalg.lstsq(np.vstack([wide[own] / np.sqrt(len(own)), np.sqrt(1e-10) * np.eye(157)]),
                            np.append(y[own] / np.sqrt(len(own)), np.zeros(157)), rcond=None)[0]
        for p in ("train", "validation", "test"):
            mine, r = i[part == p], found[by, p]
            assert r.n_records == len(mine) and r.n_artists == len({a for (_, a), q in zip(rows, part) if q == p and a is not None})
            assert np.isclose(r.baseline_rmse, np.sqrt(((y[mine] - y[own].mean()) ** 2).mean()))
            if p == "train":  # a near-singular fit: only errors on its own rows are settled to many digits
                assert np.isclose(r.rmse, np.sqrt(((y[mine] - wide[mine] @ w) ** 2).mean()), rtol=1e-3)


@pytest.fixture(scope="module")
def ad_table(spark, tmp_path_factory):
    rng = np.random.default_rng(4)
    rows, facts = [], []
    for i in range(240):
        shown = dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(hours=int(rng.integers(0, 21 * 24)))
        received = shown + dt.timedelta(hours=int(rng.integers(1, 60)))
        values = [str(rng.integers(0, 4)) if f < 3 else "" for f in range(39)]
        click = int(rng.random() < (0.6 if values[0] == "1" else 0.2))
        rows.append((i, "f", i, shown, received, "\t".join([str(click), *values])))
        facts.append((shown, received, click, values))
    folder = str(tmp_path_factory.mktemp("ads"))
    spark.createDataFrame([*rows, rows[0]], "line_id long, file_name string, line_no long, shown_at timestamp, received_at timestamp, line string"
                          ).write.parquet(f"{folder}/ad_log_lines.parquet")
    return folder, facts


def one_hot(values, known):
    return np.array([[float((f, v[f]) == pair) for pair in known for f in (pair[0],)] + [1.0] for v in values])


def area(p, y):
    up, down = p[y == 1], p[y == 0]
    return ((up[:, None] > down + 1e-12).mean() + (abs(up[:, None] - down) <= 1e-12).mean() / 2) if len(up) and len(down) else None


def test_components_and_scores_of_points(spark, tmp_path):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(200, 2)) @ np.array([[3.0, 1.0], [0.0, 0.5]]) + 7
    now = dt.datetime(2026, 3, 2, tzinfo=UTC)
    spark.createDataFrame([(i, "planar", now, v.tolist()) for i, v in enumerate(x)] + [(900, "planar", now, [1.0])],
                          "point_id long, set_name string, taken_at timestamp, features array<double>").write.parquet(f"{tmp_path}/point_sets.parquet")
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    fit = points.pca_fit(spark, str(tmp_path)).orderBy("rank").collect()
    assert np.allclose([r.eigenvalue for r in fit], values[::-1])
    scores = {r.point_id: r.scores for r in points.pca_scores(spark, str(tmp_path)).collect()}
    assert np.allclose(np.abs([scores[i] for i in range(200)]), np.abs(x @ vectors[:, ::-1]))
    job = points.points_pca_job(spark, str(tmp_path)).orderBy("rank").collect()
    assert np.allclose([r.eigenvalue for r in job], values[::-1])


def test_components_of_song_features(spark, song_tables):
    folder, x, _, _, _ = song_tables
    rows = songs.song_feature_pca(spark, folder).orderBy("rank").collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose([r.eigenvalue for r in rows], values[::-1]) and [r.component is None for r in rows] == [False] * 3 + [True] * 9
    assert np.allclose(np.abs([r.component for r in rows[:3]]), np.abs(vectors.T[:-4:-1]))


def test_lasso_path(spark, song_tables):
    folder, x, year, parts, _ = song_tables
    y, train, val = year - year.min(), parts == "train", parts == "validation"
    rows = songs.song_lasso_path(spark, folder).collect()
    assert len(rows) == 11 * 13
    for k in range(11):
        own = {r.feature_index: r for r in rows if r.k == k}
        w, b, penalty = np.array([own[j].weight for j in range(12)]), own[-1].weight, own[0].reg_param
        left = y[train] - x[train] @ w - b
        slope = x[train].T @ left / train.sum()
        # the conditions for a minimum: what is left has mean 0, and no feature explains more of it than the penalty
        assert abs(left.mean()) < 1e-9 and np.all(np.abs(slope) <= penalty + 1e-9)
        assert np.allclose(slope[w != 0], penalty * np.sign(w[w != 0]), atol=1e-9)
        assert own[0].val_rmse == pytest.approx(np.sqrt(np.mean((y[val] - x[val] @ w - b) ** 2)))
        assert k or (not w.any() and b == pytest.approx(y[train].mean()))


def test_cross_validation_equals_separate_fits(spark, song_tables):
    folder, x, year, parts, _ = song_tables
    used = parts != "test"
    fold = np.array([int(unit(i) / 0.09) for i in range(400)])
    y, xb = year - year.min(), interactions(x)
    rows = {r.reg_param: r for r in songs.ridge_cross_validation(spark, folder).collect()}
    assert len(rows) == 6
    for reg in (1e-4, 1e-2, 1.0):
        squares = []
        for f in range(10):
            fit, own = used & (fold != f), used & (fold == f)
            w = np.linalg.solve(xb[fit].T @ xb[fit] / fit.sum() + reg * np.eye(157), xb[fit].T @ y[fit] / fit.sum())
            squares.append((y[own] - xb[own] @ w) ** 2)
        assert rows[reg].cv_rmse == pytest.approx(np.sqrt(np.concatenate(squares).mean()), rel=1e-6)
        assert rows[reg].n_rows == used.sum()
    assert [r.reg_param for r in rows.values() if r.chosen] == [min(rows, key=lambda reg: rows[reg].cv_rmse)]


def test_rmse_intervals(spark):
    rng = np.random.default_rng(5)
    errors = rng.normal(0, [2.0, 1.8, 2.5], (600, 3))
    table = spark.createDataFrame([(i, 0.0, *map(float, e)) for i, e in enumerate(errors)], "id long, label double, a double, b double, c double")
    got = {(r.model_a, r.model_b): r for r in rmse_differences(table, "id", "label", ["a", "b", "c"]).collect()}
    again = {(r.model_a, r.model_b): r for r in rmse_differences(table.orderBy("b").repartition(7), "id", "label", ["a", "b", "c"]).collect()}
    drawn = np.sqrt((errors[rng.integers(0, 600, (20_000, 600))] ** 2).mean(axis=1))
    for i, j in ((0, 1), (0, 2), (1, 2)):
        row = got["abc"[i], "abc"[j]]
        low, high = np.quantile(drawn[:, i] - drawn[:, j], [0.025, 0.975])
        assert row.n_rows == 600 and row.rmse_diff == pytest.approx(np.subtract(*np.sqrt((errors[:, [i, j]] ** 2).mean(axis=0))))
        assert abs(row.low - low) < (high - low) / 10 and abs(row.high - high) < (high - low) / 10
        assert np.allclose(again["abc"[i], "abc"[j]][2:], row[2:], rtol=1e-12)
    assert rmse_differences(table.limit(0), "id", "label", ["a", "b"]).count() == 0


def test_rising_curve(spark):
    rng = np.random.default_rng(6)
    score = rng.integers(0, 60, 500) / 60
    label = (rng.random(500) < score**2).astype(float)
    table = spark.createDataFrame([(float(s), float(x)) for s, x in zip(score, label)], "s double, y double").repartition(5)
    curve = rising_curve(table, "s", "y")
    points = sorted(set(score))
    n, total = (np.array([np.sum(w[score == p]) for p in points]) for w in (np.ones(500), label))
    sums = lambda a, i, j: a[i:j + 1].sum()
    want = [max(min(sums(total, i, j) / sums(n, i, j) for j in range(k, len(points))) for i in range(k + 1)) for k in range(len(points))]
    asked = spark.createDataFrame([(p,) for p in [-1.0, *map(float, points), 0.5001, 2.0]], "s double")
    got = {r.s: r.value for r in apply_curve(asked, curve, "s", "value").collect()}
    assert np.allclose([got[p] for p in points], want) and got[-1.0] == got[points[0]]
    assert got[2.0] == got[points[-1]] and got[0.5001] == got[0.5]
    assert apply_curve(asked, rising_curve(table.limit(0), "s", "y"), "s", "value").where("value is null").count() == len(got)


def test_daily_sketches(spark, tmp_path):
    rng = np.random.default_rng(7)
    day = lambda d: dt.date(2026, 3, 1 + d)
    rows = [(day(d), f, "" if v == 0 else str(v)) for d in range(6) for f, n in ((0, 3), (1, 20_000)) for v in rng.integers(0, n, 4_000).tolist()]
    late = [(day(2), 1, f"late {i}") for i in range(3_000)]
    schema, path = "day date, field int, value string", str(tmp_path / "daily")
    add_daily_sketches(spark.createDataFrame(rows, schema), "field", "value", path, 0)
    before = {(r.day, r.field): bytes(r.sketch) for r in read_keyed(spark, path).collect()}
    add_daily_sketches(spark.createDataFrame(late + rows[:100], schema), "field", "value", path, 1)
    after = {(r.day, r.field): bytes(r.sketch) for r in read_keyed(spark, path).collect()}
    assert len(after) == len(before) and {k for k in after if after[k] != before[k]} <= {(day(2), 1), (day(0), 0)}
    spans = reach_of_spans(spark, path, "field").collect()
    assert len(spans) == 2 * 21
    for r in spans:
        exact = len({v for d, f, v in rows + late if f == r.field and r.from_day <= d <= r.to_day})
        assert r.estimate == pytest.approx(exact, rel=0.05)


@pytest.mark.parametrize("block_entries", [500_000, 40])
def test_most_similar_rows(spark, block_entries):
    rng = np.random.default_rng(9)
    x = rng.poisson(0.4, (30, 25)) + np.eye(30, 25, dtype=int)
    x[7], x[25:, 0] = 2 * x[3], 5
    entries = [("ab"[r % 2], r, f"w{c}", int(x[r, c])) for r in range(30) for c in np.flatnonzero(x[r])]
    table = spark.createDataFrame(entries, "lang string, work int, word string, n long")
    got = {(r.work, r["rank"]): r for r in most_similar(table, "lang", "work", "word", "n", 5, block_entries).collect()}
    assert len(got) == 30 * 5
    size = np.sqrt((x * x).sum(axis=1))
    for r in range(30):
        order = sorted((-round(x[r] @ x[s] / size[r] / size[s], 9), s) for s in range(r % 2, 30, 2) if s != r)[:5]
        assert [got[r, i + 1].similar for i in range(5)] == [s for _, s in order]
        assert np.allclose([got[r, i + 1].similarity for i in range(5)], [-c for c, _ in order], atol=1e-9)


def test_speeches_run_on_into_the_next_file(spark):
    lines = [(1, "b", 1, "still  Anna"), (2, "b", 2, " BEN. "), (3, "a", 2, "ANNA."), (4, "a", 1, "A play"), (5, "a", 3, "Hello,\t"), (6, "a", 4, " \t"),
             (7, "c", 1, None), (8, "c", 2, "[Exit]"), (9, "d", 1, "É B. Z."), (10, "d", 2, "ÉB  Z."), (11, "d", 3, "X.")]
    table = spark.createDataFrame([(i, w, *r) for w in (1, 2) for i, *r in [(100 * w + x[0], *x[1:]) for x in lines]],
                                  "line_id long, work_id int, file_name string, line_no int, text string")
    got = sorted(tuple(r) for r in speeches(table).where("work_id = 2").collect())
    assert got == [(202, 2, 2, "BEN", 2, "[Exit]\nÉ B. Z."), (203, 2, 1, "ANNA", 2, "Hello,\t\nstill  Anna"), (210, 2, 3, "ÉB  Z", 1, "X.")]
    assert speeches(table.limit(0)).count() == 0
