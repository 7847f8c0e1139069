"""Song-year jobs: parsing, vector operations, supplied-model scoring, regression and tuning."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import vectors as V
from featureflow.functions.hashing import falls_under, split_of, split_unit
from featureflow.operators.evaluation import rmse_of, score_linear
from featureflow.operators.linalg import (
    center, collect_moments, element_sums, moment_sums, unit_eigvectors,
)
from featureflow.operators.linear import (
    cross_validated_rmse, exact_ridge, finite_or_none, gradient_descent, lasso_path, minibatch_descent,
)
from featureflow.operators.resampling import rmse_differences
from featureflow.operators.ordering import top_k
from featureflow.plans.sql_fragments import AD_VALID_CTE, SONG_VALID_CTE
from featureflow.session import job_folder, read_table
from featureflow.sources.adlog import parse_ad_lines, with_split
from featureflow.sources.models import attach_model
from featureflow.sources.songs import N_SONG_FIELDS, labelled_songs, parse_song_lines as parse_lines, shift_labels

SPLITS = ("train", "validation", "test")


def _raw(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "song_lines")


def _models(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "linear_models")


def songs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid records: record_id, label (year minus the minimum year), features, split."""
    return labelled_songs(_raw(spark, table_dir))


def _parsed(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse_lines(_raw(spark, table_dir))


# ---------------------------------------------------------------------------- parsing, labels

def parse_song_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw records to a year label and a 12-wide feature vector; invalid lines give no row."""
    return _parsed(spark, table_dir)


PARSE_SONG_LINES_SQL = f"WITH {SONG_VALID_CTE} SELECT record_id, year AS label, features FROM songs"


def label_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Smallest and largest year and their difference."""
    return _parsed(spark, table_dir).agg(
        F.min("label").alias("min_year"), F.max("label").alias("max_year")
    ).withColumn("year_range", F.col("max_year") - F.col("min_year"))


LABEL_RANGE_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT min(year) AS min_year, max(year) AS max_year, max(year) - min(year) AS year_range FROM songs
"""


def label_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Records per exact year, with the year shifted by the minimum."""
    parsed = _parsed(spark, table_dir)
    counts = parsed.groupBy(F.col("label").alias("year")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    low = parsed.agg(F.min("label").alias("_min"))
    return counts.crossJoin(F.broadcast(low)).select(
        "year", (F.col("year") - F.col("_min")).alias("shifted"), "n"
    )


LABEL_HISTOGRAM_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT year, year - (SELECT min(year) FROM songs) AS shifted, CAST(count(*) AS BIGINT) AS n
FROM songs GROUP BY year
"""


def shift_labels_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labels shifted so the smallest year becomes 0; features unchanged."""
    return shift_labels(_parsed(spark, table_dir)).select("record_id", "label", "features")


SHIFT_LABELS_SQL = f"WITH {SONG_VALID_CTE} SELECT record_id, label, features FROM songs"


def split_sizes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per split of the valid ad lines and of the valid song records."""
    ad = with_split(parse_ad_lines(read_table(spark, table_dir, "ad_log_lines"))).select(
        F.lit("ad").alias("source"), "split"
    )
    song = songs(spark, table_dir).select(F.lit("song").alias("source"), "split")
    counts = ad.unionByName(song).groupBy("source", "split").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(s, p) for s in ("ad", "song") for p in SPLITS], "source string, split string")
    return grid.join(counts, ["source", "split"], "left").select(
        "source", "split", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows")
    )


SPLIT_SIZES_SQL = f"""
WITH {AD_VALID_CTE}, {SONG_VALID_CTE},
grid AS (SELECT s.source, p.split FROM (SELECT unnest(['ad', 'song']) AS source) s,
         (SELECT unnest(['train', 'validation', 'test']) AS split) p),
c AS (SELECT 'ad' AS source, split, count(*) AS n FROM ad GROUP BY split
      UNION ALL SELECT 'song', split, count(*) FROM songs GROUP BY split)
SELECT grid.source, grid.split, CAST(coalesce(n, 0) AS BIGINT) AS n_rows
FROM grid LEFT JOIN c ON grid.source = c.source AND grid.split = c.split
"""


def take_first(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The first k raw records in arrival order (received_at, then record_id)."""
    rows = _raw(spark, table_dir).select("record_id", "received_at", "line").distinct()
    ranked = top_k(rows, k, [F.col("received_at").asc(), F.col("record_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "record_id", "line")


TAKE_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at, record_id) AS INTEGER) AS rank, record_id, line
FROM (SELECT DISTINCT record_id, received_at, line FROM song_lines)
ORDER BY received_at, record_id LIMIT 10
"""


# ---------------------------------------------------------------------------- vector operations

def _with_song_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    return attach_model(_parsed(spark, table_dir).select("record_id", "features"),
                        _models(spark, table_dir), "song_linear")


_SONG_W = "m AS (SELECT weights AS w, intercept FROM linear_models WHERE model_name = 'song_linear')"


def vector_multiply(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-feature contributions x_i * w_i of the supplied song model."""
    df = _with_song_weights(spark, table_dir)
    return df.select("record_id", V.multiply(F.col("features"), F.col("m_weights")).alias("contributions"))


VECTOR_MULTIPLY_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_W}
SELECT record_id, list_transform(range(1, 13), lambda i: features[i] * m.w[i]) AS contributions FROM songs, m
"""


def vector_add_subtract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Element-wise sum and difference of each feature vector and the supplied weights."""
    df = _with_song_weights(spark, table_dir)
    return df.select(
        "record_id",
        V.add(F.col("features"), F.col("m_weights")).alias("plus"),
        V.subtract(F.col("features"), F.col("m_weights")).alias("minus"),
    )


VECTOR_ADD_SUBTRACT_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_W}
SELECT record_id, list_transform(range(1, 13), lambda i: features[i] + m.w[i]) AS plus,
       list_transform(range(1, 13), lambda i: features[i] - m.w[i]) AS minus FROM songs, m
"""


def vector_dot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dense dot product of each feature vector with the supplied weights (no intercept)."""
    df = _with_song_weights(spark, table_dir)
    return df.select("record_id", V.dot(F.col("features"), F.col("m_weights")).alias("dot"))


VECTOR_DOT_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_W}
SELECT record_id, list_sum(list_transform(range(1, 13), lambda i: features[i] * m.w[i])) AS dot FROM songs, m
"""


def vector_slice(spark: SparkSession, table_dir: str) -> DataFrame:
    """Width, first element, first three and last three elements of each feature vector."""
    x = F.col("features")
    return _parsed(spark, table_dir).select(
        "record_id", F.size(x).cast("int").alias("width"), F.element_at(x, 1).alias("first"),
        V.head(x, 3).alias("head"), V.tail(x, 3).alias("tail"),
    )


VECTOR_SLICE_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT record_id, CAST(len(features) AS INTEGER) AS width, features[1] AS first,
       features[1:3] AS head, features[10:12] AS tail FROM songs
"""


def vector_concat(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each feature vector followed by a constant 1.0 bias element."""
    return _parsed(spark, table_dir).select(
        "record_id", V.append_constant(F.col("features"), 1.0).alias("augmented")
    )


VECTOR_CONCAT_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT record_id, list_concat(features, [1.0::DOUBLE]) AS augmented FROM songs
"""


def two_way_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 12 features followed by all 144 ordered pairwise products (row-major)."""
    return _parsed(spark, table_dir).select(
        "record_id", V.two_way_interactions(F.col("features")).alias("expanded")
    )


TWO_WAY_INTERACTIONS_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT record_id, list_concat(features,
  list_transform(range(144), lambda k: features[k // 12 + 1] * features[k % 12 + 1])) AS expanded
FROM songs
"""


def stack_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The song feature vectors stacked with the supplied song weight vector."""
    song_rows = _parsed(spark, table_dir).select(
        F.lit("song").alias("source"), F.col("record_id").alias("row_id"), F.col("features").alias("vector")
    )
    model_rows = _models(spark, table_dir).where(F.col("model_name") == "song_linear").select(
        F.lit("model").alias("source"), F.lit(0).cast("long").alias("row_id"), F.col("weights").alias("vector")
    )
    return song_rows.unionByName(model_rows)


STACK_ROWS_SQL = f"""
WITH {SONG_VALID_CTE}
SELECT 'song' AS source, record_id AS row_id, features AS vector FROM songs
UNION ALL
SELECT 'model', CAST(0 AS BIGINT), weights FROM linear_models WHERE model_name = 'song_linear'
"""


# ---------------------------------------------------------------------------- supplied model

def linear_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prediction w.x + b of the supplied song model for every valid record."""
    return score_linear(songs(spark, table_dir), _models(spark, table_dir), "song_linear").select(
        "record_id", "label", "prediction"
    )


_SONG_PRED = f"""
{_SONG_W},
pred AS (SELECT record_id, label, split, features,
         list_sum(list_transform(range(1, 13), lambda i: features[i] * m.w[i])) + m.intercept AS prediction
         FROM songs, m)
"""

LINEAR_PREDICT_SQL = f"WITH {SONG_VALID_CTE}, {_SONG_PRED} SELECT record_id, label, prediction FROM pred"


def squared_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actual, predicted and squared error of every record under the supplied model."""
    return linear_predict(spark, table_dir).withColumn(
        "squared_error", F.pow(F.col("label") - F.col("prediction"), 2)
    )


SQUARED_ERROR_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_PRED}
SELECT record_id, label, prediction, (label - prediction) * (label - prediction) AS squared_error FROM pred
"""


def rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """RMSE of the supplied song model over all valid records."""
    return rmse_of(linear_predict(spark, table_dir))


RMSE_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_PRED}
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((label - prediction) * (label - prediction))) AS rmse FROM pred
"""


def baseline_rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """RMSE per split when predicting the training-split mean label."""
    df = songs(spark, table_dir)
    mean = df.where(F.col("split") == "train").agg(F.avg("label").alias("_mu"))
    per = (
        df.crossJoin(F.broadcast(mean)).groupBy("split")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col("label") - F.col("_mu"), 2))).alias("rmse"))
    )
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return names.join(per, "split", "left").select(
        "split", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"), "rmse"
    )


BASELINE_RMSE_SQL = f"""
WITH {SONG_VALID_CTE},
mu AS (SELECT avg(label) AS mu FROM songs WHERE split = 'train'),
names AS (SELECT unnest(['train', 'validation', 'test']) AS split),
per AS (SELECT split, count(*) AS n, sqrt(avg((label - mu) * (label - mu))) AS r FROM songs, mu GROUP BY split)
SELECT names.split, CAST(coalesce(n, 0) AS BIGINT) AS n_rows, r AS rmse
FROM names LEFT JOIN per ON names.split = per.split
"""


COMPARED_MODELS = ["baseline", "song_linear", "song_interactions"]


def _compared_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """record_id and label of the validation records, and a prediction for each of ``COMPARED_MODELS``."""
    df = songs(spark, table_dir)
    models = _models(spark, table_dir)
    mean = df.where(F.col("split") == "train").agg(F.avg("label").alias("_mu"))
    val = df.where(F.col("split") == "validation")
    val = attach_model(val, models, "song_linear", prefix="a_")
    val = attach_model(val, models, "song_interactions", prefix="b_").crossJoin(F.broadcast(mean))
    x = F.col("features")
    return val.select(
        "record_id", "label",
        F.col("_mu").alias("baseline"),
        (V.dot(x, F.col("a_weights")) + F.col("a_intercept")).alias("song_linear"),
        (V.dot(V.two_way_interactions(x), F.col("b_weights")) + F.col("b_intercept")).alias("song_interactions"),
    )


def model_comparison(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation RMSE of the mean baseline and the two supplied song models, in one pass."""
    wide = _compared_predictions(spark, table_dir).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        *[F.sqrt(F.avg(F.pow(F.col("label") - F.col(m), 2))).alias(m) for m in COMPARED_MODELS],
    )
    return wide.unpivot("n_rows", COMPARED_MODELS, "model", "rmse").select("model", "n_rows", "rmse")


MODEL_COMPARISON_SQL = f"""
WITH {SONG_VALID_CTE},
mu AS (SELECT avg(label) AS mu FROM songs WHERE split = 'train'),
a AS (SELECT weights AS w, intercept AS b FROM linear_models WHERE model_name = 'song_linear'),
b AS (SELECT weights AS w, intercept AS b FROM linear_models WHERE model_name = 'song_interactions'),
v AS (
  SELECT label, mu AS p0,
    list_sum(list_transform(range(1, 13), lambda i: features[i] * a.w[i])) + a.b AS p1,
    list_sum(list_transform(range(1, 157), lambda i: (CASE WHEN i <= 12 THEN features[i]
        ELSE features[(i - 13) // 12 + 1] * features[(i - 13) % 12 + 1] END) * b.w[i])) + b.b AS p2
  FROM songs, mu, a, b WHERE split = 'validation'
)
SELECT 'baseline' AS model, CAST(count(*) AS BIGINT) AS n_rows, sqrt(avg((label - p0) ^ 2)) AS rmse FROM v
UNION ALL SELECT 'song_linear', CAST(count(*) AS BIGINT), sqrt(avg((label - p1) ^ 2)) FROM v
UNION ALL SELECT 'song_interactions', CAST(count(*) AS BIGINT), sqrt(avg((label - p2) ^ 2)) FROM v
"""


def model_comparison_interval(spark: SparkSession, table_dir: str) -> DataFrame:
    """Difference of the validation RMSE of every two of the compared song models, with its 95 % interval."""
    return rmse_differences(_compared_predictions(spark, table_dir), "record_id", "label", COMPARED_MODELS)


def least_squares_gradient(spark: SparkSession, table_dir: str) -> DataFrame:
    """Σ (w.x - y) x over all valid records for the supplied song weights (no intercept)."""
    df = attach_model(songs(spark, table_dir), _models(spark, table_dir), "song_linear")
    residual = V.dot(F.col("features"), F.col("m_weights")) - F.col("label")
    summands = df.select(F.lit(0).alias("_g"), V.scale(F.col("features"), residual).alias("g"))
    sums = element_sums(summands, "g", ["_g"], "gradient")
    return sums.select(F.posexplode("gradient").alias("feature_index", "gradient")).select(
        F.col("feature_index").cast("int"), "gradient"
    )


LEAST_SQUARES_GRADIENT_SQL = f"""
WITH {SONG_VALID_CTE}, {_SONG_W},
r AS (SELECT features, list_sum(list_transform(range(1, 13), lambda i: features[i] * m.w[i])) - label AS res
      FROM songs, m)
SELECT CAST(i - 1 AS INTEGER) AS feature_index, sum(res * features[i]) AS gradient
FROM r, (SELECT unnest(range(1, 13)) AS i) GROUP BY i
"""


# ---------------------------------------------------------------------------- training

def song_moments(spark: SparkSession, table_dir: str, interactions: bool = False,
                 intercept: bool = True):
    """Per-split moments of the song design matrix, brought to the driver (k*k numbers)."""
    return collect_moments(
        moment_sums(songs(spark, table_dir), "features", "split", "label",
                    interactions=interactions, intercept=intercept),
        "split",
    )


def _weights_frame(spark: SparkSession, w: np.ndarray, intercept: bool, index_type: str = "int") -> DataFrame:
    rows = []
    if intercept:
        rows.append((-1, float(w[-1])))
        w = w[:-1]
    rows += [(i, float(v)) for i, v in enumerate(w)]
    return spark.createDataFrame(rows, f"feature_index {index_type}, weight double")


def linreg_gradient_descent(spark: SparkSession, table_dir: str, iterations: int = 50) -> DataFrame:
    """Song-year regression without intercept: w <- w - Σ(w.x - y)x / (n sqrt(i)), i = 1..50."""
    train = song_moments(spark, table_dir, intercept=False)["train"]
    run = gradient_descent(train, iterations, step=1.0, intercept=False)
    return _weights_frame(spark, run.weights[iterations], intercept=False)


def training_curve(spark: SparkSession, table_dir: str, iterations: int = 50) -> DataFrame:
    """Training RMSE before each update of the 50-step descent, and its natural log."""
    train = song_moments(spark, table_dir, intercept=False)["train"]
    run = gradient_descent(train, iterations, step=1.0, intercept=False, curve=True)
    rows = [(i + 1, r, float(np.log(r)) if r > 0 else None) for i, r in enumerate(run.train_rmse)]
    return spark.createDataFrame(rows, "iteration int, rmse double, log_rmse double")


def ridge_sgd(spark: SparkSession, table_dir: str, iterations: int = 500, step: float = 1.0,
              reg: float = 0.1) -> DataFrame:
    """L2-penalised song regression with an intercept (index -1) by the decaying-step update."""
    train = song_moments(spark, table_dir)["train"]
    run = gradient_descent(train, iterations, step=step, reg=reg)
    return _weights_frame(spark, run.weights[iterations], intercept=True)


def ridge_sgd_minibatch(spark: SparkSession, table_dir: str, iterations: int = 500, step: float = 1.0,
                        reg: float = 0.1, fraction: float = 0.1) -> DataFrame:
    """Ridge song regression where each step sees a share ``fraction`` of the training records.

    A hash of step and record draws the batches, so they don't depend on partitioning. One pass
    over the records sums up the batches of all steps.
    """
    train = songs(spark, table_dir).where(F.col("split") == "train")
    drawn = train.select("record_id", "label", "features", F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("step")).where(
        falls_under(F.concat_ws(":", "step", "record_id"), fraction))
    batches = collect_moments(moment_sums(drawn, "features", "step", "label", intercept=True), "step")
    w = minibatch_descent({int(t): m for t, m in batches.items()}, N_SONG_FIELDS, iterations, step, reg)
    return _weights_frame(spark, w, intercept=True)


def song_year_predictions(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Predicted release year of every record, from a ridge model that is trained, saved and read back.

    The model, with the minimum year that labels are counted from, is one row of ``<output>/model``.
    """
    path = f"{output or job_folder(spark, 'song_year_predictions')}/model"
    train = song_moments(spark, table_dir).get("train")
    w = [float(x) for x in gradient_descent(train, 500, step=1.0, reg=0.1).weights[500]] if train else None
    parsed = _parsed(spark, table_dir)
    parsed.agg(F.min("label").alias("min_year")).select(
        F.lit("song_year").alias("model_name"), F.lit(w[:-1] if w else None).cast("array<double>").alias("weights"),
        F.lit(w[-1] if w else None).cast("double").alias("intercept"), "min_year",
    ).write.parquet(path)
    model = spark.read.parquet(path).withColumn("intercept", F.col("intercept") + F.col("min_year"))
    return score_linear(parsed, model, "song_year").select(
        "record_id", split_of(F.col("record_id")).alias("split"), F.col("label").alias("year"),
        F.col("prediction").alias("predicted_year"))


def song_year_artist_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Song-year regression measured on unseen records and on unseen artists.

    Records whose artist is unknown are split by record under both.
    """
    credits = read_table(spark, table_dir, "song_credits").select("record_id", "artist_id").distinct()
    rows = songs(spark, table_dir).drop("split").join(credits, "record_id", "left")
    keys = F.explode(F.array(
        F.struct(F.lit("record").alias("by"), F.col("record_id").alias("key")),
        F.struct(F.lit("artist").alias("by"), F.coalesce("artist_id", "record_id").alias("key"))))
    placed = rows.withColumn("_k", keys).withColumn("part", F.concat_ws(":", "_k.by", split_of(F.col("_k.key"))))
    m = collect_moments(moment_sums(placed, "features", "part", "label", interactions=True, intercept=True), "part")
    artists = dict(placed.where("artist_id is not null").select("part", "artist_id").distinct().groupBy("part").count().collect())
    out = []
    for by in ("record", "artist"):
        train = m.get(f"{by}:train")
        w = exact_ridge(train, 1e-10) if train else None
        for split in SPLITS:
            s = m.get(f"{by}:{split}")
            if s:
                mean = np.append(np.zeros(s.k - 1), train.sy / train.n) if train else None
                out.append((by, split, int(s.n), artists.get(f"{by}:{split}", 0),
                            *(s.rmse(x) if train else None for x in (mean, w))))
    return spark.createDataFrame(
        out, "split_by string, split string, n_records bigint, n_artists bigint, baseline_rmse double, rmse double")


GRID_PENALTIES = (0.1, 1e-10, 1e-5, 1.0)  # the incumbent first, then the candidates


def _choose(losses: list) -> int:
    finite = [(v, i) for i, v in enumerate(losses) if v is not None]
    return min(finite)[1] if finite else -1


def grid_regularization_table(spark: SparkSession, table_dir: str):
    m = song_moments(spark, table_dir)
    losses = []
    for reg in GRID_PENALTIES:
        w = gradient_descent(m["train"], 500, step=1.0, reg=reg).weights[500]
        losses.append(finite_or_none(m["validation"].rmse(w)) if "validation" in m else None)
    return m, losses, _choose(losses)


def grid_regularization(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation RMSE of four ridge penalties (incumbent 0.1 first); the lowest is chosen."""
    _, losses, best = grid_regularization_table(spark, table_dir)
    rows = [(i, reg, losses[i], i == best) for i, reg in enumerate(GRID_PENALTIES)]
    return spark.createDataFrame(rows, "ordinal int, reg_param double, val_rmse double, chosen boolean")


def sweep_step_iterations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation RMSE for steps {1e-5, 10} by iterations {5, 500} at the chosen penalty."""
    m, _, best = grid_regularization_table(spark, table_dir)
    reg = GRID_PENALTIES[best] if best >= 0 else GRID_PENALTIES[0]
    rows = []
    for step in (1e-5, 10.0):
        run = gradient_descent(m["train"], 500, step=step, reg=reg, record=(5, 500))
        for iters in (5, 500):
            v = m["validation"].rmse(run.weights[iters]) if "validation" in m else None
            ok = finite_or_none(v, limit=1e6)
            rows.append((step, iters, ok, ok is None))
    return spark.createDataFrame(rows, "step double, iterations int, val_rmse double, diverged boolean")


SURFACE_ITERATIONS = (10, 50, 100, 250, 500, 1000)
SURFACE_PENALTIES = (1e-8, 1e-6, 1e-4, 1e-2, 1e-1, 1.0)


def regression_tuning_surface(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation RMSE over six iteration counts by six penalties (step 1), for a heat map.

    Runs with equal penalty share one trajectory, since the step schedule does not depend
    on the iteration budget; each is recorded at every requested count.
    """
    m = song_moments(spark, table_dir)
    rows = []
    for reg in SURFACE_PENALTIES:
        run = gradient_descent(m["train"], max(SURFACE_ITERATIONS), step=1.0, reg=reg,
                               record=SURFACE_ITERATIONS)
        for iters in SURFACE_ITERATIONS:
            v = m["validation"].rmse(run.weights[iters]) if "validation" in m else None
            rows.append((iters, reg, finite_or_none(v)))
    return spark.createDataFrame(rows, "iterations int, reg_param double, val_rmse double")


SONG_STEP = 0.1


def song_year_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    """Interaction ridge model (156 features, 500 steps, penalty 1e-10) against the mean baseline."""
    m = song_moments(spark, table_dir, interactions=True)
    train = m.get("train")
    w = gradient_descent(train, 500, step=SONG_STEP, reg=1e-10).weights[500] if train else None
    mu = train.sy / train.n if train else float("nan")
    rows = []
    for split in SPLITS:
        s = m.get(split)
        if s is None or train is None:
            n = int(s.n) if s else 0
            rows += [(split, "baseline", n, None), (split, "interactions", n, None)]
            continue
        base = np.sqrt(max(s.syy - 2 * mu * s.sy + s.n * mu * mu, 0.0) / s.n)
        rows.append((split, "baseline", int(s.n), finite_or_none(base)))
        rows.append((split, "interactions", int(s.n), finite_or_none(s.rmse(w))))
    return spark.createDataFrame(rows, "split string, model string, n_rows bigint, rmse double")


def song_ridge_closed_form(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """RMSE of the exact ridge solution beside that of 500 decaying steps, per split.

    Both come from the same moments. The exact weights are written to ``<output>/weights``, the
    intercept at feature -1.
    """
    m = song_moments(spark, table_dir, interactions=True)
    schema = "split string, solver string, n_rows bigint, rmse double"
    if "train" not in m:
        return spark.createDataFrame([], schema)
    train, reg = m["train"], 1e-10
    exact = exact_ridge(train, reg)
    steps = gradient_descent(train, 500, step=SONG_STEP, reg=reg).weights[500]
    weights = [(-1 if i == train.k - 1 else i, float(v)) for i, v in enumerate(exact)]
    spark.createDataFrame(weights, "feature int, weight double").write.parquet(
        f"{output or job_folder(spark, 'song_ridge_closed_form')}/weights")
    rows = [(split, solver, int(m[split].n), m[split].rmse(w))
            for split in SPLITS if split in m for solver, w in (("exact", exact), ("steps", steps))]
    return spark.createDataFrame(rows, schema)


def song_lasso_path(spark: SparkSession, table_dir: str) -> DataFrame:
    """Song-year weights under an L1 penalty that halves ten times, from the smallest that leaves only the intercept.

    A feature that drops out has weight exactly 0; ``val_rmse`` shows what that costs. The intercept is feature -1.
    """
    m = song_moments(spark, table_dir)
    rows = []
    for k, (penalty, w) in enumerate(lasso_path(m["train"]) if "train" in m else ()):
        rmse_of_k = m["validation"].rmse(w) if "validation" in m else None
        rows += [(k, penalty, j if j < len(w) - 1 else -1, float(x), rmse_of_k) for j, x in enumerate(w)]
    return spark.createDataFrame(rows, "k int, reg_param double, feature_index int, weight double, val_rmse double")


FOLDS = 10


def ridge_cross_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """RMSE of the interaction ridge model for six penalties over ten folds of the train and validation records.

    ``chosen`` marks the lowest, and the smallest penalty among equals. The test records stay untouched.
    """
    u = split_unit(F.col("record_id"))
    rows = songs(spark, table_dir).where(F.col("split") != "test").withColumn("fold", F.floor(u / (0.9 / FOLDS)))
    folds = collect_moments(moment_sums(rows, "features", "fold", "label", interactions=True, intercept=True), "fold")
    schema = "reg_param double, n_rows bigint, cv_rmse double, chosen boolean"
    if len(folds) < 2:
        return spark.createDataFrame([], schema)
    found = [(reg, cross_validated_rmse(list(folds.values()), reg)) for reg in SURFACE_PENALTIES]
    best = next(reg for reg, loss in found if loss <= min(x for _, x in found) * (1 + 1e-9))
    n = int(sum(m.n for m in folds.values()))
    return spark.createDataFrame([(reg, n, loss, reg == best) for reg, loss in found], schema)


# ---------------------------------------------------------------------------- PCA of features

def song_feature_pca(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """All eigenvalues of the song-feature covariance (divisor n) and the top k components."""
    feats = _parsed(spark, table_dir).select(F.lit("all").alias("grp"), "features")
    centred = center(feats, "features", ["grp"])
    mom = collect_moments(moment_sums(centred, "centred", "grp"), "grp")
    if "all" not in mom:
        return spark.createDataFrame([], "rank int, eigenvalue double, component array<double>")
    s = mom["all"]
    vals, vecs = unit_eigvectors(s.xtx / s.n)
    rows = [(r + 1, float(vals[r]), [float(x) for x in vecs[:, r]] if r < k else None)
            for r in range(len(vals))]
    return spark.createDataFrame(rows, "rank int, eigenvalue double, component array<double>")
