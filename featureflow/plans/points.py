"""Point-set jobs: vector arithmetic, coordinate matrices, covariance and PCA per set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.functions import vectors as V
from featureflow.operators.linalg import (
    center, collect_moments, moment_sums, sum_and_mean, unit_eigvectors,
)
from featureflow.plans.sql_fragments import POINTS_VALID_CTE
from featureflow.session import read_table
from featureflow.sources.points import valid_points

PCA_SCHEMA = "set_name string, rank int, eigenvalue double, component array<double>"


def points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid points: point_id, set_name, features."""
    return valid_points(read_table(spark, table_dir, "point_sets"))


def vector_scale(spark: SparkSession, table_dir: str, c: float = 5.0) -> DataFrame:
    """Every valid point's coordinates times c."""
    return points(spark, table_dir).select("point_id", V.scale(F.col("features"), c).alias("scaled"))


VECTOR_SCALE_SQL = f"""
WITH {POINTS_VALID_CTE}
SELECT point_id, list_transform(features, lambda x: x * 5.0) AS scaled FROM pts
"""


def vector_sum_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per set: valid points, element-wise total and mean."""
    return sum_and_mean(points(spark, table_dir), "features", ["set_name"])


VECTOR_SUM_MEAN_SQL = f"""
WITH {POINTS_VALID_CTE},
e AS (SELECT set_name, point_id, unnest(features) AS x, unnest(range(len(features))) AS pos FROM pts),
s AS (SELECT set_name, pos, sum(x) AS t FROM e GROUP BY set_name, pos),
n AS (SELECT set_name, count(*) AS n FROM pts GROUP BY set_name)
SELECT s.set_name, CAST(any_value(n.n) AS BIGINT) AS n, list(t ORDER BY pos) AS total,
       list(t / n.n ORDER BY pos) AS mean
FROM s JOIN n ON s.set_name = n.set_name GROUP BY s.set_name
"""


def center_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each valid point minus its set's mean vector."""
    return center(points(spark, table_dir), "features", ["set_name"]).select(
        "point_id", "set_name", "centred"
    )


CENTER_VECTORS_SQL = f"""
WITH {POINTS_VALID_CTE},
e AS (SELECT set_name, unnest(features) AS x, unnest(range(len(features))) AS pos FROM pts),
m AS (SELECT set_name, list(mx ORDER BY pos) AS mean
      FROM (SELECT set_name, pos, avg(x) AS mx FROM e GROUP BY set_name, pos) GROUP BY set_name)
SELECT point_id, pts.set_name, list_transform(range(1, len(features) + 1), lambda i: features[i] - m.mean[i]) AS centred
FROM pts JOIN m ON pts.set_name = m.set_name
"""


def outer_product(spark: SparkSession, table_dir: str) -> DataFrame:
    """The d by d products of each valid point's coordinates."""
    return points(spark, table_dir).select("point_id", V.outer(F.col("features")).alias("outer"))


OUTER_PRODUCT_SQL = f"""
WITH {POINTS_VALID_CTE}
SELECT point_id, list_transform(features, lambda a: list_transform(features, lambda b: a * b)) AS outer FROM pts
"""


def matrix_transpose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each set's data matrix transposed, as (set_name, i = dimension, j = point_id, v)."""
    return points(spark, table_dir).select(
        "set_name", F.col("point_id").alias("j"), F.posexplode("features").alias("i", "v")
    ).select("set_name", F.col("i").cast("int"), "j", "v")


MATRIX_TRANSPOSE_SQL = f"""
WITH {POINTS_VALID_CTE}
SELECT set_name, CAST(unnest(range(len(features))) AS INTEGER) AS i, point_id AS j, unnest(features) AS v FROM pts
"""


def _gram_coordinates(mom: DataFrame, key: str, divide_by_n: bool) -> DataFrame:
    """Turn per-group moment rows into (key, i, j, v) for the XᵀX block, optionally / n."""
    sizes = mom.groupBy(key).agg(
        F.max("pos").alias("_maxpos"), F.max(F.when(F.col("pos") == 0, F.col("value"))).alias("_n")
    ).withColumn("_k", ((F.sqrt(F.lit(1.0) + 4 * (F.col("_maxpos") - 2)) - 1) / 2).cast("int"))
    joined = mom.join(sizes, key).where(F.col("pos") >= 3 + F.col("_k"))
    off = F.col("pos") - 3 - F.col("_k")
    v = F.col("value") / F.col("_n") if divide_by_n else F.col("value")
    return joined.select(
        key,
        F.floor(off / F.col("_k")).cast("int").alias("i"),
        F.pmod(off, F.col("_k")).cast("int").alias("j"),
        v.alias("v"),
    )


def matrix_multiply(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each set's Gram matrix XᵀX as coordinates; summed per task, then across tasks."""
    mom = moment_sums(points(spark, table_dir), "features", "set_name")
    return _gram_coordinates(mom, "set_name", divide_by_n=False)


MATRIX_MULTIPLY_SQL = f"""
WITH {POINTS_VALID_CTE},
e AS (SELECT set_name, point_id, unnest(features) AS x, unnest(range(len(features))) AS pos FROM pts)
SELECT a.set_name, CAST(a.pos AS INTEGER) AS i, CAST(b.pos AS INTEGER) AS j, sum(a.x * b.x) AS v
FROM e a JOIN e b ON a.point_id = b.point_id GROUP BY a.set_name, a.pos, b.pos
"""


def _covariance_moments(spark: SparkSession, table_dir: str) -> DataFrame:
    centred = center(points(spark, table_dir), "features", ["set_name"])
    return moment_sums(centred, "centred", "set_name")


def covariance_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per set, the covariance (divisor n) of the valid points, centred before multiplying."""
    return _gram_coordinates(_covariance_moments(spark, table_dir), "set_name", divide_by_n=True)


COVARIANCE_MATRIX_SQL = f"""
WITH {POINTS_VALID_CTE},
e AS (SELECT set_name, point_id, unnest(features) AS x, unnest(range(len(features))) AS pos FROM pts),
m AS (SELECT set_name, pos, avg(x) AS mx, count(*) AS n FROM e GROUP BY set_name, pos),
c AS (SELECT e.set_name, e.point_id, e.pos, e.x - m.mx AS x, m.n FROM e JOIN m USING (set_name, pos))
SELECT a.set_name, CAST(a.pos AS INTEGER) AS i, CAST(b.pos AS INTEGER) AS j, sum(a.x * b.x) / any_value(a.n) AS v
FROM c a JOIN c b ON a.point_id = b.point_id GROUP BY a.set_name, a.pos, b.pos
"""


def pca_table(spark: SparkSession, table_dir: str, k: int | None = 2) -> DataFrame:
    """Per set and rank r = 1..d: eigenvalue of the covariance, and the unit eigenvector for r <= k
    (every rank when k is None).

    Only the d by d covariance of each set reaches the driver.
    """
    mom = collect_moments(_covariance_moments(spark, table_dir), "set_name")
    rows = []
    for name in sorted(mom):
        s = mom[name]
        vals, vecs = unit_eigvectors(s.xtx / s.n)
        rows += [(name, r + 1, float(vals[r]), [float(x) for x in vecs[:, r]] if k is None or r < k else None)
                 for r in range(len(vals))]
    return spark.createDataFrame(rows, PCA_SCHEMA)


def pca_fit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top two components and all eigenvalues of each set's covariance, largest first."""
    return pca_table(spark, table_dir, k=2)


def _scores(pts: DataFrame, pca: DataFrame) -> DataFrame:
    comps = pca.where(F.col("rank") <= 2).groupBy("set_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "component"))), lambda c: c["component"])
        .alias("_comps")
    )
    return pts.join(F.broadcast(comps), "set_name").select(
        "point_id", "set_name",
        F.transform("_comps", lambda c: V.dot(F.col("features"), c)).alias("scores"),
    )


def pca_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid point, uncentred, projected onto its set's top two components."""
    return _scores(points(spark, table_dir), pca_table(spark, table_dir, k=2))


def points_pca_job(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """PCA of each point set; the top-two scores of every point are written to ``<output>/scores``."""
    from featureflow.session import job_folder

    output = output or job_folder(spark, "points_pca_job")
    pca = pca_table(spark, table_dir, k=None)
    _scores(points(spark, table_dir), pca).write.mode("overwrite").parquet(f"{output}/scores")
    return pca.select("set_name", F.col("rank").alias("k"), "eigenvalue", "component")
