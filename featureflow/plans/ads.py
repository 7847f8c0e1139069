"""Display-log jobs: parsing, splits, one-hot and hashed features, supplied-model scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.functions.hashing import md5_bucket
from featureflow.functions.metrics import log_loss as log_loss_expr
from featureflow.functions.vectors import sparse_to_dense
from featureflow.operators import encoding as E
from featureflow.operators.calibration import apply_curve, rising_curve
from featureflow.operators.evaluation import dot_with_model, mean_log_loss_by, roc_points, score_logistic_sparse
from featureflow.operators.ordering import global_index, top_k
from featureflow.operators.reach import add_daily_sketches, reach_of_spans
from featureflow.plans.sql_fragments import AD_VALID_CTE, md5_bucket_sql
from featureflow.session import job_folder, read_table
from featureflow.sources.adlog import (
    N_INT_FIELDS, INTEGER_PATTERN, day_of, feature_pairs, parse_ad_lines as parse_lines, week_of, with_split,
)
from featureflow.sources.models import model_row

SPLITS = ("train", "validation", "test")


def _log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "ad_log_lines")


def _models(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "linear_models")


def ads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Valid ad lines with their split: line_id, label, features, split."""
    return with_split(parse_lines(_log(spark, table_dir)))


def train_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    return feature_pairs(ads(spark, table_dir).where(F.col("split") == "train"))


def train_dictionary(spark: SparkSession, table_dir: str, with_counts: bool = False) -> DataFrame:
    return E.one_hot_dictionary(train_pairs(spark, table_dir), with_counts=with_counts)


def hashed_ads(spark: SparkSession, table_dir: str, num_buckets: int = E.HASH_BUCKETS) -> DataFrame:
    """Valid ad lines with split and hashed sparse features."""
    return E.with_hashed_features(
        ads(spark, table_dir).select("line_id", "split", "label", "features"), num_buckets=num_buckets
    )


def scored_ads(spark: SparkSession, table_dir: str, model: str = "ctr_hashed") -> DataFrame:
    """Valid ad lines scored by the supplied hashed logistic model: line_id, split, label, p."""
    return score_logistic_sparse(hashed_ads(spark, table_dir), _models(spark, table_dir), model).select(
        "line_id", "split", "label", "p"
    )


# ---------------------------------------------------------------------------- parsing, splits

def parse_ad_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw lines to a label and 39 positional categorical features, empty values kept."""
    return parse_lines(_log(spark, table_dir))


PARSE_AD_LINES_SQL = f"""
WITH {AD_VALID_CTE}
SELECT line_id, label,
  list_transform(range(1, 40), lambda i: struct_pack(field := CAST(i - 1 AS INTEGER), value := parts[i + 1]))
    AS features
FROM ad
"""


def random_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Seeded key-based 0.8/0.1/0.1 split of the valid lines."""
    return ads(spark, table_dir).select("line_id", "split")


RANDOM_SPLIT_SQL = f"WITH {AD_VALID_CTE} SELECT line_id, split FROM ad"


def click_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, clicks and click rate per split and overall."""
    df = ads(spark, table_dir)
    per = df.rollup("split").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum(F.col("label")).cast("long").alias("n_clicks"),
        F.grouping("split").alias("_g"),
    ).select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
        "n_rows", "n_clicks",
    )
    names = df.sparkSession.createDataFrame([(s,) for s in (*SPLITS, "all")], "split string")
    return names.join(per, "split", "left").select(
        "split",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_clicks", F.lit(0)).cast("long").alias("n_clicks"),
        F.try_divide(F.col("n_clicks").cast("double"), F.col("n_rows")).alias("click_rate"),
    )


CLICK_RATE_SQL = f"""
WITH {AD_VALID_CTE},
names AS (SELECT unnest(['train', 'validation', 'test', 'all']) AS split),
per AS (
  SELECT split, count(*) AS n, sum(label) AS c FROM ad GROUP BY split
  UNION ALL SELECT 'all', count(*), sum(label) FROM ad
)
SELECT names.split, CAST(coalesce(n, 0) AS BIGINT) AS n_rows, CAST(coalesce(c, 0) AS BIGINT) AS n_clicks,
       CASE WHEN coalesce(n, 0) > 0 THEN c / n END AS click_rate
FROM names LEFT JOIN per ON names.split = per.split
"""


def baseline_log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log loss per split when every line is predicted by the training click rate."""
    df = ads(spark, table_dir)
    rate = df.where(F.col("split") == "train").agg(F.avg("label").alias("p"))
    return (
        df.crossJoin(F.broadcast(rate))
        .groupBy("split")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.first("p").alias("p"),
            F.avg(log_loss_expr(F.col("p"), F.col("label"))).alias("log_loss"),
        )
    )


BASELINE_LOG_LOSS_SQL = f"""
WITH {AD_VALID_CTE},
rate AS (SELECT avg(label) AS p FROM ad WHERE split = 'train'),
pp AS (SELECT split, label, CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END AS q, p
       FROM ad, rate)
SELECT split, CAST(count(*) AS BIGINT) AS n_rows, any_value(p) AS p,
       avg(CASE WHEN label = 1 THEN -ln(q) ELSE -ln(1 - q) END) AS log_loss
FROM pp GROUP BY split
"""


# ---------------------------------------------------------------------------- one-hot features

def distinct_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (field, value) pairs of the training lines."""
    return train_pairs(spark, table_dir).select("field", "value").distinct()


DISTINCT_FEATURES_SQL = f"WITH {AD_VALID_CTE} SELECT DISTINCT field, value FROM pairs WHERE split = 'train'"


def field_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct values of each field in the training split, the empty string included."""
    return (
        train_pairs(spark, table_dir).groupBy("field")
        .agg(F.count_distinct("value").cast("long").alias("n_values"))
    )


FIELD_CARDINALITY_SQL = f"""
WITH {AD_VALID_CTE}
SELECT CAST(field AS INTEGER) AS field, CAST(count(DISTINCT value) AS BIGINT) AS n_values
FROM pairs WHERE split = 'train' GROUP BY field
"""


def ohe_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """One gap-free index space over the training (field, value) pairs."""
    return train_dictionary(spark, table_dir)


_DICT_CTE = """
dict AS (
  SELECT field, value, CAST(row_number() OVER (ORDER BY field, value) - 1 AS BIGINT) AS idx, n_rows
  FROM (SELECT field, value, count(*) AS n_rows FROM pairs WHERE split = 'train' GROUP BY field, value)
)
"""

OHE_DICTIONARY_SQL = f"""
WITH {AD_VALID_CTE}, {_DICT_CTE}
SELECT CAST(field AS INTEGER) AS field, value, idx FROM dict
"""


def feature_frequency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training lines holding each dictionary feature."""
    return train_dictionary(spark, table_dir, with_counts=True).select(
        "idx", F.col("n_rows").cast("long")
    )


FEATURE_FREQUENCY_SQL = f"""
WITH {AD_VALID_CTE}, {_DICT_CTE}
SELECT idx, CAST(n_rows AS BIGINT) AS n_rows FROM dict
"""


def frequency_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features per power-of-two frequency bucket (1..1024); higher counts are left out."""
    counts = E.pair_counts(train_pairs(spark, table_dir))
    bucket = F.lit(None).cast("int")
    for i in reversed(range(11)):
        bucket = F.when(F.col("n_rows") <= (1 << i), F.lit(1 << i)).otherwise(bucket)
    return (
        counts.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
        .groupBy("bucket").agg(F.count(F.lit(1)).cast("long").alias("n_features"))
    )


FREQUENCY_BUCKETS_SQL = f"""
WITH {AD_VALID_CTE}, {_DICT_CTE},
b AS (SELECT CAST(pow(2, ceil(log2(n_rows))) AS INTEGER) AS bucket FROM dict WHERE n_rows <= 1024)
SELECT bucket, CAST(count(*) AS BIGINT) AS n_features FROM b GROUP BY bucket
"""


def ohe_dictionary_prune(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The training dictionary without features of fewer than ``k`` lines, numbered anew."""
    train = ads(spark, table_dir).where(F.col("split") == "train")
    kept = E.one_hot_dictionary(feature_pairs(train), with_counts=True).where(F.col("n_rows") >= k)
    return global_index(kept.withColumnRenamed("idx", "old_idx"), [F.col("old_idx")], "idx").select(
        "field", "value", "old_idx", "idx", "n_rows")


def ohe_encode_strict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training lines one-hot encoded; a pair missing from the dictionary is an error."""
    df = ads(spark, table_dir)
    dictionary = E.one_hot_dictionary(feature_pairs(df.where(F.col("split") == "train")))
    return E.encode_one_hot(df.where(F.col("split") == "train"), dictionary, strict=True)


def ohe_encode_ignore(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validation and test lines one-hot encoded, skipping pairs the dictionary lacks."""
    df = ads(spark, table_dir)
    dictionary = E.one_hot_dictionary(feature_pairs(df.where(F.col("split") == "train")))
    return E.encode_one_hot(df.where(F.col("split") != "train"), dictionary, strict=False)


def ohe_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid line as (line_id, split, label, one-hot features) with the train dictionary."""
    df = ads(spark, table_dir)
    dictionary = E.one_hot_dictionary(feature_pairs(df.where(F.col("split") == "train")))
    return E.encode_one_hot(df, dictionary, keep=("split", "label")).select(
        "line_id", "split", "label", "features"
    )


_OHE_ENCODED_CTE = """
n AS (SELECT CAST(count(*) AS INTEGER) AS n FROM dict),
enc AS (
  SELECT p.line_id, any_value(p.split) AS split, any_value(p.label) AS label,
         list_sort(list(CAST(d.idx AS INTEGER)) FILTER (WHERE d.idx IS NOT NULL)) AS idx
  FROM pairs p LEFT JOIN dict d ON p.field = d.field AND p.value = d.value
  GROUP BY p.line_id
)
"""


def _ohe_sql(where: str, with_label: bool) -> str:
    extra = "split, label, " if with_label else ""
    return f"""
WITH {AD_VALID_CTE}, {_DICT_CTE}, {_OHE_ENCODED_CTE}
SELECT line_id, {extra}struct_pack(size := n, indices := coalesce(idx, []::INTEGER[]),
       values := list_transform(coalesce(idx, []::INTEGER[]), lambda i: 1.0::DOUBLE)) AS features
FROM enc, n {where}
"""


OHE_ENCODE_STRICT_SQL = _ohe_sql("WHERE split = 'train'", False)
OHE_ENCODE_IGNORE_SQL = _ohe_sql("WHERE split <> 'train'", False)
OHE_RECORDS_SQL = _ohe_sql("", True)


# ---------------------------------------------------------------------------- hashed features

def hash_bucket_map(spark: SparkSession, table_dir: str, num_buckets: int = E.HASH_BUCKETS) -> DataFrame:
    """Token and hash bucket of every distinct (field, value) of the valid lines."""
    pairs = feature_pairs(parse_lines(_log(spark, table_dir))).select("field", "value").distinct()
    token = E.feature_token(F.col("field"), F.col("value"))
    return pairs.select("field", "value", token.alias("token"), md5_bucket(token, num_buckets).alias("bucket"))


HASH_BUCKET_MAP_SQL = f"""
WITH {AD_VALID_CTE}
SELECT CAST(field AS INTEGER) AS field, value, value || CAST(field AS VARCHAR) AS token,
       {md5_bucket_sql("value || CAST(field AS VARCHAR)", 32768)} AS bucket
FROM (SELECT DISTINCT field, value FROM pairs)
"""


def hash_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hashed bucket counts (B = 32768) of each valid line."""
    return hashed_ads(spark, table_dir).select("line_id", "features")


def _hashed_sql(num_buckets: int) -> str:
    return f"""
hashed AS (
  SELECT line_id, split, label, list_sort(list_distinct(b)) AS idx, b
  FROM (
    SELECT line_id, any_value(split) AS split, any_value(label) AS label,
           list_transform(list_distinct(list(value || CAST(field AS VARCHAR))),
                          lambda t: {md5_bucket_sql('t', num_buckets)}) AS b
    FROM pairs GROUP BY line_id
  )
),
hv AS (
  SELECT line_id, split, label, idx, b,
         list_transform(idx, lambda i: CAST(len(list_filter(b, lambda x: x = i)) AS DOUBLE)) AS vals
  FROM hashed
)
"""


HASH_FEATURES_SQL = f"""
WITH {AD_VALID_CTE}, {_hashed_sql(32768)}
SELECT line_id, struct_pack(size := 32768, indices := idx, values := vals) AS features FROM hv
"""


def hash_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every valid line as (line_id, split, label, hashed features)."""
    return hashed_ads(spark, table_dir)


HASH_RECORDS_SQL = f"""
WITH {AD_VALID_CTE}, {_hashed_sql(32768)}
SELECT line_id, split, label, struct_pack(size := 32768, indices := idx, values := vals) AS features FROM hv
"""


def sparse_vectors(spark: SparkSession, table_dir: str, num_buckets: int = 16) -> DataFrame:
    """Sparse and dense forms of each line's hashed counts in a small space (B = 16)."""
    df = E.with_hashed_features(
        parse_lines(_log(spark, table_dir)).select("line_id", "features"),
        out="sparse", num_buckets=num_buckets,
    )
    return df.select("line_id", "sparse", sparse_to_dense(F.col("sparse")).alias("dense"))


SPARSE_VECTORS_SQL = f"""
WITH {AD_VALID_CTE}, {_hashed_sql(16)}
SELECT line_id, struct_pack(size := 16, indices := idx, values := vals) AS sparse,
       list_transform(range(16), lambda i: CAST(len(list_filter(b, lambda x: x = i)) AS DOUBLE)) AS dense
FROM hv
"""


def feature_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean share of stored entries per training line, one-hot against hashed."""
    df = ads(spark, table_dir)
    train = df.where(F.col("split") == "train")
    dictionary = E.one_hot_dictionary(feature_pairs(train))
    onehot = E.encode_one_hot(train, dictionary).select(
        F.lit("onehot").alias("representation"),
        F.col("features.size").cast("long").alias("d"),
        (F.size("features.indices") / F.col("features.size")).alias("share"),
    )
    hashed = E.with_hashed_features(train.select("line_id", "features")).select(
        F.lit("hashed").alias("representation"),
        F.lit(E.HASH_BUCKETS).cast("long").alias("d"),
        (F.size("features.indices") / F.lit(float(E.HASH_BUCKETS))).alias("share"),
    )
    return onehot.unionByName(hashed).groupBy("representation").agg(
        F.first("d").alias("d"), F.avg("share").alias("density")
    )


FEATURE_DENSITY_SQL = f"""
WITH {AD_VALID_CTE}, {_DICT_CTE}, {_OHE_ENCODED_CTE}, {_hashed_sql(32768)}
SELECT 'onehot' AS representation, CAST(any_value(n) AS BIGINT) AS d, avg(len(idx) / n) AS density
FROM enc, n WHERE split = 'train'
UNION ALL
SELECT 'hashed', CAST(32768 AS BIGINT), avg(len(idx) / 32768.0) FROM hv WHERE split = 'train'
"""


# ---------------------------------------------------------------------------- supplied model

def sparse_dot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dot product of each line's hashed features with the supplied weight vector."""
    model = model_row(_models(spark, table_dir), "ctr_hashed").first()
    return hashed_ads(spark, table_dir).select("line_id", dot_with_model(F.col("features"), model and model.weights).alias("dot"))


_MODEL_CTE = "m AS (SELECT weights, intercept FROM linear_models WHERE model_name = 'ctr_hashed')"
_DOT_SQL = "list_sum(list_transform(range(1, len(idx) + 1), lambda k: vals[k] * m.weights[idx[k] + 1]))"

SPARSE_DOT_SQL = f"""
WITH {AD_VALID_CTE}, {_hashed_sql(32768)}, {_MODEL_CTE}
SELECT line_id, coalesce({_DOT_SQL}, 0.0) AS dot FROM hv, m
"""

_SCORED_CTE = f"""
{_hashed_sql(32768)}, {_MODEL_CTE},
scored AS (
  SELECT line_id, split, label,
         1.0 / (1.0 + exp(-greatest(-20.0, least(20.0, coalesce({_DOT_SQL}, 0.0) + m.intercept)))) AS p
  FROM hv, m
),
lossy AS (
  SELECT *, CASE WHEN label = 1
                 THEN -ln(CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END)
                 ELSE -ln(1 - CASE WHEN p = 0 THEN 1e-11 WHEN p = 1 THEN 1 - 1e-11 ELSE p END) END AS log_loss
  FROM scored
)
"""


def logistic_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click probability of every valid line under the supplied hashed model."""
    return scored_ads(spark, table_dir).select("line_id", "label", "p")


LOGISTIC_PREDICT_SQL = f"WITH {AD_VALID_CTE}, {_SCORED_CTE} SELECT line_id, label, p FROM scored"


def log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Log loss of every valid line under the supplied hashed model."""
    return scored_ads(spark, table_dir).select(
        "line_id", "label", "p", log_loss_expr(F.col("p"), F.col("label")).alias("log_loss")
    )


LOG_LOSS_SQL = f"WITH {AD_VALID_CTE}, {_SCORED_CTE} SELECT line_id, label, p, log_loss FROM lossy"


def model_log_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean log loss of the supplied hashed model per split and overall."""
    scored = scored_ads(spark, table_dir)
    per = mean_log_loss_by(scored, "split")
    names = spark.createDataFrame([(s,) for s in (*SPLITS, "all")], "split string")
    return names.join(per, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "log_loss"
    )


MODEL_LOG_LOSS_SQL = f"""
WITH {AD_VALID_CTE}, {_SCORED_CTE},
names AS (SELECT unnest(['train', 'validation', 'test', 'all']) AS split),
per AS (SELECT split, count(*) AS n, avg(log_loss) AS l FROM lossy GROUP BY split
        UNION ALL SELECT 'all', count(*), avg(log_loss) FROM lossy)
SELECT names.split, CAST(coalesce(n, 0) AS BIGINT) AS n_rows, l AS log_loss
FROM names LEFT JOIN per ON names.split = per.split
"""


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """ROC points of the supplied model on the validation split, one per line."""
    validation = scored_ads(spark, table_dir).where(F.col("split") == "validation")
    return roc_points(validation)


ROC_CURVE_SQL = f"""
WITH {AD_VALID_CTE}, {_SCORED_CTE},
v AS (SELECT line_id, label, p FROM scored WHERE split = 'validation'),
r AS (
  SELECT line_id, p, row_number() OVER w AS rank, sum(label) OVER w AS tp
  FROM v WINDOW w AS (ORDER BY p DESC, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (SELECT sum(label) AS pos, sum(1 - label) AS neg FROM v)
SELECT line_id, CAST(rank AS BIGINT) AS rank, p,
       CASE WHEN pos > 0 THEN tp / pos END AS tpr,
       CASE WHEN neg > 0 THEN (rank - tp) / neg END AS fpr
FROM r, t
"""


def extreme_weights(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k most negative coefficients of the supplied hashed model."""
    w = _models(spark, table_dir).where(F.col("model_name") == "ctr_hashed").select(
        F.posexplode("weights").alias("feature_index", "weight")
    )
    ranked = top_k(w, k, [F.col("weight").asc(), F.col("feature_index").asc()])
    return ranked.select(
        F.col("rank").cast("int"), F.col("feature_index").cast("int"), "weight"
    )


EXTREME_WEIGHTS_SQL = """
WITH w AS (
  SELECT unnest(range(len(weights))) AS feature_index, unnest(weights) AS weight
  FROM linear_models WHERE model_name = 'ctr_hashed'
)
SELECT CAST(row_number() OVER (ORDER BY weight, feature_index) AS INTEGER) AS rank,
       CAST(feature_index AS INTEGER) AS feature_index, weight
FROM w ORDER BY weight, feature_index LIMIT 10
"""


# ---------------------------------------------------------------------------- keyed operations

def take_ordered(spark: SparkSession, table_dir: str, k: int = 20) -> DataFrame:
    """The k (field, value) features held by the most lines."""
    counts = E.pair_counts(feature_pairs(parse_lines(_log(spark, table_dir))))
    ranked = top_k(counts, k, [F.col("n_rows").desc(), F.col("field").asc(), F.col("value").asc()])
    return ranked.select(
        F.col("rank").cast("int"), "field", "value", F.col("n_rows").cast("long").alias("n_lines")
    )


TAKE_ORDERED_SQL = f"""
WITH {AD_VALID_CTE},
c AS (SELECT field, value, count(*) AS n FROM pairs GROUP BY field, value)
SELECT CAST(row_number() OVER (ORDER BY n DESC, field, value) AS INTEGER) AS rank,
       CAST(field AS INTEGER) AS field, value, CAST(n AS BIGINT) AS n_lines
FROM c ORDER BY n DESC, field, value LIMIT 20
"""


def sort_by_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every line (valid or not) with its 0-based position by shown_at, then line_id."""
    rows = _log(spark, table_dir).select("line_id", "shown_at").dropDuplicates(["line_id"])
    return global_index(rows, [F.col("shown_at"), F.col("line_id")], "position").select(
        "line_id", "shown_at", "position"
    )


SORT_BY_KEY_SQL = """
SELECT line_id, shown_at, CAST(row_number() OVER (ORDER BY shown_at, line_id) - 1 AS BIGINT) AS position
FROM (SELECT DISTINCT line_id, shown_at FROM ad_log_lines)
"""


def _first_category(spark: SparkSession, table_dir: str) -> DataFrame:
    return parse_lines(_log(spark, table_dir)).select(
        "line_id", "label", F.element_at("features", 14)["value"].alias("value")
    )


def group_values(spark: SparkSession, table_dir: str, runs: int = 64) -> DataFrame:
    """All line ids per value of the first categorical field, ascending and complete.

    Lists are first built per (value, run), a run being a contiguous line_id range, so the
    sorting work for a hot value is spread over ``runs`` tasks; the final step only
    concatenates the sorted runs in range order.
    """
    df = _first_category(spark, table_dir)
    bounds = df.agg(F.min("line_id").alias("_lo"), F.max("line_id").alias("_hi"))
    width = F.greatest(F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.lit(runs)), F.lit(1))
    runs_df = (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("_run", F.floor((F.col("line_id") - F.col("_lo")) / width))
        .groupBy("value", "_run")
        .agg(F.array_sort(F.collect_list("line_id")).alias("_ids"))
    )
    return runs_df.groupBy("value").agg(
        F.flatten(F.transform(
            F.array_sort(F.collect_list(F.struct("_run", "_ids"))), lambda s: s["_ids"]
        )).alias("line_ids")
    )


GROUP_VALUES_SQL = f"""
WITH {AD_VALID_CTE}
SELECT parts[15] AS value, list_sort(list(line_id)) AS line_ids FROM ad GROUP BY parts[15]
"""


def reduce_by_key(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines and clicks per value of the first categorical field."""
    return _first_category(spark, table_dir).groupBy("value").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum("label").cast("long").alias("n_clicks"),
    )


REDUCE_BY_KEY_SQL = f"""
WITH {AD_VALID_CTE}
SELECT parts[15] AS value, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(label) AS BIGINT) AS n_clicks
FROM ad GROUP BY parts[15]
"""


# ---------------------------------------------------------------------------- sketches

def approx_field_cardinality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct values per field from a HyperLogLog sketch (standard error 0.8%).

    The sketch lists the hashes themselves while they are few, so small counts come out exact.
    """
    pairs = feature_pairs(parse_lines(_log(spark, table_dir)))
    value = F.concat(F.lit("="), "value")  # the sketch skips empty strings
    return pairs.groupBy("field").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, 14)).cast("double").alias("estimate"))


def approx_int_field_quantiles(spark: SparkSession, table_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each integer count field (rank error about 1/accuracy)."""
    pairs = feature_pairs(parse_lines(_log(spark, table_dir))).where(F.col("field") < N_INT_FIELDS)
    ints = pairs.where(F.col("value").rlike(INTEGER_PATTERN)).select(
        "field", F.col("value").try_cast("bigint").alias("v")
    ).where(F.col("v").isNotNull())
    q = ints.groupBy("field").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "field", "n",
        F.col("_q")[0].cast("long").alias("q25"),
        F.col("_q")[1].cast("long").alias("q50"),
        F.col("_q")[2].cast("long").alias("q75"),
    )


def ctr_field_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each field's values moved in a week from all earlier weeks, and how many are new.

    The distance is half the summed difference of shares. Both sides sum to one, so it equals the summed
    excess of the week's shares, which needs only the values that occur in the week.
    """
    pairs = feature_pairs(parse_lines(_log(spark, table_dir), "shown_at").withColumn("week_start", week_of(F.col("shown_at"))), "week_start")
    counts = pairs.groupBy("week_start", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    earlier = lambda *key: Window.partitionBy(*key).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("_known", F.coalesce(F.sum("n").over(earlier("field", "value")), F.lit(0)))
    sizes = counts.groupBy("week_start", "field").agg(F.sum("n").alias("n_lines")).withColumn(
        "_earlier", F.sum("n_lines").over(earlier("field")))
    excess = F.greatest(F.col("n") / F.col("n_lines") - F.col("_known") / F.col("_earlier"), F.lit(0.0))
    return (
        known.join(sizes.where(F.col("_earlier") > 0), ["week_start", "field"])
        .groupBy("week_start", "field", "n_lines")
        .agg((F.sum(F.when(F.col("_known") == 0, F.col("n")).otherwise(0)) / F.col("n_lines")).alias("new_share"),
             F.sum(excess).alias("distance"))
        .select("week_start", "field", "n_lines", "new_share", "distance")
    )


CTR_FIELD_DRIFT_SQL = f"""
WITH {AD_VALID_CTE},
p AS (SELECT CAST(date_trunc('week', a.shown_at) AS DATE) AS week, field, value FROM pairs JOIN ad a USING (line_id)),
weeks AS (SELECT DISTINCT week, field FROM p),
v AS (
  SELECT w.week, w.field, p.value, count(*) FILTER (WHERE p.week = w.week) AS now,
         count(*) FILTER (WHERE p.week < w.week) AS before
  FROM weeks w JOIN p ON p.field = w.field AND p.week <= w.week GROUP BY ALL
),
t AS (SELECT *, sum(now) OVER g AS n_now, sum(before) OVER g AS n_before FROM v WINDOW g AS (PARTITION BY week, field))
SELECT week AS week_start, CAST(field AS INTEGER) AS field, CAST(any_value(n_now) AS BIGINT) AS n_lines,
       sum(CASE WHEN before = 0 THEN now ELSE 0 END) / any_value(n_now) AS new_share,
       sum(abs(now / n_now - before / n_before)) / 2 AS distance
FROM t WHERE n_before > 0 GROUP BY week, field
"""


def click_calibration(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Test lines with the supplied model's probability and its calibrated value.

    The rising curve is fitted on the validation lines and written to ``<output>/curve``.
    """
    path = f"{output or job_folder(spark, 'click_calibration')}/curve"
    scored = scored_ads(spark, table_dir).withColumn("p", F.round("p", 12)).persist()
    rising_curve(scored.where(F.col("split") == "validation"), "p", "label").write.parquet(path)
    tested = scored.where(F.col("split") == "test").select("line_id", "label", "p")
    return apply_curve(tested, spark.read.parquet(path), "p", "calibrated_p")


def feature_reach(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Estimated distinct values of every ad field over every span of days.

    ``<output>/daily`` keeps a sketch for each day and field. Lines that arrive on the day of the display are loaded first;
    later ones then change their own day's sketches only.
    """
    path = f"{output or job_folder(spark, 'feature_reach')}/daily"
    lines = parse_lines(_log(spark, table_dir), "shown_at", "received_at")
    late = day_of(F.col("received_at")) > day_of(F.col("shown_at"))
    for version, arrived in enumerate((~late, late)):
        add_daily_sketches(feature_pairs(lines.where(arrived), day_of(F.col("shown_at")).alias("day")), "field", "value", path, version)
    return reach_of_spans(spark, path, "field")
