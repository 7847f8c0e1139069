"""Distinct values over any span of days, from small daily sketches that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.sources.keyed_table import committed, read_table, replace_by_key

LOG_SIZE = 14  # 16,384 registers: an error of about 0.8 %


def add_daily_sketches(rows: DataFrame, key: str, value: str, path: str, version: int) -> None:
    """Merge the values of ``rows`` (``day``, ``key``, ``value``) into the table of sketches at ``path``, keyed by day and key.

    Only days in ``rows`` change. A value that a sketch already holds changes nothing, so rows may be delivered again.
    """
    marked = F.concat(F.lit("="), F.col(value).cast("string"))  # a sketch passes over empty strings
    new = rows.groupBy("day", key).agg(F.hll_sketch_agg(marked, F.lit(LOG_SIZE)).alias("sketch"))
    if committed(rows.sparkSession, path):
        old = read_table(rows.sparkSession, path).withColumnRenamed("sketch", "old")
        new = new.join(old, ["day", key], "left").select("day", key, F.coalesce(F.hll_union("sketch", "old"), "sketch").alias("sketch"))
    replace_by_key(new, path, ["day", key], version)


def reach_of_spans(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``key``, from_day, to_day and the estimated distinct values between any two days that have rows.

    For each first day the sketches are merged day by day, so every further day costs one merge.
    """
    daily = read_table(spark, path)
    starts = daily.select(F.col(key).alias("of"), F.col("day").alias("from_day"))
    spans = daily.join(starts, (F.col("of") == F.col(key)) & (F.col("from_day") <= F.col("day")))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy(key, "from_day").orderBy("day"))
    return spans.select(key, "from_day", F.col("day").alias("to_day"), F.hll_sketch_estimate(merged).cast("double").alias("estimate"))
