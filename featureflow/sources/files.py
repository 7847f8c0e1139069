"""Raw text files as line tables, for data that arrives as files rather than tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.session import checkpoint_root


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``, blank lines included.

    Columns: ``file_path``, ``line_no`` (from 1 within the file), ``text`` and the folder's partition columns.
    A line ends at LF, CR or CR LF. Large files are read in pieces by several tasks; the numbers
    do not depend on how they are cut, so (file_path, line_no) is a stable key.
    """
    checkpoint_root(spark)
    lines = spark.read.text(path)
    more = [c for c in lines.columns if c != "value"]
    # Rows of a piece stand in file order and get rising ids; the checkpoint fixes pieces and ids.
    read = lines.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("text"), *more,
    ).checkpoint()
    pieces = read.groupBy("file_path", "_piece").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "file_path", "_piece", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    return read.join(offsets, ["file_path", "_piece"]).select(
        "file_path", (F.col("_id") + F.col("_shift")).alias("line_no"), "text", *more
    )


def delimited_lines(spark: SparkSession, path: str) -> DataFrame:
    """Display-log records from tab- or comma-separated files: ``file_path``, ``line_no``, ``line``.

    Tabs are kept here; ``sources.adlog.parse_ad_lines`` accepts either separator.
    """
    return text_lines(spark, path).select("file_path", "line_no", F.col("text").alias("line"))
