"""Streaming ingest, counting, monitoring and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureflow.functions.metrics import log_loss
from featureflow.functions.text import clean_text, words
from featureflow.operators.encoding import with_hashed_features, with_hashed_features_rowwise
from featureflow.operators.evaluation import score_logistic_sparse
from featureflow.plans.ingest import load_song_lines
from featureflow.sources import keyed_table as K
from featureflow.sources.adlog import parse_ad_lines
from featureflow.sources.corpus import cleaned_lines

CORPUS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("work_id", T.IntegerType()),
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("loaded_at", T.TimestampType()),
])
AD_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("shown_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType()),
])
SONG_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("line", T.StringType()),
])


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    """New files of ``landing``, all in one micro-batch unless ``files_per_batch`` limits it.

    With a limit, files must land in the order of their rows' times: a later file that is read first
    moves the watermark past the others.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def corpus_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                  files_per_batch: int | None = None) -> None:
    """Cleaned, keyed lines table at ``<output>/lines``; re-delivered line_ids change nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = cleaned_lines(batch, "work_id", "file_name", "line_no", "loaded_at").select(
            "line_id", "work_id", "file_name", "line_no", "loaded_at", "clean_text",
            F.when(F.col("clean_text").isNull(), F.lit(0))
            .otherwise(F.size(words(F.col("clean_text")))).cast("int").alias("n_words"),
        )
        K.insert_new(lines, f"{output}/lines", "line_id")

    _run(_source(spark, landing, CORPUS_SCHEMA, files_per_batch), handle, checkpoint)


def word_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                files_per_batch: int | None = None) -> None:
    """Running word counts at ``<output>/counts``, one row per word.

    Repeated line_ids are dropped by streaming de-duplication state; the counts are a
    streaming aggregation whose updated totals replace the rows of their words.
    """
    lines = _source(spark, landing, CORPUS_SCHEMA, files_per_batch).select("line_id", "text")
    counts = (
        lines.dropDuplicates(["line_id"])
        .where(F.col("text").isNotNull())
        .select(F.explode(words(clean_text(F.col("text")))).alias("word"))
        .groupBy("word").count()
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        K.replace_by_key(batch.select("word", F.col("count").cast("long")), f"{output}/counts", "word", batch_id)

    _run(counts, handle, checkpoint, "update")


def song_ingest(spark: SparkSession, landing: str, output: str, checkpoint: str,
                files_per_batch: int | None = None) -> None:
    """Typed song table at ``<output>/table`` and quarantined lines at ``<output>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_song_lines(batch, output)

    _run(_source(spark, landing, SONG_SCHEMA, files_per_batch), handle, checkpoint)


def hashed_scoring(spark: SparkSession, landing: str, linear_models: DataFrame, output: str,
                   checkpoint: str, model: str = "ctr_hashed", files_per_batch: int | None = None) -> None:
    """Click probability of every arriving valid line, written once per line_id.

    ``<output>/scores`` holds (line_id, shown_at, label, p); invalid lines go to
    ``<output>/invalid`` with their arrival day, and their number a day to ``<output>/invalid_per_day``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = parse_ad_lines(batch, "shown_at")
        scored = score_logistic_sparse(with_hashed_features(valid), linear_models, model)
        K.insert_new(scored.select("line_id", "shown_at", "label", "p"), f"{output}/scores", "line_id")
        invalid = (
            batch.select("line_id", "received_at").distinct()
            .join(valid.select("line_id"), "line_id", "left_anti")
            .select("line_id", utc_date(F.col("received_at")).alias("day"))
        )
        K.insert_new(invalid, f"{output}/invalid", "line_id")
        days = invalid.select("day").distinct()
        counts = K.read_table(spark, f"{output}/invalid").join(days, "day", "left_semi").groupBy("day").agg(
            F.count(F.lit(1)).cast("long").alias("n_invalid"))
        K.replace_by_key(counts, f"{output}/invalid_per_day", "day", batch_id)

    _run(_source(spark, landing, AD_LOG_SCHEMA, files_per_batch), handle, checkpoint)


def invalid_per_day(spark: SparkSession, output: str) -> DataFrame:
    """The side output of ``hashed_scoring``: invalid lines per arrival day."""
    return K.read_table(spark, f"{output}/invalid_per_day")


def utc_date(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def click_rate_hourly(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      lateness_hours: int = 72, files_per_batch: int | None = None) -> None:
    """Hourly impressions, clicks and late arrivals by event time at ``<output>/hourly``.

    The watermark trails the latest shown_at by the allowed lateness plus the window length,
    so a line arriving within ``lateness_hours`` of its window's end is never dropped, and
    window and de-duplication state is released after that.
    """
    raw = _source(spark, landing, AD_LOG_SCHEMA, files_per_batch)
    valid = parse_ad_lines(raw, "shown_at", "received_at", dedupe=False)
    delay = f"{lateness_hours + 1} hours"
    hourly = (
        valid.withWatermark("shown_at", delay)
        .dropDuplicates(["line_id", "shown_at"])
        .groupBy(F.window("shown_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("label").alias("n_clicks"),
            F.sum(
                (F.unix_micros("received_at") >= F.unix_micros(F.col("window.end")) + F.lit(3_600_000_000))
                .cast("long")
            ).alias("n_late"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            F.col("window.start").alias("window_start"),
            F.col("n_lines").cast("long"), F.col("n_clicks").cast("long"),
            (F.col("n_clicks") / F.col("n_lines")).alias("click_rate"),
            F.col("n_late").cast("long"),
        )
        K.replace_by_key(rows, f"{output}/hourly", "window_start", batch_id)

    _run(hourly, handle, checkpoint, "update")


def daily_log_loss(spark: SparkSession, landing: str, linear_models: DataFrame, output: str,
                   checkpoint: str, model: str = "ctr_hashed", files_per_batch: int | None = None) -> None:
    """Daily lines, click rate and mean log loss of a supplied model, by UTC arrival day.

    Files may land in any order, so no watermark applies: every line counts once whenever it comes, at
    the price of one state entry a line_id.
    """
    raw = _source(spark, landing, AD_LOG_SCHEMA, files_per_batch)
    valid = with_hashed_features_rowwise(parse_ad_lines(raw, "received_at", dedupe=False))
    scored = score_logistic_sparse(valid, linear_models, model)
    daily = (
        scored.dropDuplicates(["line_id"])
        .groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("label").alias("clicks"),
            F.sum(log_loss(F.col("p"), F.col("label"))).alias("loss"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "day", F.col("n_lines").cast("long"),
            (F.col("clicks") / F.col("n_lines")).alias("click_rate"),
            (F.col("loss") / F.col("n_lines")).alias("log_loss"),
        )
        K.replace_by_key(rows, f"{output}/daily", "day", batch_id)

    _run(daily, handle, checkpoint, "update")
