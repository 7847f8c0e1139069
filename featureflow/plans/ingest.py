"""Ingest jobs: validate raw lines against a schema, quarantine bad ones, upsert typed rows.

Each job writes under an output folder (a fresh folder under the checkpoint root unless one
is given): ``table`` keyed by the record key and ``quarantine`` holding the invalid lines with
a reason. Both are written with ``insert_new``, so rerunning the job over the same or
re-delivered input leaves them unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators.encoding import merge_into_dictionary, one_hot_dictionary
from featureflow.plans.sql_fragments import AD_VALID_CTE
from featureflow.session import job_folder, read_table
from featureflow.sources import keyed_table as K
from featureflow.sources.adlog import IMPRESSION_COLUMNS, feature_pairs, parse_ad_lines, validate_impressions
from featureflow.sources.songs import validate_song_lines

SONG_COLUMNS = ["record_id", "year", "features", "received_at"]


def load_song_lines(raw: DataFrame, output: str) -> DataFrame:
    """Validate song records and upsert them into ``<output>/table`` and ``<output>/quarantine``."""
    checked = validate_song_lines(raw, "source_file", "received_at").persist(StorageLevel.MEMORY_AND_DISK)
    K.insert_new(
        checked.where(F.col("reason").isNull()).select(*SONG_COLUMNS, "source_file"),
        f"{output}/table", "record_id",
    )
    K.insert_new(
        checked.where(F.col("reason").isNotNull()).select("record_id", "source_file", "line", "reason"),
        f"{output}/quarantine", "record_id",
    )
    checked.unpersist()
    return K.read_table(raw.sparkSession, f"{output}/table")


def song_lines_ingest(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Typed song table (record_id, year, features, received_at), loaded twice to show reruns add nothing."""
    output = output or job_folder(spark, "song_lines_ingest")
    raw = read_table(spark, table_dir, "song_lines")
    load_song_lines(raw, output)
    return load_song_lines(raw, output).select(*SONG_COLUMNS)


def load_ad_lines(raw: DataFrame, output: str) -> DataFrame:
    """Validate display-log lines and upsert typed impressions and quarantined lines."""
    checked = validate_impressions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    K.insert_new(
        checked.where(F.col("reason").isNull()).select(*IMPRESSION_COLUMNS),
        f"{output}/table", "line_id",
    )
    K.insert_new(
        checked.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "line", "reason"),
        f"{output}/quarantine", "line_id",
    )
    checked.unpersist()
    return K.read_table(raw.sparkSession, f"{output}/table")


def click_lines_ingest(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Typed impression table keyed by line_id, loaded twice to show reruns add nothing."""
    output = output or job_folder(spark, "click_lines_ingest")
    raw = read_table(spark, table_dir, "ad_log_lines")
    load_ad_lines(raw, output)
    return load_ad_lines(raw, output).select(*IMPRESSION_COLUMNS)


DICTIONARY_CUTOFF_MICROS = 1_773_619_200_000_000  # 2026-03-16 00:00 UTC


def merge_dictionary_batch(pairs: DataFrame, path: str) -> None:
    """Merge the (field, value) pairs of a batch into the dictionary table at ``path`` in place.

    New pairs are appended with the next free indices; existing rows never change, so merging
    the same batch again appends nothing.
    """
    spark = pairs.sparkSession
    existing = (K.read_table(spark, path) if K.committed(spark, path)
                else spark.createDataFrame([], "field int, value string, idx bigint, batch string"))
    fresh = merge_into_dictionary(existing, pairs)
    fresh.withColumn("batch", F.lit("new")).write.mode("append").parquet(path)


def ohe_dictionary_upsert(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Build the dictionary of lines received before the cutoff, then merge the later lines in."""
    path = f"{output or job_folder(spark, 'ohe_dictionary_upsert')}/dictionary"
    lines = parse_ad_lines(read_table(spark, table_dir, "ad_log_lines"), "received_at")
    before = F.unix_micros(F.col("received_at")) < F.lit(DICTIONARY_CUTOFF_MICROS)
    existing = one_hot_dictionary(feature_pairs(lines.where(before)))
    existing.withColumn("batch", F.lit("existing")).write.mode("overwrite").parquet(path)
    new_pairs = feature_pairs(lines.where(~before))
    merge_dictionary_batch(new_pairs, path)
    merge_dictionary_batch(new_pairs, path)
    return K.read_table(spark, path).select("field", "value", "idx", "batch")


SONG_LINES_INGEST_SQL = """
WITH raw AS (SELECT DISTINCT record_id, line, received_at FROM song_lines),
p AS (SELECT record_id, received_at, string_split(line, ',') AS parts FROM raw),
ok AS (
  SELECT record_id, received_at, list_transform(parts, lambda x: TRY_CAST(x AS DOUBLE)) AS v FROM p
  WHERE len(parts) = 13
    AND len(list_filter(parts, lambda x: NOT regexp_full_match(x, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'))) = 0
)
SELECT record_id, v[1] AS year, v[2:13] AS features, received_at FROM ok
WHERE len(list_filter(v, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
"""

_INT_COLS = ",\n  ".join(
    f"CASE WHEN parts[{k + 2}] = '' THEN NULL ELSE TRY_CAST(parts[{k + 2}] AS BIGINT) END AS i{k + 1}"
    for k in range(13)
)
_CAT_COLS = ",\n  ".join(
    f"CASE WHEN parts[{k + 15}] = '' THEN NULL ELSE parts[{k + 15}] END AS c{k + 1}" for k in range(26)
)

CLICK_LINES_INGEST_SQL = f"""
WITH raw AS (SELECT DISTINCT line_id, line, shown_at, received_at FROM ad_log_lines),
p AS (
  SELECT line_id, shown_at, received_at,
         string_split(replace(regexp_replace(line, '\\r$', ''), chr(9), ','), ',') AS parts
  FROM raw
),
ok AS (
  SELECT * FROM p
  WHERE len(parts) = 40 AND parts[1] IN ('0', '1')
    AND len(list_filter(parts[2:14], lambda x: x <> '' AND
          (NOT regexp_full_match(x, '-?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL))) = 0
    AND len(list_filter(parts[15:40], lambda x: x <> '' AND NOT regexp_full_match(x, '[0-9a-f]{{8}}'))) = 0
)
SELECT line_id, CAST(parts[1] AS INTEGER) AS label,
  {_INT_COLS},
  {_CAT_COLS},
  shown_at, received_at
FROM ok
"""


OHE_DICTIONARY_UPSERT_SQL = f"""
WITH {AD_VALID_CTE},
bp AS (
  SELECT p.field, p.value, a.received_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS old
  FROM pairs p JOIN ad a USING (line_id)
),
ex AS (SELECT DISTINCT field, value FROM bp WHERE old),
exi AS (SELECT field, value, row_number() OVER (ORDER BY field, value) - 1 AS idx FROM ex),
nw AS (SELECT DISTINCT field, value FROM bp WHERE NOT old EXCEPT SELECT field, value FROM ex),
nwi AS (SELECT field, value, (SELECT count(*) FROM ex) + row_number() OVER (ORDER BY field, value) - 1 AS idx
        FROM nw)
SELECT CAST(field AS INTEGER) AS field, value, CAST(idx AS BIGINT) AS idx, 'existing' AS batch FROM exi
UNION ALL
SELECT CAST(field AS INTEGER), value, CAST(idx AS BIGINT), 'new' FROM nwi
"""
