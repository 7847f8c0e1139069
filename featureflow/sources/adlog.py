"""Display-log lines: parsing into labelled categorical records and typed impressions.

A record has 40 fields: the label, 13 integer count fields and 26 categorical fields.
Tab-separated and comma-separated files are both accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.hashing import split_of

N_FIELDS = 40
N_FEATURES = 39
N_INT_FIELDS = 13
N_CAT_FIELDS = 26

INTEGER_PATTERN = r"^-?[0-9]+\z"
CATEGORY_PATTERN = r"^[0-9a-f]{8}\z"


def field_parts(line: Column) -> Column:
    """Drop one trailing carriage return, turn tabs into commas and split at every comma."""
    ended = F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.split(F.replace(ended, F.lit("\t"), F.lit(",")), ",", -1)


def _parts_valid(parts: Column) -> Column:
    return (F.size(parts) == N_FIELDS) & F.element_at(parts, 1).isin("0", "1")


def distinct_raw_lines(ad_log: DataFrame, *columns: str) -> DataFrame:
    """One row per line_id; rows sharing a line_id are identical copies.

    The rows are hash-partitioned by line_id alone, which the de-duplication and every later
    per-line grouping or join on line_id can reuse without another shuffle.
    """
    cols = list(dict.fromkeys(["line_id", "line", *columns]))
    return ad_log.select(*cols).repartition("line_id").distinct()


def parse_ad_lines(ad_log: DataFrame, *columns: str, dedupe: bool = True) -> DataFrame:
    """Valid lines as ``(line_id, label double, features array<struct<field,value>>)``.

    Values are kept verbatim, the empty string included; integer-looking fields are
    categories too. Invalid lines give no row, and each line_id gives one row (streams pass
    ``dedupe=False`` and de-duplicate under a watermark instead).
    """
    parts = field_parts(F.col("line"))
    source = (distinct_raw_lines(ad_log, *columns) if dedupe
              else ad_log.select(*dict.fromkeys(["line_id", "line", *columns])))
    return (
        source
        .select("line_id", *columns, parts.alias("_parts"))
        .where(_parts_valid(F.col("_parts")))
        .select(
            "line_id",
            F.element_at("_parts", 1).cast("double").alias("label"),
            F.transform(
                F.slice("_parts", 2, N_FEATURES),
                lambda v, i: F.struct(i.cast("int").alias("field"), v.alias("value")),
            ).alias("features"),
            *columns,
        )
    )


def with_split(df: DataFrame, key: str = "line_id") -> DataFrame:
    return df.withColumn("split", split_of(F.col(key)))


def day_of(instant: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def week_of(instant: Column) -> Column:
    """The Monday (UTC) of the week of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-05").cast("date"), (F.floor((days - 4) / 7) * 7).cast("int"))


def feature_pairs(parsed: DataFrame, *columns: str) -> DataFrame:
    """One row per (line, field, value)."""
    return parsed.select("line_id", *columns, F.inline("features"))


def validate_impressions(ad_log: DataFrame) -> DataFrame:
    """Check every line against the impression schema.

    Returns all distinct lines with ``reason`` (NULL when valid) and the typed fields
    ``label``, ``i1``..``i13`` and ``c1``..``c26``.
    """
    parts = F.col("_parts")
    ints = [F.try_element_at(parts, F.lit(k + 2)) for k in range(N_INT_FIELDS)]
    cats = [F.try_element_at(parts, F.lit(k + 2 + N_INT_FIELDS)) for k in range(N_CAT_FIELDS)]
    int_ok = F.forall(
        F.slice(parts, 2, N_INT_FIELDS),
        lambda v: (v == "") | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()),
    )
    cat_ok = F.forall(
        F.slice(parts, 2 + N_INT_FIELDS, N_CAT_FIELDS), lambda v: (v == "") | v.rlike(CATEGORY_PATTERN)
    )
    reason = (
        F.when(F.size(parts) != N_FIELDS, F.lit("field_count"))
        .when(~F.element_at(parts, 1).isin("0", "1"), F.lit("label"))
        .when(~int_ok, F.lit("integer_field"))
        .when(~cat_ok, F.lit("categorical_field"))
    )
    typed = [F.try_element_at(parts, F.lit(1)).try_cast("int").alias("label")]
    typed += [
        F.when(v == "", None).otherwise(v.try_cast("bigint")).alias(f"i{k + 1}")
        for k, v in enumerate(ints)
    ]
    typed += [F.when(v == "", None).otherwise(v).alias(f"c{k + 1}") for k, v in enumerate(cats)]
    return (
        distinct_raw_lines(ad_log, "file_name", "line_no", "shown_at", "received_at")
        .withColumn("_parts", field_parts(F.col("line")))
        .select(
            "line_id", "file_name", "line_no", "line", "shown_at", "received_at",
            reason.alias("reason"), *typed,
        )
    )


IMPRESSION_COLUMNS = (
    ["line_id", "label"]
    + [f"i{k}" for k in range(1, N_INT_FIELDS + 1)]
    + [f"c{k}" for k in range(1, N_CAT_FIELDS + 1)]
    + ["shown_at", "received_at"]
)
