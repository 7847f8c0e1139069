"""Song records: a release year followed by 12 audio features, comma separated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.hashing import split_of

N_SONG_FIELDS = 13
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"  # $ would also match before a final line break


def _numbers(line: Column) -> tuple[Column, Column]:
    """Whether the line is 13 decimal numbers, and those numbers as doubles."""
    parts = F.split(line, ",", -1)
    shape_ok = (F.size(parts) == N_SONG_FIELDS) & F.forall(parts, lambda p: p.rlike(NUMBER_PATTERN))
    return shape_ok, F.transform(parts, lambda p: p.try_cast("double"))


def validate_song_lines(songs: DataFrame, *columns: str) -> DataFrame:
    """Every distinct record with ``reason`` (NULL when valid), ``year`` and ``features``."""
    shape_ok, values = _numbers(F.col("line"))
    cols = list(dict.fromkeys(["record_id", "line", *columns]))
    return (
        songs.select(*cols)
        .distinct()
        .select(*cols, shape_ok.alias("_shape_ok"), values.alias("_values"))
        .select(
            *cols,
            F.when(~F.col("_shape_ok"), F.lit("not_13_numbers"))
            .when(~finite_of(F.col("_values")), F.lit("not_finite"))
            .alias("reason"),
            F.element_at("_values", 1).alias("year"),
            F.slice("_values", 2, N_SONG_FIELDS - 1).alias("features"),
        )
    )


def finite_of(values: Column) -> Column:
    return F.forall(
        values,
        lambda x: x.isNotNull() & ~F.isnan(x)
        & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
    )


def parse_song_lines(songs: DataFrame, *columns: str) -> DataFrame:
    """Valid records as ``(record_id, label, features)``; one row per record_id."""
    return (
        validate_song_lines(songs, *columns)
        .where(F.col("reason").isNull())
        .select("record_id", F.col("year").alias("label"), "features", *columns)
    )


def shift_labels(parsed: DataFrame) -> DataFrame:
    """Subtract the minimum label over all rows; features unchanged.

    The minimum is a one-row aggregate joined back by broadcast, so the plan stays lazy.
    """
    low = parsed.agg(F.min("label").alias("_min_label"))
    return (
        parsed.crossJoin(F.broadcast(low))
        .withColumn("label", F.col("label") - F.col("_min_label"))
        .drop("_min_label")
    )


def labelled_songs(songs: DataFrame) -> DataFrame:
    """Valid records with shifted labels and their split: ``record_id, label, features, split``."""
    return shift_labels(parse_song_lines(songs)).withColumn("split", split_of(F.col("record_id")))
