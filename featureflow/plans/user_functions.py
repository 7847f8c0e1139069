"""Jobs that apply user-supplied Python functions to the corpus and the display log."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.operators.udfs import flat_map_rows, fold_by_key, map_rows
from featureflow.session import read_table
from featureflow.sources.adlog import parse_ad_lines
from featureflow.sources.corpus import distinct_lines

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def speaker_of(text: str | None) -> str | None:
    """A speaker tag: the leading run of capitalised words ending in a period, if any."""
    if not text:
        return None
    m = re.match(r"\s*([A-Z][A-Z ]+[A-Z])\.", text)
    return m.group(1) if m else None


def user_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """Named functions over corpus lines: keep lines with a speaker tag, and extract it."""
    lines = distinct_lines(read_table(spark, table_dir, "corpus_lines"), "work_id", "text")
    tagged = map_rows(lines, speaker_of, ["text"], "speaker", "string")
    return tagged.where(F.col("speaker").isNotNull()).select("line_id", "work_id", "speaker")


def letter_words(text: str | None):
    """A custom tokenizer: runs of letters (apostrophes inside a word kept), with positions."""
    if not text:
        return
    for pos, m in enumerate(_WORD.finditer(text)):
        yield (pos, m.group(0).lower())


def user_flat_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """A user tokenizer applied to every distinct corpus line: one row per token."""
    lines = distinct_lines(read_table(spark, table_dir, "corpus_lines"), "text")
    return flat_map_rows(lines, letter_words, ["text"], ["line_id"], "pos int, token string")


def user_reduce(spark: SparkSession, table_dir: str) -> DataFrame:
    """The largest first integer count per value of the first categorical field, by a user fold."""
    lines = parse_ad_lines(read_table(spark, table_dir, "ad_log_lines"))
    values = lines.select(
        "line_id",
        F.element_at("features", 14)["value"].alias("value"),
        F.element_at("features", 1)["value"].try_cast("bigint").alias("count_0"),
    )
    return fold_by_key(values, ["value"], "count_0", max, "bigint")
