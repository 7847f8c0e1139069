"""Corpus lines: one row per raw text line, with re-delivered copies sharing a line_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.functions.text import WHITESPACE_CLASS, clean_text, words


def distinct_lines(corpus: DataFrame, *columns: str) -> DataFrame:
    """One row per line_id.

    Rows sharing a line_id are identical copies, so a hash ``distinct`` over the projected
    columns removes them; it avoids the sort-based aggregate that ``dropDuplicates`` needs
    for string columns. Only the requested columns travel through the shuffle.
    """
    cols = list(dict.fromkeys(["line_id", *columns]))
    return corpus.select(*cols).distinct()


def cleaned_lines(corpus: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines with ``clean_text`` (NULL where the text is NULL)."""
    return distinct_lines(corpus, "text", *columns).withColumn("clean_text", clean_text(F.col("text")))


def line_words(corpus: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines with ``words``: the cleaned line split at white space runs."""
    return cleaned_lines(corpus, *columns).withColumn("words", words(F.col("clean_text")))


def word_occurrences(corpus: DataFrame, *columns: str) -> DataFrame:
    """One row per word occurrence (``word`` plus the requested line columns).

    A cleaned line has no outer white space, so splitting it yields an empty token only for
    an empty line; a plain filter after the explode drops it and keeps the stage in
    generated code.
    """
    return (
        cleaned_lines(corpus, *columns)
        .select(*columns, F.explode(F.split("clean_text", WHITESPACE_CLASS + "+")).alias("word"))
        .where(F.col("word") != "")
    )
