"""Word statistics over a corpus of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.operators.ordering import top_k, top_k_per_group
from featureflow.sources.corpus import line_words, word_occurrences


def word_counts(corpus: DataFrame, *by: str) -> DataFrame:
    """Occurrences of each cleaned word (optionally per ``by`` columns); partial then final."""
    return word_occurrences(corpus, *by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(corpus: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent words, ties broken by word in code-point order."""
    ranked = top_k(word_counts(corpus), k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", F.col("count").cast("long"))


def top_words_per(corpus: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The k most frequent words of each group; skew-safe for a group holding many lines."""
    ranked = top_k_per_group(
        word_counts(corpus, group), [group], k,
        [F.col("count").desc(), F.col("word").asc()], tie_key="word",
    )
    return ranked.select(group, F.col("rank").cast("int"), "word", F.col("count").cast("long"))


def word_totals(corpus: DataFrame) -> DataFrame:
    """One row: total words, distinct words, and their ratio (NULL when there are no words)."""
    counts = word_counts(corpus)
    return counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.lit(1)).cast("long").alias("n_unique"),
    ).withColumn(
        "mean_frequency",
        F.when(F.col("n_unique") > 0, F.col("n_words") / F.col("n_unique")),
    )


def word_line_totals(corpus: DataFrame) -> DataFrame:
    """One row: total words and the number of lines giving at least one word."""
    sizes = line_words(corpus).select(
        F.when(F.col("words").isNull(), F.lit(0)).otherwise(F.size("words")).alias("n")
    )
    return sizes.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_words"),
        F.count(F.when(F.col("n") > 0, 1)).cast("long").alias("n_lines_with_words"),
    )


def approximate_distinct_words(corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words (relative s.d. ``rsd``)."""
    return word_occurrences(corpus).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate")
    )


def approximate_top_words(corpus: DataFrame, k: int = 15, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent words from a mergeable frequent-items sketch, in one pass.

    Each task keeps up to ``tracked`` words and the sketches merge, so nothing is sampled and memory
    doesn't grow with the corpus. Counts are off by at most about 3.5 / ``tracked`` of all words, and
    no word that leads the k-th by more than twice that is missed.
    """
    sketch = word_occurrences(corpus).agg(F.expr(f"approx_top_k(word, {4 * k}, {tracked})").alias("top"))
    rows = sketch.select(F.explode("top").alias("_top")).select(
        F.col("_top.item").alias("word"), F.col("_top.count").alias("est_count"))
    ranked = top_k(rows, k, [F.col("est_count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", F.col("est_count").cast("long"))
