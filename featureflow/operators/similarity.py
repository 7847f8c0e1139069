"""The most similar rows of a table of sparse vectors, by cosine."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ENTRIES = 500_000


def most_similar(entries: DataFrame, group: str, row: str, column: str, value: str, k: int,
                 block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """For each ``row`` the ``k`` rows of its group with the highest cosine: group, row, rank, similar, similarity.

    ``entries`` holds one non-zero ``value`` for each row and column. The rows of a group are dealt into blocks, and a
    task multiplies two blocks, so a column that most rows share is spread over all of them instead of meeting in one
    place. Of each product only the best ``k`` a row leave the task. Similarities within 1e-9 are ties, which the smaller
    row wins.
    """
    entries = entries.select(F.col(group).alias("group"), F.col(row).alias("row"), F.col(column).alias("column"), F.col(value).cast("double").alias("value"))
    blocks = entries.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_entries).cast("int").alias("blocks"))
    # ``blocks`` has a row a group; Spark sends it to every task if it measures it as small
    dealt = entries.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.withColumn("other", other).select("group", "block", "other", "row", "column", "value")
    right = dealt.withColumn("other", other).select("group", "other", "block", "row", "column", "value").toDF(*left.columns)
    row_type = entries.schema["row"].dataType.simpleString()
    group_type = entries.schema["group"].dataType.simpleString()

    def multiply(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        names, places = np.unique(b["row"], return_inverse=True)
        columns, of = np.unique(b["column"], return_inverse=True)
        order = np.argsort(of, kind="stable")
        places, values = places[order], b["value"].to_numpy()[order]
        starts = np.searchsorted(of[order], np.arange(len(columns) + 1))
        norms = np.sqrt(np.bincount(places, values * values, len(names)))
        found = []
        for name, part in a.groupby("row"):
            at = np.searchsorted(columns, part["column"])
            known = (at < len(columns)) & (columns[np.minimum(at, len(columns) - 1)] == part["column"].to_numpy())
            at, own = at[known], part["value"].to_numpy()
            counts = starts[at + 1] - starts[at]
            entry = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[at], counts)
            dots = np.bincount(places[entry], np.repeat(own[known], counts) * values[entry], len(names))
            cosine = np.clip(dots / (np.sqrt(own @ own) * norms), -1.0, 1.0)
            best = [i for i in np.lexsort((names, -cosine.round(9)))[:k + 1] if names[i] != name][:k]
            found.append(pd.DataFrame({"group": part["group"].iloc[0], "row": name, "similar": names[best], "similarity": cosine[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["group", "row", "similar", "similarity"])

    best = left.groupBy("group", "block", "other").cogroup(right.groupBy("group", "block", "other")).applyInPandas(
        multiply, f"group {group_type}, row {row_type}, similar {row_type}, similarity double")
    order = Window.partitionBy("group", "row").orderBy(F.round("similarity", 9).desc(), "similar")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("group").alias(group), F.col("row").alias(row), "rank", "similar", "similarity")
