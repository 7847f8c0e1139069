"""Calibration of scores: the rising curve that fits the labels best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.session import shuffle_partitions


def pool(steps: Iterable[tuple[float, float, float]]) -> list[list[float]]:
    """Merge neighbouring (score, rows, sum of labels), which come by rising score, until their means rise.

    A step keeps its lowest score. Pooling parts first and their results together afterwards gives the same steps.
    """
    done: list[list[float]] = []
    for score, rows, total in steps:
        done.append([score, rows, total])
        while len(done) > 1 and done[-2][2] * done[-1][1] >= done[-1][2] * done[-2][1]:
            _, rows, total = done.pop()
            done[-1][1] += rows
            done[-1][2] += total
    return done


def _pool_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done = pool(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in (zip(*done) if done else ([], [], []))], names=["score", "n", "total"])


def rising_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Steps (from_score, n, value) of the never falling curve with the least squared error to the 0/1 labels.

    Each task pools the violations in its own range of scores, and one task pools what is left of all ranges. That is little:
    the shares of 1 labels in the steps of a range all differ, which n labels allow for about n^(2/3) steps at most, a few
    million for ten billion rows.
    """
    schema = "score double, n double, total double"
    counted = df.groupBy(F.col(score).alias("score")).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.col(label).cast("double")).alias("total"))
    ranges = counted.repartitionByRange(shuffle_partitions(df.sparkSession), "score").sortWithinPartitions("score").mapInArrow(_pool_sorted, schema)
    return ranges.repartition(1).sortWithinPartitions("score").mapInArrow(_pool_sorted, schema).select(
        F.col("score").alias("from_score"), F.col("n").cast("long").alias("n"), (F.col("total") / F.col("n")).alias("value"))


def apply_curve(df: DataFrame, curve: DataFrame, score: str, column: str) -> DataFrame:
    """``df`` with the curve's value at ``score`` in ``column``: that of the last step that starts at or below it.

    Scores below the first step get the first value; without steps all are null. ``curve`` is small, see ``rising_curve``.
    """
    steps = curve.select("from_score", "value").orderBy("from_score").toArrow()
    starts, values = steps["from_score"].to_numpy(), steps["value"].to_numpy()
    if not len(starts):
        return df.withColumn(column, F.lit(None).cast("double"))
    shared = df.sparkSession.sparkContext.broadcast((starts, values))

    @F.pandas_udf("double")
    def value_at(scores: pd.Series) -> pd.Series:
        starts, values = shared.value
        return pd.Series(values[np.maximum(np.searchsorted(starts, scores, "right") - 1, 0)])

    return df.withColumn(column, value_at(F.col(score)))
