"""Intervals for differences between models, by resampling the measured rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICATES = 2_000
_CHUNK = 512  # rows weighed at a time

#: Chance that a row is drawn at most 0, 1, 2, ... times when n of n rows are drawn with replacement (Poisson, mean 1).
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


def draws(rows: np.ndarray, replicates: int) -> np.ndarray:
    """(rows, replicates) how often each replicate draws each row.

    A hash of row and replicate decides, so the draws don't depend on how the rows are spread.
    """
    with np.errstate(over="ignore"):
        x = rows.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWN, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, side="right")


def rmse_differences(predictions: DataFrame, key: str, label: str, models: list[str], replicates: int = REPLICATES) -> DataFrame:
    """RMSE of each model less that of every later one, with the interval that holds 95 % of the resampled differences.

    One pass serves all replicates: each task adds up the squared errors of its rows as often as a replicate draws them.
    No rows give no result.
    """
    errors = [F.pow(F.col(label) - F.col(m), 2) for m in models]

    def resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((replicates + 1, len(models) + 1))  # the last replicate draws every row once
        for batch in batches:
            rows, *squares = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            squares = np.stack([np.ones(len(rows)), *squares], axis=1)
            for at in range(0, len(rows), _CHUNK):
                total[:-1] += draws(rows[at:at + _CHUNK], replicates).T @ squares[at:at + _CHUNK]
            total[-1] += squares.sum(axis=0)
        names = ["replicate", "n", *models]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicates + 1)), *[pa.array(c) for c in total.T.copy()]], names=names)

    sums = predictions.select(F.xxhash64(key), *[e.alias(m) for e, m in zip(errors, models)]).mapInArrow(
        resampled, "replicate long, n double" + "".join(f", {m} double" for m in models))
    rmse = sums.groupBy("replicate").agg(F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in models]).where("n > 0").select(
        "replicate", "n", *[F.sqrt(F.col(m) / F.col("n")).alias(m) for m in models])
    pairs = F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), (F.col(a) - F.col(b)).alias("diff"))
                      for a, b in combinations(models, 2)])
    whole = F.col("replicate") == replicates
    return rmse.select("replicate", "n", F.inline(pairs)).groupBy("model_a", "model_b").agg(
        F.max(F.when(whole, F.col("n"))).cast("long").alias("n_rows"), F.max(F.when(whole, F.col("diff"))).alias("rmse_diff"),
        F.percentile(F.when(~whole, F.col("diff")), 0.025).alias("low"), F.percentile(F.when(~whole, F.col("diff")), 0.975).alias("high"))
