"""Vector aggregates and small dense linear algebra over tables of vectors.

Element-wise sums use ``posexplode`` and a grouped sum, so map-side partial aggregation
leaves one row per (group, position, task) in the shuffle. Products of d-wide vectors (Gram
and covariance matrices) are summed per task with NumPy inside ``mapInArrow`` and then
reduced by a grouped sum, so the shuffle holds d*d numbers per task rather than d*d per row.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element_sums(df: DataFrame, vec: str, group: list[str], name: str = "total") -> DataFrame:
    """Element-wise sum of ``vec`` per group, as an ``array<double>`` column ``name``."""
    sums = (
        df.select(*group, F.posexplode(vec).alias("_pos", "_x"))
        .groupBy(*group, "_pos")
        .agg(F.sum("_x").alias("_s"))
    )
    return sums.groupBy(*group).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_pos", "_s"))), lambda e: e["_s"]).alias(name)
    )


def sum_and_mean(df: DataFrame, vec: str, group: list[str]) -> DataFrame:
    """Per group: n, element-wise total and mean of ``vec``."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).cast("long").alias("n"))
    totals = element_sums(df, vec, group, "total")
    return counts.join(totals, group).select(
        *group, "n", "total", F.transform("total", lambda t: t / F.col("n")).alias("mean")
    )


def center(df: DataFrame, vec: str, group: list[str], out: str = "centred") -> DataFrame:
    """Subtract the group's mean vector from each row's vector.

    For a few large groups: their means, one row each, go to every task.
    """
    means = sum_and_mean(df, vec, group).select(*group, F.col("mean").alias("_mean"))
    return df.join(F.broadcast(means), group).withColumn(
        out, F.zip_with(F.col(vec), F.col("_mean"), lambda a, b: a - b)
    ).drop("_mean")


# ------------------------------------------------------------------ per-task moment sums

def _block(batch: pa.RecordBatch, name: str) -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    n = len(col)
    flat = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(n, -1) if n else np.zeros((0, 0))


def _expand(x: np.ndarray, interactions: bool, intercept: bool) -> np.ndarray:
    parts = [x]
    if interactions:
        parts.append((x[:, :, None] * x[:, None, :]).reshape(len(x), -1))
    if intercept:
        parts.append(np.ones((len(x), 1)))
    return np.hstack(parts) if len(parts) > 1 else x


def moment_sums(df: DataFrame, vec: str, group: str, label: str | None = None,
                interactions: bool = False, intercept: bool = False) -> DataFrame:
    """Per group, the sums n, Σy, Σy², Xᵀy and XᵀX of the design matrix X.

    X holds ``vec`` (optionally followed by all ordered pairwise products, then a constant 1
    for an intercept). Returns ``(group, pos, value)`` with the moments flattened in that
    order: n, Σy, Σy², Xᵀy (k values), XᵀX (k*k values, row-major).
    """
    has_label = label is not None
    cols = [F.col(group).cast("string").alias("g"), F.col(vec).alias("x")]
    if has_label:
        cols.append(F.col(label).cast("double").alias("y"))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[str, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            codes, _ = pd.factorize(keys, use_na_sentinel=False)
            order = np.argsort(codes, kind="stable")  # one sort, however many groups a batch holds
            batch = batch.take(pa.array(order))
            starts = np.flatnonzero(np.diff(codes[order], prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(order)]):
                key, part = keys[order[start]], batch.slice(start, end - start)
                x = _expand(_block(part, "x"), interactions, intercept)
                y = (part.column(2).to_numpy(zero_copy_only=False).astype(np.float64)
                     if has_label else np.zeros(len(x)))
                vecs = np.concatenate([[len(x), y.sum(), y @ y], x.T @ y, (x.T @ x).ravel()])
                acc[key] = acc[key] + vecs if key in acc else vecs
        for key, v in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(v)), pa.array(np.arange(len(v), dtype=np.int32)), pa.array(v)],
                names=["g", "pos", "value"],
            )

    schema = T.StructType([
        T.StructField("g", T.StringType()), T.StructField("pos", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ])
    return (
        df.select(*cols).mapInArrow(per_task, schema)
        .groupBy("g", "pos").agg(F.sum("value").alias("value"))
        .withColumnRenamed("g", group)
    )


class Moments:
    """Sums of one group's design matrix: n, Σy, Σy², Xᵀy and XᵀX."""

    def __init__(self, values: np.ndarray):
        self.values = values
        k = int(round((-1 + np.sqrt(1 + 4 * (len(values) - 3))) / 2))
        self.n = float(values[0])
        self.sy = float(values[1])
        self.syy = float(values[2])
        self.xty = values[3:3 + k]
        self.xtx = values[3 + k:].reshape(k, k)
        self.k = k

    def sse(self, w: np.ndarray) -> float:
        """Σ (y - Xw)² from the moments."""
        return float(self.syy - 2 * w @ self.xty + w @ self.xtx @ w)

    def rmse(self, w: np.ndarray) -> float:
        if self.n == 0:
            return float("nan")
        return float(np.sqrt(max(self.sse(w), 0.0) / self.n)) if np.all(np.isfinite(w)) else float("nan")


def collect_moments(moments: DataFrame, group: str) -> dict[str, Moments]:
    """Bring the per-group moment sums (model-sized: k*k + k + 3 numbers) to the driver."""
    out: dict[str, list] = {}
    for r in moments.collect():
        out.setdefault(r[group], []).append((r["pos"], r["value"]))
    return {
        g: Moments(np.array([v for _, v in sorted(items)], dtype=np.float64))
        for g, items in out.items()
    }


def unit_eigvectors(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors (columns) of a symmetric matrix.

    Each eigenvector is signed so its largest-magnitude entry (the first on ties) is positive.
    """
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs
