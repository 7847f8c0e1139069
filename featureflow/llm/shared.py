"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import checkpoint_root, shuffle_partitions


def kept(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within its group (nulls form a group).

    A group may hold most of the rows, so it is dealt over hash slots: rows are numbered within
    (group, slot) and offset by the sizes of the group's earlier slots. The ranks are gap-free;
    they follow slot, then ``order``. ``df`` is read twice, so cut its lineage if it is costly.
    """
    slots = shuffle_partitions(df.sparkSession)
    placed = df.withColumn("_slot", F.pmod(F.xxhash64(*order), F.lit(slots)))
    sizes = placed.groupBy(*group, "_slot").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(g).alias(f"_key{i}") for i, g in enumerate(group)],
        F.col("_slot").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
    )
    same = F.col("_slot") == F.col("_of")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_key{i}"))
    within = Window.partitionBy(*group, "_slot").orderBy(*order)
    return (
        placed.withColumn("_row_number", F.row_number().over(within))
        .join(offsets, same)
        .withColumn(name, F.col("_before") + F.col("_row_number") - 1)
        .drop("_slot", "_of", "_before", "_row_number", *[f"_key{i}" for i in range(len(group))])
    )


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str], rows: int = 200_000
                 ) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``rows`` rows that never split a key."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held < rows or not batch.num_rows:
            continue
        table = pa.Table.from_batches(waiting)
        last = [table[k][table.num_rows - 1].as_py() for k in key]
        end = table.num_rows
        same = np.ones(end, dtype=bool)
        for k, v in zip(key, last):
            same &= table[k].to_numpy() == v
        end = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        if end:
            yield table.slice(0, end)
        rest = table.slice(end)
        waiting, held = rest.to_batches(), rest.num_rows
        rows = max(rows, 2 * held) if not end else rows
    if held:
        yield pa.Table.from_batches(waiting)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Label 0..n-1 by connected component of the links (a, b): the smallest member."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        changed = (label[a] != low) | (label[b] != low)
        if not changed.any():
            break
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    return label
