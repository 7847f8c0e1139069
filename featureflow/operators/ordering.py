"""Global order without a single-task window: gap-free indices, running sums and top-k.

A window with no PARTITION BY sends every row to one task. ``global_index`` instead
range-partitions the rows by the full ordering key, sorts each range, and cuts the lineage
with a reliable checkpoint so the ranges are fixed. Each range then numbers its own rows and
adds the total of the ranges before it; those totals are one number per range, a table
bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureflow.session import checkpoint_root, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _offsets(spark, counts: list, sum_cols: list[str]) -> DataFrame:
    rows, acc_n, acc_s = [], 0, [0.0] * len(sum_cols)
    for r in sorted(counts, key=lambda r: r["_pid"]):
        rows.append((r["_pid"], acc_n, *acc_s))
        acc_n += r["_n"]
        acc_s = [a + float(r[f"_s{i}"] or 0.0) for i, a in enumerate(acc_s)]
    schema = "_pid int, _offset long" + "".join(f", _base{i} double" for i in range(len(sum_cols)))
    return spark.createDataFrame(rows, schema)


def global_index(df: DataFrame, order: list[Column], index_col: str = "index",
                 running_sums: dict[str, str] | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free ``index_col`` following ``order`` over the whole table.

    ``order`` must be a total order (end it with a unique key). ``running_sums`` maps an
    output column to a numeric input column: the inclusive running total in that order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    running_sums = running_sums or {}
    sum_cols = list(running_sums.values())
    n_parts = num_partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .checkpoint(eager=True)
    )
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    counts = located.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(sum_cols)],
    ).collect()
    offsets = _offsets(spark, counts, sum_cols)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    out = located.join(F.broadcast(offsets), "_pid").withColumn(
        index_col, F.col("_offset") + local
    )
    if running_sums:
        w = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
        for i, (name, c) in enumerate(running_sums.items()):
            out = out.withColumn(name, F.col(f"_base{i}") + F.sum(F.col(c).cast("double")).over(w))
        out = out.drop(*[f"_base{i}" for i in range(len(sum_cols))])
    return out.drop("_pid", "_mid", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank; planned as a partial top-k."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    tie_key: str, rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first k rows of each group, ranked 1..k.

    A group may hold a large share of the rows, so candidates are first cut to k within
    (group, hash(tie_key) mod salt_buckets); the final ranking then sees at most
    k * salt_buckets rows per group. The result is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt_buckets))
    w_salted = Window.partitionBy(*group, "_salt").orderBy(*order)
    w_final = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(w_salted))
        .where(F.col("_r") <= k)
        .withColumn(rank_col, F.row_number().over(w_final))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
