"""Parquet tables keyed by a column, with idempotent writes.

Two write modes cover the jobs here:

* ``insert_new`` appends only rows whose key is not yet in the table. Re-running a load, or
  re-delivering rows, adds nothing.
* ``replace_by_key`` writes a new version of the table in which the given rows replace the
  rows with the same key. Versions live in ``<path>/v=<n>`` and readers take the highest
  committed one; writing version n again (a replayed micro-batch) produces the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _has_data(fs, folder) -> bool:
    """Whether ``folder`` holds committed data files; success markers may be turned off."""
    return fs.exists(folder) and any(s.getPath().getName().startswith("part-") for s in fs.listStatus(folder))


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table written by a committed Spark job."""
    fs, hpath = _fs(spark, path)
    return _has_data(fs, hpath) or _has_versions(spark, path)


def _has_versions(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(_VERSION_PREFIX) and _has_data(fs, status.getPath()):
            out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def insert_new(df: DataFrame, path: str, key: str | list[str]) -> None:
    """Append the rows of ``df`` whose key is absent from the table at ``path``.

    ``df`` should hold one row per key. Rows already present are left untouched.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    if committed(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        df.join(existing, keys, "left_anti").write.mode("append").parquet(path)
    else:
        df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed table: the latest version of a versioned table, else the plain folder."""
    versions = _versions(spark, path)
    if versions:
        return spark.read.parquet(f"{path}/{_VERSION_PREFIX}{versions[-1]:09d}")
    return spark.read.parquet(path)


def replace_by_key(df: DataFrame, path: str, key: str | list[str], version: int) -> None:
    """Write version ``version``: the latest earlier version with ``df``'s keys replaced.

    Writing the same version twice from the same input gives the same table, so a replayed
    micro-batch is harmless.
    """
    spark = df.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    earlier = [v for v in _versions(spark, path) if v < version]
    target = f"{path}/{_VERSION_PREFIX}{version:09d}"
    if earlier:
        base = spark.read.parquet(f"{path}/{_VERSION_PREFIX}{earlier[-1]:09d}")
        merged = base.join(df.select(*keys), keys, "left_anti").unionByName(df)
    else:
        merged = df
    merged.write.mode("overwrite").parquet(target)
