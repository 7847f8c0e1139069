"""Dense and sparse vector expressions over ``array<double>`` and sparse structs.

A sparse vector is ``struct<size:int, indices:array<int>, values:array<double>>`` with
ascending indices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARSE_TYPE = T.StructType([
    T.StructField("size", T.IntegerType(), False),
    T.StructField("indices", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("values", T.ArrayType(T.DoubleType(), False), False),
])


def _require_same_width(u: Column, v: Column, result: Column) -> Column:
    return F.when(F.size(u) == F.size(v), result).otherwise(
        F.raise_error(F.lit("vectors of unequal length"))
    )


def scale(v: Column, c) -> Column:
    c = c if isinstance(c, Column) else F.lit(float(c))
    return F.transform(v, lambda x: x * c)


def multiply(u: Column, v: Column) -> Column:
    """Element-wise product; unequal lengths raise instead of padding with NULL."""
    return _require_same_width(u, v, F.zip_with(u, v, lambda a, b: a * b))


def add(u: Column, v: Column) -> Column:
    return _require_same_width(u, v, F.zip_with(u, v, lambda a, b: a + b))


def subtract(u: Column, v: Column) -> Column:
    return _require_same_width(u, v, F.zip_with(u, v, lambda a, b: a - b))


def dot(u: Column, v: Column) -> Column:
    return _require_same_width(
        u, v,
        F.aggregate(F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x),
    )


def head(v: Column, k: int) -> Column:
    return F.slice(v, 1, k)


def tail(v: Column, k: int) -> Column:
    """Last k elements; a k longer than the vector gives the whole vector."""
    n = F.size(v)
    return F.slice(v, F.greatest(n - F.lit(k) + 1, F.lit(1)), F.least(n, F.lit(k)))


def append_constant(v: Column, value: float = 1.0) -> Column:
    return F.concat(v, F.array(F.lit(float(value))))


def outer(v: Column) -> Column:
    """d by d products: row i holds x_i * x_j for every j."""
    return F.transform(v, lambda a: F.transform(v, lambda b: a * b))


def two_way_interactions(v: Column) -> Column:
    """The d features, then all d*d ordered products in row-major order."""
    return F.concat(v, F.flatten(outer(v)))


def sparse_from_buckets(buckets: Column, size: int) -> Column:
    """Sparse count vector from an array of bucket ids (repeats add up).

    ``buckets`` is read once per distinct bucket, so pass a column reference rather than
    an expensive expression (see ``encoding.with_hashed_features_rowwise``).
    """
    ordered = F.sort_array(buckets)
    return sparse_counts(F.array_distinct(ordered), ordered, size)


def sparse_counts(uniq: Column, buckets: Column, size: int) -> Column:
    """Sparse vector over the ascending distinct ids ``uniq``; each value counts its id in
    ``buckets``, which must be sorted ascending.

    In a sorted array an id's count is the gap between its first position and the next
    id's first position, so each row needs one native lookup per distinct id.
    """
    firsts = F.transform(uniq, lambda u: F.array_position(buckets, u))
    after_last = (F.size(buckets) + 1).cast("long")
    counts = F.transform(
        firsts,
        lambda a, i: (F.coalesce(F.try_element_at(firsts, i + 2), after_last) - a).cast("double"),
    )
    return F.struct(
        F.lit(size).cast("int").alias("size"),
        uniq.cast("array<int>").alias("indices"),
        counts.alias("values"),
    )


def sparse_ones(indices: Column, size: Column) -> Column:
    """Sparse vector with value 1.0 at each (already ascending, distinct) index."""
    return F.struct(
        size.cast("int").alias("size"),
        indices.cast("array<int>").alias("indices"),
        F.transform(indices, lambda _: F.lit(1.0)).alias("values"),
    )


def sparse_to_dense(sv: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(0), sv["size"] - 1),
        lambda i: F.coalesce(
            F.element_at(F.map_from_arrays(sv["indices"], sv["values"]), i), F.lit(0.0)
        ),
    )


def sparse_dot_dense(sv: Column, w: Column) -> Column:
    """Sum over stored entries of value * w[index]; equals the dense dot product."""
    return F.aggregate(
        F.zip_with(sv["indices"], sv["values"], lambda i, x: x * F.element_at(w, i + 1)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
