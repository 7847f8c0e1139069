"""User-supplied Python functions applied to tables, on Spark's Arrow-batched Python path.

These are for logic that built-in expressions cannot state. Rows travel to Python workers in
Arrow batches, never one at a time.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type


def map_rows(df: DataFrame, fn: Callable[..., Any], inputs: list[str], output: str,
             return_type: T.DataType | str) -> DataFrame:
    """Add ``output`` = fn(*row values of ``inputs``), called once for every row.

    Values arrive as plain Python objects (None for NULL), so integers of any size stay exact.
    """
    kind = to_arrow_type(return_type if isinstance(return_type, T.DataType) else T._parse_datatype_string(return_type))

    @F.arrow_udf(return_type)
    def apply(*cols: pa.Array) -> pa.Array:
        return pa.array([fn(*vals) for vals in zip(*(c.to_pylist() for c in cols))], kind)

    # Otherwise a later filter on the output would call the function a second time.
    return df.withColumn(output, apply.asNondeterministic()(*[F.col(c) for c in inputs]))


def filter_rows(df: DataFrame, predicate: Callable[..., bool], inputs: list[str]) -> DataFrame:
    """Keep the rows for which predicate(*values of ``inputs``) is true."""
    flagged = map_rows(df, lambda *v: bool(predicate(*v)), inputs, "_keep", T.BooleanType())
    return flagged.where(F.col("_keep")).drop("_keep")


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], inputs: list[str],
                  keep: list[str], schema: T.StructType | str) -> DataFrame:
    """Replace each row by the rows fn(*values of ``inputs``) yields, prefixed by ``keep``.

    ``schema`` describes the yielded fields; the output columns are ``keep`` then those.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    kept = [f for f in df.schema.fields if f.name in keep]
    full = T.StructType(kept + list(out_schema.fields))

    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in full.fields])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(i).to_pylist() for i, name in enumerate(batch.schema.names)}
            rows = [(*prefix, *item)
                    for prefix, values in zip(zip(*(columns[k] for k in keep)) if keep else [()] * batch.num_rows,
                                              zip(*(columns[c] for c in inputs)))
                    for item in fn(*values)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    return df.select(*dict.fromkeys(keep + inputs)).mapInArrow(per_batch, full)


def fold_by_key(df: DataFrame, key: list[str], value: str, fn: Callable[[Any, Any], Any],
                result_type: str) -> DataFrame:
    """Fold ``value`` per key with an associative, commutative ``fn``; a global fold when ``key`` is empty.

    Rows are sorted by key within each task, which folds one key at a time: memory grows neither with
    keys nor with a key's rows. The final fold sees one partial a task and key. Values are plain Python
    objects. NULL and NaN are skipped; a key without other values folds to NULL.
    """
    groups = key or ["_all"]
    base = (df if key else df.withColumn("_all", F.lit(0))).select(*groups, F.col(value).cast(result_type).alias(value))
    schema = base.schema
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema.fields])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total, done = None, None, []
        for batch in batches:
            for *k, v in zip(*(c.to_pylist() for c in batch.columns)):
                if k != current:
                    if current is not None:
                        done.append((*current, total))
                    current, total = k, None
                if v is not None and v == v:
                    total = v if total is None else fn(total, v)
            yield table(done)
            done = []
        yield table([(*current, total)] if current is not None else [])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    partials = base.sortWithinPartitions(*groups).mapInArrow(fold, schema)
    folded = partials.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(fold, schema)
    return folded if key else folded.drop("_all")
