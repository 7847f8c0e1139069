"""Categorical feature encoders: one-hot dictionaries and MD5 feature hashing.

A categorical record is ``features: array<struct<field:int, value:string>>``; one value in
two fields is two features, and the empty string is a value.
"""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.functions.hashing import md5_bucket
from featureflow.functions.vectors import SPARSE_TYPE, sparse_counts, sparse_ones
from featureflow.operators.ordering import global_index

HASH_BUCKETS = 32768
CHUNK_LINES = 25_000  # lines that are one-hot encoded at a time


def feature_token(field: Column, value: Column) -> Column:
    """Hash token: the value followed by the field number, with no separator."""
    return F.concat(value, field.cast("string"))


def pair_counts(pairs: DataFrame) -> DataFrame:
    """Lines holding each (field, value); a line holds a pair at most once per field."""
    return pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def one_hot_dictionary(pairs: DataFrame, with_counts: bool = False) -> DataFrame:
    """Index the distinct (field, value) pairs 0..N-1 by field, then value (code-point order).

    The index is built by ``global_index`` and does not depend on partitioning.
    """
    counted = pair_counts(pairs)
    indexed = global_index(counted, [F.col("field"), F.col("value")], "idx")
    cols = ["field", "value", "idx"] + (["n_rows"] if with_counts else [])
    return indexed.select(*cols)


def dictionary_size(dictionary: DataFrame) -> DataFrame:
    """One row holding N, the dictionary size."""
    return dictionary.agg(F.count(F.lit(1)).cast("int").alias("_dict_size"))


def encode_one_hot(records: DataFrame, dictionary: DataFrame, strict: bool = False,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Sparse one-hot vectors: 1.0 at the ascending dictionary indices of a line's pairs.

    ``strict``: a pair absent from the dictionary raises an error. Otherwise it is skipped
    and a line with no known pair keeps an empty vector. Lines are dealt into chunks of about
    ``CHUNK_LINES``, and only the distinct pairs of a chunk are looked up, by an equi-join on
    (field, value): a dictionary of any size works, frequent values cost little, and a task
    holds one chunk at a time.
    """
    chunks = max(-(-records.count() // CHUNK_LINES), 1)
    lines = records.select(
        F.pmod(F.xxhash64("line_id"), F.lit(chunks)).alias("_chunk"), "line_id", *keep,
        F.col("features.field").alias("_fields"), F.col("features.value").alias("_values"),
    ).repartition("_chunk")
    pairs = lines.select("_chunk", F.inline(F.arrays_zip(F.col("_fields").alias("field"), F.col("_values").alias("value")))).distinct()
    looked_up = pairs.join(dictionary.select("field", "value", "idx"), ["field", "value"], "left")
    idx = F.col("idx")
    if strict:
        idx = F.when(idx.isNull(), F.raise_error(F.concat(
            F.lit("feature not in dictionary: field "), F.col("field").cast("string"),
            F.lit(" value '"), F.col("value"), F.lit("'"),
        ))).otherwise(idx)
    known = looked_up.select(F.col("_chunk").alias("_of"), "field", "value", idx.cast("int").alias("idx"))

    def encode(lines: pa.Table, known: pa.Table) -> pa.Table:
        fields, values = (lines[c].combine_chunks() for c in ("_fields", "_values"))
        place = pc.index_in(_pair_names(fields.flatten(), values.flatten()), _pair_names(known["field"], known["value"]))
        found = known["idx"].combine_chunks().take(place)
        rows = pc.list_parent_indices(fields).filter(found.is_valid()).to_numpy()
        found = found.drop_null().to_numpy()
        offsets = np.searchsorted(rows, np.arange(len(lines) + 1))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found[np.lexsort((found, rows))], pa.int32()))
        return lines.select(["line_id", *keep]).append_column("_idx", lists)

    kinds = ", ".join(f"`{c}` {records.schema[c].dataType.simpleString()}" for c in ("line_id", *keep))
    encoded = lines.groupBy("_chunk").cogroup(known.groupBy("_of")).applyInArrow(encode, f"{kinds}, _idx array<int>")
    size = dictionary_size(dictionary)
    return encoded.crossJoin(F.broadcast(size)).select(
        "line_id", *keep, sparse_ones(F.col("_idx"), F.col("_dict_size")).alias("features")
    )


def _pair_names(fields: pa.Array, values: pa.Array) -> pa.Array:
    """One text for each (field, value), different for different pairs."""
    return pc.binary_join_element_wise(pc.cast(fields, pa.string()), pc.cast(values, pa.string()), ":")


def hashed_buckets(features: Column, num_buckets: int) -> Column:
    """Bucket of each distinct token of a record (equal tokens count once)."""
    tokens = F.array_distinct(F.transform(features, lambda f: feature_token(f["field"], f["value"])))
    return F.transform(tokens, lambda t: md5_bucket(t, num_buckets))


def with_hashed_features(df: DataFrame, features: str = "features", out: str = "features",
                         num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace ``features`` by ``out``: the sparse count vector of size B of each row's record.

    Distinct tokens per bucket are counted and collisions add up. Each row is hashed where it stands,
    in Arrow batches: nothing is grouped or shuffled, so memory doesn't grow with the rows of a task.
    A row without tokens gets an empty vector.
    """

    @F.arrow_udf(SPARSE_TYPE)
    def hashed(records: pa.Array) -> pa.Array:
        pairs, rows = pc.list_flatten(records), pc.list_parent_indices(records)
        field = pc.cast(pc.struct_field(pairs, "field"), pa.string())
        tokens = pc.binary_join_element_wise(pc.cast(pc.struct_field(pairs, "value"), pa.string()), field, "")
        known = pc.is_valid(tokens)
        rows, tokens = rows.filter(known).to_numpy(zero_copy_only=False).astype(np.int64), tokens.filter(known).dictionary_encode()
        names = tokens.dictionary.to_pylist()
        buckets = np.array([int.from_bytes(md5(t.encode()).digest()) % num_buckets for t in names], dtype=np.int64)
        order = np.argsort(buckets, kind="stable")  # tokens numbered by bucket: one sort puts the entries of a row in order
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        pairs = np.sort(rows * len(names) + number[tokens.indices.to_numpy()])
        row, token = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(names), 1))
        entries = row * num_buckets + buckets[order][token]
        starts = np.flatnonzero(np.diff(entries, prepend=-1))
        entries, counts = entries[starts], np.diff(starts, append=len(entries))
        offsets = pa.array(np.searchsorted(entries, np.arange(len(records) + 1) * num_buckets), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind))
                 for x, kind in ((entries % num_buckets, pa.int32()), (counts, pa.float64()))]
        return pa.StructArray.from_arrays([pa.array(np.full(len(records), num_buckets), pa.int32()), *lists],
                                          names=["size", "indices", "values"])

    rest = [c for c in df.columns if c != features]
    return df.select(*rest, hashed(F.col(features)).alias(out))


def with_hashed_features_rowwise(df: DataFrame, features: str = "features", out: str = "features",
                                 num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """The same vector computed by built-in array functions alone."""
    staged = (
        df.withColumn("_buckets", F.sort_array(hashed_buckets(F.col(features), num_buckets)))
        .withColumn("_uniq", F.array_distinct("_buckets"))
    )
    return staged.withColumn(
        out, sparse_counts(F.col("_uniq"), F.col("_buckets"), num_buckets)
    ).drop("_buckets", "_uniq")


def merge_into_dictionary(existing: DataFrame, pairs: DataFrame) -> DataFrame:
    """New dictionary rows for pairs not yet indexed, numbered N, N+1, ... by field, value.

    Existing indices never change, so merging the same pairs again yields no rows.
    """
    fresh = pairs.select("field", "value").distinct().join(
        existing.select("field", "value"), ["field", "value"], "left_anti"
    )
    base = existing.agg(F.coalesce(F.max("idx") + 1, F.lit(0)).cast("long").alias("_base"))
    local = global_index(fresh, [F.col("field"), F.col("value")], "_local")
    return local.crossJoin(F.broadcast(base)).select(
        "field", "value", (F.col("_base") + F.col("_local")).alias("idx")
    )
