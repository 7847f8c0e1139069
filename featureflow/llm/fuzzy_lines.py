"""Remove near-duplicate lines: MinHash bands, exact Jaccard, one line per component.

A line's set is its character shingles. One hash of each shingle picks a slot and competes for its
minimum there, which signs a line in one pass. Lines that agree on a band of slots stand in one
bucket, where exact Jaccard similarity finds every link between them, and distributed union-find joins
the links of all buckets into components. The first line of a component stays where it first stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.components import connected_components
from featureflow.llm.shared import whole_groups
from featureflow.session import free_finished_shuffles, read_table

SHINGLE = 5  # bytes, 8 at most; with longer ones a single changed letter parts lines of usual length
BANDS = 10
ROWS = 5
SIMILAR = 0.8
MIN_CHARS = 20  # shorter lines are left alone: headings, list marks, closing words
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 18  # bytes signed at a time, so that the arrays stay in the processor's cache
_CELL = 1 << 21  # bytes of lines; fuller buckets are compared in pairs of parts of this size


def _joined_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all ``lines``, of ``SHINGLE`` bytes at least, as 64-bit numbers, and the line of each."""
    joined = b"".join(lines)
    lengths = np.array([len(x) for x in lines])
    inside = np.ones(len(joined), dtype=bool)
    for k in range(1, SHINGLE):  # these would run into the next line
        inside[np.cumsum(lengths) - k] = False
    value = np.ndarray(len(joined) - SHINGLE + 1, dtype="<u8", buffer=joined + bytes(8 - SHINGLE), strides=(1,))
    return value[inside[:len(value)]] & np.uint64((1 << 8 * SHINGLE) - 1), np.repeat(np.arange(len(lines)), lengths - SHINGLE + 1)


def _hashed(value: np.ndarray) -> np.ndarray:
    value = (value ^ value >> np.uint64(17)) * _ODD
    return (value ^ value >> np.uint64(31)) * _ODD


def bands(lines: list[bytes], n_bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """Band keys of ``lines`` of at least ``SHINGLE`` bytes, a row a line.

    A slot that no shingle falls in takes its value from the next filled one, so short lines of the
    same set still agree on every band.
    """
    slots = n_bands * rows
    value, owner = _joined_shingles(lines)
    hashes = _hashed(value) >> np.uint64(8)
    signature = np.full(len(lines) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    value = hashes // np.uint64(slots)
    slot = (hashes - value * np.uint64(slots)).view(np.int64)
    np.minimum.at(signature, owner * slots + slot, value)
    signature = signature.reshape(len(lines), slots)
    filled = signature != np.iinfo(np.uint64).max
    at = np.where(filled, np.arange(slots), 2 * slots)
    following = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1]
    wrapped = np.where(following < slots, following, at.min(axis=1, keepdims=True))
    signature = np.take_along_axis(signature, wrapped, axis=1) + (wrapped != np.arange(slots)) * _ODD
    mix = np.random.default_rng(3).integers(0, 1 << 62, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = (signature.reshape(len(lines), n_bands, rows) * mix).sum(axis=2, dtype=np.uint64)
    keys = (keys ^ keys >> np.uint64(29)) * _ODD + np.arange(n_bands, dtype=np.uint64)
    return keys.view(np.int64)


def jaccard(a: bytes, b: bytes) -> float:
    """Exact similarity of the shingle sets of two lines."""
    one, other = ({x[i:i + SHINGLE] for i in range(len(x) - SHINGLE + 1)} for x in (a, b))
    return len(one & other) / max(1, len(one | other))


def similar_groups(lines: list[bytes]) -> np.ndarray:
    """Label ``lines`` by connected component of all pairs at least ``SIMILAR`` alike.

    A link between two components has an end outside the largest one, so lines of that one need no
    comparing of their own: a bucket of near copies costs little more than a pass over it.
    """
    n = len(lines)
    if n == 2:
        return np.array([0, 0 if jaccard(*lines) >= SIMILAR else 1])
    value, owner = _joined_shingles(lines)
    order = np.lexsort((owner, value))
    value, owner = value[order], owner[order]
    new = np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))
    value, owner = value[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    by_line, ends = np.argsort(owner, kind="stable"), np.cumsum(sizes)
    label, waiting = np.arange(n), np.ones(n, dtype=bool)
    while True:
        rest = np.flatnonzero(waiting & (label != np.bincount(label).argmax()))
        if not len(rest):
            return label
        i = rest[0]
        waiting[i] = False
        own = value[by_line[ends[i] - sizes[i]:ends[i]]]
        low = np.searchsorted(value, own, "left")
        many = np.searchsorted(value, own, "right") - low
        met = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(owner[met], minlength=n)
        near = np.unique(label[common >= SIMILAR * (sizes[i] + sizes - common)])
        label[np.isin(label, near)] = near[0]


def _plain(line: Column) -> Column:
    uneven = reduce(or_, (F.contains(line, F.lit(x)) for x in ("  ", "\t", "\r", "\f", "\v")))  # few lines need the costly pattern
    return F.lower(F.trim(F.when(uneven, F.regexp_replace(line, r"\s+", " ")).otherwise(line)))


def _lines(docs: DataFrame) -> DataFrame:
    """(document, number, line, plain, key) of each line; key is null for lines left alone."""
    split = docs.select("_doc", F.posexplode(F.split("text", "\n", -1)).alias("number", "line"))
    plain = split.withColumn("plain", _plain(F.col("line")))
    return plain.withColumn("key", F.when(F.length("plain") >= MIN_CHARS, F.xxhash64("plain")))


def line_components(lines: DataFrame) -> DataFrame:
    """(key, component) of the lines (key, plain) that are similar to lines of another key.

    Texts are dealt by key once and band keys by band once; every later read reuses those two exchanges,
    so nothing as large as the band keys is written a second time.
    """
    distinct = lines.where("key is not null").groupBy("key").agg(F.first(F.col("plain").cast("binary")).alias("plain"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                end, held = at, 0
                while end < len(texts) and (end == at or held + len(texts[end]) <= _CHUNK):
                    held += len(texts[end])
                    end += 1
                found = bands(texts[at:end])
                sizes = np.array([len(t) for t in texts[at:end]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), *(pa.array(np.repeat(c, found.shape[1])) for c in (keys[at:end], sizes))],
                    names=["band", "key", "size"])
                at = end

    # Both readers of ``signed`` use its three columns and need no filter of their own, else each would get its own exchange.
    signed = distinct.mapInArrow(sign, "band long, key long, size long").where("band is not null and key is not null").repartition("band")
    # Alike lines agree on many bands. Of the buckets that hold the same lines, one is looked at.
    buckets = signed.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"), F.bit_xor("key").alias("x"), F.bit_xor(F.xxhash64("key")).alias("y"))
    buckets = buckets.where("n > 1").groupBy("n", "size", "x", "y").agg(F.min("band").alias("band"))
    parts = F.ceil(F.col("size") / _CELL)
    # A full bucket is cut into parts; each pair of parts is one cell, so every pair of lines meets.
    placed = signed.join(buckets.select("band", parts.alias("parts")), "band").select(
        "band", "key", "parts", F.pmod(F.xxhash64("key", "size"), "parts").alias("part"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
    members = placed.select("band", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("cell"), "key")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "cell"], 5000):
            band, cell, key = (table[c].to_numpy() for c in ("band", "cell", "key"))
            starts = np.flatnonzero(np.concatenate(([True], (band[1:] != band[:-1]) | (cell[1:] != cell[:-1]))))
            root = np.arange(len(key))
            for a, b in zip(starts, [*starts[1:], len(key)]):
                if b - a > 1:
                    root[a:b] = a + similar_groups(table["plain"].slice(a, b - a).to_pylist())
            other = np.flatnonzero(root != np.arange(len(key)))
            yield pa.RecordBatch.from_arrays([pa.array(key[other]), pa.array(key[root[other]])], names=["a", "b"])

    links = (
        members.join(distinct, "key").select("band", "cell", "key", "plain").repartition("band", "cell")
        .sortWithinPartitions("band", "cell").mapInArrow(link, "a long, b long")
    )
    return connected_components(links, "a", "b").withColumnRenamed("node", "key")


def drop_similar_lines(docs: DataFrame) -> DataFrame:
    """Remove each line that is similar to an earlier one; one row per row of ``docs``.

    Returns the columns of ``docs`` in the struct ``document``, ``kept_text``, n_lines and n_removed. Lines
    rank by doc_id (null first), text and line number; rows with the same doc_id and text are one document and
    keep the same lines. Null and empty texts stay as they are.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("_doc")
    lines = _lines(docs.select(doc, "text"))
    roots = line_components(lines).select(F.col("key").alias("_key"), "component")
    free_finished_shuffles(docs.sparkSession)  # the links are stored; texts and band keys were dealt for them alone
    places = lines.where("key is not null").select("_doc", "number", "key")
    rooted = places.join(roots, F.col("key") == F.col("_key"), "left").select("_doc", "number", F.coalesce("component", "key").alias("root"))
    place = F.struct("_doc", "number")
    first = rooted.groupBy("root").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    gone = rooted.join(first, "root").where(~place.eqNullSafe(F.col("first"))).groupBy("_doc").agg(F.collect_set("number").alias("gone"))
    gone = gone.select(F.col("_doc.doc_id").alias("_id"), F.col("_doc.text_hash").alias("_hash"), "gone")
    # The text moves inside its document only, not a second time beside it.
    joined = docs.select(doc, F.struct("*").alias("document")).join(gone, F.col("_doc.doc_id").eqNullSafe(F.col("_id")) & (F.col("_doc.text_hash") == F.col("_hash")), "left")

    text_at = docs.columns.index("text")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, total = [], []
            for text, gone in zip(pc.struct_field(batch.column(0), [text_at]), batch.column(1)):
                text, out = text.as_py(), set(gone.as_py() or ())
                parts = (text or "").split("\n")
                left.append("\n".join(x for i, x in enumerate(parts) if i not in out) if out else text)
                total.append((len(parts), len(out)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(left, pa.string()), *(pa.array(c, pa.int64()) for c in zip(*total))]
                                             if total else [batch.column(0), pa.array(left, pa.string()), pa.array([], pa.int64()), pa.array([], pa.int64())],
                                             names=["document", "kept_text", "n_lines", "n_removed"])

    rows = joined.select("document", "gone")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(cut, f"document {kind}, kept_text string, n_lines long, n_removed long")


def similar_lines_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents without lines similar to earlier ones."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_similar_lines(docs).select("document.doc_id", "n_lines", "n_removed", "kept_text")
