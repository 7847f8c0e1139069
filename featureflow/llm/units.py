"""Remove repeated passages by hashing sentences and lines.

A text's units are its sentences; a line break ends one too. Units that read the same up to case,
white space and punctuation share a digest. The occurrence that ranks first over the whole corpus
stays and all others go, with their places in the original text on record. Short units repeat by chance,
so one goes only where it repeats together with the text before or after it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.session import read_table

MIN_WORDS = 5  # shorter units count together with their neighbours
MIN_CHARS = 25
_UNIT = re.compile(r"[^\n.!?]+[.!?]*")
_OTHER = re.compile(r"[\W_]+")


def _telling(plain: str) -> bool:
    return len(plain) >= MIN_CHARS and plain.count(" ") >= MIN_WORDS - 1


def units(text: str) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of the units of ``text``, in code points.

    A short unit has up to two digests: with as many units before it as make it long enough, and with those after it.
    """
    found = [(m, plain) for m in _UNIT.finditer(text) if (plain := _OTHER.sub(" ", m[0].lower()).strip())]
    for i, (m, plain) in enumerate(found):
        start = m.start() + len(m[0]) - len(m[0].lstrip())
        if _telling(plain):
            yield start, m.end(), xxhash.xxh3_128_digest(plain.encode())
            continue
        for step, mark in ((-1, " <"), (1, " >")):
            joined, at = plain, i + step
            while not _telling(joined) and 0 <= at < len(found):
                joined += mark + found[at][1]
                at += step
            if _telling(joined):
                yield start, m.end(), xxhash.xxh3_128_digest(joined.encode())


def repeated_units(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end) of every unit that an earlier one repeats.

    Occurrences rank by doc_id (null first), text hash and start. Rows with the same doc_id and text are one document.
    """
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(i, h, a, b, d) for i, h, t in zip(*(c.to_pylist() for c in part.columns)) for a, b, d in units(t or "")]
                if rows:
                    kinds = (*[pa.int64()] * 4, pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=["doc_id", "text_hash", "start", "end", "digest"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        digests, "doc_id long, text_hash long, start long, end long, digest binary")
    # Both readers of ``found`` use all its columns and need no other filter, so texts are cut and digests dealt once.
    found = found.where("digest is not null and text_hash is not null").repartition("digest")
    place = F.struct("doc_id", "text_hash", "start", "end")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return found.join(first.drop("n"), "digest").where(~place.eqNullSafe(F.col("first"))).select(
        "doc_id", "text_hash", "start", "end").distinct()


def remove_repeated_units(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its spans removed and the text that is left.

    ``removed`` lists start and end in the original text. A null text stays null.
    """
    spans = repeated_units(docs).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    spans = spans.select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "removed")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(spans, rows["doc_id"].eqNullSafe(spans["_doc_id"]) & (rows["text_hash"] == spans["_text_hash"]), "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, removed in zip(batch.column(1), batch.column(2)):
                text, at, parts = text.as_py(), 0, []
                for span in removed.as_py() or ():
                    parts.append(text[at:span["start"]])
                    at = span["end"]
                left.append(text if text is None else "".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(left, pa.string())],
                                             names=["doc_id", "removed", "kept_text"])

    none = F.array().cast("array<struct<start: long, end: long>>")
    return joined.select("doc_id", "text", F.coalesce("removed", none).alias("removed")).mapInArrow(
        cut, "doc_id long, removed array<struct<start: long, end: long>>, kept_text string")


def repeated_passages_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Repeated sentences and lines of the documents table, removed."""
    return remove_repeated_units(read_table(spark, table_dir, "documents"))
