"""SimHash near-duplicates, linked through tables of distances to reference fingerprints.

Two fingerprints at most ``max_bits`` apart have distances to any reference that differ by at most
``max_bits`` too. So a table of distances to many references discards pairs by their largest
coordinate difference, and only the survivors are compared bit by bit.

To meet at all, fingerprints are cut into blocks of equal width: if at most ``max_bits`` bits differ,
at most that many blocks do, so the pair agrees on one choice of the other blocks. Each distinct
fingerprint is filed under every such choice. With eight blocks and two bits, a file's members
differ in two bytes only, so it never holds more than 65,536 distinct fingerprints, however many
documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.components import connected_components
from featureflow.llm.shared import kept, spanning_links, whole_groups
from featureflow.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
REFERENCES = 16
SEED = 42
_CHUNK = 1 << 18  # shingles whose bits are counted at once


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of UTF-8 ``text``; 0 if it has no words.

    A bit is set if it is set in over half of the hashes of the text's word shingles.
    """
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, dtype=np.int64), len(last)
    for at in range(0, total, _CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + _CHUNK], last[at:at + _CHUNK])],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for each row of ``docs``; the fingerprint's 64 bits are kept in a long.

    A null text has no words, like an empty one.
    """
    def batches_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            bits = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], names=["doc_id", "bits"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(batches_of, "doc_id long, bits long")


def _reference_distances(bits: np.ndarray, references: int) -> np.ndarray:
    pivots = np.random.default_rng(SEED).integers(0, 1 << 63, references, dtype=np.uint64) * np.uint64(2)
    return np.bitwise_count(bits[:, None] ^ pivots[None, :]).astype(np.int8)


def near_pairs(group: np.ndarray, bits: np.ndarray, max_bits: int = MAX_BITS,
               references: int = REFERENCES) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of all pairs in the same group at most ``max_bits`` apart.

    Members are sorted by distance to the first reference; a pair is looked at only while that
    coordinate stays within reach.
    """
    table = _reference_distances(bits, references)
    order = np.lexsort((table[:, 0], group))
    group, bits, table = group[order], bits[order], table[order]
    found_i, found_j = [], []
    at, lag = np.arange(len(bits)), 1
    while len(at):
        at = at[at + lag < len(bits)]
        at = at[(group[at] == group[at + lag]) & (table[at + lag, 0] - table[at, 0] <= max_bits)]
        near = at[np.abs(table[at] - table[at + lag]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + lag]) <= max_bits]
        found_i.append(order[near])
        found_j.append(order[near + lag])
        lag += 1
    if not found_i:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(found_i), np.concatenate(found_j)


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` at most ``max_bits`` apart.

    A file that holds several linked fingerprints gives one link for each but the smallest, not
    every pair; the connected components are the same.
    """
    width = 64 // blocks
    files = []
    for i, free in enumerate(combinations(range(blocks), max_bits)):
        mask = (1 << 64) - 1
        for block in free:
            mask ^= ((1 << width) - 1) << (block * width)
        signed = mask - (1 << 64) if mask >> 63 else mask
        files.append(F.struct(F.lit(i).alias("file"), F.col("bits").bitwiseAND(F.lit(signed)).alias("key")))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["file", "key"]):
            file, key, bits = (table[c].to_numpy() for c in ("file", "key", "bits"))
            starts = np.concatenate(([False], (file[1:] != file[:-1]) | (key[1:] != key[:-1])))
            i, j = near_pairs(np.cumsum(starts), bits.view(np.uint64), max_bits)
            root = spanning_links(i, j, len(bits))
            other = np.flatnonzero(root != np.arange(len(bits)))
            yield pa.RecordBatch.from_arrays([pa.array(bits[other]), pa.array(bits[root[other]])], names=["a", "b"])

    filed = distinct.select("bits", F.explode(F.array(*files)).alias("_in")).select("_in.*", "bits")
    return (
        filed.repartition("file", "key").sortWithinPartitions("file", "key")
        .mapInArrow(links, "a long, b long").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links between fingerprints at
    most ``max_bits`` apart, the document's own included. Texts without words have fingerprint 0
    and link like any other. Rows with a null doc_id belong to their component but never name it.
    """
    marked = kept(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("_first"))
    members = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(members, distinct["bits"] == members["node"], "left").select(
        "bits", "_first", F.coalesce("component", "bits").alias("_root"))
    named = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    names = rooted.join(named, "_root").select(F.col("bits").alias("_bits"), "component_id")
    return marked.join(names, marked["bits"] == names["_bits"]).select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that share that doc_id, one stays. Documents without a doc_id stay, all of them: no
    key tells them apart.
    """
    groups = near_duplicate_groups(docs, **options)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    rows = docs.select(F.col("doc_id"), F.struct("*").alias("_row"))
    known = rows.join(first, rows["doc_id"] == first["_first"]).groupBy("_first").agg(F.first("_row").alias("_row"))
    return known.select("_row.*").unionByName(docs.where("doc_id is null"))


def simhash_groups_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(read_table(spark, table_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
