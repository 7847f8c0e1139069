"""Similarity digests of documents from their improbable features.

Every 64-byte window of a text is a feature. Windows are ranked by how rare their byte entropy is
over the whole corpus: everyday prose all looks alike, and unusual windows identify a text. A
window that is the rarest in many of the neighbourhoods it belongs to is selected, hashed and put
into a Bloom filter; a full filter starts the next, so a digest grows with its text. Two digests
compare by the bits their filters share beyond what chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.session import read_table, shuffle_partitions

WINDOW = 64  # bytes in a feature, and features in a neighbourhood
POPULAR = 16  # neighbourhoods a selected feature is the rarest of, at least
FILTER_BITS = 2048
FILTER_FEATURES = 160
LEVELS = 1000
LOWEST = 100  # entropy levels below this (runs of one or two characters) come last
_CHUNK = 1 << 21  # bytes of text handled at once

#: c log2 c for a byte value that occurs c times in a window, in millionths.
_PART = np.array([0, *(round(1e6 * c * np.log2(c)) for c in range(1, WINDOW + 1))], dtype=np.int64)
_STEP = np.diff(_PART, prepend=0)
_FULL = int(1e6 * WINDOW * np.log2(WINDOW))
_ODD = np.random.default_rng(1).integers(0, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _level(repetition: np.ndarray) -> np.ndarray:
    return (LEVELS * (_FULL - repetition) + _FULL // 2) // _FULL


def block_levels(data: np.ndarray) -> np.ndarray:
    """Entropy levels of consecutive windows that cover ``data`` once (the last may overlap)."""
    whole = len(data) // WINDOW
    blocks = data[: whole * WINDOW].astype(np.int64) + np.repeat(np.arange(whole) * 256, WINDOW)
    counts = np.bincount(blocks, minlength=256 * whole).reshape(whole, 256)
    return _level(_PART[counts].sum(axis=1))


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level (0 to 1000) of the window at every position of ``data``."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, dtype=np.int64)
    # Positions sorted by byte value: equal bytes less than a window apart are near neighbours here.
    order = np.argsort(data, kind="stable")
    small = np.int32 if 256 * (n + WINDOW) < 1 << 31 else np.int64
    place = data[order].astype(small) * small(n + WINDOW) + order.astype(small)
    back, ahead = np.ones(n, dtype=np.int8), np.ones(n, dtype=np.int8)
    for lag in range(1, WINDOW):
        near = place[lag:] - place[:-lag] < WINDOW
        back[lag:] += near
        ahead[:-lag] += near
        if not near.any():
            break
    entering, leaving = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
    entering[order], leaving[order] = _STEP[back], _STEP[ahead]
    gained = np.cumsum(entering)[WINDOW - 1:]
    lost = np.concatenate(([0], np.cumsum(leaving)[: n - WINDOW]))
    return _level(gained - lost)


def rarity_ranks(docs: DataFrame) -> list[int]:
    """Rank of each entropy level, rarest first, counted over all texts of ``docs``."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer(text.as_py() or b"", dtype=np.uint8)
                for at in range(0, len(data) - WINDOW + 1, _CHUNK):
                    total += np.bincount(block_levels(data[at:at + _CHUNK]), minlength=LEVELS + 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["level", "n"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counts = dict(texts.mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect())
    order = sorted(range(LEVELS + 1), key=lambda level: (level < LOWEST, counts.get(level, 0), level))
    ranks = [0] * (LEVELS + 1)
    for rank, level in enumerate(order):
        ranks[level] = rank
    return ranks


def _selected(data: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the selected features of texts that lie end to end in ``data``."""
    rank = ranks[window_levels(data)]
    best = (rank.astype(np.int64) << 40) + np.arange(len(rank))
    width = 1
    while width < WINDOW:  # the minimum over ``width`` features from each position on
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    first = np.arange(len(best))
    end = ends[np.searchsorted(ends, first, side="right")]
    votes = np.bincount(best[first + 2 * WINDOW - 1 <= end] & ((1 << 40) - 1), minlength=1)
    return np.flatnonzero(votes >= POPULAR)


def _digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """Digests of a few texts, worked out together."""
    short = [t if len(t) >= 2 * WINDOW else b"" for t in texts]
    data = np.frombuffer(b"".join(short), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in short])
    hashes, owner = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if len(data):
        at = _selected(data, ends, ranks)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
        hashes = (np.ascontiguousarray(windows).view("<u8") * _ODD).sum(axis=1, dtype=np.uint64)
        owner = np.searchsorted(ends, at, side="right")
    for i, t in enumerate(texts):  # too short for a neighbourhood: all windows, or the text padded to one
        if t and len(t) < 2 * WINDOW:
            row = np.frombuffer(t.ljust(WINDOW, b"\0"), dtype=np.uint8)
            windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(row, WINDOW))
            hashes = np.concatenate((hashes, (windows.view("<u8") * _ODD).sum(axis=1, dtype=np.uint64)))
            owner = np.concatenate((owner, np.full(len(windows), i)))
    hashes = (hashes ^ (hashes >> np.uint64(29))) * _ODD[0]
    order = np.lexsort((np.arange(len(hashes)), hashes, owner))  # a repeated feature counts where it first stands
    new = np.ones(len(order), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    first = order[new]
    first = first[np.lexsort((first, owner[first]))]
    hashes, owner = hashes[first], owner[first]
    features = np.bincount(owner, minlength=len(texts))
    filters = -(-features // FILTER_FEATURES)
    base = np.concatenate(([0], np.cumsum(filters)))
    nth = np.arange(len(owner)) - np.concatenate(([0], np.cumsum(features)))[owner]
    bits = np.zeros((int(base[-1]), FILTER_BITS), dtype=bool)
    for k in range(5):
        bits[base[owner] + nth // FILTER_FEATURES, ((hashes >> np.uint64(9 + 11 * k)) & np.uint64(2047)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(base[:-1], base[1:])]


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """One digest a text: its Bloom filters end to end, none for an empty text.

    Equal texts get equal digests, whatever stands beside them.
    """
    out: list[bytes] = []
    group: list[bytes] = []
    held = 0
    for text in texts:
        if group and held + len(text) > _CHUNK:
            out += _digests(group, ranks)
            group, held = [], 0
        group.append(text)
        held += len(text)
    return out + (_digests(group, ranks) if group else [])


def likeness(a: bytes, b: bytes) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the shorter digest is held against the other's best match: shared bits beyond
    chance over those possible. Equal digests are at 1; an empty one is at 0 to any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = sorted((np.frombuffer(x, dtype="<u8").reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=len)
    set_other = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    score = weight = 0.0
    for row in one:
        own = int(np.bitwise_count(row).sum(dtype=np.int64))
        chance = own * set_other / FILTER_BITS
        shared = np.bitwise_count(row & other).sum(axis=1, dtype=np.int64)
        possible = np.minimum(own, set_other) - chance
        score += own * float(np.clip((shared - chance) / np.maximum(possible, 1e-9), 0, 1).max())
        weight += own
    return score / weight


def _later_slots(key: Column, bounds: list[float]) -> Column:
    """How many of the ascending ``bounds`` lie above ``key``; all of them for null.

    Looks at the first of every few bounds, then at those between, not at each.
    """
    few = max(1, int(len(bounds) ** 0.5))
    runs = [bounds[i:i + few] for i in range(0, len(bounds), few)]
    heads = F.array(*[F.lit(r[0]) for r in runs])
    table = F.array(*[F.array(*[F.lit(x) for x in r]) for r in runs])
    run = F.size(F.filter(heads, lambda x: x <= key))
    within = F.size(F.filter(F.element_at(table, F.greatest(run, F.lit(1))), lambda x: x <= key))
    below = F.when(run == 0, 0).otherwise((run - 1) * few + within)
    return F.when(key.isNull(), len(bounds)).otherwise(len(bounds) - below).cast("int")


def with_next_document(docs: DataFrame) -> DataFrame:
    """Lay out (doc_id, text) so that each row is followed by its next in descending doc_id.

    Rows are dealt by range of doc_id; the first row of each range also goes, as a guest, to the
    end of the range before (the very first to the last). Equal ids follow their text, nulls come
    last. Returns slot, guest, doc_id and text, sorted within partitions.
    """
    slots = 4 * shuffle_partitions(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cuts = rows.approxQuantile("doc_id", [i / slots for i in range(1, slots)], 0.2 / slots)
    bounds = sorted(set(cuts))
    slot = _later_slots(F.col("doc_id").cast("double"), bounds) if bounds else F.lit(0)
    heads = sorted(rows.groupBy(slot.alias("slot")).agg(F.max("doc_id")).collect())
    guests = docs.sparkSession.createDataFrame(
        [(slot, head, heads[i - 1][0]) for i, (slot, head) in enumerate(heads)],
        "_home int, _head long, _before int")
    placed = rows.withColumn("slot", slot).join(
        F.broadcast(guests), (F.col("slot") == F.col("_home")) & F.col("doc_id").eqNullSafe(F.col("_head")), "left")
    home = F.struct(F.col("slot"), F.lit(0).alias("guest"))
    away = F.struct(F.col("_before").alias("slot"), F.lit(1).alias("guest"))
    return (
        placed.select(F.explode(F.when(F.col("_home").isNull(), F.array(home)).otherwise(F.array(home, away))).alias("_to"),
                      "doc_id", "text")
        .select("_to.slot", "_to.guest", "doc_id", "text")
        .repartition("slot")
        .sortWithinPartitions("slot", "guest", F.col("doc_id").desc_nulls_last(), "text")
    )


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a version of it whose last third comes from the next one.

    The likeness to the edited text shows how a digest holds up under a change, the likeness to
    the next document what unrelated texts score. Null texts count as empty. One row per row.
    """
    ranks = np.array(rarity_ranks(docs))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: tuple | None = None  # the last row, which still waits for its next
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = [(s, g, i, t or "") for s, g, i, t in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))]
                prints = digests([r[3].encode() for r in rows], ranks)
                found = [*([before] if before else []), *((*r, p) for r, p in zip(rows, prints))]
                before = found[-1]
                pairs = [(a, b) for a, b in zip(found, found[1:]) if a[0] == b[0] and not a[1]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 3] + b[3][:len(a[3]) // 3] for a, b in pairs]
                new = digests([e.encode() for e in edited], ranks)
                out = [(a[2], len(a[3]), hashlib.sha256(e.encode()).hexdigest(), base64.b64encode(a[4]).decode(),
                        base64.b64encode(p).decode(), likeness(a[4], p), likeness(a[4], b[4]))
                       for (a, b), e, p in zip(pairs, edited, new)]
                if out:
                    kinds = (pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                     names=[x.split()[0] for x in RESULT.split(", ")])

    return with_next_document(docs).mapInArrow(compare, RESULT)


def document_fingerprints_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and how alike they are."""
    return fingerprint_edits(read_table(spark, table_dir, "documents"))
