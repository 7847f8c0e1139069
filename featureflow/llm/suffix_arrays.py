"""Remove long repeated byte strings with suffix arrays over shards of the corpus.

Only text that can hold a repeat is sorted. Each 400-byte window has an anchor, the 64-byte gram in
it with the lowest hash; equal windows have equal anchors. Windows whose anchor occurs once in the
corpus are unique, and runs of the others are cut out and dealt to shards by anchor, so equal windows
always meet. Runs that read the same are kept once.

A shard gets a suffix array by Larsson-Sadakane refinement: suffixes sorted by their first bytes are
ranked, and groups that still tie are sorted by the rank of what follows, doubling the depth each
time. Common prefixes of neighbours follow by Kasai's lemma. If one anchor's runs fill several
shards, each shard's windows are looked up in the others' arrays by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.shared import kept
from featureflow.session import read_table

LENGTH = 400
GRAM = 64
COMMON = 20_000  # occurrences from which an anchor's runs are dealt out by more of their content
PIECE = 16  # windows in a run of a common anchor
SHARD = 1 << 22  # bytes in a suffix array, about
_SEGMENT = 1 << 22
_POSITION = np.uint64((1 << 24) - 1)
_ODD = 0x9E3779B97F4A7C15


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    value, width, factor = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD), 1, 0xD6E8FEB86659FD93
    while width < GRAM:
        value = value[:-width] * np.uint64(factor) + value[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    value = (value ^ value >> np.uint64(32)) * np.uint64(_ODD)
    return value ^ value >> np.uint64(29)


def anchored_runs(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(first window, end, anchor position, gram) of consecutive windows that share an anchor."""
    for base in range(0, len(text) - LENGTH + 1, _SEGMENT):
        data = np.frombuffer(text, dtype=np.uint8)[base:base + _SEGMENT + LENGTH - 1]
        grams = _grams(data)
        low = grams & ~_POSITION | np.arange(len(grams), dtype=np.uint64)
        width, span = 1, LENGTH - GRAM + 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        anchor = (low & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(first[1:], len(anchor))
        at = anchor[first]
        yield from zip((first + base).tolist(), (end + base).tolist(), (at + base).tolist(), grams[at].view(np.int64).tolist())


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``data`` in order."""
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    head = np.zeros(n, dtype=np.uint64)
    for k in range(8):
        head = head << np.uint64(8) | padded[k:n + k]
    order = np.argsort(head, kind="stable")
    if n < 8 or not data[-8:].all():  # a short suffix equals a longer one padded with zeros: order them by length
        order = np.lexsort((-np.maximum(np.arange(n), n - 8), head))
        tail = np.maximum(np.arange(n) - (n - 8), 0)[order]
    else:
        tail = np.zeros(n, dtype=np.int64)
    sorted_head = head[order]
    new = np.ones(n, dtype=bool)
    new[1:] = (sorted_head[1:] != sorted_head[:-1]) | (tail[1:] != tail[:-1])
    rank, place, depth = np.empty(n, dtype=np.int64), np.arange(n), 8
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    tied = ~new
    tied[:-1] |= ~new[1:]
    at = np.flatnonzero(tied)
    while len(at):
        suffixes = order[at]
        follow = np.where(suffixes + depth < n, rank[np.minimum(suffixes + depth, n - 1)] + 1, 0)
        key = rank[suffixes] * (n + 1) + follow
        by = np.argsort(key, kind="stable")
        key, suffixes = key[by], suffixes[by]
        order[at] = suffixes
        new = np.ones(len(at), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        rank[suffixes] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = ~new
        tied[:-1] |= ~new[1:]
        at, depth = at[tied], 2 * depth
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the suffix before it in ``order`` (-1: none) and the length they share.

    Kasai's lemma: if the characters before both suffixes match too, the shared length is one less than
    at the position before. Only the other positions are compared.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    fresh = (before <= 0) | (place == 0) | (data[place - 1] != data[np.maximum(before - 1, 0)])
    at = np.flatnonzero(fresh & (before >= 0))
    shared = np.zeros(n, dtype=np.int64)
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded.view(np.uint8), (n + 1, 8), (1, 1))
    while len(at):
        a, b = at + shared[at], before[at] + shared[at]
        inside = np.minimum(n - a, n - b)
        differ = words[np.minimum(a, n)] != words[np.minimum(b, n)]
        same = np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), 8), inside)
        shared[at] += same
        at = at[same == 8]
    last = np.maximum.accumulate(np.where(fresh, place, 0))
    return before, shared[last] - (place - last)


def repeated_starts(data: np.ndarray, order: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes from each position on start elsewhere in ``data`` too."""
    before, shared = common_prefixes(data, order)
    out = shared >= length
    out[before[np.flatnonzero(out)]] = True
    return out


def found_in(data: np.ndarray, order: np.ndarray, other: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Whether the ``length`` bytes of ``other`` from each of ``starts`` on occur in ``data``: a binary search."""
    def compare(suffixes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        out, at = np.zeros(len(wanted), dtype=np.int8), np.arange(len(wanted))
        for k in range(length):
            place = suffixes[at] + k
            mine = np.where(place < len(data), data[np.minimum(place, len(data) - 1)].astype(np.int16), -1)
            sign = np.sign(mine - other[wanted[at] + k])
            out[at] = sign
            at = at[sign == 0]
            if not len(at):
                break
        return out

    low, high = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), len(order))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        less = compare(order[middle], starts[open_]) < 0
        low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
    out = np.zeros(len(starts), dtype=bool)
    real = np.flatnonzero(low < len(order))
    out[real] = compare(order[low[real]], starts[real]) == 0
    return out


def repeated_windows(runs: list[bytes], anchors: np.ndarray) -> list[np.ndarray]:
    """For each run, which of its windows occur in another place of the runs.

    Runs are sorted by anchor. They are cut into shards between anchors where possible; neighbouring
    shards with a common anchor are compared with each other.
    """
    size = np.array([len(r) + 1 for r in runs])
    cuts, held = [0], 0
    for i in range(len(runs)):
        if held >= SHARD and (anchors[i] != anchors[i - 1] or held >= 4 * SHARD):
            cuts.append(i)
            held = 0
        held += size[i]
    out: list[np.ndarray] = []
    shards: list[tuple] = []
    for a, b in zip(cuts, [*cuts[1:], len(runs)]):
        data = np.frombuffer(b"\xff".join(runs[a:b]) + b"\xff", dtype=np.uint8)  # no UTF-8 text holds this byte
        order = suffix_array(data)
        start = np.cumsum(size[a:b]) - size[a:b]
        windows = [start[i] + np.arange(size[a + i] - LENGTH) for i in range(b - a)]
        flags = repeated_starts(data, order)
        shards = [s for s in shards if s[3] == anchors[a]]
        for was_data, was_order, was_flags, _, was_windows, was_out in shards:
            at = np.concatenate([w for w, k in zip(windows, anchors[a:b]) if k == anchors[a]])
            flags[at] |= found_in(was_data, was_order, data, at)
            back = was_windows[~was_flags[was_windows]]
            hit = back[found_in(data, order, was_data, back)]
            was_flags[hit] = True
        own = [flags[w] for w in windows]
        out.append((flags, windows))
        last = np.concatenate([w for w, k in zip(windows, anchors[a:b]) if k == anchors[b - 1]])
        shards = [s for s in shards if s[3] == anchors[b - 1]] + [(data, order, flags, anchors[b - 1], last, own)]
    return [flags[w] for flags, windows in out for w in windows]


def _spans(flags: np.ndarray) -> list[tuple[int, int]]:
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return list(zip(edge[::2].tolist(), edge[1::2].tolist()))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(key, spans) of the bytes of each text that a window with another occurrence covers.

    ``texts`` holds distinct texts: key and text (binary). Texts without such bytes are left out.
    """
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                runs = list(anchored_runs(text.as_py()))
                if runs:
                    at = sorted({(a, g) for _, _, a, g in runs})
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(at), pa.binary()), pa.array([x[0] for x in at]), pa.array([x[1] for x in at])],
                        names=["key", "position", "gram"])

    found = texts.mapInArrow(anchors, "key binary, position long, gram long")
    often = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    marked = found.join(often, "gram").groupBy("key").agg(
        F.collect_list("position").alias("positions"), F.collect_list(F.col("n") >= COMMON).alias("common"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, positions, common in zip(*batch.columns):
                key, text, common = key.as_py(), text.as_py(), dict(zip(positions.as_py(), common.as_py()))
                rows = []
                for first, end, at, gram in anchored_runs(text):
                    if at not in common:
                        continue
                    if not common[at]:
                        rows.append((key, first, gram, text[first:end + LENGTH - 1]))
                        continue
                    # Equal windows start equally far before their anchor. Windows whose distances fall into one
                    # class make a piece, dealt out by the class and the bytes that all its windows share.
                    while first < end:
                        distance = (at - first) // PIECE
                        final = at - distance * PIECE  # the last window start of the class
                        stop = min(end, final + 1)
                        shared = xxhash.xxh3_64_intdigest(text[final:final + LENGTH - PIECE + 1], distance) - (1 << 63)
                        rows.append((key, first, shared, text[first:stop + LENGTH - 1]))
                        first = stop
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*((*r, xxhash.xxh3_128_digest(r[3])) for r in rows)),
                                                        (pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        names=["key", "first", "anchor", "run", "run_key"])

    runs = texts.join(marked, "key").select("key", "text", "positions", "common").mapInArrow(
        cut, "key binary, first long, anchor long, run binary, run_key binary")
    distinct = runs.groupBy("anchor", "run_key").agg(F.first("run").alias("run"), F.count(F.lit(1)).alias("n"))

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def result(rows: list[tuple]) -> pa.RecordBatch:
            anchor = np.array([r[0] for r in rows])
            alone = np.ones(len(rows), dtype=bool)  # an anchor with one run has nothing to compare
            alone[1:] &= anchor[1:] != anchor[:-1]
            alone[:-1] &= anchor[1:] != anchor[:-1]
            several = np.flatnonzero(~alone)
            flags = repeated_windows([rows[i][2] for i in several], anchor[several]) if len(several) else []
            by_row = dict(zip(several.tolist(), flags))
            out = []
            for i, (anchor_, key, run, n) in enumerate(rows):
                windows = len(run) - LENGTH + 1
                spans = [(0, windows)] if n > 1 else _spans(by_row[i]) if i in by_row else []
                out += [(anchor_, key, a, b) for a, b in spans]
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)],
                                              names=["anchor", "run_key", "low", "high"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD and row[0] != held[-1][0]:
                    yield result(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield result(held)

    repeats = distinct.select("anchor", "run_key", "run", "n").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        sort, "anchor long, run_key binary, low long, high long")
    span = F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + LENGTH - 1).alias("end"))
    return runs.select("key", "first", "anchor", "run_key").join(repeats, ["anchor", "run_key"]).groupBy("key").agg(
        F.collect_list(span).alias("spans"))


RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start: long, end: long>>"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte of a 400-byte string that starts anywhere else in ``docs`` too.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes left) and removed (byte offsets).
    Null texts count as empty; equal texts of 400 bytes or more are removed whole, repeated rows among them.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keyed = docs.select("doc_id", F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    # Counted apart from the texts: the plan then moves the texts once and reads them three times.
    texts = keyed.groupBy("key").agg(F.first("text").alias("text"))
    copied = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    spans = repeated_spans(texts)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, copies, spans in zip(*batch.columns):
                text, merged = text.as_py(), []
                found = [(s["start"], s["end"]) for s in spans.as_py() or ()]
                for a, b in sorted(found) if copies.as_py() is None else [(0, len(text))] * (len(text) >= LENGTH):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                digest, at = hashlib.sha256(), 0
                for a, b in merged:
                    digest.update(text[at:a])
                    at = b
                digest.update(text[at:])
                rows.append((key.as_py(), len(text), sum(b - a for a, b in merged), len(merged), digest.hexdigest(),
                             [{"start": a, "end": b} for a, b in merged]))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                             names=["key", *(x.split()[0] for x in RESULT.split(", ")[:5])])

    measured = kept(texts.join(spans, "key", "left").join(copied, "key", "left").select("key", "text", "copies", "spans").mapInArrow(measure, f"key binary, {RESULT}"))
    return keyed.select("doc_id", "key").join(measured, "key").drop("key")


def suffix_array_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove repeated 400-byte strings from the documents table."""
    return remove_repeats(read_table(spark, table_dir, "documents"))
