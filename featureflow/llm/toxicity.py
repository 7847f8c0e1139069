"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Examples are a bounded sample of labelled documents. All their words count: a word weighs by its frequency in
the text, by its rarity over the whole corpus, and by how clearly its share of examples differs between the
labels, since a few insults in a long text would drown otherwise. Words that no example holds are left out. The
examples lie in an inverted index cut into blocks, with the largest weight of each word in each block: those
bound the cosine of a whole block, so blocks that can't reach the best ``k`` are skipped and the result is
still exact. Neighbours vote by their cosine, and a monotone curve fitted on the examples' own votes turns votes
into probabilities. An example never votes on its own text, nor on an equal one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.session import read_table

EXAMPLES = 1500  # of each label, at most: those with the lowest hashes of their ids; bounds the index that each task holds
NEIGHBOURS = 15
BLOCK = 64  # examples that share one bound
FULL = 16  # words in one of this many examples have a full row of weights in the index
THRESHOLD = 0.7
_WORD = re.compile(r"\w+")


def _words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def _digest(text: str | None) -> bytes:
    return blake2b((text or "").encode(), digest_size=16).digest()


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its stop, end to end."""
    sizes = stops - starts
    out = np.repeat(starts - np.cumsum(sizes, dtype=starts.dtype) + sizes, sizes)
    out += np.arange(len(out), dtype=out.dtype)
    return out


class BlockMaxIndex:
    """Exact nearest examples by cosine, skipping blocks whose bound is too low.

    Each word has a list of the examples that hold it, cut where a block of examples ends. A cut
    keeps its largest weight, and those of a query's words bound the cosine of a whole block. Words
    that one in ``FULL`` examples holds have a full row of weights instead, which is faster to read.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], words: int):
        """``vectors``: the word numbers and weights of each example, of unit length."""
        size = len(vectors)
        heaviest = np.array([t[w.argmax()] if len(t) else words for t, w in vectors], dtype=np.int64)
        self.ids = np.argsort(heaviest, kind="stable")  # alike examples share a block: tighter bounds
        self.block_of = np.arange(size) // BLOCK
        self.heads = np.arange(0, size, BLOCK)
        ordered = [vectors[i] for i in self.ids]
        place = np.repeat(np.arange(size), [len(t) for t, _ in ordered])
        term = np.concatenate([np.zeros(0, dtype=np.int64), *[t for t, _ in ordered]])
        weight = np.concatenate([np.zeros(0), *[w for _, w in ordered]])
        common = np.bincount(term, minlength=words) * FULL >= max(size, 1)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), size))
        full = common[term]
        self.rows[self.row[term[full]], place[full]] = weight[full]
        place, term, weight = place[~full], term[~full], weight[~full]
        by_term = np.argsort(term, kind="stable")
        self.place, self.weight, term = place[by_term], weight[by_term], term[by_term]
        block = self.place // BLOCK
        new = np.ones(len(term), dtype=bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        cuts = np.flatnonzero(new)
        self.cut = np.append(cuts, len(term))
        self.block = block[cuts]
        self.most = np.maximum.reduceat(self.weight, cuts) if len(cuts) else self.weight
        self.first = np.searchsorted(term[cuts], np.arange(words + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, without: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``k`` examples with a cosine above 0, nearest first, ties to the earlier example."""
        ids, scores, reach = np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
        if not len(self.ids):
            return ids, scores
        row = self.row[terms]
        base = weights[row >= 0] @ self.rows[row[row >= 0]]
        terms, weights = terms[row < 0], weights[row < 0]
        lists = _ranges(self.first[terms], self.first[terms + 1])
        weight = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        block = self.block[lists]
        bound = np.maximum.reduceat(base, self.heads) + np.bincount(block, self.most[lists] * weight, minlength=len(self.heads))
        order = np.argsort(-bound, kind="stable")
        at, step = 0, 8
        while at < len(order):
            due = order[at:at + step]
            due = due[(bound[due] > 0) & (bound[due] >= reach - 1e-9)]
            if not len(due):
                break
            at, step = at + step, 4 * step
            chosen = np.zeros(len(bound), dtype=bool)
            chosen[due] = True
            read = chosen[block]
            starts, stops = self.cut[lists[read]], self.cut[lists[read] + 1]
            postings = _ranges(starts, stops)
            score = base + np.bincount(self.place[postings], self.weight[postings] * np.repeat(weight[read], stops - starts), minlength=len(base))
            met = np.flatnonzero(chosen[self.block_of] & (score > 0) & (score >= reach - 1e-9))
            own, score = self.ids[met], score[met]
            if without:
                others = ~np.isin(own, without)
                own, score = own[others], score[others]
            ids, scores = np.concatenate((ids, own)), np.concatenate((scores, score))
            best = np.lexsort((ids, -np.round(scores, 9)))[:k]
            ids, scores = ids[best], scores[best]
            reach = scores[-1] if len(ids) == k else 0.0
        return ids, scores


def rising_curve(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression: (vote, probability) points of the best rising step curve."""
    runs: list[list[float]] = []
    for v, y, w in sorted(zip(votes, toxic, weight)):
        runs.append([v, w * y, w, v])
        while len(runs) > 1 and (runs[-2][1] * runs[-1][2] >= runs[-1][1] * runs[-2][2] or runs[-2][3] == runs[-1][0]):
            _, a, n, last = runs.pop()
            runs[-1][1] += a
            runs[-1][2] += n
            runs[-1][3] = last
    points = [(x, (a + 0.5) / (n + 1)) for low, a, n, high in runs for x in (low, high)]
    return np.array([p[0] for p in points]), np.maximum.accumulate([p[1] for p in points])


class ToxicityModel:
    def __init__(self, examples: list[tuple[int, int, bytes, dict]], totals: dict[int, int]):
        """``examples``: (doc_id, label, digest of the text, word counts); ``totals``: labelled documents of each label."""
        self.ids = [e[0] for e in examples]
        self.toxic = np.array([e[1] for e in examples], dtype=np.float64)
        self.same: dict[bytes, list[int]] = {}
        for i, e in enumerate(examples):
            self.same.setdefault(e[2], []).append(i)
        self.digests = [e[2] for e in examples]
        self.counts = [e[3] for e in examples]
        self.words = sorted(set().union(*self.counts))
        self.at = {w: i for i, w in enumerate(self.words)}
        self.weight = np.array([totals[e[1]] / max(1, int((self.toxic == e[1]).sum())) for e in examples])

    def _contrast(self) -> np.ndarray:
        """Standard errors between the two labels' shares of examples with each word, 1 at least."""
        size = [max(1, int((self.toxic == y).sum())) for y in (0, 1)]
        having = np.zeros((2, len(self.words)))
        for y, counts in zip(self.toxic.astype(int), self.counts):
            having[y, [self.at[w] for w in counts]] += 1
        share = (having.sum(axis=0) + 1) / (sum(size) + 2)
        apart = np.abs(having[1] / size[1] - having[0] / size[0])
        return np.maximum(1.0, apart / np.sqrt(share * (1 - share) * (1 / size[0] + 1 / size[1])))

    def fit(self, frequency: dict[str, int], documents: int) -> None:
        idf = np.array([log((documents + 1) / (frequency.get(w, 0) + 1)) + 1e-6 for w in self.words])
        self.idf = idf * self._contrast()
        vectors = [self.vector(c) for c in self.counts]
        self.index = BlockMaxIndex(vectors, len(self.words))
        votes = np.array([self.vote(*v, d)[0] for v, d in zip(vectors, self.digests)])
        self.curve = rising_curve(votes, self.toxic, self.weight) if len(votes) else (np.zeros(1), np.zeros(1))
        self.counts = []

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter((self.at.get(w, -1) for w in counts), dtype=np.int64, count=len(counts))
        times = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))[terms >= 0]
        terms = terms[terms >= 0]
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / (np.sqrt((weights**2).sum()) or 1.0)

    def vote(self, terms: np.ndarray, weights: np.ndarray, digest: bytes) -> tuple[float, np.ndarray, np.ndarray]:
        """The toxic share of the nearest examples by cosine; examples of the very same text have no vote.

        Where fewer than ``NEIGHBOURS`` share a word with the text, the missing ones count as not toxic, so
        that one chance word doesn't decide.
        """
        if not len(terms):
            return 0.0, terms, weights
        ids, near = self.index.nearest(terms, weights, NEIGHBOURS, self.same.get(digest))
        return (float((near * self.toxic[ids]).sum() / near.sum() * len(ids) / NEIGHBOURS) if len(ids) else 0.0), ids, near

    def score(self, text: str | None) -> tuple[float, list[int], list[float]]:
        vote, ids, near = self.vote(*self.vector(_words(text)), _digest(text))
        return float(np.interp(vote, *self.curve)), [self.ids[i] for i in ids], near.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic); null labels and labels without a document are left out.

    A document labelled twice counts as toxic if any of its labels says so.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    totals = {0: 0, 1: 0} | dict(known.groupBy("toxic").count().collect())
    picked = [r for y in (0, 1) for r in known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES).collect()]
    chosen = docs.sparkSession.createDataFrame([(r.doc_id, r.toxic) for r in picked], "_id long, _toxic int")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            words = [_words(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_digest(t) for t in texts], pa.binary()),
                 pa.array([list(w) for w in words], pa.list_(pa.string())), pa.array([list(w.values()) for w in words], pa.list_(pa.int64()))],
                names=["doc_id", "toxic", "digest", "words", "counts"])

    texts = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_id"]).select("_id", "_toxic", "text")
    read = texts.mapInArrow(count, "doc_id long, toxic int, digest binary, words array<string>, counts array<long>").dropDuplicates(["doc_id"])
    examples = sorted(((r.doc_id, r.toxic, bytes(r.digest), dict(zip(r.words, r.counts))) for r in read.toLocalIterator()), key=lambda e: e[0])
    model = ToxicityModel(examples, totals)
    known_words = set(model.words)

    def frequency(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                found.update(known_words.intersection(_WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_arrays([pa.array(["", *found]), pa.array([rows, *found.values()])], names=["word", "n"])

    counts = dict(docs.select("text").mapInArrow(frequency, "word string, n long").groupBy("word").agg(F.sum("n")).collect())
    model.fit(counts, counts.get("", 0))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The columns of ``docs`` in the struct ``document``, score, predicted, and the evidence.

    ``evidence`` lists the nearest examples with their cosines. A text that shares no word with an
    example, empty or null ones too, has no neighbours and gets the score of such examples.
    """
    shared = model

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.score(t.as_py()) for t in batch.column(1)]
            found = [[{"doc_id": i, "cosine": c} for i, c in zip(ids, near)] for _, ids, near in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.float64()), pa.array([int(r[0] >= THRESHOLD) for r in rows], pa.int32()),
                 pa.array(found, pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                names=["document", "score", "predicted", "evidence"])

    rows = docs.select(F.struct("*").alias("document"), "text")
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(score, f"document {kind}, score double, predicted int, evidence array<struct<doc_id: long, cosine: double>>")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that are predicted toxic."""
    return score_toxicity(docs, fit_toxicity(docs, labels)).where("predicted = 0").select("document.*")


def toxicity_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, table_dir, "labels").where(~held_out(F.col("doc_id")))
    doc_id = F.col("document.doc_id")
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        doc_id.alias("doc_id"), F.coalesce(held_out(doc_id), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")
