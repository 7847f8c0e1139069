"""Nearest neighbours by multiprobe p-stable hashing, reranked by exact Euclidean distance.

A table hashes a vector to the cell it falls in under a few random projections. A neighbour that
misses the query's own cell most likely lies across the nearest cell walls, so each query also
visits perturbed cells in the order of their estimated success (the sum of the squared distances
to the walls crossed). Whatever the tables bring up is measured exactly.

Queries are served in blocks of fixed size, each against all rows: rows stay where they are, and a
task returns only the best few of its rows for each query. A few queries of each block are measured
against all rows, which shows how wide the cells must be. The tables' answer counts only if it lies within the
distance that the cells are made for: then the true neighbours do so too, however dense other groups are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureflow.llm.shared import kept
from featureflow.session import read_table

TABLES = 10
PROJECTIONS = 12
PROBES = 200
WIDTH = 2.4  # cell width over the distance within which neighbours are to be found
MEASURED = 64  # queries of a block whose k-th neighbour's distance is measured to learn that distance, at most
SERVED = 0.95  # share of them that it covers
BLOCK = 2048  # queries served at a time
_ROWS = 8192


class CellTables:
    """``TABLES`` independent hashings of vectors to cells."""

    def __init__(self, dimensions: int, width: float, tables: int = TABLES, projections: int = PROJECTIONS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.width, self.tables, self.projections = width, tables, projections
        self.directions = rng.normal(size=(dimensions, tables * projections))
        self.shift = rng.uniform(0, 1, tables * projections)
        self.mix = rng.integers(0, 1 << 62, projections) * 2 + 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Positions in units of cells: vector, table, projection."""
        return (vectors @ self.directions / self.width + self.shift).reshape(len(vectors), self.tables, self.projections)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        return (np.floor(self.places(vectors)).astype(np.int64) * self.mix).sum(axis=2)

    def probes(self, query: np.ndarray, probes: int) -> np.ndarray:
        """Cells to visit in each table: the query's own, then perturbed ones, likeliest first."""
        return np.stack([self._table_probes(p, probes) for p in self.places(query[None, :])[0]])

    def _table_probes(self, place: np.ndarray, probes: int) -> np.ndarray:
        home = np.floor(place)
        cost = np.concatenate(((place - home) ** 2, (1 - place + home) ** 2))  # to the wall below, above
        order, n = np.argsort(cost, kind="stable"), self.projections
        cost, own = cost[order], int((home.astype(np.int64) * self.mix).sum())
        step = np.where(order < n, -1, 1) * self.mix[order % n]
        found, heap = [own], [(cost[0], (0,))]
        while heap and len(found) < probes:
            total, walls = heapq.heappop(heap)
            if len({order[w] % n for w in walls}) == len(walls):  # not both walls of one projection
                found.append(own + int(sum(int(step[w]) for w in walls)))
            last = walls[-1] + 1
            if last < 2 * n:  # push the last wall further out, or cross one more
                heapq.heappush(heap, (total - cost[last - 1] + cost[last], (*walls[:-1], last)))
                heapq.heappush(heap, (total + cost[last], (*walls, last)))
        found += [own] * (probes - len(found))
        return np.array([(c + (1 << 63)) % (1 << 64) - (1 << 63) for c in found], dtype=np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows whose vector is finite and not zero."""
    e = F.col("embedding")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), e.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda x: x != 0))


def _best(rows: DataFrame, block: list[tuple[int, np.ndarray]], tables: CellTables | None, probes: int, k: int) -> DataFrame:
    """The nearest ``k`` candidates in each task for each query; all rows are candidates without tables."""
    ids, queries = np.array([q for q, _ in block]), np.array([v for _, v in block])
    size = queries.shape[1]
    visits = None
    if tables:
        cells = np.stack([tables.probes(v, probes) for v in queries])  # query, table, probe
        visits = []
        for t in range(tables.tables):
            flat = cells[:, t].ravel()
            order = np.argsort(flat, kind="stable")
            visits.append((flat[order], order // probes))
    shared = rows.sparkSession.sparkContext.broadcast((ids, queries, visits))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, visits = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(at, _ROWS)
                lists = batch.column(1)
                fits = np.diff(lists.offsets.to_numpy()) == size
                own = batch.column(0).to_numpy()[fits]
                vectors = lists.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                met = np.full((len(ids), len(own)), tables is None)
                if tables:
                    for (cells, asked), here in zip(visits, tables.cells(vectors).T):
                        low, high = np.searchsorted(cells, here, "left"), np.searchsorted(cells, here, "right")
                        many = high - low
                        row = np.repeat(np.arange(len(own)), many)
                        nth = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                        met[asked[low[row] + nth], row] = True
                out = []
                for q, (query, vector) in enumerate(zip(ids, queries)):
                    found = np.flatnonzero(met[q] & (own != query))
                    distance = np.sqrt(((vectors[found] - vector) ** 2).sum(axis=1))
                    if len(found) > k:
                        near = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
                        found, distance = found[near], distance[near]
                    order = np.lexsort((own[found], distance))[:k]
                    out.append((np.full(len(order), query), own[found[order]], distance[order]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 names=["query_id", "vec_id", "score"])

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each query, nearest first.

    Both tables hold vec_id and embedding; a query never finds rows with its own id. Vectors that are null, zero
    or not finite take no part, nor do those of another length than the query's. Ties go to the
    smaller vec_id. A query whose cells hold fewer than ``k`` rows within the cells' reach is measured against all rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    wanted = iter((r.vec_id, np.array(r.embedding)) for r in
                  usable(queries).dropDuplicates(["vec_id"]).orderBy(F.size("embedding"), "vec_id").toLocalIterator())
    out, carried = spark.createDataFrame([], schema), []
    while block := carried + list(islice(wanted, BLOCK - len(carried))):
        same = [b for b in block if len(b[1]) == len(block[0][1])]
        carried = block[len(same):]
        order = np.random.default_rng(7).permutation(len(same))
        few = min(MEASURED, -(-len(same) // 8))
        exact = kept(_best(rows, [same[i] for i in order[:few]], None, 0, k))
        out = out.unionByName(exact)
        if not (others := [same[i] for i in order[few:]]):
            continue
        # Copies, at distance 0, share a cell of any width.
        last = [r.score for r in exact.where((F.col("rank") == k) & (F.col("score") > 0)).collect()]
        reach = float(np.quantile(last, SERVED)) if last else 0.0
        found = kept(_best(rows, others, CellTables(len(same[0][1]), WIDTH * reach or 1.0, tables), probes, k))
        near = {r.query_id for r in found.where((F.col("rank") == k) & (F.col("score") <= reach)).collect()}
        if far := [b for b in others if b[0] not in near]:
            found = found.where(~F.col("query_id").isin([b[0] for b in far])).unionByName(_best(rows, far, None, 0, k))
        out = out.unionByName(found)
    return out


def nearest_neighbours_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector, among all vectors."""
    vectors = read_table(spark, table_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
