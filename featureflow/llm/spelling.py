"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Neighbours are found in sorted word lists. Words that share a prefix share the rows of their edit matrix against
a searched word, and only three cells around the diagonal of a row can hold 0 or 1. So a list is walked prefix by
prefix: a row is computed once for all the words below it, and once its cells all exceed one edit, the whole range
of words with that prefix is skipped.

One edit leaves either the first or the last half of a word untouched. Every word is therefore filed under both halves
(for its own length and for a partner one shorter), and only words in one file are searched against each other. A file
with more words than a task should hold is split again in the same way, by the halves of what is left of its words.

Words are compared by code points. A word without neighbours has no form and is its own root.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.shared import kept, whole_groups

LETTERS = "a-zÀ-ÿ"
SHORTEST = 6
FILE_WORDS = 50_000  # words of one file that are searched in one task
SEARCHED = 4_096  # words searched at a time
FAR = 9


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and each ``run`` of ``shortest`` or more letters of ``text``, with A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", capitals, capitals.lower())
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"([{LETTERS}]{{{shortest},}})"))).alias("run"))


def word_counts(runs: DataFrame, shortest: int = SHORTEST, rarest: int = 5) -> DataFrame:
    """Each ``word`` among the runs with its number ``n``; shorter and rarer words are left out."""
    words = runs.select(F.col("run").alias("word")).where(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rarest)


def _code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(words, longest + 3) code points, zero after the end, and the lengths."""
    size = np.array([len(w) for w in words])
    points = np.zeros((len(words), int(size.max(initial=0)) + 3), dtype=np.uint32)
    points[np.arange(points.shape[1]) < size[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return points, size


def one_edit_apart(files: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all words that are one edit apart within their file, in both directions.

    ``words`` is sorted by file and then by code points; a word occurs once in a file.
    """
    points, size = _code_points(words)
    fresh = np.ones(len(words), dtype=bool)  # words that don't share the prefix of the walked length with the one before
    fresh[1:] = files[1:] != files[:-1]
    bounds = np.append(np.flatnonzero(fresh), len(words))
    own = np.searchsorted(bounds, np.arange(len(words)), "right")
    found = []
    starts = []  # for each prefix length, where ranges of words with one prefix begin
    for depth in range(points.shape[1] - 2):
        fresh = fresh.copy()
        fresh[1:] |= points[1:, depth] != points[:-1, depth]
        starts.append(np.append(np.flatnonzero(fresh), len(words)))
    for first in range(0, len(words), SEARCHED):
        query = np.arange(first, min(first + SEARCHED, len(words)))
        low, high = bounds[own[query] - 1], bounds[own[query]]
        # edits between the walked prefix and the searched word's prefix one shorter, as long, one longer
        cells = np.tile(np.array([FAR, 0, 1], dtype=np.int8), (len(query), 1))
        for depth, start in enumerate(starts):
            left, right = np.searchsorted(start, low), np.searchsorted(start, high)
            branches = right - left
            owner = np.repeat(np.arange(len(query)), branches)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(branches) - branches, branches) + left[owner]
            query, cells, low, high = query[owner], cells[owner], start[at], start[at + 1]
            letter = points[low, depth]
            ended = letter == 0
            edits = cells[ended, np.clip(size[query[ended]] - depth + 1, 0, 2)]
            near = (edits == 1) & (np.abs(size[query[ended]] - depth) <= 1)
            found.append((query[ended][near], low[ended][near]))
            query, cells, low, high, letter = (x[~ended] for x in (query, cells, low, high, letter))
            shorter = np.minimum(cells[:, 1] + 1, cells[:, 0] + (letter != points[query, depth - 1]) if depth else FAR)
            equal = np.minimum(np.minimum(shorter, cells[:, 2]) + 1, cells[:, 1] + (letter != points[query, depth]))
            longer = np.minimum(equal + 1, cells[:, 2] + (letter != points[query, depth + 1]))
            cells = np.stack([shorter, equal, longer], axis=1).astype(np.int8)
            alive = cells.min(axis=1) <= 1
            query, cells, low, high = query[alive], cells[alive], low[alive], high[alive]
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _halves(words: DataFrame) -> DataFrame:
    """File each word under the first and the last half of what is left of it, for partners as long and one shorter."""
    left, size = F.col("left"), F.length("left")
    halves = F.array_distinct(F.array(F.shiftright(size, 1), F.shiftright(F.greatest(size - 1, F.lit(0)), 1)))
    filed = words.select("word", "file", "left", F.explode(halves).alias("half"))
    first = F.struct(F.concat_ws(" ", "file", F.lit("<"), left.substr(F.lit(1), F.col("half"))).alias("file"),
                     left.substr(F.col("half") + 1, size).alias("left"))
    last = F.struct(F.concat_ws(" ", "file", F.lit(">"), F.right(left, F.col("half"))).alias("file"),
                    left.substr(F.lit(1), size - F.col("half")).alias("left"))
    return filed.select("word", F.inline(F.array(first, last)))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["file"], FILE_WORDS):
        files = table["file"].to_numpy()
        a, b = one_edit_apart(files, table["left"].to_pylist())
        words = table["word"].combine_chunks()
        yield pa.RecordBatch.from_arrays([words.take(pa.array(a)), words.take(pa.array(b))], names=["word", "near"])


def near_words(words: DataFrame, file_words: int = FILE_WORDS) -> DataFrame:
    """All pairs (word, near) in ``word`` that are one inserted, deleted or replaced letter apart.

    Words are distinct and hold no white space.
    """
    waiting = words.select("word", F.lit("").alias("file"), F.col("word").alias("left"))
    pairs = []
    while True:
        waiting = kept(_halves(waiting))
        large = kept(waiting.groupBy("file").agg(F.count(F.lit(1)).alias("words"), F.max(F.length("left")).alias("longest")).where(
            (F.col("words") > file_words) & (F.col("longest") > 2)).select("file"))
        filed = waiting.join(large, "file", "left_anti").repartition("file").sortWithinPartitions("file", "left")
        pairs.append(filed.select("word", "file", "left").mapInArrow(_search, "word string, near string"))
        if large.isEmpty():
            return reduce(DataFrame.union, pairs).distinct()
        waiting = waiting.join(large, "file", "left_semi")


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """For each ``word`` with its number ``n``: form, root, n_near and form_n.

    ``form`` is the most frequent neighbour (the smallest word on ties) if it is at least ``times`` as frequent, and
    ``root`` the word at the end of the chain of forms.
    """
    counts = kept(counts.select("word", "n"))
    sizes = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(counts).join(sizes, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = -F.col("best.order")
    forms = kept(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form_n >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("to")
    ).select("word", "n", "n_near", "to.form", "to.form_n"))
    # every step doubles the part of a chain that is followed; chains are short, since each form is ``times`` as frequent
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = kept(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return forms.join(links.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
