"""Merkle manifest: one digest for a whole table, and a proof for every row.

Rows are the leaves of a tree per group. Up to eight neighbouring digests are joined and hashed into their
parent until one is left, and the groups' own roots are joined into the table's root in the same way. A row's
proof holds its siblings on every level: whoever has the row, the proof and the root can tell whether the row
was changed, without the table.

The tree is cut into blocks of 4,096 leaves. A first pass reduces each block to one digest, and the few levels
above the blocks are built from those. Then every block is cogrouped with the outer digests that its proofs
need, and one task finishes it: it reduces the block again, joins proofs and folds claimed rows up to the root.
So nothing larger than a block ever meets in one place, however large a group is.

Rows are ordered by key within their group; a null key or group comes first. Rows with equal keys are ordered by
their digest. An empty table has no proofs.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureflow.llm.shared import kept
from featureflow.operators.ordering import global_index

FAN_BITS = 3  # eight children a node
BLOCK_LEVELS = 4
FEW_GROUPS = 100_000  # up to this many groups, their positions go to every task

PROOFS = "leaf string, subroot string, root string, proof string, folded_root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order, each with its byte count, so that no two rows read alike; ``-`` is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return -(-(leaves - 1).bit_length() // FAN_BITS)


def _reduced(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of every level, from the leaves up to ``height`` levels above them."""
    levels, fan = [leaves], 1 << FAN_BITS
    for _ in range(height):
        below = levels[-1]
        levels.append([_hash(below[i:i + fan]) for i in range(0, len(below), fan)])
    return levels


def _runs_above(nodes: DataFrame, most: int, first_level: int) -> tuple[DataFrame, list[DataFrame]]:
    """Join digests level by level until each tree has one.

    ``nodes`` has tree, place, digest and ``left``, the tree's digests on this level; ``most`` is the largest
    ``left``. Returns the roots, and each level's runs of siblings with their parent's place.
    """
    runs = []
    while most > 1:
        siblings = F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        run = nodes.where("left > 1").groupBy("tree", "left", F.shiftright("place", FAN_BITS).alias("place")).agg(siblings.alias("siblings"))
        runs.append(run.select("tree", "place", F.lit(first_level + len(runs)).alias("level"), "siblings"))
        parents = run.select("tree", "place", F.sha2(F.array_join("siblings", ""), 256).alias("digest"),
                             F.ceil(F.col("left") / (1 << FAN_BITS)).alias("left"))
        nodes = kept(parents.unionByName(nodes.where("left = 1")))
        most = -(-most >> FAN_BITS)
    return nodes, runs


def prove(rows: DataFrame, group: Column, key: Column, leaf: Column, claimed: Column | None = None,
          block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``key``, leaf, the roots of group and table, and the proof of every row.

    ``proof`` joins the digests of the siblings, left to right, level by level. ``claimed`` is the digest of the row
    as someone else has it: ``folded_root`` is the root that it leads to, which equals ``root`` only if it is ``leaf``.
    """
    leaves = kept(rows.select(group.alias("group"), key.alias("key"), leaf.alias("leaf"),
                              F.coalesce(claimed if claimed is not None else leaf, leaf).alias("claimed")))
    key_type = leaves.schema["key"].dataType.simpleString()
    numbered = global_index(leaves, [F.col("group"), F.col("key"), F.col("leaf")], "index")
    trees = numbered.groupBy(F.col("group").alias("of")).agg(F.min("index").alias("first"), F.count(F.lit(1)).alias("n"))
    trees = kept(global_index(trees, [F.col("first")], "tree"))
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    bits = FAN_BITS * block_levels
    placed = numbered.join(F.broadcast(trees) if n_trees <= FEW_GROUPS else trees, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "n", F.shiftright(F.col("index") - F.col("first"), bits).alias("block"),
        (F.col("index") - F.col("first")).alias("place"), "key", "leaf", "claimed")

    def block_root(block: pd.DataFrame) -> pd.DataFrame:
        levels = _reduced(block.sort_values("place")["leaf"].tolist(), min(block_levels, _height(int(block["n"].iloc[0]))))
        return block[["tree", "n", "block"]].head(1).assign(digest=levels[-1][0])

    blocks = kept(placed.select("tree", "n", "block", "place", "leaf").groupBy("tree", "block").applyInPandas(
        block_root, "tree long, n long, block long, digest string"))
    nodes = blocks.select("tree", F.col("block").alias("place"), "digest", F.ceil(F.col("n") / (1 << bits)).alias("left"))
    subroots, inner = _runs_above(nodes, -(-largest >> bits), 0)
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "digest",
                           F.lit(n_trees).cast("long").alias("left"))
    _, outer = _runs_above(tops, n_trees, len(inner))

    def needed(tree: Column, place: Column, level: int, above: int) -> Column:
        """The run of siblings that holds the ancestor of ``place`` that many levels above, and where in it."""
        up = F.shiftright(place, FAN_BITS * above)
        return F.struct(tree.alias("tree"), F.lit(level).alias("level"), F.shiftright(up, FAN_BITS).alias("place"),
                        up.bitwiseAND((1 << FAN_BITS) - 1).cast("int").alias("at"))

    wanted = [needed(F.col("tree"), F.col("block"), i, i) for i in range(len(inner))]
    wanted += [needed(F.lit(-1).cast("long"), F.col("tree"), len(inner) + i, i) for i in range(len(outer))]
    top_level = len(inner)
    schema = "tree long, block long, level int, at int, siblings array<string>"
    exchanged = rows.sparkSession.createDataFrame([], schema)
    if wanted:
        needs = blocks.select(F.col("tree").alias("for_tree"), "block", F.inline(F.array(*wanted)))
        exchanged = needs.join(reduce(DataFrame.unionByName, inner + outer), ["tree", "level", "place"]).select(
            F.col("for_tree").alias("tree"), "block", "level", "at", "siblings")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = _reduced(block["leaf"].tolist(), min(block_levels, _height(int(block["n"].iloc[0]))))
        above = above.sort_values("level")
        around = [("".join(s[:at]), "".join(s[at + 1:])) for s, at in zip(above["siblings"], above["at"])]
        tail = "".join(before + after for before, after in around)
        root = subroot = levels[-1][0]
        for level, (before, after) in zip(above["level"], around):
            root = _hash([before, root, after])
            subroot = root if level < top_level else subroot
        proofs, folded, fan = [], [], 1 << FAN_BITS
        for place, digest in enumerate(block["claimed"]):
            siblings = []
            for level in levels[:-1]:
                start, at = place & -fan, place & (fan - 1)
                before, after = "".join(level[start:start + at]), "".join(level[start + at + 1:start + fan])
                siblings += before, after
                digest = _hash([before, digest, after])
                place >>= FAN_BITS
            for before, after in around:
                digest = _hash([before, digest, after])
            proofs.append("".join(siblings) + tail)
            folded.append(digest)
        return pd.DataFrame({"key": block["key"], "leaf": block["leaf"], "subroot": subroot, "root": root, "proof": proofs, "folded_root": folded})

    return placed.groupBy("tree", "block").cogroup(exchanged.groupBy("tree", "block")).applyInPandas(finish, f"key {key_type}, {PROOFS}")


def document_manifest(docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proofs of all documents, in trees by language, each checked against the copy in ``claimed_text``."""
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, claimed = (row_digest(*before, F.col(text)) for text in ("text", "claimed_text"))
    proofs = prove(docs, F.col("lang"), F.col("doc_id"), leaf, claimed, block_levels)
    return proofs.withColumnRenamed("key", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
