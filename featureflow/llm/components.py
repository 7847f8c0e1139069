"""Distributed union-find: connected components of a table of links.

Every round points each node's larger neighbours at its smallest one, then each node and its
smaller neighbours at their smallest (large-star and small-star). A component shrinks to a star
around its smallest node in a logarithmic number of rounds, no matter how long its chains are,
and no task ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureflow.llm.shared import kept


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("_low"))


def _star(links: DataFrame) -> DataFrame:
    """links (a > b). One large-star step, then one small-star step."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_low"))
    large = (
        both.join(low, "a").where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("_low").alias("b")).distinct()
    )
    nearer = large.join(_smallest(large), "a")
    return (
        nearer.select(F.when(F.col("b") == F.col("_low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                      F.col("_low").alias("b"))
        .where("a <> b").distinct()
    )


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"),
                    F.expr("sum(cast(xxhash64(b, a) as decimal(38,0)))")).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node of the component. Links may repeat, point either way or
    join a node to itself; those with a null end are ignored. Nodes without links to others are
    left out: they are components of their own.
    """
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    current = kept(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(high.alias("a"), low.alias("b")).distinct()
    )
    before, now = None, _state(current)
    while before != now and now[0]:
        current = kept(_star(current))
        before, now = now, _state(current)
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)
