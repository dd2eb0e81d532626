"""Connected components of a graph given as an edge table.

The edges are rewritten in rounds until every component is a star around its
smallest node.  One round connects each node's larger neighbours to its
smallest neighbour, then its smaller neighbours to the smallest of them.
Paths shrink to about half their length each round, so the number of rounds
follows the logarithm of the longest path, not the path itself.  A round is
two aggregations and two joins; no neighbour list is ever collected, and each
round's edges are cut from their lineage by a reliable ``checkpoint()``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.session import checkpoint_dir


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours now point at its smallest neighbour."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("_m"))
    joined = both.join(least, "node").where(F.col("other") > F.col("node"))
    return joined.select(F.col("other").alias("high"), F.least("node", "_m").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours now point at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("_m"))
    moved = edges.join(least, "high").where(F.col("low") > F.col("_m")).select(F.col("low").alias("high"), F.col("_m").alias("low"))
    return moved.union(least.select("high", F.col("_m").alias("low"))).distinct()


def connected_components(
    edges: DataFrame, first: str = "src", second: str = "dst", on_round: Callable[[int], None] | None = None
) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, its smallest reachable node.

    ``first`` and ``second`` name the two bigint end columns.  Edges with a
    null end are ignored; a node linked only to itself is its own component.
    ``on_round`` is told the number of each finished round.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    alone = ends.where("high = low").select(F.col("high").alias("node"), F.col("high").alias("component"))
    stars = ends.where("high <> low")
    state, rounds = None, 0
    while True:
        digest = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == state or digest[0] == 0:
            break
        state, rounds = digest, rounds + 1
        stars = _link_smaller(_link_larger(stars)).checkpoint()
        if on_round:
            on_round(rounds)
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return members.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
