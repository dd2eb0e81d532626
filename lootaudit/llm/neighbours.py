"""Approximate nearest neighbours with a permutation index.

A few hundred sampled vectors serve as pivots.  A vector is described by its nearest
pivots in order, and each pivot's inverted file lists the vectors it is near to with
its place in their order.  Vectors whose lists agree with a query's have a small
footrule distance (the sum of differences in place); the best of them are reranked by
their true distance.

The index is built in blocks of vectors, each with its own inverted files, and every
block of queries meets every block of the index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
#: Nearest pivots that describe a vector.
PREFIX = 64
#: Vectors of an index block, and queries that meet it at once.
INDEX_BLOCK = 25_000
QUERY_BLOCK = 1_000
#: Reranked part of a block, and at least so many vectors of it.
RERANKED = 0.15
RERANKED_LEAST = 1_000


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The ``prefix`` nearest pivots of each vector, nearest first."""
    distances = (pivots * pivots).sum(1)[None] - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :prefix]


class InvertedFiles:
    """For each pivot, the vectors that it is near to and its place in their order."""

    def __init__(self, orders: np.ndarray, pivots: int):
        rows, self.prefix = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self._vector, self._place = by_pivot // self.prefix, (by_pivot % self.prefix).astype(np.int32)
        self._ends = np.concatenate([[0], np.cumsum(np.bincount(orders.ravel(), minlength=pivots))])
        self._rows = rows
        self._total = self.prefix * (self.prefix + 1) // 2

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of each vector from a query's pivot order; absent pivots count as placed last."""
        out = np.full(self._rows, 2 * self._total, np.int32)
        for place, pivot in enumerate(order.tolist()):
            own = slice(self._ends[pivot], self._ends[pivot + 1])
            there = self._place[own]
            # Both sides were counted as absent before: take that back and add the true difference.
            out[self._vector[own]] += np.abs(there - place) - (self.prefix - there) - (self.prefix - place)
        return out


def _search(pivots: np.ndarray, k: int):
    def search(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("vec_id"))
        asks = np.asarray(table.column("asks"))
        vectors = np.asarray(table.column("vector").combine_chunks().flatten()).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        own = order[~asks[order]]
        found = []
        if len(own) and asks.any():
            index, names = vectors[own], ids[own]
            files = InvertedFiles(pivot_orders(index, pivots, PREFIX), len(pivots))
            reranked = max(RERANKED_LEAST, int(RERANKED * len(own)))
            queries = np.flatnonzero(asks)
            for q, places in zip(queries, pivot_orders(vectors[queries], pivots, PREFIX), strict=True):
                # Stable, so of equal vectors those with smaller ids come first.
                near = np.argsort(files.footrule(places), kind="stable")[: reranked + 1]
                near = near[names[near] != ids[q]]
                distance = np.sqrt(((index[near] - vectors[q]) ** 2).sum(1))
                best = np.lexsort((names[near], distance))[:k]
                found += [(ids[q], names[near[b]], distance[b]) for b in best]
        query, vec, score = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    return search


def _own_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))


def _all_blocks(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))


def nearest_neighbours(vectors: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller vec_id.  A query with fewer
    than ``k`` candidates gets them all.

    Rows without a vec_id take no part, nor do vectors that are null or all zero, hold
    null or non-finite values, or have another length than most.  Of rows that repeat a
    vec_id, the least vector counts.  Other columns are not used beyond ``asks``.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), asks.alias("asks"))
        .where("vec_id IS NOT NULL AND vector IS NOT NULL")
        .where(sound & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"), F.max(F.coalesce("asks", F.lit(False))).alias("asks"))
    )
    lengths = rows.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("asking"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == usual["n"])
    # A sample of fixed size: four times the pivots, so that repeated vectors leave enough.
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * PIVOTS).select("vector").collect()
    pivots = np.array(list(dict.fromkeys(tuple(r["vector"]) for r in sample))[:PIVOTS])

    index_blocks = usual["rows"] // INDEX_BLOCK + 1
    query_blocks = usual["asking"] // QUERY_BLOCK + 1
    index = rows.select("vec_id", "vector", F.lit(False).alias("asks"), _own_block(index_blocks).alias("i"), _all_blocks(query_blocks).alias("q"))
    queries = rows.where("asks").select("vec_id", "vector", "asks", _all_blocks(index_blocks).alias("i"), _own_block(query_blocks).alias("q"))
    found = index.unionByName(queries).groupBy("i", "q").applyInArrow(_search(pivots, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
