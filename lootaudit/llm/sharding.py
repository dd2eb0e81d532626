"""Deal a corpus into shards of equal row counts in a uniformly random order.

How many rows each input group sends to each shard is drawn first, from the exact
distribution that a uniform shuffle has (multivariate hypergeometric).  Groups then
permute their rows and cut them by those counts, the shards exchange them, and each
shard permutes what it received.  Shard sizes are exact, and no task handles more
than one group or one slice of a shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootaudit.session import checkpoint_dir

#: Input partitions are folded into at most this many groups, which bounds the matrix on the driver.
GROUPS = 4_096
#: Rows that one task puts in order within a shard.
SLICE_ROWS = 1_000_000


def draw_good(rng: np.random.Generator, good: int, total: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without return from ``total``, are among the ``good`` ones.

    Samples the hypergeometric distribution by inversion around its mode; what lies
    more than 14 standard deviations away (below 1e-40) is left out, so sizes
    beyond NumPy's own limit of 10**9 work too.
    """
    low, high = max(0, draws - (total - good)), min(good, draws)
    if low >= high:
        return high
    mode = min(max((draws + 1) * (good + 1) // (total + 2), low), high)
    share = good / total
    spread = int(14 * (draws * share * (1 - share)) ** 0.5) + 20
    k = np.arange(max(low, mode - spread), min(high, mode + spread), dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (total - good - draws + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[0]) + int(np.searchsorted(weight, rng.random() * weight[-1], "right"))


def communication_matrix(groups: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each group sends to each shard; shard totals differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(groups)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(groups), shards), np.int64)
    for g, rows in enumerate(groups):
        left = sum(free)
        for s in range(shards):
            out[g, s] = draw_good(rng, free[s], left, rows)
            left -= free[s]
            rows -= out[g, s]
            free[s] -= out[g, s]
    return out


def shuffle_into_shards(documents: DataFrame, shards: int = 40, seed: int = 29) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0) of every row.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record; a null text counts
    as empty.  Repeated rows and rows without a doc_id each get a slot of their own.
    An empty table gives no rows.  With fewer rows than shards, some shards are empty.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()  # from here on a row's partition and position are fixed
    rows = slim.select("*", F.monotonically_increasing_id().alias("_row"), F.pmod(F.spark_partition_id(), F.lit(GROUPS)).alias("_group"))
    counted = sorted(tuple(r) for r in rows.groupBy("_group").count().collect())
    matrix = communication_matrix([n for _, n in counted], shards, seed)
    ends = [(g, ends) for (g, _), ends in zip(counted, np.cumsum(matrix, axis=1).tolist(), strict=True)]
    plan = spark.createDataFrame(ends, "_group int, _ends array<bigint>")

    permuted = Window.partitionBy("_group").orderBy(F.xxhash64(F.lit(seed), "_row"), "_row")
    dealt = rows.withColumn("_at", F.row_number().over(permuted)).join(F.broadcast(plan), "_group")
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_at"))))

    slices = sum(n for _, n in counted) // shards // SLICE_ROWS + 1
    again = F.xxhash64(F.lit(seed + 1), "_row")
    dealt = dealt.select("doc_id", "size", "text_crc32", "shard", "_row", again.alias("_order"), F.pmod(again, F.lit(slices)).alias("_slice"))
    dealt = dealt.checkpoint()
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "_slice").count().select(
        "shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("_order", "_row"))
    placed = dealt.withColumn("_place", place).join(offsets, ["shard", "_slice"])
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("_offset") + F.col("_place") - 1).cast("bigint").alias("slot"))
