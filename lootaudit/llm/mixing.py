"""Mix the sources of a corpus to target weights by repeating or thinning documents.

A source's target is its weight's share of all words, up to a limit of so many times
the words it has; what a limited source cannot take is shared among the others by
weight.  Target over size is the source's repetition rate: each document is taken
floor(rate) times, and once more with a chance equal to the fraction.  The draw comes
from a seeded hash of the document, so reruns take the same copies.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootaudit.functions.joins import broadcast_if_small
from lootaudit.functions.ranking import global_positions
from lootaudit.session import checkpoint_dir


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for a table of ``source`` and ``source_size``.

    Sources in order of their code points, null last, get the ``weights`` in turn.
    Targets add up to the sum of all sizes.
    """
    order = [F.col("source").isNull().asc(), F.col("source").asc()]
    ranked = global_positions(sizes, order)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.select(
        "source", "source_size", (F.col("source_size") * limit).alias("most"), cycle[F.pmod("position", F.lit(len(weights)))].alias("weight")
    ).checkpoint()
    # Each pass limits the sources that the present share per weight would lift above
    # their limit; the share of the others can only grow, so no source is freed again.
    share, limited = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * share
        total, taken, weight, count = weighted.agg(
            F.sum("source_size"), F.sum(F.when(over, F.col("most"))), F.sum(F.when(~over, F.col("weight"))), F.count_if(over)
        ).first()
        if count == limited or not weight:
            break
        limited, share = count, ((total or 0) - (taken or 0)) / weight
    target = F.least(F.col("most").cast("double"), F.col("weight") * share)
    return weighted.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), limit: int = 3, seed: int = 17) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document, 0 to ``limit``.  Documents
    without a source form a source of their own.  Documents without words have size 0
    and follow their source's rate; a source without any words takes none.  Repeated
    rows are taken equally often.  Columns with those four names are replaced.
    """
    checkpoint_dir(documents.sparkSession)
    names = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    sized = documents.select(*names, word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A corpus has few sources as a rule; sent to every task, they spare a shuffle of all texts.
    targets = broadcast_if_small(source_targets(sizes, weights, limit).withColumnRenamed("source", "_mix_source"))
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_mix_source")), "left").drop("_mix_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return joined.withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))


def take_copies(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, without the mixing columns."""
    copy = F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("_copy")
    return mixed.select("*", copy).drop("_copy", "size", "source_size", "target", "copies")
