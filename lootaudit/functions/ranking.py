"""Global equal-count tiles (``NTILE``) without a single-partition window.

``ntile(k).over(Window.orderBy(...))`` sends every row to one task.  Reports
here rank every payer or every user, so :func:`exact_ntile` computes the same
tiles with the work spread over many tasks:

1. Normalise the sort order to ascending key columns, with NULL placement
   turned into a leading 0/1 component.  The order must end in a unique key
   (``user_id``) so that ties are split and every row has one position.
2. Range-partition on the keys, sort within partitions and write the result
   with a reliable ``checkpoint()``.  From then on the partition of a row is
   fixed: a lost executor re-reads the checkpoint instead of re-sampling the
   range bounds, so positions never change between evaluations.
3. Count rows per partition and take a running total over that small table.
4. Position = partition offset + the row's index inside its sorted partition
   (from ``monotonically_increasing_id``; no window, no further shuffle).
5. Turn positions into tiles with NTILE's rule: the first ``n mod k`` tiles
   hold one row more.

:func:`approx_ntile` skips the sort and gives each range partition the tile
of its middle position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootaudit.session import checkpoint_dir

# (column, descending, nulls_first)
OrderSpec = tuple[str, bool, bool]


def _key_columns(order: Sequence[OrderSpec]) -> list[tuple[str, Column]]:
    """Ascending key components equivalent to ``order`` (numeric columns)."""
    out = []
    for i, (name, desc, nulls_first) in enumerate(order):
        c = F.col(name)
        null_rank = F.when(c.isNull(), F.lit(0 if nulls_first else 1)).otherwise(
            F.lit(1 if nulls_first else 0)
        )
        value = F.when(c.isNull(), F.lit(0)).otherwise(-c if desc else c)
        out.append((f"_rk{i}n", null_rank))
        out.append((f"_rk{i}v", value))
    return out


def _floor_div(x: Column, y: Column) -> Column:
    return F.floor(x.cast("double") / y.cast("double")).cast("bigint")


def ntile_of_position(position: Column, n: Column, k: int) -> Column:
    """NTILE(k) of a 1-based position among ``n`` rows."""
    kk = F.lit(k).cast("bigint")
    q = _floor_div(n, kk)
    m = n - q * kk
    big = m * (q + 1)
    return F.when(position <= big, _floor_div(position - 1, q + 1) + 1).otherwise(
        m + _floor_div(position - big - 1, q) + 1
    )


def _ranged(df: DataFrame, order: Sequence[OrderSpec], partitions: int | None, sort: bool):
    """Keys added, range-partitioned (and sorted), checkpointed; with _pid."""
    checkpoint_dir(df.sparkSession)
    spec = _key_columns(order)
    keys = [n for n, _ in spec]
    keyed = df.select("*", *[c.alias(n) for n, c in spec])
    cols = [F.col(k) for k in keys]
    ranged = keyed.repartitionByRange(partitions, *cols) if partitions else keyed.repartitionByRange(*cols)
    if sort:
        ranged = ranged.sortWithinPartitions(*cols)
    ranged = ranged.checkpoint()
    return ranged.withColumn("_pid", F.spark_partition_id()), keys


def _offsets(ranged: DataFrame) -> DataFrame:
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "_pid",
        "_cnt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("bigint").alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).cast("bigint").alias("_n"),
    )


def exact_ntile(
    df: DataFrame,
    k: int,
    order: Sequence[OrderSpec],
    tile_col: str = "tile",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``tile_col`` = NTILE(k) over ``order``, computed exactly.

    ``order`` lists ``(column, descending, nulls_first)`` over numeric
    columns and must end in a unique key.  The result equals
    ``ntile(k)`` over the same order whatever the partitioning.
    ``partitions`` defaults to the session's shuffle partitions.
    """
    ranged, keys = _ranged(df, order, partitions, sort=True)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    offsets = F.broadcast(_offsets(ranged).select("_pid", "_off", "_n"))
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    position = F.col("_off") + index + 1
    out = ranged.join(offsets, "_pid").withColumn(
        tile_col, ntile_of_position(position, F.col("_n"), k).cast("bigint")
    )
    return out.drop("_pid", "_mid", "_off", "_n", *keys)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` plus ``name``: each row's 0-based place in the global ``order``.

    ``order`` may sort any comparable columns and should end in a unique key.
    No task sorts more than one range of the rows.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    placed = ranged.join(F.broadcast(_offsets(ranged).select("_pid", "_off")), "_pid")
    return placed.withColumn(name, F.col("_off") + index).drop("_pid", "_mid", "_off")


def in_ranges(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` plus ``name``: the number of the range of ``order`` that a row falls into.

    Ranges follow each other in ``order`` and are about equal in size, however many rows
    one key has.  They are fixed by a checkpoint, so a lost executor does not move rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).checkpoint().withColumn(name, F.spark_partition_id())


def approx_ntile(
    df: DataFrame,
    k: int,
    order: Sequence[OrderSpec],
    tile_col: str = "tile",
    partitions: int = 256,
) -> DataFrame:
    """Tiles from approximate boundaries: no per-row sort or window.

    Rows are range-partitioned into ``partitions`` ordered ranges whose sizes
    are counted exactly; each range gets the tile of its middle position, so
    a row's tile is off by at most half a range and higher keys never get a
    larger tile number.
    """
    ranged, keys = _ranged(df, order, partitions, sort=False)
    offsets = _offsets(ranged)
    middle = F.col("_off") + F.floor((F.col("_cnt") + 1) / 2).cast("bigint")
    tiles = offsets.select("_pid", ntile_of_position(middle, F.col("_n"), k).cast("bigint").alias(tile_col))
    return ranged.join(F.broadcast(tiles), "_pid").drop("_pid", *keys)


def share_of_total(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Add the grand total of ``column`` beside each row of a small grouped result."""
    return df.withColumn(alias, F.sum(column).over(Window.partitionBy()))
