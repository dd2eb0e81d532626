"""Exact tiles and exact rounding against brute force."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lootaudit.functions.numeric import exact_ratio, exact_round_int
from lootaudit.functions.ranking import approx_ntile, exact_ntile


def _tiles(df, col="tile"):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


@pytest.mark.parametrize("k", [2, 4, 5, 10, 20])
@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_exact_ntile_equals_single_window_ntile(spark, k, partitions):
    rnd = random.Random(k * 100 + partitions)
    # Many ties (a third of the values are 0) and some NULLs.
    rows = [(i, None if rnd.random() < 0.1 else rnd.choice([0, 0, 0, 5, 7, 7, 100, 3])) for i in range(1, 158)]
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(partitions)
    got = _tiles(exact_ntile(df, k, [("v", True, True), ("id", False, False)], partitions=partitions + 1))
    w = Window.orderBy(F.col("v").desc_nulls_first(), F.col("id").asc())
    want = _tiles(df.withColumn("tile", F.ntile(k).over(w)))
    assert got == want


def test_tile_sizes_seven_into_five_and_three_into_five(spark):
    seven = spark.createDataFrame([(i, i) for i in range(7)], "id bigint, v bigint")
    sizes = sorted(exact_ntile(seven, 5, [("v", False, False), ("id", False, False)]).groupBy("tile").count().collect())
    assert [r["count"] for r in sizes] == [2, 2, 1, 1, 1]
    three = spark.createDataFrame([(i, i) for i in range(3)], "id bigint, v bigint")
    assert sorted(_tiles(exact_ntile(three, 5, [("v", False, False), ("id", False, False)])).values()) == [1, 2, 3]


def test_ties_split_by_lower_id_first(spark):
    df = spark.createDataFrame([(i, 10) for i in (9, 4, 7, 2)], "id bigint, v bigint")
    t = _tiles(exact_ntile(df, 2, [("v", True, True), ("id", False, False)], partitions=3))
    assert t == {2: 1, 4: 1, 7: 2, 9: 2}


def test_nulls_last_ascending(spark):
    df = spark.createDataFrame([(1, None), (2, 10), (3, 20), (4, 30)], "id bigint, v bigint")
    t = _tiles(exact_ntile(df, 4, [("v", False, False), ("id", False, False)]))
    assert t[1] == 4


def test_decimal_keys_and_large_counts(spark):
    rows = [(i, Decimal(i % 97)) for i in range(3829)]
    df = spark.createDataFrame(rows, "id bigint, v decimal(22,0)")
    t = exact_ntile(df, 10, [("v", True, True), ("id", False, False)], partitions=7)
    sizes = sorted(r["count"] for r in t.groupBy("tile").count().collect())
    assert sizes == [382] + [383] * 9


def test_approx_ntile_is_monotone_and_close(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = approx_ntile(df, 5, [("v", True, True), ("id", False, False)], partitions=100).collect()
    order = sorted(got, key=lambda r: (-r["v"], r["id"]))
    n = len(order)
    for pos, r in enumerate(order, start=1):
        t = r["tile"]
        assert (t - 1) * n / 5 - 0.01 * n < pos <= t * n / 5 + 0.01 * n
    for a, b in zip(order, order[1:]):
        assert a["tile"] <= b["tile"]


@pytest.mark.parametrize(
    "num,den,digits,scale,want",
    [
        (23, 80, 1, 100, 28.8),  # 28.75 rounds away from zero
        (1, 8, 2, 1, 0.13),  # 0.125
        (-1, 8, 2, 1, -0.13),
        (2, 3, 1, 100, 66.7),
        (1, 0, 1, 100, None),
        (0, 5, 1, 100, 0.0),
        (5, 2, 0, 1, 3.0),
    ],
)
def test_exact_ratio(spark, num, den, digits, scale, want):
    df = spark.createDataFrame([(num, den)], "a bigint, b bigint")
    got = df.select(exact_ratio(F.col("a"), F.col("b"), digits, scale).alias("r")).first()["r"]
    assert got == want


def test_exact_round_int_on_wide_decimals(spark):
    df = spark.createDataFrame([(Decimal("123456789012345678"), Decimal(4))], "a decimal(22,0), b decimal(22,0)")
    assert df.select(exact_round_int(F.col("a"), F.col("b")).alias("r")).first()["r"] == 30864197253086420
