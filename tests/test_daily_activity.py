"""The daily activity table is the same after any deliveries, and only changed days are rewritten."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from lootaudit.plans import daily_activity as da
from lootaudit.schemas import SCHEMAS
from lootaudit.sources.tables import read_tables
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import data_dir, duck_for


def _files(target):
    return {os.path.join(root, f) for root, _, names in os.walk(f"{target}/activity") for f in names if f.endswith(".parquet")}


def test_deliveries_in_parts_equal_one(spark):
    folder, target = data_dir("odd"), tempfile.mkdtemp(prefix="run-activity-")
    tables = read_tables(spark, folder, da.DATED_BY)
    for part in (2, 0, 1):
        own = {n: t.where(F.pmod(F.xxhash64(*t.columns), F.lit(3)) == part) for n, t in tables.items()}
        assert da.update_daily_activity(spark, own, target)
    got = spark_rows(da.read_daily_activity(spark, target))
    assert_same(got, duck_rows(duck_for(folder), da.DAILY_USER_ACTIVITY_SQL), what="daily activity")
    files = _files(target)
    assert da.update_daily_activity(spark, tables, target) == []
    assert _files(target) == files


def test_late_refunds_and_contradictions_change_only_their_days(spark):
    # Made-up purchases for the test.
    def payment(key, day, amount, refunded=False):
        time = dt.datetime(2025, 1, day, 12)
        return (key, 1, time, Decimal(amount), "p", None, "d", "card", refunded, time if refunded else None)

    target = tempfile.mkdtemp(prefix="run-activity-")

    def deliver(*rows):
        return da.update_daily_activity(spark, {"payments": spark.createDataFrame(rows, SCHEMAS["payments"])}, target)

    def sums():
        rows = da.read_daily_activity(spark, target).collect()
        return {r["activity_date"].day: (r["payment_count"], r["gross_amount"], r["refunded_amount"]) for r in rows}

    assert [d.day for d in deliver(payment(1, 1, 100), payment(2, 2, 200), payment(3, 3, 300))] == [1, 2, 3]
    assert [d.day for d in deliver(payment(1, 1, 100, refunded=True))] == [1]
    assert sums() == {1: (1, 100, 100), 2: (1, 200, 0), 3: (1, 300, 0)}
    # The key of the only purchase of day 2 comes again for another one on day 3.
    assert [d.day for d in deliver(payment(2, 3, 999))] == [2, 3]
    assert sums() == {1: (1, 100, 100), 3: (1, 300, 0)}
    assert deliver(payment(2, 2, 200)) == []
