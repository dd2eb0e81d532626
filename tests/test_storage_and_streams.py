"""Stored tables read back exactly; streams equal the same work done in batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lootaudit.functions.timeparts import hour_start, wall_clock_hour
from lootaudit.operators.features import shared_device_flags
from lootaudit.schemas import SCHEMAS
from lootaudit.sources.tables import read_tables
from lootaudit.streaming import payment_streams as ps
from tests.conftest import data_dir


def _same_multiset(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def feed(spark):
    """The payments of the odd tables as six files, in row order."""
    folder = tempfile.mkdtemp(prefix="run-feed-")
    pay = spark.read.parquet(f"{data_dir('odd')}/payments.parquet")
    n = pay.count()
    indexed = pay.withColumn("_i", F.monotonically_increasing_id()).persist()
    ids = sorted(r[0] for r in indexed.select("_i").collect())
    for part in range(6):
        lo, hi = ids[part * n // 6], ids[min(n - 1, (part + 1) * n // 6 - 1)]
        chunk = indexed.where(F.col("_i").between(lo, hi)).drop("_i")
        chunk.coalesce(1).write.parquet(f"{folder}/part{part}")
    flat = tempfile.mkdtemp(prefix="run-feedflat-")
    for part in range(6):
        (f,) = [x for x in os.listdir(f"{folder}/part{part}") if x.endswith(".parquet")]
        os.link(f"{folder}/part{part}/{f}", f"{flat}/{part:02d}.parquet")
    return flat


def test_ingest_stores_each_distinct_row_once(spark, feed):
    target = tempfile.mkdtemp(prefix="run-ingest-")
    got = ps.payment_stream_ingest(spark, feed, target)
    want = spark.read.parquet(feed).distinct()
    assert _same_multiset(got, want)
    assert _same_multiset(ps.payment_stream_ingest(spark, feed, target), want)


def test_stream_resumes_after_a_stop(spark, feed):
    partial = tempfile.mkdtemp(prefix="run-partial-")
    files = sorted(os.listdir(feed))
    for f in files[:2]:
        os.link(f"{feed}/{f}", f"{partial}/{f}")
    target = tempfile.mkdtemp(prefix="run-resume-")
    ps.hourly_revenue_stream(spark, partial, target)
    for f in files[2:]:
        os.link(f"{feed}/{f}", f"{partial}/{f}")
    got = ps.hourly_revenue_stream(spark, partial, target)
    rows = spark.read.parquet(feed).distinct().where(F.col("payment_time").isNotNull())
    want = rows.groupBy(hour_start("payment_time").alias("window_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
        F.sum("amount").cast("bigint").alias("gross_amount"),
        F.sum(F.when(F.col("is_refunded"), F.col("amount"))).cast("bigint").alias("refunded_amount"),
    )
    assert _same_multiset(got, want)


def test_night_monitor_equals_batch(spark, feed, tables):
    target = tempfile.mkdtemp(prefix="run-night-")
    got = ps.night_payment_monitor(spark, feed, tables["device_accounts"], target)
    suspects = shared_device_flags(tables["device_accounts"]).where("device_flag = 'suspect'").select("user_id")
    rows = (
        spark.read.parquet(feed)
        .where(F.col("user_id").isNotNull() & F.col("payment_time").isNotNull()
               & wall_clock_hour("payment_time").between(2, 5))
        .join(suspects, "user_id", "left_semi")
        .distinct()
    )
    want = rows.groupBy(hour_start("payment_time").alias("window_start"), "user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"), F.sum("amount").cast("bigint").alias("amount"))
    assert got.count() > 0
    assert _same_multiset(got, want.select(*got.columns))


def _payment_file(spark, folder, name, rows):
    """Made-up payments (payment_id, user_id, time, amount) as one more file of a feed."""
    table = spark.createDataFrame(rows, "payment_id bigint, user_id bigint, t string, amount bigint").select(
        "payment_id", "user_id", F.col("t").cast("timestamp_ntz").alias("payment_time"), F.col("amount").cast("decimal(12,0)").alias("amount"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["payments"].fields[4:]],
    )
    part = tempfile.mkdtemp(prefix="run-part-")
    table.coalesce(1).write.mode("overwrite").parquet(part)
    (f,) = [x for x in os.listdir(part) if x.endswith(".parquet")]
    os.link(f"{part}/{f}", f"{folder}/{name}.parquet")


def test_night_windows_close_while_the_feed_goes_on(spark):
    folder, target = tempfile.mkdtemp(prefix="run-nights-"), tempfile.mkdtemp(prefix="run-closing-")
    links = spark.createDataFrame([("d", u) for u in range(1, 7)], "device_id string, user_id bigint")
    night = (1, 1, "2025-02-01 02:10:00", 100)
    _payment_file(spark, folder, "a", [night, (2, 2, "2025-02-02 02:59:59", 7), (3, 1, "2025-02-01 12:00:00", 1), (4, 9, "2025-02-01 03:00:00", 1)])
    _payment_file(spark, folder, "b", [(5, 9, "2025-02-02 03:30:00", 1), (6, 1, "2031-02-01 12:00:00", 1)])

    def windows():
        ps.night_payment_monitor(spark, folder, links, target)
        return {(str(r["window_start"]), r["user_id"]): (r["payment_count"], r["amount"], r["closed"]) for r in ps.night_windows(spark, f"{target}/run=0").collect()}

    first, second = ("2025-02-01 02:00:00", 1), ("2025-02-02 02:00:00", 2)
    # The feed has come to half past three, so only the first night is over; a wrong date closes nothing.
    assert windows() == {first: (1, 100, True), second: (1, 7, False)}
    _payment_file(spark, folder, "c", [night, (7, 1, "2025-02-01 02:40:00", None), (8, 1, "2025-02-01 02:50:00", 20), (9, 9, "2025-02-02 04:00:00", 1)])
    assert windows() == {first: (3, 120, True), second: (1, 7, True)}


def test_an_interrupted_batch_is_done_again(spark, feed, tables, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-broken-")
    links = tables["device_accounts"]
    whole = ps.night_payment_monitor(spark, feed, links, tempfile.mkdtemp(prefix="run-whole-"))

    def breaking_writer(folder):
        def write(batch, number):
            batch.write.mode("overwrite").parquet(f"{folder}/updates/batch={number}")
            if number == 1:
                raise OSError("the executor is gone")

        return write

    with monkeypatch.context() as m:
        m.setattr(ps, "_upsert_writer", breaking_writer)
        with pytest.raises(StreamingQueryException):
            ps.night_payment_monitor(spark, feed, links, target, files_per_trigger=2)
    assert _same_multiset(ps.night_payment_monitor(spark, feed, links, target, files_per_trigger=2), whole)


def test_stream_quality_counts_equal_counts_at_rest(spark, feed, tables):
    target = tempfile.mkdtemp(prefix="run-quality-")
    got = {r["check_name"]: (r["violation_count"], r["rows_seen"])
           for r in ps.stream_quality_counts(spark, feed, tables["users"], target).collect()}
    pay = spark.read.parquet(feed)
    n = pay.count()
    known = tables["users"].select("user_id").distinct()
    assert got["orphan_rows"] == (pay.join(known, "user_id", "left_anti").count(), n)
    assert got["invalid_amount"][0] == pay.where("amount <= 0").count()
    assert got["null_amount"][0] == pay.where("amount IS NULL").count()
    assert got["refund_missing_time"][0] == pay.where("is_refunded AND refund_time IS NULL").count()


def test_full_audit_stores_every_report_in_order(spark):
    from lootaudit.plans import audit, jobs

    folder = data_dir("odd")
    target = tempfile.mkdtemp(prefix="run-audit-")
    steps = audit.full_audit_run(spark, folder, target).orderBy("step").collect()
    assert [r["report_name"] for r in steps] == [audit.LOADING, *[name for name, _ in audit.AUDIT_ORDER]]
    assert [r["step"] for r in steps] == list(range(1, len(audit.AUDIT_ORDER) + 2))
    by_name = {r["report_name"]: r for r in steps}
    for name, job in [("net_revenue", jobs.run_net_revenue), ("refund_latency", jobs.run_refund_latency),
                      ("cluster_net_revenue", jobs.run_cluster_net_revenue),
                      ("drop_rate_by_banner", jobs.run_drop_rate_by_banner)]:
        stored = spark.read.parquet(by_name[name]["path"])
        direct = job(spark, folder)
        assert by_name[name]["row_count"] == stored.count()
        assert _same_multiset(stored, direct)
