"""Connected components in few rounds; feeds that are one file, a folder, or rewritten."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from pyspark.sql import functions as F

from lootaudit.functions.components import connected_components
from lootaudit.plans import jobs
from lootaudit.schemas import SCHEMAS
from lootaudit.sources.tables import read_csv_table
from lootaudit.streaming import payment_streams as ps


def test_long_chain_takes_few_rounds(spark):
    ids = list(range(4_096))
    random.Random(2).shuffle(ids)
    rounds = []
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (9_000, 9_001), (9_002, 9_002), (None, 1)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges, on_round=rounds.append).collect()}
    assert got == dict.fromkeys(range(4_096), 0) | {9_000: 9_000, 9_001: 9_000, 9_002: 9_002}
    assert len(rounds) < 20


def _payments(spark, first, n):
    day = dt.datetime(2025, 3, 1)
    rows = [(i, 1, day + dt.timedelta(hours=i), 100, "p", "", "d", "m", False, None) for i in range(first, first + n)]
    return spark.createDataFrame(rows, "a bigint, b bigint, c timestamp_ntz, d int, e string, f string, g string, h string, i boolean, j timestamp_ntz").select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip("abcdefghij", SCHEMAS["payments"].fields)]
    )


def test_feed_of_one_file_or_many_parts(spark):
    folder = tempfile.mkdtemp(prefix="run-feed-")
    source = f"{folder}/payments.parquet"
    _payments(spark, 0, 40).repartition(4).write.parquet(source)
    assert jobs.run_payment_stream_ingest(spark, folder).count() == 40
    assert jobs.run_hourly_revenue_stream(spark, folder).agg(F.sum("payment_count")).first()[0] == 40
    _payments(spark, 40, 5).write.mode("append").parquet(source)
    assert jobs.run_payment_stream_ingest(spark, folder).count() == 45
    one = next(f for f in spark.read.parquet(source).inputFiles())
    target = tempfile.mkdtemp(prefix="run-single-")
    assert ps.payment_stream_ingest(spark, one, target).count() == spark.read.parquet(one).count()


def test_rewritten_feed_starts_afresh(spark):
    source, target = (tempfile.mkdtemp(prefix=f"run-{n}-") for n in ("rewritten", "target"))
    _payments(spark, 0, 10).write.mode("overwrite").parquet(source)
    assert ps.payment_stream_ingest(spark, source, target).count() == 10
    _payments(spark, 100, 7).write.mode("overwrite").parquet(source)
    got = ps.payment_stream_ingest(spark, source, target)
    assert sorted(r["payment_id"] for r in got.collect()) == list(range(100, 107))


def test_csv_quotes_backslashes_and_line_breaks_survive(spark):
    # Made-up cells that a naive CSV reader would damage.
    path = tempfile.mkdtemp(prefix="run-csv-") + "/users.csv"
    with open(path, "w", encoding="utf-8") as out:
        out.write('user_id,signup_date,country,platform\n1,2025-01-02,"a ""b"" c","x\ny"\n2,,"back\\",ios\n')
    got = sorted(tuple(r) for r in read_csv_table(spark, path, "users").collect())
    assert got == [(1, dt.date(2025, 1, 2), 'a "b" c', "x\ny"), (2, None, "back\\", "ios")]


def test_csv_typed_cells_are_strict_and_an_absent_refund_flag_is_false(spark):
    # Made-up exports: one without the refund column, others with cells that only look like values.
    folder = tempfile.mkdtemp(prefix="run-csv-")

    def read(name, text):
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
        return [tuple(r) for r in read_csv_table(spark, f"{folder}/{name}.csv", "payments" if "pay" in name else "users").collect()]

    header = "payment_id,user_id,payment_time,amount,product_id,product_type,device_id,payment_method"
    (row,) = read("pay_old", header + ",refund_time\n1,2,2025-01-02 03:04:05,10,p,t,d,m,\n")
    assert row[8] is False and row[9] is None
    assert read("pay_new", header + ",is_refunded,refund_time\n1,2,2025-01-02 03:04:05,10,p,t,d,m,,\n")[0][8] is None
    for name, cells in {"u1": '"",2025-01-02', "u2": "1,2025", "u3": "x,2025-01-02"}.items():
        with pytest.raises(Exception):
            read(name, f"user_id,signup_date,country,platform\n{cells},KR,ios\n")
