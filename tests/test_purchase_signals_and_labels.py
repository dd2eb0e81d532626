"""What is known at a purchase, early luck, reconciled sources and repaired labels, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.operators import luck as lk
from lootaudit.operators import payment_rules as pr
from lootaudit.plans import label_repair as lr
from lootaudit.plans import reconciliation as rc
from lootaudit.schemas import SCHEMAS
from lootaudit.sources.tables import read_tables
from tests.conftest import data_dir


def _at(day, hour=12, minute=0):
    return dt.datetime(2025, 1, day, hour, minute)


def _payment(key, user, time, amount, refunded=False, refund_time=None):
    return (key, user, time, amount, "p", V.PRODUCT_RANDOM, f"d{user}", "card", refunded, refund_time)


def _payments(spark, rows):
    return spark.createDataFrame([(*r[:3], Decimal(r[3]), *r[4:]) for r in rows], SCHEMAS["payments"])


def test_spend_milestones_within_and_across_days(spark):
    rows = [
        _payment(1, 1, _at(1, 9), 4_000),
        _payment(2, 1, _at(1, 10), 4_000),
        # Two purchases at one moment are spent together.
        _payment(3, 1, _at(2, 8), 1_000),
        _payment(4, 1, _at(2, 8), 1_000),
        _payment(5, 1, _at(2, 9), 500_000),
        _payment(6, 2, _at(3), 5),
    ]
    got = {r["user_id"]: r for r in lk.spend_milestones(_payments(spark, rows), (1, 10_000, 100_000, 1_000_000)).collect()}
    assert tuple(got[1])[1:] == (_at(1, 9), _at(2, 8), _at(2, 9), None)
    assert tuple(got[2])[1:] == (_at(3), None, None, None)


def test_first_ten_pull_needs_ten_rows_and_a_fresh_run(spark):
    def pull(first, user, time, size=10, pity=1, legend=None):
        return [(first + i, user, 7, time, V.GRADE_LEGENDARY if i == legend else "일반", pity + i) for i in range(size)]

    rows = (
        pull(100, 1, _at(1), size=9)
        + pull(200, 1, _at(2), pity=5, legend=3)
        + pull(300, 1, _at(3), legend=4)
        + pull(400, 1, _at(4))
        + pull(500, 2, _at(5))
        + pull(500, 2, _at(5))  # repeated rows count once
    )
    got = lk.first_ten_pulls(spark.createDataFrame(rows, SCHEMAS["gacha_results"])).collect()
    assert {(r["user_id"], r["gacha_time"], r["got_legendary"]) for r in got} == {(1, _at(3), True), (2, _at(5), False)}


def test_signals_use_only_what_was_known(spark):
    links = [("ring", u, dt.date(2025, 1, u)) for u in range(1, 7)] + [("own", 9, None)]
    rows = [
        _payment(1, 1, _at(6, 3), 100),  # the sixth link is made that day: not yet known
        _payment(2, 1, _at(7, 3), 100, True, _at(8)),
        _payment(3, 1, _at(8, 12), 100),  # at the very moment of the refund
        _payment(4, 1, _at(8, 12, 1), 100),
        # Refunded before it was paid, as dirty rows say: does not count against itself.
        _payment(5, 9, _at(9, 6), 100, True, _at(1)),
        _payment(6, 9, _at(9, 7), 100),
    ]
    signals = pr.with_known_signals(_payments(spark, rows), spark.createDataFrame(links, SCHEMAS["device_accounts"]))
    got = {r["payment_id"]: tuple(r[x] for x in pr.RULES) for r in signals.collect()}
    assert got == {
        1: (False, True, False, False),
        2: (True, True, True, False),
        3: (True, False, False, False),
        4: (True, False, False, True),
        5: (False, False, False, False),
        6: (False, False, False, True),
    }


def test_backtest_of_an_empty_table_has_every_rule(spark):
    payments, links = _payments(spark, []), spark.createDataFrame([], SCHEMAS["device_accounts"])
    got = pr.monitoring_rule_backtest(payments, links).collect()
    assert [tuple(r) for r in got] == [(rule, 0, 0, 0, None) for rule in pr.RULES]


def _area(rows):
    """Area under the ROC curve, ties counting half."""
    ranks, rows = {}, sorted(rows)
    for place, (score, _) in enumerate(rows, 1):
        ranks.setdefault(score, []).append(place)
    hits = [sum(ranks[s]) / len(ranks[s]) for s, refunded in rows if refunded]
    return (sum(hits) - len(hits) * (len(hits) + 1) / 2) / (len(hits) * (len(rows) - len(hits)))


def test_reconciliation_stores_both_values(spark):
    folder, target = data_dir("odd"), tempfile.mkdtemp(prefix="run-reconcile-")
    t = read_tables(spark, folder)
    paid = spark.read.parquet(f"{folder}/draw_purchases.parquet")
    compared = rc.compare_sources(t["users"], t["payments"], t["gacha_results"], paid, t["onboarding_events"], t["device_accounts"])
    counts = {r["check_name"]: r["differing_count"] for r in rc.reconcile_sources(spark, compared, target).collect()}
    stored = spark.read.parquet(f"{target}/differing")
    assert {c: stored.where(F.col("check_name") == c).count() for c in rc.CHECKS} == counts
    assert stored.where("left_value IS NULL OR right_value IS NULL").count() == 0


@pytest.mark.parametrize(
    ("column", "value", "label"),
    [
        (("users", "platform"), " iOS　", "ios"),
        (("users", "platform"), "i os", None),
        (("users", "platform"), "\u001cios", None),  # a separator, but no white space
        (("users", "country"), "kr ", "KR"),
        (("users", "country"), "KOR", None),
        (("payments", "product_type"), unicodedata.normalize("NFD", V.PRODUCT_FIXED), V.PRODUCT_FIXED),
        (("payments", "product_type"), "Random", V.PRODUCT_RANDOM),
        (("payments", "product_type"), "legendary", None),
        (("gacha_results", "item_grade"), "LEGENDARY ", V.GRADE_LEGENDARY),
        (("onboarding_events", "event_type"), "tutorial_complete", V.EVENT_TUTORIAL),
        (("onboarding_events", "event_type"), "", None),
    ],
)
def test_label_for(column, value, label):
    assert lr.label_for(value, *lr.LABELS[column]) == label


def test_repaired_tables_keep_everything_else(spark):
    tables = read_tables(spark, data_dir("odd"))
    target = tempfile.mkdtemp(prefix="run-labels-")
    report = lr.repair_category_labels(spark, tables, os.path.join(target, "once"))
    repaired = {**tables, **{t: spark.read.parquet(f"{target}/once/{t}.parquet") for t, _ in lr.LABELS}}
    assert report.where("label <> raw_value").count() > 0
    for table in {t for t, _ in lr.LABELS}:
        others = [c for c in tables[table].columns if (table, c) not in lr.LABELS]
        before, after = tables[table].select(*others), repaired[table].select(*others)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    # What the report says of a value is what the stored tables hold.
    for table, column in lr.LABELS:
        mine = report.where((F.col("table_name") == table) & (F.col("column_name") == column))
        want = {r[0]: r[1] for r in mine.groupBy(F.coalesce("label", "raw_value")).agg(F.sum("row_count")).collect()}
        held = repaired[table].where(F.col(column).isNotNull()).groupBy(column).count().collect()
        assert {r[0]: r[1] for r in held} == want
    again = lr.repair_category_labels(spark, repaired, os.path.join(target, "twice"))
    assert again.where("label <> raw_value").count() == 0
