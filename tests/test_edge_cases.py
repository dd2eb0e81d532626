"""Hand-sized cases whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from lootaudit.operators import features as ft
from lootaudit.schemas import SCHEMAS

D = dt.date
TS = dt.datetime


def _df(spark, table, rows):
    """Rows for one of the game tables, given as dicts of the columns that matter."""
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def _pay(i, user, amount, refunded=False, when=TS(2025, 1, 10, 12), **kw):
    return {"payment_id": i, "user_id": user, "amount": Decimal(amount), "is_refunded": refunded,
            "payment_time": when, **kw}


def test_volatility_skips_empty_months(spark):
    p = _df(spark, "payments", [_pay(1, 1, 100, when=TS(2025, 1, 5)), _pay(2, 1, 300, when=TS(2025, 3, 5))])
    assert ft.spend_volatility(p).first()["monthly_std"] == 141.4214


def test_week_four_window_ends_included(spark):
    users = _df(spark, "users", [{"user_id": u, "signup_date": D(2025, 1, 1)} for u in (1, 2, 3, 4, 5)] +
                [{"user_id": 6, "signup_date": None}])
    logins = _df(spark, "login_sessions", [
        {"session_id": u, "user_id": u, "login_date": D(2025, 1, 1) + dt.timedelta(days=d)}
        for u, d in ((1, 20), (2, 21), (3, 27), (4, 28), (6, 21))])
    got = {r["user_id"]: r["active_week4"] for r in ft.retention_flags(users, logins).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: False, 6: False}


def test_activity_span_is_a_span(spark):
    logins = _df(spark, "login_sessions", [
        {"session_id": 1, "user_id": 1, "login_date": D(2025, 1, 1)},
        {"session_id": 2, "user_id": 1, "login_date": D(2025, 1, 31)},
        {"session_id": 3, "user_id": 2, "login_date": D(2025, 1, 5)}])
    assert {r["user_id"]: r["active_days"] for r in ft.activity_span(logins).collect()} == {1: 30, 2: 0}


def test_device_flags_count_distinct_accounts(spark):
    links = [{"device_id": "five", "user_id": u} for u in range(1, 6)]
    links += [{"device_id": "six", "user_id": u} for u in range(10, 16)]
    links += [{"device_id": "solo", "user_id": 20}] * 6
    flags = {r["user_id"]: r["device_flag"] for r in ft.shared_device_flags(_df(spark, "device_accounts", links)).collect()}
    assert flags[1] == "normal" and flags[10] == "suspect" and flags[20] == "normal"


def test_spend_tiers_over_all_users_match_sql(spark):
    from tests.compare import assert_same, duck_rows, spark_rows
    from tests.conftest import data_dir, duck_for
    from lootaudit.sources.tables import read_tables

    folder = data_dir("odd")
    t = read_tables(spark, folder)
    got = spark_rows(ft.spend_tiers(t["payments"], 5, users=t["users"]))
    want = duck_rows(duck_for(folder), """
        WITH p AS (SELECT user_id, count(*) AS c, sum(amount) AS s FROM payments
                   WHERE user_id IS NOT NULL GROUP BY user_id),
        u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
        r AS (SELECT u.user_id, coalesce(p.c, 0) AS c,
                     CASE WHEN p.c IS NULL THEN 0 ELSE p.s END AS s FROM u LEFT JOIN p USING (user_id))
        SELECT user_id, c, CAST(s AS BIGINT), ntile(5) OVER (ORDER BY s DESC NULLS FIRST, user_id) FROM r""")
    assert_same(got, want, what="spend_tiers over users")
    zero = [r for r in got if r[1] == 0]
    assert zero and all(r[2] == 0 for r in zero)


def test_link_grain_flags_match_sql(spark):
    from tests.compare import assert_same, duck_rows, spark_rows
    from tests.conftest import data_dir, duck_for

    folder = data_dir("odd")
    links = spark.read.parquet(f"{folder}/device_accounts.parquet")
    got = spark_rows(ft.shared_device_flags(links, grain="link"))
    want = duck_rows(duck_for(folder), """
        WITH pairs AS (SELECT DISTINCT device_id, user_id FROM device_accounts
                       WHERE device_id IS NOT NULL AND user_id IS NOT NULL),
        dev AS (SELECT device_id, count(*) AS n FROM pairs GROUP BY device_id)
        SELECT device_id, user_id, CASE WHEN n >= 6 THEN 'suspect' ELSE 'normal' END
        FROM pairs JOIN dev USING (device_id)""")
    assert_same(got, want, what="link flags")
    per_user = {r["user_id"]: r["device_flag"] for r in ft.shared_device_flags(links).collect()}
    assert {r[1] for r in got if r[2] == "suspect"} == {u for u, f in per_user.items() if f == "suspect"}
