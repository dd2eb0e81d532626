"""Account clusters against union-find; sketches against exact counts."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from lootaudit.plans import jobs
from tests.conftest import data_dir


def _union_find_clusters(links: pd.DataFrame) -> dict:
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = links.dropna(subset=["device_id", "user_id"])
    for d, u in zip(links.device_id, links.user_id):
        a, b = find(("d", d)), find(("u", int(u)))
        if a != b:
            parent[a] = b
    members: dict = {}
    for d, u in zip(links.device_id, links.user_id):
        r = find(("u", int(u)))
        members.setdefault(r, (set(), set()))
        members[r][0].add(int(u))
        members[r][1].add(d)
    out = {}
    for users, devices in members.values():
        for u in users:
            out[u] = (min(users), len(users), len(devices))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_account_clusters_equal_union_find(spark, dataset):
    folder = data_dir(dataset)
    got = {r["user_id"]: (r["cluster_id"], r["cluster_size"], r["device_count"])
           for r in jobs.run_account_clusters(spark, folder).collect()}
    want = _union_find_clusters(pd.read_parquet(f"{folder}/device_accounts.parquet"))
    assert got == want


def test_cluster_refund_concentration_matches_brute_force(spark):
    folder = data_dir("odd")
    clusters = _union_find_clusters(pd.read_parquet(f"{folder}/device_accounts.parquet"))
    pay = pd.read_parquet(f"{folder}/payments.parquet")
    got = {r["cluster_id"]: r for r in jobs.run_cluster_refund_concentration(spark, folder).collect()}
    by_cluster: dict = {}
    for u, (cid, size, _) in clusters.items():
        if size >= 2:
            by_cluster.setdefault(cid, []).append(u)
    assert set(got) == set(by_cluster)
    for cid, users in by_cluster.items():
        rows = pay[pay.user_id.isin(users)]
        refunded = rows[rows.is_refunded.eq(True)]
        r = got[cid]
        assert r["payer_count"] == rows.user_id.nunique()
        assert r["payment_count"] == len(rows)
        assert r["refunded_count"] == len(refunded)
        assert r["refunded_amount"] == int(refunded.amount.dropna().sum())


def test_approx_counts_within_bounds(spark):
    folder = data_dir("sf0.01")
    links = pd.read_parquet(f"{folder}/device_accounts.parquet").dropna(subset=["device_id", "user_id"])
    exact = links.groupby("device_id").user_id.nunique().to_dict()
    got = {r["device_id"]: r["linked_user_count"] for r in jobs.run_approx_device_account_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        if n < 100:
            assert got[d] == n
        else:
            assert abs(got[d] - n) <= 0.05 * n
    logins = pd.read_parquet(f"{folder}/login_sessions.parquet")
    dau = logins.groupby("login_date").user_id.nunique().to_dict()
    got = {r["login_date"]: r["active_users"] for r in jobs.run_approx_daily_active_users(spark, folder).collect()}
    assert set(got) == set(dau)
    for d, n in dau.items():
        assert got[d] == n if n < 100 else abs(got[d] - n) <= 0.05 * n


def test_approx_spend_quantiles_and_tiers(spark):
    folder = data_dir("sf0.01")
    pay = pd.read_parquet(f"{folder}/payments.parquet")
    pay = pay[pay.user_id.notna()]
    totals = pay.groupby("user_id").amount.agg(lambda s: s.dropna().sum() if s.notna().any() else None)
    valued = sorted(float(v) for v in totals.dropna())
    n = len(valued)
    for r in jobs.run_approx_spend_quantiles(spark, folder).collect():
        v = r["spend_value"]
        assert v in {int(x) for x in valued}
        ranks = [i + 1 for i, x in enumerate(valued) if x == v]
        q = r["quantile"]
        assert any(q * n - 0.01 * n <= k <= q * n + 0.01 * n for k in ranks) or (
            min(ranks) <= q * n <= max(ranks))
    tiers = jobs.run_approx_spend_tiers(spark, folder).collect()
    order = sorted(tiers, key=lambda r: (r["total_amount"] is not None, -(r["total_amount"] or 0), r["user_id"]))
    m = len(order)
    assert m == len(totals)
    for pos, r in enumerate(order, start=1):
        t = r["tier"]
        assert (t - 1) * m / 5 - 0.01 * m < pos <= t * m / 5 + 0.01 * m


def test_model_beats_device_rule_on_held_out_users(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from lootaudit.sources.tables import read_tables

    folder = data_dir("sf0.01")
    scores = jobs.run_abnormal_payer_model(spark, folder)
    t = read_tables(spark, folder)
    assert scores.count() == t["users"].count()
    flags = jobs.run_shared_device_flags(spark, folder).select(
        "user_id", F.when(F.col("device_flag") == "suspect", 1.0).otherwise(0.0).alias("rule"))
    held = (t["ground_truth_labels"].where(F.col("is_abnormal_payment").isNotNull() & (F.col("user_id") % 2 == 1))
            .select("user_id", F.col("is_abnormal_payment").cast("double").alias("label")))
    e = held.join(scores, "user_id").join(flags, "user_id", "left").fillna(0.0, ["rule"])
    model_auc = BinaryClassificationEvaluator(rawPredictionCol="abnormal_score").evaluate(e)
    rule_auc = BinaryClassificationEvaluator(rawPredictionCol="rule").evaluate(e)
    assert model_auc >= 0.90 and model_auc >= rule_auc
    lo, hi = scores.agg(F.min("abnormal_score"), F.max("abnormal_score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_model_ignores_held_out_labels(spark):
    from lootaudit.operators.scoring import abnormal_payer_model
    from lootaudit.sources.tables import read_tables

    t = read_tables(spark, data_dir("sf0.001"))
    args = [t[n] for n in ("users", "payments", "device_accounts", "gacha_results", "login_sessions")]
    flipped = t["ground_truth_labels"].withColumn(
        "is_abnormal_payment",
        F.when(F.col("user_id") % 2 == 1, ~F.col("is_abnormal_payment")).otherwise(F.col("is_abnormal_payment")))
    a = {r[0]: r[1] for r in abnormal_payer_model(*args, t["ground_truth_labels"]).collect()}
    b = {r[0]: r[1] for r in abnormal_payer_model(*args, flipped).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
