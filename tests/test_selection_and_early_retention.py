"""Rank selection against sorting, and the first-week retention model on held-out players."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from lootaudit.operators.early_retention import early_retention_model
from lootaudit.operators.features import retention_flags
from lootaudit.plans import jobs
from lootaudit.sources.tables import read_tables
from tests.conftest import data_dir

ORDER = [("v", True), ("id", False)]


def test_first_week_tells_who_stays(spark):
    folder = data_dir("sf0.1")
    scores = jobs.run_early_retention_model(spark, folder)
    tables = read_tables(spark, folder)
    users = tables["users"]
    assert scores.count() == users.where("signup_date IS NOT NULL").count()
    held = users.where("user_id % 2 = 1 AND signup_date <= DATE '2025-06-03'")
    flags = retention_flags(held, tables["login_sessions"]).select("user_id", F.col("active_week4").cast("double").alias("label"))
    judged = scores.join(flags, "user_id")
    assert judged.count() >= 1_000
    assert BinaryClassificationEvaluator(rawPredictionCol="retention_score").evaluate(judged) >= 0.60
    assert scores.where("retention_score BETWEEN 0 AND 1").count() == scores.count()


def test_what_happens_later_changes_no_score_of_others(spark):
    tables = read_tables(spark, data_dir("odd"))
    names = ("users", "payments", "gacha_results", "onboarding_events", "login_sessions")
    signup = tables["users"].select(F.col("user_id").alias("_u"), "signup_date").where("signup_date IS NOT NULL AND user_id % 2 = 1").distinct()

    def cut(name, column):
        rows = tables[name]
        late = (rows["user_id"] == F.col("_u")) & (F.to_date(column) > F.date_add("signup_date", 6))
        return rows.join(signup, late, "left_anti")

    whole = early_retention_model(*[tables[n] for n in names])
    days = {"payments": "payment_time", "gacha_results": "gacha_time", "onboarding_events": "event_time", "login_sessions": "login_date"}
    short = early_retention_model(tables["users"], *[cut(n, c) for n, c in days.items()])
    a, b = (sorted((r[0], r[1]) for r in t.where("user_id % 2 = 1").collect()) for t in (whole, short))
    assert len(a) == len(b) > 100
    assert all(x[0] == y[0] and abs(x[1] - y[1]) < 1e-9 for x, y in zip(a, b, strict=True))


def test_without_anyone_to_learn_from_all_get_one_score(spark):
    tables = read_tables(spark, data_dir("sf0.001"))
    names = ("payments", "gacha_results", "onboarding_events", "login_sessions")
    few = tables["users"].where("user_id % 2 = 1")
    scores = early_retention_model(few, *[tables[n] for n in names])
    assert {r["retention_score"] for r in scores.collect()} == {0.0}
