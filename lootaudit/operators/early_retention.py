"""Predict from a player's first week whether they will still play in week four.

Every activity table is reduced to one row per player and day, cut to the first seven
days after sign-up and summed up per player.  A logistic regression learns from players
with an even ``user_id`` who signed up early enough for their week four to be known;
everyone with a sign-up date is scored.  Later activity only ever serves as the target
of the players learnt from, so nothing that happens later to the others changes a score.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.operators.features import retention_flags
from lootaudit.session import checkpoint_dir

PLATFORMS = ("android", "ios", "pc")
#: What is summed up per player and day.
DAILY = ("sessions", "minutes", "payments", "spend", "draws", "legends", "tutorials", "first_payments")


def _daily(rows: DataFrame, day, **sums) -> DataFrame:
    """One row per player and day with all of DAILY, those not given at 0."""
    zero = F.lit(0).cast("double")
    grouped = rows.where(F.col("user_id").isNotNull()).groupBy("user_id", day.cast("date").alias("day"))
    named = grouped.agg(*[F.coalesce(c.cast("double"), zero).alias(n) for n, c in sums.items()])
    return named.select("user_id", "day", *[F.col(n) if n in sums else zero.alias(n) for n in DAILY])


def first_week_features(
    users: DataFrame, payments: DataFrame, draws: DataFrame, events: DataFrame, logins: DataFrame, days: int = 7
) -> DataFrame:
    """One row per user with a sign-up date: what they did in their first ``days`` days."""
    one = F.count(F.lit(1))
    minutes = F.when(F.col("session_duration_min").between(1, 1_440), F.col("session_duration_min"))
    amount = F.when(F.col("amount") > 0, F.col("amount"))
    parts = [
        _daily(logins, F.col("login_date"), sessions=one, minutes=F.sum(minutes)),
        _daily(payments, F.col("payment_time"), payments=one, spend=F.sum(amount)),
        _daily(draws, F.col("gacha_time"), draws=one, legends=F.count_if(F.col("item_grade") == V.GRADE_LEGENDARY)),
        _daily(
            events,
            F.col("event_time"),
            tutorials=F.count_if(F.col("event_type") == V.EVENT_TUTORIAL),
            first_payments=F.count_if(F.col("event_type") == V.EVENT_FIRST_PAYMENT),
        ),
    ]
    known = users.where(F.col("signup_date").isNotNull()).select("user_id", "signup_date", F.lower(F.trim("platform")).alias("platform"))
    active = reduce(DataFrame.unionByName, parts).withColumnRenamed("user_id", "_user")
    week = (F.col("_user") == F.col("user_id")) & F.col("day").between(F.col("signup_date"), F.date_add("signup_date", days - 1))
    day = F.datediff("day", "signup_date")
    logged_in = F.col("sessions") > 0
    summed = (
        known.join(active, week, "left")
        .groupBy("user_id", "signup_date", "platform")
        .agg(
            *[F.log1p(F.coalesce(F.sum(n), F.lit(0.0))).alias(n) for n in DAILY],
            # A bit for each day, so that repeated days count once.
            F.coalesce(F.bit_or(F.when(logged_in, F.expr("shiftleft(1L, datediff(day, signup_date))"))), F.lit(0)).alias("_days"),
            F.coalesce(F.max(F.when(logged_in, day)), F.lit(-1)).cast("double").alias("last_login_day"),
        )
    )
    weekday = F.dayofweek("signup_date")
    return summed.select(
        "user_id",
        "signup_date",
        *DAILY,
        "last_login_day",
        F.bit_count("_days").cast("double").alias("login_days"),
        F.bit_count(F.col("_days").bitwiseAND(F.lit(0b1111000))).cast("double").alias("late_login_days"),
        *[(F.coalesce(F.col("platform") == p, F.lit(False))).cast("double").alias(f"on_{p}") for p in PLATFORMS],
        weekday.isin(1, 7).cast("double").alias("weekend_signup"),
    )


def early_retention_model(
    users: DataFrame,
    payments: DataFrame,
    draws: DataFrame,
    events: DataFrame,
    logins: DataFrame,
    last_signup: str = "2025-06-03",
) -> DataFrame:
    """``retention_score`` in [0, 1] for every user with a sign-up date; higher is likelier to stay.

    ``last_signup`` is the last sign-up day whose week four lies within the data.  If the
    players learnt from all stay or all leave, everyone gets that share as score.
    """
    checkpoint_dir(users.sparkSession)
    features = first_week_features(users, payments, draws, events, logins).checkpoint()
    learnt = features.where((F.col("user_id") % 2 == 0) & (F.col("signup_date") <= F.lit(last_signup).cast("date")))
    flags = retention_flags(learnt.select("user_id", "signup_date"), logins)
    train = learnt.join(flags.select("user_id", F.col("active_week4").cast("double").alias("label")), "user_id").checkpoint()
    staying, count = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not staying or staying == count:
        return features.select(F.col("user_id").cast("bigint"), F.lit((staying or 0.0) / max(count, 1)).alias("retention_score"))
    names = [c for c in features.columns if c not in ("user_id", "signup_date")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=names, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
        ]
    )
    scored = pipeline.fit(train).transform(features)
    return scored.select(F.col("user_id").cast("bigint"), vector_to_array("probability").getItem(1).alias("retention_score"))
