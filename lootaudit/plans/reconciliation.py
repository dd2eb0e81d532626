"""Check that tables which record the same fact agree, and store every record on which they do not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lootaudit import vocabulary as V

CHECKS = ("signup", "first_payment", "payment_device", "paid_draw")
OUTCOMES = ("matching", "differing", "missing")


def _compared(rows: DataFrame, check: str, record: Column, left: Column, right: Column, same: Column | None = None) -> DataFrame:
    """Rows (check_name, record, left_value, right_value, outcome); a NULL value is missing."""
    agree = F.coalesce(left == right, F.lit(False)) if same is None else same
    outcome = F.when(left.isNull() | right.isNull(), "missing").when(agree, "matching").otherwise("differing")
    return rows.select(
        F.lit(check).alias("check_name"),
        record.cast("string").alias("record"),
        left.cast("string").alias("left_value"),
        right.cast("string").alias("right_value"),
        outcome.alias("outcome"),
    )


def _first_event(events: DataFrame, kind: str) -> DataFrame:
    known = events.where((F.col("event_type") == kind) & F.col("user_id").isNotNull())
    return known.groupBy("user_id").agg(F.min("event_time").alias("event_time"))


def compare_sources(
    users: DataFrame, payments: DataFrame, draws: DataFrame, draw_purchases: DataFrame, events: DataFrame, links: DataFrame
) -> DataFrame:
    """One row per compared record, with the value that each side gives.

    * ``signup``: a user's sign-up date, and the day of their first sign-up event.
    * ``first_payment``: a user's first payment, and their first event that reports one.
    * ``payment_device``: the device a payment came from, and the buyer's linked device (the
      smallest one, if the payment's own is not among them).
    * ``paid_draw``: who drew, and who made the purchase that paid for it.  Reused keys can
      name several users; the two sides agree if they share one.
    """
    signup = users.distinct().join(_first_event(events, V.EVENT_SIGNUP), "user_id", "left")
    paid = payments.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("payment_time").alias("payment_time"))
    first = paid.join(_first_event(events, V.EVENT_FIRST_PAYMENT), "user_id", "full")

    known = links.where("user_id IS NOT NULL AND device_id IS NOT NULL").select("user_id", "device_id").distinct()
    linked = known.groupBy("user_id").agg(F.min("device_id").alias("linked"))
    devices = payments.select("payment_id", "user_id", "device_id").distinct()
    devices = devices.join(linked, "user_id", "left").join(known.withColumn("same", F.lit(True)), ["user_id", "device_id"], "left")

    pairs = draw_purchases.select("gacha_id", "payment_id").distinct()
    drew = draws.where("user_id IS NOT NULL").select("gacha_id", "user_id").join(pairs, "gacha_id", "left_semi").distinct()
    bought = payments.where("user_id IS NOT NULL").select("payment_id", "user_id").distinct()
    shared = pairs.join(drew, "gacha_id").join(bought, ["payment_id", "user_id"], "left_semi")
    shared = shared.select("gacha_id", "payment_id").distinct().withColumn("same", F.lit(True))
    both = (
        pairs.join(drew.groupBy("gacha_id").agg(F.min("user_id").alias("player")), "gacha_id", "left")
        .join(bought.groupBy("payment_id").agg(F.min("user_id").alias("buyer")), "payment_id", "left")
        .join(shared, ["gacha_id", "payment_id"], "left")
    )
    same = F.coalesce("same", F.lit(False))
    device = F.when(F.col("user_id").isNotNull(), F.col("device_id"))
    draw = F.concat_ws(":", "gacha_id", "payment_id")
    parts = [
        _compared(signup, "signup", F.col("user_id"), F.col("signup_date"), F.col("event_time").cast("date")),
        _compared(first, "first_payment", F.col("user_id"), F.col("payment_time"), F.col("event_time")),
        _compared(devices, "payment_device", F.col("payment_id"), device, F.when(same, F.col("device_id")).otherwise(F.col("linked")), same),
        _compared(both, "paid_draw", draw, F.col("player"), F.col("buyer"), same),
    ]
    return reduce(DataFrame.unionByName, parts)


def reconcile_sources(spark: SparkSession, compared: DataFrame, target: str) -> DataFrame:
    """Store the differing records of :func:`compare_sources` in ``target/differing``; return counts per check.

    The counts are gathered while the records are written, so nothing is computed twice.
    """
    seen = Observation("reconciled")
    counts = [
        F.count_if((F.col("check_name") == check) & (F.col("outcome") == outcome)).alias(f"{check}_{outcome}")
        for check in CHECKS
        for outcome in OUTCOMES
    ]
    differing = compared.observe(seen, *counts).where(F.col("outcome") == "differing").drop("outcome")
    differing.write.mode("overwrite").parquet(f"{target}/differing")
    found = seen.get
    rows = [(check, *[found[f"{check}_{outcome}"] for outcome in OUTCOMES]) for check in CHECKS]
    return spark.createDataFrame(rows, "check_name string, matching_count bigint, differing_count bigint, missing_count bigint")


RECONCILE_SOURCES_SQL = f"""
WITH s AS (
  SELECT 'signup' AS check_name, u.signup_date IS NULL OR e.day IS NULL AS missing, u.signup_date = e.day AS same
  FROM (SELECT DISTINCT * FROM users) u LEFT JOIN (
    SELECT user_id, CAST(min(event_time) AS DATE) AS day FROM onboarding_events
    WHERE event_type = '{V.EVENT_SIGNUP}' GROUP BY ALL) e USING (user_id)),
f AS (
  SELECT 'first_payment', min(paid) IS NULL OR min(logged) IS NULL, min(paid) = min(logged) FROM (
    SELECT user_id, payment_time AS paid, NULL AS logged FROM payments
    UNION ALL SELECT user_id, NULL, event_time FROM onboarding_events WHERE event_type = '{V.EVENT_FIRST_PAYMENT}')
  WHERE user_id IS NOT NULL GROUP BY user_id),
d AS (
  SELECT 'payment_device', device_id IS NULL OR user_id IS NULL OR user_id NOT IN (SELECT user_id FROM device_accounts),
         (user_id, device_id) IN (SELECT (user_id, device_id) FROM device_accounts)
  FROM (SELECT DISTINCT payment_id, user_id, device_id FROM payments)),
g AS (
  SELECT 'paid_draw', drew IS NULL OR bought IS NULL, list_has_any(drew, bought)
  FROM (SELECT DISTINCT gacha_id, payment_id FROM draw_purchases)
  LEFT JOIN (SELECT gacha_id, list(user_id) AS drew FROM gacha_results WHERE user_id IS NOT NULL GROUP BY ALL) USING (gacha_id)
  LEFT JOIN (SELECT payment_id, list(user_id) AS bought FROM payments WHERE user_id IS NOT NULL GROUP BY ALL) USING (payment_id))
SELECT check_name, count(*) FILTER (WHERE NOT missing AND same) AS matching_count,
       count(*) FILTER (WHERE NOT missing AND NOT same) AS differing_count, count(*) FILTER (WHERE missing) AS missing_count
FROM (FROM s UNION ALL FROM f UNION ALL FROM d UNION ALL FROM g) GROUP BY check_name
"""
