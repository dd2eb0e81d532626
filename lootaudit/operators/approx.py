"""Approximate screens for link and payment tables too large for exact work.

Sketches (HyperLogLog++ and theta for distinct counts, Greenwald-Khanna and KLL
for quantiles) merge partial results per partition, so their state per group is
fixed in size.  Where a report must be exact for small groups, those groups
are recounted exactly; the sketch only decides which groups are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootaudit.operators.features import payer_stats
from lootaudit.session import checkpoint_dir

RSD = 0.01
# Groups whose estimate is below this are recounted exactly.  At 1% relative
# standard deviation a true count below 100 cannot plausibly estimate above it.
EXACT_BELOW_ESTIMATE = 150
#: Items that a quantile sketch keeps at its widest; ranks are off by about 0.1 %.
SKETCH_SIZE = 4_000


def approx_spend_quantiles(payments: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of gross spend per payer (repeats, refunds included).

    Each value is one payer's actual total, with a rank error of at most
    ``1 / accuracy`` of the payer count.
    """
    totals = payer_stats(payments).where(F.col("amount_count") > 0).select("total_amount")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = totals.agg(F.percentile_approx("total_amount", qs, accuracy).alias("_v"))
    return est.select(F.posexplode(qs).alias("_i", "quantile"), "_v").select(
        "quantile", F.element_at("_v", F.col("_i") + 1).cast("bigint").alias("spend_value")
    )


def _exact_small_groups(rows: DataFrame, key: str, member: str, estimates: DataFrame, small: DataFrame) -> DataFrame:
    exact = (
        rows.join(small, key, "left_semi")
        .select(key, member)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return estimates.join(exact, key, "left")


def approx_daily_active_users(logins: DataFrame) -> DataFrame:
    """Approximate distinct users per login day; exact for days under 100 users."""
    rows = logins.where(F.col("user_id").isNotNull()).select("login_date", "user_id")
    est = rows.groupBy("login_date").agg(F.approx_count_distinct("user_id", RSD).alias("_est"))
    # Adaptive execution sees the real size of the small-day set and
    # broadcasts it when it is small, without a separate pass to measure it.
    small = est.where(F.col("_est") < EXACT_BELOW_ESTIMATE).select("login_date")
    j = _exact_small_groups(rows, "login_date", "user_id", est, small)
    return j.select("login_date", F.coalesce("_exact", "_est").cast("bigint").alias("active_users"))


def approx_device_account_counts(links: DataFrame) -> DataFrame:
    """Approximate distinct accounts per device; exact for all but crowded devices.

    A theta sketch keeps up to 16,384 hashed accounts, so it counts exactly below that
    and with a standard error of 0.8 % above.  Unlike an exact distinct count, it needs
    a single shuffle, and a device's links are merged before it.
    """
    rows = links.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
    accounts = F.theta_sketch_estimate(F.theta_sketch_agg(F.col("user_id").cast("bigint"), 14))
    return rows.groupBy("device_id").agg(accounts.cast("bigint").alias("linked_user_count"))


def _quantile(column: Column, share: float) -> Column:
    """About the value at ``share`` of the rising order of a column."""
    return F.kll_sketch_get_quantile_bigint(F.kll_sketch_agg_bigint(column, SKETCH_SIZE), F.lit(min(max(share, 0.0), 1.0)))


def approx_spend_tiers(payments: DataFrame, tiles: int = 5) -> DataFrame:
    """Five spend tiers from approximate boundaries: payers are neither sorted nor ranked.

    A mergeable quantile sketch of all totals gives the total at each boundary.  Many
    payers may share it, so a second sketch of their ids tells where among them the
    boundary lies.  A payer's place is off by well under 1 % of all payers.
    """
    checkpoint_dir(payments.sparkSession)
    stats = payer_stats(payments).select(F.col("user_id").cast("bigint"), F.col("total_amount").cast("bigint")).checkpoint()
    # Falling totals, payers without one first.
    ranked = stats.withColumn("_key", F.coalesce(-F.col("total_amount"), F.lit(-(2**62)).cast("bigint")))
    tier = F.lit(1)
    key = F.col("_key")
    if count := ranked.count():
        totals = ranked.agg(*[_quantile(key, t / tiles) for t in range(1, tiles)]).first()
        counts = ranked.agg(*[F.count_if(key < b) for b in totals], *[F.count_if(key == b) for b in totals]).first()
        less, tied = counts[: len(totals)], counts[len(totals) :]
        shares = [(count * (t + 1) / tiles - less[t]) / tied[t] for t in range(len(totals))]
        last = ranked.agg(*[_quantile(F.when(key == b, F.col("user_id")), p) for b, p in zip(totals, shares, strict=True)]).first()
        for b, user in zip(totals, last, strict=True):
            tier = tier + ((key > b) | ((key == b) & (F.col("user_id") > user))).cast("int")
    return ranked.select("user_id", "total_amount", tier.cast("bigint").alias("tier"))
