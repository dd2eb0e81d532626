"""One wide row per user: spend, refunds, device flag, activity and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.numeric import exact_ratio
from lootaudit.operators.features import (
    activity_span,
    payer_stats,
    retention_flags,
    shared_device_flags,
    volatility_moments,
)
from lootaudit.operators.segments import RETENTION_CTE


def user_profile(
    users: DataFrame,
    payments: DataFrame,
    links: DataFrame,
    logins: DataFrame,
    min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS,
) -> DataFrame:
    """Every users row with its per-user features side by side.

    All inputs are reduced to one row per user before the joins, which all
    run on ``user_id`` and so share one partitioning.
    """
    stats = payer_stats(payments).select(
        "user_id", "payment_count", "total_amount", "kept_amount", "refunded_count"
    )
    flags = shared_device_flags(links, min_accounts)
    spans = activity_span(logins)
    ret = retention_flags(users, logins)
    vol = volatility_moments(payments).select("user_id", "monthly_std")
    j = (
        users.select("user_id")
        .join(stats, "user_id", "left")
        .join(flags, "user_id", "left")
        .join(spans, "user_id", "left")
        .join(ret, "user_id", "left")
        .join(vol, "user_id", "left")
    )
    net = F.when(F.col("device_flag") == V.NORMAL, F.coalesce("kept_amount", F.lit(0))).otherwise(F.lit(0))
    return j.select(
        F.col("user_id").cast("bigint"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("total_amount", F.lit(0)).cast("bigint").alias("gross_amount"),
        net.cast("bigint").alias("net_amount"),
        exact_ratio(F.col("refunded_count"), F.col("payment_count"), 1, 100).alias("refund_rate_pct"),
        "device_flag",
        F.col("active_days").cast("bigint"),
        F.coalesce("active_week4", F.lit(False)).alias("active_week4"),
        "monthly_std",
    )


USER_PROFILE_SQL = f"""
WITH {RETENTION_CTE}, pairs AS (
  SELECT DISTINCT device_id, user_id FROM device_accounts WHERE device_id IS NOT NULL AND user_id IS NOT NULL),
dev AS (SELECT device_id, count(*) AS n FROM pairs GROUP BY device_id),
flag AS (SELECT p.user_id, CASE WHEN max(d.n) >= 6 THEN 'suspect' ELSE 'normal' END AS device_flag
         FROM pairs p JOIN dev d USING (device_id) GROUP BY p.user_id),
pay AS (SELECT user_id, count(*) AS n, sum(amount) AS gross, sum(amount) FILTER (WHERE NOT is_refunded) AS kept,
               count(*) FILTER (WHERE is_refunded) AS refunded
        FROM payments WHERE user_id IS NOT NULL GROUP BY user_id),
span AS (SELECT user_id, max(login_date) - min(login_date) AS d FROM login_sessions GROUP BY user_id),
ms AS (SELECT user_id, date_trunc('month', payment_time) AS m, sum(amount) AS a
       FROM payments WHERE user_id IS NOT NULL AND payment_time IS NOT NULL GROUP BY 1, 2),
vol AS (SELECT user_id, round(stddev_samp(a), 4) AS s FROM ms GROUP BY user_id)
SELECT u.user_id, coalesce(p.n, 0) AS payment_count, CAST(coalesce(p.gross, 0) AS BIGINT) AS gross_amount,
       CAST(CASE WHEN f.device_flag = 'normal' THEN coalesce(p.kept, 0) ELSE 0 END AS BIGINT) AS net_amount,
       CASE WHEN p.n > 0 THEN ((2000 * p.refunded + p.n) // (2 * p.n)) / 10.0 END AS refund_rate_pct,
       f.device_flag, CAST(s.d AS BIGINT) AS active_days,
       r.active_week4,
       v.s AS monthly_std
FROM users u JOIN ret r USING (user_id) LEFT JOIN pay p USING (user_id) LEFT JOIN flag f USING (user_id)
     LEFT JOIN span s USING (user_id) LEFT JOIN vol v USING (user_id)
"""
