"""What players paid for draws, by the banner they drew on.

A random-item purchase pays for one or more draws, sometimes on several banners.
Its amount is split equally over its draws, so every banner gets the share that
was spent on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.timeparts import month_start
from lootaudit.operators.drop_rates import DROP_RATE_SIGNIFICANCE_SQL, drop_rate_significance


def purchase_shares(draws: DataFrame, draw_purchases: DataFrame) -> DataFrame:
    """Per purchase and banner: ``draws`` paid for there and their ``share`` of the amount.

    Repeated draws and links count once; links of unknown draws are left out.
    """
    links = draw_purchases.where("payment_id IS NOT NULL").select("gacha_id", "payment_id").distinct()
    known = draws.select("gacha_id", "banner_id").distinct()
    per_banner = links.join(known, "gacha_id").groupBy("payment_id", "banner_id").agg(F.count(F.lit(1)).alias("draws"))
    # A purchase has one row per banner here, so the window holds a handful of rows.
    every = F.sum("draws").over(Window.partitionBy("payment_id"))
    return per_banner.select("payment_id", "banner_id", "draws", (F.col("draws") / every).alias("share"))


def banner_revenue_by_draw_cost(payments: DataFrame, draws: DataFrame, draw_purchases: DataFrame) -> DataFrame:
    """Random-item revenue per banner and month of payment, refunds shown apart.

    Purchases without draws stand under a NULL banner, so a month adds up to all its
    random-item revenue.  Repeated payment rows count each time.
    """
    bought = payments.where((F.col("product_type") == V.PRODUCT_RANDOM) & F.col("payment_time").isNotNull())
    split = bought.join(purchase_shares(draws, draw_purchases), "payment_id", "left")
    paid = F.col("amount").cast("double") * F.coalesce("share", F.lit(1.0))
    return split.groupBy("banner_id", month_start("payment_time").alias("pay_month")).agg(
        F.coalesce(F.sum("draws"), F.lit(0)).cast("bigint").alias("draw_count"),
        F.coalesce(F.sum(paid), F.lit(0.0)).alias("gross_amount"),
        F.coalesce(F.sum(F.when(F.col("is_refunded"), paid)), F.lit(0.0)).alias("refunded_amount"),
    )


_SHARES_CTE = """
per_banner AS (
  SELECT payment_id, banner_id, count(*) AS draws
  FROM (SELECT DISTINCT gacha_id, payment_id FROM draw_purchases)
  JOIN (SELECT DISTINCT gacha_id, banner_id FROM gacha_results) USING (gacha_id) GROUP BY ALL),
spent AS (SELECT payment_id, sum(draws) AS every FROM per_banner GROUP BY ALL),
"""

BANNER_REVENUE_BY_DRAW_COST_SQL = f"""
WITH {_SHARES_CTE}
rows AS (
  SELECT b.banner_id, CAST(date_trunc('month', p.payment_time) AS DATE) AS pay_month, b.draws, p.is_refunded,
         CASE WHEN s.every IS NULL THEN CAST(p.amount AS DOUBLE) ELSE CAST(p.amount AS DOUBLE) * b.draws / s.every END AS paid
  FROM payments p LEFT JOIN per_banner b USING (payment_id) LEFT JOIN spent s USING (payment_id)
  WHERE p.product_type = '{V.PRODUCT_RANDOM}' AND p.payment_time IS NOT NULL)
SELECT banner_id, pay_month, CAST(coalesce(sum(draws), 0) AS BIGINT) AS draw_count,
       coalesce(sum(paid), 0) AS gross_amount, coalesce(sum(paid) FILTER (WHERE is_refunded), 0) AS refunded_amount
FROM rows GROUP BY ALL
"""


def odds_compensation(purchases: DataFrame, draws: DataFrame, banners: DataFrame, draw_purchases: DataFrame) -> DataFrame:
    """What each player paid for draws on banners that pay out below their published odds.

    ``purchases`` has one current row per payment.  Only unrefunded random-item
    purchases of a known buyer count; free draws add nothing.
    """
    short = drop_rate_significance(draws, banners).where("below_disclosed").select("banner_id")
    paid = purchases.where(
        (F.col("product_type") == V.PRODUCT_RANDOM) & ~F.col("is_refunded") & (F.col("amount") > 0) & F.col("user_id").isNotNull()
    )
    shares = purchase_shares(draws, draw_purchases).join(short, "banner_id", "left_semi")
    return (
        paid.select("payment_id", "user_id", "amount")
        .join(shares, "payment_id")
        .groupBy("user_id", "banner_id")
        .agg(
            F.sum("draws").cast("bigint").alias("paid_draw_count"),
            F.sum(F.col("amount").cast("double") * F.col("share")).alias("paid_amount"),
        )
    )


ODDS_COMPENSATION_SQL = f"""
WITH {_SHARES_CTE}
short AS (SELECT banner_id FROM ({DROP_RATE_SIGNIFICANCE_SQL}) WHERE below_disclosed),
current AS (
  SELECT payment_id, any_value(user_id) AS user_id, any_value(amount) AS amount
  FROM payments GROUP BY payment_id
  HAVING count(DISTINCT row(user_id, payment_time, amount, product_id, product_type, device_id, payment_method)) = 1
     AND any_value(product_type) = '{V.PRODUCT_RANDOM}'
     AND NOT coalesce(bool_or(is_refunded), true))
SELECT c.user_id, b.banner_id, CAST(sum(b.draws) AS BIGINT) AS paid_draw_count,
       sum(CAST(c.amount AS DOUBLE) * b.draws / s.every) AS paid_amount
FROM current c JOIN per_banner b USING (payment_id) JOIN spent s USING (payment_id) JOIN short USING (banner_id)
WHERE c.amount > 0 AND c.user_id IS NOT NULL GROUP BY ALL
"""
