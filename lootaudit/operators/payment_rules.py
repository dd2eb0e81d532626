"""Judge purchases by what was known when they were made: monitoring rules and a refund model."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.operators.luck import CURRENT_PURCHASES_SQL
from lootaudit.operators.restatement import link_history
from lootaudit.session import checkpoint_dir

NIGHT_HOURS = (2, 5)
RULES = ("shared_device", "night", "shared_device_at_night", "prior_refund")


def with_known_signals(purchases: DataFrame, links: DataFrame, min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS) -> DataFrame:
    """``purchases`` with one boolean column for each of RULES, true if the rule flags the purchase.

    ``purchases`` has one current row per payment, with a buyer and a time.  Links count
    from the day after their date, refunds from the moment after they were made.
    A purchase's own refund never counts.  Each buyer is reduced to one row before the join.
    """
    refunds = purchases.where(F.col("is_refunded") & F.col("refund_time").isNotNull()).select("user_id", "payment_id", "refund_time")
    # Two refunds per buyer are enough to find the earliest one of another purchase.
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("refund_time", "payment_id"))
    first = F.col("_nth") == 1
    earliest = (
        refunds.withColumn("_nth", nth)
        .where(F.col("_nth") <= 2)
        .groupBy("user_id")
        .agg(
            F.max(F.when(first, F.col("payment_id"))).alias("_first_id"),
            F.max(F.when(first, F.col("refund_time"))).alias("_first"),
            F.max(F.when(~first, F.col("refund_time"))).alias("_second"),
        )
    )
    history = link_history(links, min_accounts).where(F.col("suspect_from").isNotNull()).select("user_id", "suspect_from")
    known = purchases.join(history, "user_id", "left").join(earliest, "user_id", "left")
    other = F.when(F.col("payment_id") == F.col("_first_id"), F.col("_second")).otherwise(F.col("_first"))
    shared = F.coalesce(F.col("suspect_from") < F.col("payment_time").cast("date"), F.lit(False))
    night = F.hour("payment_time").between(*NIGHT_HOURS)
    signals = (shared, night, shared & night, F.coalesce(other < F.col("payment_time"), F.lit(False)))
    return known.select(*purchases.columns, *[s.alias(r) for r, s in zip(RULES, signals, strict=True)])


def monitoring_rule_backtest(purchases: DataFrame, links: DataFrame, min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS) -> DataFrame:
    """One row per monitoring rule: what it would have flagged, refunded later or kept.

    ``purchases`` has one current row per payment.  ``refund_caught_pct`` is the flagged
    share of all refunded revenue.
    """
    usable = purchases.where(F.col("user_id").isNotNull() & F.col("payment_time").isNotNull() & (F.col("amount") > 0))
    judged = with_known_signals(usable, links, min_accounts)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast("bigint")

    refunded = F.col("is_refunded")
    sums = judged.agg(
        total(refunded).alias("every"),
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.count_if(rule).alias("flagged_count"),
                total(F.col(rule) & refunded).alias("refunded_amount"),
                total(F.col(rule) & ~refunded).alias("kept_amount"),
            ).alias(rule)
            for rule in RULES
        ],
    )
    caught = F.try_divide(F.col("refunded_amount").cast("double") * 100, F.col("every").cast("double"))
    return sums.select("every", F.inline(F.array(*RULES))).select(
        "rule", "flagged_count", "refunded_amount", "kept_amount", caught.alias("refund_caught_pct")
    )


MONITORING_RULE_BACKTEST_SQL = f"""
WITH p AS (
  SELECT * FROM ({CURRENT_PURCHASES_SQL}) WHERE user_id IS NOT NULL AND payment_time IS NOT NULL AND amount > 0),
days AS (SELECT DISTINCT CAST(payment_time AS DATE) AS day FROM p),
crowded AS (
  SELECT day, device_id FROM days JOIN device_accounts ON linked_date IS NULL OR linked_date < day
  GROUP BY ALL HAVING count(DISTINCT user_id) >= {V.SHARED_DEVICE_MIN_ACCOUNTS}),
suspects AS (
  SELECT DISTINCT day, user_id FROM crowded JOIN device_accounts USING (device_id) WHERE linked_date IS NULL OR linked_date < day),
f AS (
  SELECT amount, is_refunded, s.user_id IS NOT NULL AS shared, hour(payment_time) IN (2, 3, 4, 5) AS night,
         EXISTS (SELECT 1 FROM p o WHERE o.user_id = p.user_id AND o.payment_id <> p.payment_id
                 AND o.is_refunded AND o.refund_time < p.payment_time) AS prior
  FROM p LEFT JOIN suspects s ON s.user_id = p.user_id AND s.day = CAST(p.payment_time AS DATE)),
r AS (
  SELECT 'shared_device' AS rule, amount, is_refunded, shared AS flagged FROM f
  UNION ALL SELECT 'night', amount, is_refunded, night FROM f
  UNION ALL SELECT 'shared_device_at_night', amount, is_refunded, shared AND night FROM f
  UNION ALL SELECT 'prior_refund', amount, is_refunded, prior FROM f)
SELECT rule, count(*) FILTER (WHERE flagged) AS flagged_count,
       CAST(coalesce(sum(amount) FILTER (WHERE flagged AND is_refunded), 0) AS BIGINT) AS refunded_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE flagged AND NOT is_refunded), 0) AS BIGINT) AS kept_amount,
       100.0 * coalesce(sum(amount) FILTER (WHERE flagged AND is_refunded), 0) / sum(amount) FILTER (WHERE is_refunded) AS refund_caught_pct
FROM r GROUP BY rule
"""


def refund_risk_model(purchases: DataFrame, users: DataFrame, links: DataFrame) -> DataFrame:
    """``refund_score`` in [0, 1] for every purchase with a buyer and a time; higher is likelier refunded.

    ``purchases`` has one current row per payment.  A logistic regression learns from the
    purchases of buyers with an even ``user_id``; what it sees of any purchase was known when
    it was made.  If the purchases learnt from are all refunded or all kept, every
    purchase gets that share as score.
    """
    checkpoint_dir(purchases.sparkSession)
    usable = purchases.where(F.col("user_id").isNotNull() & F.col("payment_time").isNotNull())
    joined = with_known_signals(usable, links).join(users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date")), "user_id", "left")
    age = F.datediff(F.col("payment_time").cast("date"), "signup_date")
    hour = F.hour("payment_time") * (3.141592653589793 / 12)
    features = {
        **{rule: F.col(rule).cast("double") for rule in RULES},
        "spent": F.log1p(F.greatest(F.coalesce(F.col("amount").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "random_item": F.coalesce(F.col("product_type") == V.PRODUCT_RANDOM, F.lit(False)).cast("double"),
        "day_sin": F.sin(hour),
        "day_cos": F.cos(hour),
        "account_age": F.log1p(F.greatest(F.coalesce(age, F.lit(0)), F.lit(0)).cast("double")),
        "no_signup": F.col("signup_date").isNull().cast("double"),
    }
    label = F.col("is_refunded").cast("double").alias("label")
    seen = joined.select("payment_id", "user_id", label, *[c.alias(n) for n, c in features.items()]).checkpoint()
    train = seen.where((F.col("user_id") % 2 == 0) & F.col("label").isNotNull())
    refunded, count = train.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not refunded or refunded == count:
        return seen.select("payment_id", F.lit((refunded or 0.0) / max(count, 1)).alias("refund_score"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100),
        ]
    )
    scored = pipeline.fit(train).transform(seen)
    return scored.select("payment_id", vector_to_array("probability").getItem(1).alias("refund_score"))
