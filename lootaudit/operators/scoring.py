"""Score every account for abusive purchases, learnt from hand-checked labels.

Features are per-user aggregates of payments, device links, draws and
logins, each reduced to one row per user before the joins.  A logistic
regression (Spark ML, trained in parallel over partitions) is fitted only on
labelled users with an even ``user_id``; users with an odd ``user_id`` are
held out, so their labels never influence any score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.timeparts import wall_clock_hour
from lootaudit.operators.features import device_links
from lootaudit.operators.graph import account_clusters
from lootaudit.session import checkpoint_dir

FEATURES = [
    "max_device_accounts",
    "shared_device",
    "device_count",
    "log_payments",
    "refund_share",
    "night_share",
    "log_refunded",
    "log_gross",
    "log_draws",
    "log_login_days",
    "shared_x_refund",
    "shared_x_night",
    "night_x_refund",
    "log_cluster_size",
    "ring_cluster",
    "crowd_cluster",
    "ring_x_night",
]


def account_features(
    users: DataFrame,
    payments: DataFrame,
    links: DataFrame,
    draws: DataFrame,
    logins: DataFrame,
    min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS,
) -> DataFrame:
    """One numeric feature row per users row (no labels involved)."""
    pairs = device_links(links)
    per_device = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    dev = pairs.join(per_device, "device_id").groupBy("user_id").agg(
        F.max("_n").alias("_max_n"), F.count(F.lit(1)).alias("_devices")
    )
    h = wall_clock_hour("payment_time")
    pay = payments.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_p"),
        F.count(F.when(F.col("is_refunded"), 1)).alias("_r"),
        F.count(F.when(h.between(2, 5), 1)).alias("_night"),
        F.sum("amount").cast("double").alias("_gross"),
    )
    drw = draws.groupBy("user_id").agg(F.count(F.lit(1)).alias("_d"))
    lgn = (
        logins.where(F.col("login_date").isNotNull())
        .select("user_id", "login_date")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_days"))
    )
    clusters = account_clusters(links).select("user_id", F.col("cluster_size").alias("_cs"))
    j = (
        users.select("user_id")
        .join(dev, "user_id", "left")
        .join(clusters, "user_id", "left")
        .join(pay, "user_id", "left")
        .join(drw, "user_id", "left")
        .join(lgn, "user_id", "left")
    )
    z = F.lit(0.0)
    p = F.coalesce(F.col("_p").cast("double"), z)

    def log1p(c):
        return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), z), z))

    return j.select(
        "user_id",
        F.coalesce(F.col("_max_n").cast("double"), z).alias("max_device_accounts"),
        F.when(F.col("_max_n") >= min_accounts, 1.0).otherwise(0.0).alias("shared_device"),
        F.coalesce(F.col("_devices").cast("double"), z).alias("device_count"),
        F.log1p(p).alias("log_payments"),
        F.when(p > 0, F.col("_r") / p).otherwise(z).alias("refund_share"),
        F.when(p > 0, F.col("_night") / p).otherwise(z).alias("night_share"),
        log1p("_r").alias("log_refunded"),
        log1p("_gross").alias("log_gross"),
        log1p("_d").alias("log_draws"),
        log1p("_days").alias("log_login_days"),
        log1p("_cs").alias("log_cluster_size"),
        # Rings of a handful of accounts against crowds such as emulators.
        F.when(F.col("_cs").between(min_accounts, 4 * min_accounts), 1.0).otherwise(0.0).alias("ring_cluster"),
        F.when(F.col("_cs") > 4 * min_accounts, 1.0).otherwise(0.0).alias("crowd_cluster"),
    ).withColumns(
        {
            "shared_x_refund": F.col("shared_device") * F.col("refund_share"),
            "shared_x_night": F.col("shared_device") * F.col("night_share"),
            "night_x_refund": F.col("night_share") * F.col("refund_share"),
            "ring_x_night": F.col("ring_cluster") * F.col("night_share"),
        }
    )


def abnormal_payer_model(
    users: DataFrame,
    payments: DataFrame,
    links: DataFrame,
    draws: DataFrame,
    logins: DataFrame,
    labels: DataFrame,
    label: str = "is_abnormal_payment",
) -> DataFrame:
    """``abnormal_score`` in [0, 1] for every users row; higher is more suspect."""
    checkpoint_dir(users.sparkSession)
    feats = account_features(users, payments, links, draws, logins).checkpoint()
    train = (
        labels.where(F.col(label).isNotNull() & (F.col("user_id") % 2 == 0))
        .select("user_id", F.col(label).cast("double").alias("label"))
        .join(feats, "user_id")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(feats)
    learnt = vector_to_array("probability").getItem(1)
    return scored.select(F.col("user_id").cast("bigint"), learnt.alias("abnormal_score"))
