"""A stored table of what every player did on every day, kept up to date by deliveries in any order.

The rows delivered so far are stored by day beside the table.  A delivery is reduced to the
rows that are new; the days these can change are computed afresh from all their rows and
replaced, the others are left alone.  The table is written before the new rows are
stored, so a delivery that stopped midway is simply delivered again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lootaudit import vocabulary as V
from lootaudit.plans.storage import merge_payment_versions
from lootaudit.schemas import SCHEMAS
from lootaudit.session import checkpoint_dir

#: The column that dates a row of each table.
DATED_BY = {"login_sessions": "login_date", "gacha_results": "gacha_time", "payments": "payment_time"}
MEASURES = (
    "session_count",
    "play_minutes",
    "draw_count",
    "legendary_count",
    "payment_count",
    "gross_amount",
    "refunded_amount",
)
_ACTIVITY = T.StructType(
    [*[T.StructField(n, T.LongType()) for n in ("user_id", *MEASURES)], T.StructField("activity_date", T.DateType())]
)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows stored at ``path``, which is laid out empty the first time."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(schema.names[-1]).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _days(*tables: DataFrame) -> list[dt.date]:
    """The distinct days of some rows: at most one value per day of the calendar."""
    days = reduce(DataFrame.union, [t.select("day") for t in tables])
    return [r["day"] for r in days.where("day IS NOT NULL").distinct().collect()]


def _per_day(rows: DataFrame, **sums: Column) -> DataFrame:
    """One row per player and day with all of MEASURES, those not given at 0."""
    zero = F.lit(0).cast("bigint")
    grouped = rows.where("user_id IS NOT NULL").groupBy("user_id", F.col("day").alias("activity_date"))
    found = grouped.agg(*[F.coalesce(c.cast("bigint"), zero).alias(n) for n, c in sums.items()])
    return found.select("user_id", "activity_date", *[F.col(m) if m in sums else zero.alias(m) for m in MEASURES])


def daily_activity(logins: DataFrame, draws: DataFrame, purchases: DataFrame) -> DataFrame:
    """What each player did on each ``day`` of the given rows; ``purchases`` has one row per payment."""
    one, minutes = F.count(F.lit(1)), F.col("session_duration_min")
    parts = [
        _per_day(logins, session_count=one, play_minutes=F.sum(F.when(minutes.between(1, 1_440), minutes))),
        _per_day(draws, draw_count=one, legendary_count=F.count_if(F.col("item_grade") == V.GRADE_LEGENDARY)),
        _per_day(
            purchases,
            payment_count=one,
            gross_amount=F.sum("amount"),
            refunded_amount=F.sum(F.when(F.col("is_refunded"), F.col("amount"))),
        ),
    ]
    every = reduce(DataFrame.unionByName, parts)
    return every.groupBy("user_id", "activity_date").agg(*[F.sum(m).alias(m) for m in MEASURES])


def update_daily_activity(spark: SparkSession, delivery: dict[str, DataFrame], target: str) -> list[dt.date]:
    """Fold logins, draws and payments into the table at ``target``; return the days that were rewritten.

    ``delivery`` maps table names to rows; tables may be left out.  Rows equal in all
    columns count once, over all deliveries.  A payment may change the day of an earlier
    row with its ``payment_id``: by a refund, or because the two contradict each other.
    """
    checkpoint_dir(spark)
    old, new = {}, {}
    for name, column in DATED_BY.items():
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("day", T.DateType())])
        old[name] = _stored(spark, f"{target}/{name}", schema)
        given = delivery.get(name, spark.createDataFrame([], SCHEMAS[name])).select(*SCHEMAS[name].names)
        given = given.withColumn("day", F.col(column).cast("date"))
        if name != "payments":
            given = given.where("day IS NOT NULL AND user_id IS NOT NULL")
        held = old[name].where(F.col("day").isin(_days(given)) | F.col("day").isNull())
        new[name] = given.subtract(held).checkpoint()

    every = {name: old[name].unionByName(new[name]) for name in DATED_BY}
    versions = every["payments"].join(new["payments"].select("payment_id").distinct(), "payment_id", "left_semi")
    days = sorted(_days(new["login_sessions"], new["gacha_results"], versions))
    if days:
        changed = F.col("day").isin(days)
        # A payment of these days is judged by all rows with its key, whatever their day.
        keys = every["payments"].where(changed).select("payment_id").distinct()
        purchases, _ = merge_payment_versions(every["payments"].join(keys, "payment_id", "left_semi"))
        purchases = purchases.withColumn("day", F.col("payment_time").cast("date")).where(changed)
        fresh = daily_activity(every["login_sessions"].where(changed), every["gacha_results"].where(changed), purchases)
        fresh = fresh.select(*_ACTIVITY.names).checkpoint()
        path = f"{target}/activity"
        _stored(spark, path, _ACTIVITY)
        laid = fresh.repartitionByRange("activity_date", "user_id")
        laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("activity_date").parquet(path)
        # Days without any activity left have no rows that could replace the earlier ones.
        for day in set(days) - set(_days(fresh.withColumnRenamed("activity_date", "day"))):
            fresh.drop("activity_date").limit(0).write.mode("overwrite").parquet(f"{path}/activity_date={day}")
    for name, rows in new.items():
        if not rows.isEmpty():
            rows.repartitionByRange("day", SCHEMAS[name].names[0]).write.mode("append").partitionBy("day").parquet(f"{target}/{name}")
    return days


def read_daily_activity(spark: SparkSession, target: str) -> DataFrame:
    """The stored table, one row per player and day."""
    return _stored(spark, f"{target}/activity", _ACTIVITY).select("user_id", "activity_date", *MEASURES)


DAILY_USER_ACTIVITY_SQL = f"""
WITH s AS (
  SELECT user_id, login_date AS activity_date, count(*) AS session_count,
         sum(session_duration_min) FILTER (WHERE session_duration_min BETWEEN 1 AND 1440) AS play_minutes
  FROM (SELECT DISTINCT * FROM login_sessions) GROUP BY ALL),
g AS (
  SELECT user_id, CAST(gacha_time AS DATE) AS activity_date, count(*) AS draw_count,
         count(*) FILTER (WHERE item_grade = '{V.GRADE_LEGENDARY}') AS legendary_count
  FROM (SELECT DISTINCT * FROM gacha_results) GROUP BY ALL),
c AS (
  SELECT any_value(user_id) AS user_id, CAST(any_value(payment_time) AS DATE) AS activity_date,
         any_value(amount) AS amount, bool_or(is_refunded) AS refunded
  FROM payments GROUP BY payment_id
  HAVING count(DISTINCT row(user_id, payment_time, amount, product_id, product_type, device_id, payment_method)) = 1),
p AS (
  SELECT user_id, activity_date, count(*) AS payment_count, sum(amount) AS gross_amount,
         sum(amount) FILTER (WHERE refunded) AS refunded_amount FROM c GROUP BY ALL)
SELECT user_id, activity_date, {", ".join(f"CAST(coalesce({m}, 0) AS BIGINT) AS {m}" for m in MEASURES)}
FROM s FULL JOIN g USING (user_id, activity_date) FULL JOIN p USING (user_id, activity_date)
WHERE user_id IS NOT NULL AND activity_date IS NOT NULL
"""
