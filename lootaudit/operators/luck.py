"""How luck and spending go together: odds by what a player had spent, and what early luck leads to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.joins import broadcast_if_small

#: Lower bounds of the classes of earlier spending, in KRW.
SPEND_CLASSES = (0, 1, 10_000, 100_000, 1_000_000)
PULL_SIZE = 10
RETURN_DAYS = 7
PAY_HOURS = 168


def spend_milestones(purchases: DataFrame, totals: tuple[int, ...]) -> DataFrame:
    """Per buyer, the time at which their purchases first added up to each of ``totals``.

    The columns are ``user_id`` and ``reached_<total>``, NULL if never reached.  Amounts
    must be positive.  Purchases are summed per day first; only the few days on which
    a total is reached are looked at in order of time.
    """
    paid = purchases.select("user_id", "payment_time", "amount", F.col("payment_time").cast("date").alias("day"))
    daily = paid.groupBy("user_id", "day").agg(F.sum("amount").alias("spent"))
    through = F.sum("spent").over(Window.partitionBy("user_id").orderBy("day"))
    days = daily.select("user_id", "day", (through - F.col("spent")).alias("before"), through.alias("through"))
    reached = F.lit(False)
    for total in totals:
        reached = reached | ((F.col("before") < total) & (F.col("through") >= total))
    running = F.col("before") + F.sum("amount").over(Window.partitionBy("user_id", "day").orderBy("payment_time"))
    ordered = paid.join(days.where(reached), ["user_id", "day"]).withColumn("running", running)
    return ordered.groupBy("user_id").agg(
        *[F.min(F.when(F.col("running") >= total, F.col("payment_time"))).alias(f"reached_{total}") for total in totals]
    )


def odds_by_prior_spend(purchases: DataFrame, draws: DataFrame, banners: DataFrame) -> DataFrame:
    """Legendary draws per banner and class of earlier spending, each class tested against the others.

    ``purchases`` has one current row per payment.  Guaranteed draws are left out.  A
    draw belongs to the class of what its player had spent before it, refunded or not.
    ``z_score`` is that of a two-proportion test with pooled odds.
    """
    paid = purchases.where((F.col("amount") > 0) & F.col("user_id").isNotNull() & F.col("payment_time").isNotNull())
    steps = SPEND_CLASSES[1:]
    limits = banners.select("banner_id", "pity_threshold")
    ordinary = (
        draws.where(F.col("gacha_time").isNotNull())
        .join(broadcast_if_small(limits), "banner_id")
        .where(F.col("pity_count") < F.col("pity_threshold"))
        .distinct()
    )
    spend_from = F.lit(SPEND_CLASSES[0])
    for total in steps:
        spend_from = F.when(F.col(f"reached_{total}") < F.col("gacha_time"), total).otherwise(spend_from)
    counts = (
        ordinary.join(spend_milestones(paid, steps), "user_id", "left")
        .groupBy("banner_id", spend_from.cast("bigint").alias("spend_from"))
        .agg(
            F.count(F.lit(1)).alias("draw_count"),
            F.count_if(F.coalesce(F.col("item_grade") == V.GRADE_LEGENDARY, F.lit(False))).alias("legend_count"),
        )
    )
    # One row per banner and class is left here.
    banner = Window.partitionBy("banner_id")
    n, x = F.col("draw_count"), F.col("legend_count")
    m, y = F.sum(n).over(banner) - n, F.sum(x).over(banner) - x
    odds = (x + y) / (n + m)
    spread = F.sqrt(odds * (1 - odds) * (1 / n + F.try_divide(F.lit(1), m)))
    tested = (m > 0) & (x + y > 0) & (x + y < n + m)
    return counts.select(
        "banner_id", "spend_from", "draw_count", "legend_count", F.when(tested, (x / n - F.try_divide(y, m)) / spread).alias("z_score")
    )


def first_ten_pulls(draws: DataFrame) -> DataFrame:
    """Each player's earliest ten-pull per banner that starts a new run toward the guarantee."""
    first = F.min(F.struct("gacha_id", F.coalesce(F.col("pity_count") != 1, F.lit(True)).alias("midway")))
    pulls = (
        draws.where(F.col("gacha_time").isNotNull() & F.col("user_id").isNotNull())
        .distinct()
        .groupBy("user_id", "banner_id", "gacha_time")
        .agg(
            F.count(F.lit(1)).alias("pulled"),
            first.alias("first"),
            F.coalesce(F.bool_or(F.col("item_grade") == V.GRADE_LEGENDARY), F.lit(False)).alias("got_legendary"),
        )
        .where((F.col("pulled") == PULL_SIZE) & ~F.col("first.midway"))
    )
    earliest = F.min(F.struct("gacha_time", "got_legendary")).alias("pull")
    return pulls.groupBy("user_id", "banner_id").agg(earliest).select("user_id", "banner_id", "pull.*")


def early_luck_effect(purchases: DataFrame, draws: DataFrame, logins: DataFrame) -> DataFrame:
    """Whether players come back and pay after a lucky or an unlucky first ten-pull, per banner.

    ``purchases`` has one current row per payment; refunded ones do not count.
    """
    pulls = first_ten_pulls(draws)
    day = F.col("gacha_time").cast("date")
    logged = logins.select(F.col("user_id").alias("_user"), "login_date").distinct()
    soon = F.col("login_date").between(F.date_add(day, 1), F.date_add(day, RETURN_DAYS))
    back = pulls.join(logged, (F.col("user_id") == F.col("_user")) & soon, "left_semi")
    paid = purchases.where(~F.col("is_refunded") & (F.col("amount") > 0)).select(F.col("user_id").alias("_user"), "payment_time", "amount")
    after = (F.col("payment_time") > F.col("gacha_time")) & (
        F.col("payment_time") <= F.col("gacha_time") + F.expr(f"INTERVAL {PAY_HOURS} HOURS")
    )
    spent = (
        pulls.join(paid, (F.col("user_id") == F.col("_user")) & after)
        .groupBy("user_id", "banner_id", "got_legendary")
        .agg(F.sum("amount").cast("double").alias("spent"))
    )
    key = ["banner_id", "got_legendary"]
    one, none = F.lit(1), F.lit(0)
    # Every player adds one row per fact, so that no hot player is joined a second time.
    facts = (
        pulls.select(*key, one.alias("player"), none.alias("back"), none.alias("payer"), F.lit(0.0).alias("spent"))
        .unionByName(back.select(*key, none.alias("player"), one.alias("back"), none.alias("payer"), F.lit(0.0).alias("spent")))
        .unionByName(spent.select(*key, none.alias("player"), none.alias("back"), one.alias("payer"), "spent"))
    )
    players = F.sum("player")
    return facts.groupBy(*key).agg(
        players.cast("bigint").alias("player_count"),
        (F.sum("back") * 100 / players).alias("returned_pct"),
        (F.sum("payer") * 100 / players).alias("paid_pct"),
        (F.sum("spent") / players).alias("spend_per_player"),
    )


#: One current row per purchase, as DuckDB SQL: refunded if any version is, conflicting ids left out.
CURRENT_PURCHASES_SQL = """
  SELECT payment_id, any_value(user_id) AS user_id, any_value(payment_time) AS payment_time, any_value(amount) AS amount,
         bool_or(is_refunded) AS is_refunded, max(refund_time) FILTER (WHERE is_refunded) AS refund_time
  FROM payments GROUP BY payment_id
  HAVING count(DISTINCT row(user_id, payment_time, amount, product_id, product_type, device_id, payment_method)) = 1
"""

ODDS_BY_PRIOR_SPEND_SQL = f"""
WITH current AS ({CURRENT_PURCHASES_SQL}),
paid AS (
  SELECT user_id, payment_time AS at, sum(sum(amount)) OVER (PARTITION BY user_id ORDER BY payment_time) AS total
  FROM current WHERE amount > 0 AND payment_time IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id, payment_time),
d AS (
  SELECT DISTINCT g.* FROM gacha_results g JOIN probability_disclosure b USING (banner_id)
  WHERE gacha_time IS NOT NULL AND pity_count < pity_threshold),
c AS (
  SELECT banner_id, coalesce(item_grade = '{V.GRADE_LEGENDARY}', false) AS legend,
         CASE WHEN total >= 1000000 THEN 1000000 WHEN total >= 100000 THEN 100000 WHEN total >= 10000 THEN 10000
              WHEN total >= 1 THEN 1 ELSE 0 END AS spend_from
  FROM d ASOF LEFT JOIN paid ON d.user_id = paid.user_id AND d.gacha_time > paid.at),
n AS (SELECT banner_id, spend_from, count(*) AS n, count(*) FILTER (WHERE legend) AS x FROM c GROUP BY ALL),
o AS (SELECT a.banner_id, a.spend_from, a.n, a.x, sum(b.n) AS m, sum(b.x) AS y
      FROM n a LEFT JOIN n b ON a.banner_id = b.banner_id AND a.spend_from <> b.spend_from GROUP BY ALL)
SELECT banner_id, CAST(spend_from AS BIGINT) AS spend_from, n AS draw_count, x AS legend_count,
       CASE WHEN m > 0 AND x + y > 0 AND x + y < n + m
            THEN (x / n - y / m) / sqrt((x + y) / (n + m) * (1 - (x + y) / (n + m)) * (1 / n + 1 / m)) END AS z_score
FROM o
"""

EARLY_LUCK_EFFECT_SQL = f"""
WITH current AS ({CURRENT_PURCHASES_SQL}),
d AS (SELECT DISTINCT * FROM gacha_results WHERE gacha_time IS NOT NULL),
tens AS (
  SELECT user_id, banner_id, gacha_time, coalesce(bool_or(item_grade = '{V.GRADE_LEGENDARY}'), false) AS got_legendary
  FROM (SELECT *, min(gacha_id) OVER (PARTITION BY user_id, banner_id, gacha_time) AS low FROM d)
  GROUP BY ALL HAVING count(*) = 10 AND count(*) FILTER (WHERE gacha_id = low AND pity_count = 1) > 0),
p AS (SELECT * FROM tens QUALIFY row_number() OVER (PARTITION BY user_id, banner_id ORDER BY gacha_time) = 1),
f AS (
  SELECT banner_id, got_legendary,
         EXISTS (SELECT 1 FROM login_sessions l WHERE l.user_id = p.user_id
                 AND l.login_date - CAST(p.gacha_time AS DATE) BETWEEN 1 AND 7) AS back,
         (SELECT sum(amount) FROM current c WHERE c.user_id = p.user_id AND NOT c.is_refunded AND c.amount > 0
          AND c.payment_time > p.gacha_time AND c.payment_time <= p.gacha_time + INTERVAL 168 HOUR) AS spent
  FROM p)
SELECT banner_id, got_legendary, count(*) AS player_count, 100.0 * count(*) FILTER (WHERE back) / count(*) AS returned_pct,
       100.0 * count(spent) / count(*) AS paid_pct, CAST(coalesce(sum(spent), 0) AS DOUBLE) / count(*) AS spend_per_player
FROM f GROUP BY ALL
"""
