"""Per-user and per-draw features that several reports share.

Payment features are aggregated per user *before* any join, so a user with
very many payments (a bot) becomes one row early and never skews a join.
Money stays in exact decimals until the output, where it becomes bigint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootaudit import vocabulary as V
from lootaudit.functions.joins import broadcast_if_small
from lootaudit.functions.numeric import exact_ratio, exact_round_int, rounded_sqrt_var
from lootaudit.functions.ranking import exact_ntile
from lootaudit.functions.timeparts import month_start


def _sum_if(cond: Column, value: Column) -> Column:
    """Sum of ``value`` where ``cond`` holds; NULL when no row qualifies."""
    return F.sum(F.when(cond, value))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def payer_stats(payments: DataFrame) -> DataFrame:
    """One row per non-NULL ``user_id`` of payments with every per-user total.

    Columns: payment_count, amount_count (non-NULL amounts), total_amount,
    refunded_count, random_count, kept_count (``is_refunded`` false),
    kept_amount, refunded_amount.  Sums are NULL when no row qualifies.
    Catalyst drops the totals a caller does not use.
    """
    p = payments.where(F.col("user_id").isNotNull())
    refunded = F.col("is_refunded")
    kept = ~F.col("is_refunded")
    return p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"),
        _count_if(refunded).alias("refunded_count"),
        _count_if(F.col("product_type") == V.PRODUCT_RANDOM).alias("random_count"),
        _count_if(kept).alias("kept_count"),
        _sum_if(kept, F.col("amount")).alias("kept_amount"),
        _sum_if(refunded, F.col("amount")).alias("refunded_amount"),
    )


SPEND_ORDER = [("total_amount", True, True), ("user_id", False, False)]


def spend_tiers(payments: DataFrame, tiles: int = 5, users: DataFrame | None = None) -> DataFrame:
    """Equal-count tiers of payers by gross spend; tier 1 spends most.

    A payer is a non-NULL ``user_id`` of payments, known in ``users`` or
    not.  Totals include refunds and repeats and ignore NULL amounts; a
    payer with only NULL amounts has a NULL total and sorts first.  Ties go
    to the lower ``user_id``.  When ``users`` is given, every distinct user
    of it is ranked instead, users with no payment at a count and total of 0.
    """
    stats = payer_stats(payments).select("user_id", "payment_count", "total_amount")
    if users is not None:
        everyone = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
        stats = everyone.join(stats, "user_id", "left").select(
            "user_id",
            F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
            F.when(F.col("payment_count").isNull(), F.lit(0)).otherwise(F.col("total_amount")).alias("total_amount"),
        )
    ranked = exact_ntile(stats, tiles, SPEND_ORDER, tile_col="tier")
    return ranked.select(
        F.col("user_id").cast("bigint"),
        F.col("payment_count").cast("bigint"),
        F.col("total_amount").cast("bigint"),
        "tier",
    )


def activity_span(logins: DataFrame) -> DataFrame:
    """Days from a user's first to last login; 0 for logins on one day."""
    return (
        logins.where(F.col("user_id").isNotNull() & F.col("login_date").isNotNull())
        .groupBy("user_id")
        .agg(F.datediff(F.max("login_date"), F.min("login_date")).cast("bigint").alias("active_days"))
    )


def monthly_spend(payments: DataFrame) -> DataFrame:
    """Gross spend per payer and wall-clock calendar month with a payment."""
    return (
        payments.where(F.col("user_id").isNotNull() & F.col("payment_time").isNotNull())
        .groupBy("user_id", month_start("payment_time").alias("pay_month"))
        .agg(F.sum("amount").alias("month_amount"))
    )


def volatility_moments(payments: DataFrame) -> DataFrame:
    """Per user: ``monthly_std`` (4 dp) and ``std_e4``, the same in 1e-4 units.

    Sample standard deviation of non-NULL monthly sums; months with no
    payment are not zeros.  NULL below two months.  Exact moments keep the
    value independent of partitioning.
    """
    m = monthly_spend(payments)
    amt = F.col("month_amount")
    moments = m.groupBy("user_id").agg(
        F.count(amt).alias("_n"),
        F.sum(amt).alias("_s1"),
        F.sum(amt * amt).alias("_s2"),
    )
    std = rounded_sqrt_var(F.col("_n"), F.col("_s1"), F.col("_s2"), 4)
    return moments.select(
        "user_id",
        std.alias("monthly_std"),
        F.round(std * 10000).cast("bigint").alias("std_e4"),
    )


def spend_volatility(payments: DataFrame) -> DataFrame:
    return volatility_moments(payments).select("user_id", "monthly_std")


def retention_flags(
    users: DataFrame, logins: DataFrame, first_day: int = 21, last_day: int = 27
) -> DataFrame:
    """For every user: a login from signup + ``first_day`` to + ``last_day``?

    Both ends are included.  Never NULL: a NULL signup date, no login or a
    user too new to reach the window all give false.  Logins are reduced to
    distinct (user, day) first, so a user with many sessions adds at most
    one row per day to the join.
    """
    days = (
        logins.where(F.col("user_id").isNotNull() & F.col("login_date").isNotNull())
        .select(F.col("user_id").alias("_lu"), F.col("login_date").alias("_ld"))
        .distinct()
    )
    u = users.select("user_id", "signup_date")
    cond = (u["user_id"] == days["_lu"]) & days["_ld"].between(
        F.date_add(u["signup_date"], first_day), F.date_add(u["signup_date"], last_day)
    )
    return (
        u.join(days, cond, "left")
        .groupBy("user_id")
        .agg(F.coalesce(F.max(F.col("_lu").isNotNull()), F.lit(False)).alias("active_week4"))
    )


def draw_rows(draws: DataFrame, banners: DataFrame) -> DataFrame:
    """Draws of known banners with their odds, ``is_legend`` and progress.

    ``progress_e1`` is ``pity_progress_pct`` in tenths of a percent (exact);
    NULL when ``pity_count`` is NULL or the threshold is 0.
    """
    b = banners.select("banner_id", "banner_type", "disclosed_probability", "pity_threshold")
    d = draws.select("gacha_id", "user_id", "banner_id", "gacha_time", "pity_count", "item_grade")
    j = d.join(broadcast_if_small(b), "banner_id")
    progress = exact_round_int(F.col("pity_count"), F.col("pity_threshold"), 1000)
    return j.select(
        "gacha_id",
        "user_id",
        "banner_id",
        "gacha_time",
        "pity_count",
        "item_grade",
        F.when(F.col("item_grade") == V.GRADE_LEGENDARY, 1).otherwise(0).cast("int").alias("is_legend"),
        "banner_type",
        "disclosed_probability",
        "pity_threshold",
        progress.alias("progress_e1"),
    )


def draw_detail(draws: DataFrame, banners: DataFrame) -> DataFrame:
    """Each draw of a known banner with its published odds and progress.

    ``is_legend`` is 1 only for the exact legendary label.
    ``pity_progress_pct`` is ``100 * pity_count / pity_threshold`` at 1 dp.
    """
    r = draw_rows(draws, banners)
    return r.select(
        F.col("gacha_id").cast("bigint"),
        F.col("user_id").cast("bigint"),
        F.col("banner_id").cast("bigint"),
        "pity_count",
        "item_grade",
        "is_legend",
        "banner_type",
        "disclosed_probability",
        "pity_threshold",
        (F.col("progress_e1").cast("double") / 10.0).alias("pity_progress_pct"),
    )


def user_refund_rates(payments: DataFrame) -> DataFrame:
    """Refunded share of each payer's payments by count, 1 dp.

    A NULL ``is_refunded`` counts in the denominator only.
    """
    s = payer_stats(payments)
    return s.select(
        F.col("user_id").cast("bigint"),
        F.col("payment_count").cast("bigint"),
        exact_ratio(F.col("refunded_count"), F.col("payment_count"), 1, 100).alias("refund_rate_pct"),
    )


def refund_rate_tenths(payments: DataFrame) -> DataFrame:
    """Per payer: the rounded refund rate in tenths of a percent (exact)."""
    s = payer_stats(payments)
    return s.select(
        "user_id",
        "payment_count",
        exact_round_int(F.col("refunded_count"), F.col("payment_count"), 1000).alias("rate_e1"),
    )


def device_links(links: DataFrame) -> DataFrame:
    """Distinct (device_id, user_id) links; repeats with any date count once."""
    return (
        links.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
        .select("device_id", "user_id")
        .distinct()
    )


def device_account_counts(links: DataFrame) -> DataFrame:
    """Distinct accounts per device; device ids are compared exactly."""
    return device_links(links).groupBy("device_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("linked_user_count")
    )


def shared_device_flags(
    links: DataFrame, min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS, grain: str = "user"
) -> DataFrame:
    """One row per linked user: ``suspect`` if any device has ``min_accounts``+ users.

    Counting happens per device on distinct links and the join back is on
    the device, so no pairs of accounts are ever formed; a device shared by
    a huge number of accounts is split by adaptive skew handling.  With
    ``grain="link"`` the result has one row per distinct (device_id,
    user_id) link instead, flagged by that device alone.
    """
    if grain not in ("user", "link"):
        raise ValueError(f"grain must be 'user' or 'link', not {grain!r}")
    pairs = device_links(links)
    counts = pairs.groupBy("device_id").agg(F.count(F.lit(1)).alias("_n"))
    if grain == "link":
        return pairs.join(counts, "device_id").select(
            "device_id",
            F.col("user_id").cast("bigint"),
            F.when(F.col("_n") >= min_accounts, F.lit(V.SUSPECT)).otherwise(F.lit(V.NORMAL)).alias("device_flag"),
        )
    per_user = pairs.join(counts, "device_id").groupBy("user_id").agg(
        F.max(F.col("_n") >= min_accounts).alias("_shared")
    )
    return per_user.select(
        F.col("user_id").cast("bigint"),
        F.when(F.col("_shared"), F.lit(V.SUSPECT)).otherwise(F.lit(V.NORMAL)).alias("device_flag"),
    )


def user_revenue_parts(
    users: DataFrame,
    payments: DataFrame,
    links: DataFrame,
    min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS,
) -> DataFrame:
    """Every users row with exact gross/net spend, kept_count and device_flag."""
    stats = payer_stats(payments).select(
        "user_id", "payment_count", "total_amount", "kept_amount", "kept_count"
    )
    flags = shared_device_flags(links, min_accounts)
    j = users.select("user_id").join(stats, "user_id", "left").join(flags, "user_id", "left")
    net = F.when(F.col("device_flag") == V.NORMAL, F.coalesce("kept_amount", F.lit(0))).otherwise(F.lit(0))
    return j.select(
        "user_id",
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("total_amount", F.lit(0)).cast("bigint").alias("gross_amount"),
        net.cast("bigint").alias("net_amount"),
        F.coalesce("kept_count", F.lit(0)).cast("bigint").alias("kept_count"),
        "device_flag",
    )


def user_revenue(
    users: DataFrame,
    payments: DataFrame,
    links: DataFrame,
    min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS,
) -> DataFrame:
    """For every user: gross spend and spend neither refunded nor suspect.

    ``net_amount`` sums rows with ``is_refunded`` false for users flagged
    normal; it is 0 for suspect users and users with no device link.  Both
    default to 0 and are never NULL.
    """
    return user_revenue_parts(users, payments, links, min_accounts).select(
        F.col("user_id").cast("bigint"), "gross_amount", "net_amount"
    )
