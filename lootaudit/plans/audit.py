"""The full audit: load the tables, then run every report in order.

The order follows the questions the audit answers: is the data sound; which
segmentation explains retention; do draws pay out at the published odds;
are refunds concentrated on shared devices; and how much revenue is real.
Each report is stored as Parquet under ``target/reports/<name>``.  All reports read
the tables that the first step loaded, so exports in CSV are audited like Parquet.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lootaudit.plans import jobs
from lootaudit.plans.storage import load_game_tables
from lootaudit.session import checkpoint_dir

LOADING = "load_game_tables"
# Most reports end in a few small tasks; others use the idle cores meanwhile.
REPORTS_AT_ONCE = 4

# Reports in the order the audit runs them, after loading the tables.
AUDIT_ORDER = [
    ("validate_contract", jobs.run_validate_contract),
    ("data_quality_report", jobs.run_data_quality_report),
    ("duplicate_payments", jobs.run_duplicate_payments),
    ("duplicate_draws", jobs.run_duplicate_draws),
    ("quarantine_invalid_rows", jobs.run_quarantine_invalid_rows),
    ("payer_summary", jobs.run_payer_summary),
    ("revenue_concentration", jobs.run_revenue_concentration),
    ("activity_by_payer_type", jobs.run_activity_by_payer_type),
    ("top_tier_activity", jobs.run_top_tier_activity),
    ("top_spender_retention", jobs.run_top_spender_retention),
    ("volatility_by_random_share", jobs.run_volatility_by_random_share),
    ("retention_by_volatility", jobs.run_retention_by_volatility),
    ("retention_by_spend_tier", jobs.run_retention_by_spend_tier),
    ("cohort_retention", jobs.run_cohort_retention),
    ("onboarding_funnel", jobs.run_onboarding_funnel),
    ("drop_rate_by_banner_type", jobs.run_drop_rate_by_banner_type),
    ("pity_thresholds", jobs.run_pity_thresholds),
    ("drop_rate_by_pity_stage", jobs.run_drop_rate_by_pity_stage),
    ("drop_rate_by_banner", jobs.run_drop_rate_by_banner),
    ("drop_rate_significance", jobs.run_drop_rate_significance),
    ("effective_drop_rate", jobs.run_effective_drop_rate),
    ("pity_sequence_audit", jobs.run_pity_sequence_audit),
    ("distorted_banner_exposure", jobs.run_distorted_banner_exposure),
    ("refund_rate_deciles", jobs.run_refund_rate_deciles),
    ("accounts_per_device", jobs.run_accounts_per_device),
    ("refund_rate_by_device_flag", jobs.run_refund_rate_by_device_flag),
    ("payment_hours_by_device_flag", jobs.run_payment_hours_by_device_flag),
    ("night_payment_share", jobs.run_night_payment_share),
    ("payment_gaps", jobs.run_payment_gaps),
    ("refund_bursts", jobs.run_refund_bursts),
    ("refund_latency", jobs.run_refund_latency),
    ("spend_around_device_link", jobs.run_spend_around_device_link),
    ("detection_quality", jobs.run_detection_quality),
    ("refund_device_overlap", jobs.run_refund_device_overlap),
    ("cluster_refund_concentration", jobs.run_cluster_refund_concentration),
    ("cluster_net_revenue", jobs.run_cluster_net_revenue),
    ("net_revenue", jobs.run_net_revenue),
    ("revenue_waterfall", jobs.run_revenue_waterfall),
    ("top_tier_shift", jobs.run_top_tier_shift),
    ("net_value_segments", jobs.run_net_value_segments),
    ("monthly_net_revenue", jobs.run_monthly_net_revenue),
    ("month_end_restatement", jobs.run_month_end_restatement),
    ("daily_revenue", jobs.run_daily_revenue),
    ("cohort_lifetime_value", jobs.run_cohort_lifetime_value),
    ("segmentation_comparison", jobs.run_segmentation_comparison),
    ("top_net_spenders", jobs.run_top_net_spenders),
]

_SCHEMA = T.StructType(
    [
        T.StructField("step", T.LongType(), False),
        T.StructField("report_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def full_audit_run(spark: SparkSession, folder: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load the tables in ``folder`` (Parquet or CSV), run every report on them and store each one.

    Returns one row per report: its step number, name, stored row count and
    location.  Each report overwrites its own folder, so a rerun after a
    failure leaves a complete, consistent set.  Reports start in order, up to
    ``REPORTS_AT_ONCE`` together; none starts before all tables are loaded.
    """
    checkpoint_dir(spark)
    tables = f"{target}/tables"

    def store(step: int, name: str, job: Callable[[SparkSession, str], DataFrame]) -> tuple[int, str, int, str]:
        path = f"{target}/reports/{name}"
        job(spark, tables).write.mode("overwrite").parquet(path)
        return step, name, spark.read.parquet(path).count(), path

    done = [store(1, LOADING, lambda spark, _: load_game_tables(spark, folder, tables, fmt))]
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        # Wrapped one by one, so that each report has job properties of its own.
        started = [pool.submit(inheritable_thread_target(spark)(store), step, *report) for step, report in enumerate(AUDIT_ORDER, start=2)]
        try:
            done += [report.result() for report in started]
        finally:
            pool.shutdown(cancel_futures=True)
    return spark.createDataFrame(done, _SCHEMA)


def audit_exports(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Audit CSV exports: per table, the rows loaded and how often they break a constraint.

    Every report of the audit is stored under ``target`` too.
    """
    full_audit_run(spark, folder, target, fmt="csv")
    loaded = spark.read.parquet(f"{target}/reports/{LOADING}")
    broken = spark.read.parquet(f"{target}/reports/validate_contract").groupBy("table_name").agg(F.sum("violation_count").alias("n"))
    counts = loaded.join(broken, "table_name", "left")
    return counts.select("table_name", "row_count", F.coalesce("n", F.lit(0)).cast("bigint").alias("violation_count"))
