"""One job per report: read the tables it needs from ``folder`` and run it.

Each job takes ``(spark, folder)``, where ``folder`` holds one
``<table>.parquet`` per game table, and returns the report as a lazy
DataFrame.  Reading is lazy too, so only the columns and rows a report uses
are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lootaudit.operators import anomalies as an
from lootaudit.operators import approx as ax
from lootaudit.operators import draw_spend as ds
from lootaudit.operators import drop_rates as dr
from lootaudit.operators import early_retention as er
from lootaudit.operators import exposure as ex
from lootaudit.operators import features as ft
from lootaudit.operators import graph as gr
from lootaudit.operators import lifecycle as lc
from lootaudit.operators import luck as lk
from lootaudit.operators import payment_rules as pr
from lootaudit.operators import profile as pf
from lootaudit.operators import quality as qa
from lootaudit.operators import restatement as rs
from lootaudit.operators import revenue as rv
from lootaudit.operators import scoring as sc
from lootaudit.operators import segmentation as sn
from lootaudit.operators import segments as sg
from lootaudit.plans import daily_activity as da
from lootaudit.plans import label_repair as lr
from lootaudit.plans import reconciliation as rc
from lootaudit.plans import storage as st
from lootaudit.session import job_dir
from lootaudit.sources.tables import read_table, read_tables, table_path
from lootaudit.streaming import payment_streams as ps


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Revenue restatement


def run_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rv.net_revenue(*_t(spark, folder, "payments", "device_accounts"))


def run_revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    return rv.revenue_waterfall(*_t(spark, folder, "payments", "device_accounts"))


def run_top_tier_shift(spark: SparkSession, folder: str) -> DataFrame:
    return rv.top_tier_shift(*_t(spark, folder, "users", "payments", "device_accounts"))


def run_net_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rv.net_value_segments(*_t(spark, folder, "users", "payments", "device_accounts"))


def run_top_net_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return rv.top_net_spenders(*_t(spark, folder, "users", "payments", "device_accounts"))


def run_monthly_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rv.monthly_net_revenue(*_t(spark, folder, "payments", "device_accounts"))


def run_cluster_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rv.cluster_net_revenue(*_t(spark, folder, "payments", "device_accounts"))


def run_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return rv.daily_revenue(*_t(spark, folder, "payments"))


# Shared features


def run_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return ft.spend_tiers(*_t(spark, folder, "payments"))


def run_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    (logins,) = _t(spark, folder, "login_sessions")
    return ft.activity_span(logins)


def run_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    m = ft.monthly_spend(*_t(spark, folder, "payments"))
    return m.select("user_id", "pay_month", F.col("month_amount").cast("bigint"))


def run_spend_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return ft.spend_volatility(*_t(spark, folder, "payments"))


def run_retention_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ft.retention_flags(*_t(spark, folder, "users", "login_sessions"))


def run_draw_detail(spark: SparkSession, folder: str) -> DataFrame:
    return ft.draw_detail(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_user_refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    return ft.user_refund_rates(*_t(spark, folder, "payments"))


def run_device_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ft.device_account_counts(*_t(spark, folder, "device_accounts"))


def run_shared_device_flags(spark: SparkSession, folder: str) -> DataFrame:
    return ft.shared_device_flags(*_t(spark, folder, "device_accounts"))


def run_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return ft.user_revenue(*_t(spark, folder, "users", "payments", "device_accounts"))


# Segmentation and retention


def run_payer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sg.payer_summary(*_t(spark, folder, "payments"))


def run_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return sg.revenue_concentration(*_t(spark, folder, "payments"))


def run_activity_by_payer_type(spark: SparkSession, folder: str) -> DataFrame:
    return sg.activity_by_payer_type(*_t(spark, folder, "login_sessions", "payments"))


def run_top_tier_activity(spark: SparkSession, folder: str) -> DataFrame:
    return sg.top_tier_activity(*_t(spark, folder, "payments", "login_sessions"))


def run_top_spender_retention(spark: SparkSession, folder: str) -> DataFrame:
    return sg.top_spender_retention(*_t(spark, folder, "users", "payments", "login_sessions"))


def run_volatility_by_random_share(spark: SparkSession, folder: str) -> DataFrame:
    return sg.volatility_by_random_share(*_t(spark, folder, "payments"))


def run_retention_by_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return sg.retention_by_volatility(*_t(spark, folder, "users", "payments", "login_sessions"))


def run_retention_by_spend_tier(spark: SparkSession, folder: str) -> DataFrame:
    return sg.retention_by_spend_tier(*_t(spark, folder, "users", "payments", "login_sessions"))


# Drop-rate verification


def run_drop_rate_by_banner_type(spark: SparkSession, folder: str) -> DataFrame:
    return dr.drop_rate_by_banner_type(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_pity_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return dr.pity_thresholds(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_drop_rate_by_pity_stage(spark: SparkSession, folder: str) -> DataFrame:
    return dr.drop_rate_by_pity_stage(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_drop_rate_by_banner(spark: SparkSession, folder: str) -> DataFrame:
    return dr.drop_rate_by_banner(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_effective_drop_rate(spark: SparkSession, folder: str) -> DataFrame:
    return dr.effective_drop_rate(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_drop_rate_significance(spark: SparkSession, folder: str) -> DataFrame:
    return dr.drop_rate_significance(*_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_pity_sequence_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dr.pity_sequence_audit(*_t(spark, folder, "gacha_results"))


# Payment anomalies


def run_refund_rate_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return an.refund_rate_deciles(*_t(spark, folder, "payments"))


def run_accounts_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return an.accounts_per_device(*_t(spark, folder, "device_accounts"))


def run_refund_rate_by_device_flag(spark: SparkSession, folder: str) -> DataFrame:
    return an.refund_rate_by_device_flag(*_t(spark, folder, "payments", "device_accounts"))


def run_payment_hours_by_device_flag(spark: SparkSession, folder: str) -> DataFrame:
    return an.payment_hours_by_device_flag(*_t(spark, folder, "payments", "device_accounts"))


def run_night_payment_share(spark: SparkSession, folder: str) -> DataFrame:
    return an.night_payment_share(*_t(spark, folder, "payments", "device_accounts"))


def run_refund_latency(spark: SparkSession, folder: str) -> DataFrame:
    return an.refund_latency(*_t(spark, folder, "payments", "device_accounts"))


def run_spend_around_device_link(spark: SparkSession, folder: str) -> DataFrame:
    return an.spend_around_device_link(*_t(spark, folder, "payments", "device_accounts"))


def run_payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return an.payment_gaps(*_t(spark, folder, "payments"))


def run_refund_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return an.refund_bursts(*_t(spark, folder, "payments", "device_accounts"))


def run_detection_quality(spark: SparkSession, folder: str) -> DataFrame:
    return an.detection_quality(*_t(spark, folder, "device_accounts", "ground_truth_labels"))


def run_refund_device_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return an.refund_device_overlap(*_t(spark, folder, "payments", "device_accounts"))


# Data quality


def run_data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return qa.data_quality_report(
        *_t(spark, folder, "users", "payments", "probability_disclosure", "gacha_results", "login_sessions")
    )


def run_validate_contract(spark: SparkSession, folder: str) -> DataFrame:
    return qa.validate_contract(read_tables(spark, folder))


def run_duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_payments(*_t(spark, folder, "payments"))


def run_duplicate_draws(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_draws(*_t(spark, folder, "gacha_results"))


# Lifecycle, graph, profile, sketches and scoring


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return lc.cohort_retention(*_t(spark, folder, "users", "login_sessions"))


def run_onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return lc.onboarding_funnel(*_t(spark, folder, "onboarding_events"))


def run_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return gr.account_clusters(*_t(spark, folder, "device_accounts"))


def run_cluster_refund_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return gr.cluster_refund_concentration(*_t(spark, folder, "device_accounts", "payments"))


def run_user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return pf.user_profile(*_t(spark, folder, "users", "payments", "device_accounts", "login_sessions"))


def run_approx_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_spend_quantiles(*_t(spark, folder, "payments"))


def run_approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_daily_active_users(*_t(spark, folder, "login_sessions"))


def run_approx_device_account_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_device_account_counts(*_t(spark, folder, "device_accounts"))


def run_approx_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return ax.approx_spend_tiers(*_t(spark, folder, "payments"))


def run_early_retention_model(spark: SparkSession, folder: str) -> DataFrame:
    names = ("users", "payments", "gacha_results", "onboarding_events", "login_sessions")
    return er.early_retention_model(*_t(spark, folder, *names))


def run_abnormal_payer_model(spark: SparkSession, folder: str) -> DataFrame:
    return sc.abnormal_payer_model(
        *_t(
            spark,
            folder,
            "users",
            "payments",
            "device_accounts",
            "gacha_results",
            "login_sessions",
            "ground_truth_labels",
        )
    )


def run_distorted_banner_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return ex.distorted_banner_exposure(
        *_t(spark, folder, "gacha_results", "probability_disclosure", "ground_truth_labels")
    )


def run_cohort_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return lc.cohort_lifetime_value(*_t(spark, folder, "users", "payments", "device_accounts"))


def run_segmentation_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return sn.segmentation_comparison(*_t(spark, folder, "users", "payments", "login_sessions"))


def run_month_end_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return rs.month_end_restatement(*_t(spark, folder, "payments", "device_accounts"))


def _draw_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Which purchase paid for which draw; not among the tables that the audit loads."""
    return spark.read.parquet(table_path(folder, "draw_purchases"))


def run_banner_revenue_by_draw_cost(spark: SparkSession, folder: str) -> DataFrame:
    return ds.banner_revenue_by_draw_cost(*_t(spark, folder, "payments", "gacha_results"), _draw_purchases(spark, folder))


def run_odds_compensation(spark: SparkSession, folder: str) -> DataFrame:
    payments, draws, banners = _t(spark, folder, "payments", "gacha_results", "probability_disclosure")
    purchases, _ = st.merge_payment_versions(payments)
    return ds.odds_compensation(purchases, draws, banners, _draw_purchases(spark, folder))


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per payment, refund updates applied."""
    return st.merge_payment_versions(read_table(spark, folder, "payments"))[0]


def run_odds_by_prior_spend(spark: SparkSession, folder: str) -> DataFrame:
    return lk.odds_by_prior_spend(_purchases(spark, folder), *_t(spark, folder, "gacha_results", "probability_disclosure"))


def run_early_luck_effect(spark: SparkSession, folder: str) -> DataFrame:
    return lk.early_luck_effect(_purchases(spark, folder), *_t(spark, folder, "gacha_results", "login_sessions"))


def run_monitoring_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return pr.monitoring_rule_backtest(_purchases(spark, folder), *_t(spark, folder, "device_accounts"))


def run_refund_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return pr.refund_risk_model(_purchases(spark, folder), *_t(spark, folder, "users", "device_accounts"))


# Stored tables and streams.  Output goes to a stable folder per job and
# input folder under the session warehouse, so reruns replace (or, for
# streams, resume) their own earlier output.


def run_load_game_tables(spark: SparkSession, folder: str) -> DataFrame:
    return st.load_game_tables(spark, folder, job_dir(spark, "load_game_tables", folder))


def run_quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return st.quarantine_invalid_rows(
        spark, read_tables(spark, folder), job_dir(spark, "quarantine_invalid_rows", folder)
    )


def run_write_clustered_tables(spark: SparkSession, folder: str) -> DataFrame:
    return st.write_clustered_tables(
        spark, read_tables(spark, folder), job_dir(spark, "write_clustered_tables", folder)
    )


def run_daily_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    target = job_dir(spark, "daily_user_activity", folder)
    da.update_daily_activity(spark, read_tables(spark, folder, da.DATED_BY), target)
    return da.read_daily_activity(spark, target)


def run_reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    users, payments, draws, events, links = _t(
        spark, folder, "users", "payments", "gacha_results", "onboarding_events", "device_accounts"
    )
    compared = rc.compare_sources(users, payments, draws, _draw_purchases(spark, folder), events, links)
    return rc.reconcile_sources(spark, compared, job_dir(spark, "reconcile_sources", folder))


def run_repair_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lr.repair_category_labels(spark, read_tables(spark, folder), job_dir(spark, "repair_category_labels", folder))


def run_merge_refund_updates(spark: SparkSession, folder: str) -> DataFrame:
    (payments,) = _t(spark, folder, "payments")
    return st.merge_refund_updates(spark, payments, job_dir(spark, "merge_refund_updates", folder))


def _feed(folder: str) -> str:
    return table_path(folder, "payments")


def run_payment_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ps.payment_stream_ingest(spark, _feed(folder), job_dir(spark, "payment_stream_ingest", folder))


def run_hourly_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    return ps.hourly_revenue_stream(spark, _feed(folder), job_dir(spark, "hourly_revenue_stream", folder))


def run_night_payment_monitor(spark: SparkSession, folder: str) -> DataFrame:
    (links,) = _t(spark, folder, "device_accounts")
    return ps.night_payment_monitor(
        spark, _feed(folder), links, job_dir(spark, "night_payment_monitor", folder)
    )


def run_stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    (users,) = _t(spark, folder, "users")
    return ps.stream_quality_counts(
        spark, _feed(folder), users, job_dir(spark, "stream_quality_counts", folder)
    )


def run_full_audit(spark: SparkSession, folder: str) -> DataFrame:
    from lootaudit.plans.audit import full_audit_run

    return full_audit_run(spark, folder, job_dir(spark, "full_audit_run", folder))
