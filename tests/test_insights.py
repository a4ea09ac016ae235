"""Analyses and quality checks equal their plain-SQL statements on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import insights
from memberlake.plans import sql_text
from tests.checks import assert_same_rows, duckdb_over

JOBS = {
    "daily_active_members": insights.daily_active_members,
    "dedupe_checkins": insights.dedupe_checkins,
    "latest_checkins": insights.latest_checkins,
    "attendance_streaks": insights.attendance_streaks,
    "rolling_attendance": insights.rolling_attendance,
    "onboarding_lag": insights.onboarding_lag,
    "class_duration_stats": insights.class_duration_stats,
    "facility_utilization_daily": insights.facility_utilization_daily,
    "member_activity_daily": insights.member_activity_daily,
    "retail_revenue_by_plan": insights.retail_revenue_by_plan,
    "top_spenders": insights.top_spenders,
    "top_classes_by_month": insights.top_classes_by_month,
    "co_purchase_pairs": insights.co_purchase_pairs,
    "weekly_revenue_change": insights.weekly_revenue_change,
    "weekly_sales_forecast": insights.weekly_sales_forecast,
    "member_ltv": insights.member_ltv,
    "churn_cohorts": insights.churn_cohorts,
    "churn_rate_by_plan": insights.churn_rate_by_plan,
    "cancellation_reasons": insights.cancellation_reasons,
    "member_360": insights.member_360,
    "inactive_members": insights.inactive_members,
    "quality_report": insights.quality_report,
    "rejected_activity": insights.rejected_activity,
    "redelivered_rows": insights.redelivered_rows,
    "normalize_sku": insights.normalize_sku,
    "parse_timestamps": insights.parse_timestamps,
    "price_mismatch_report": insights.price_mismatch_report,
    "category_revenue": insights.category_revenue,
    "member_visit_gaps": insights.member_visit_gaps,
    "table_audit": insights.table_audit,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd, lake_dir, name):
    result = JOBS[name](spark, odd, lake=lake_dir)
    assert_same_rows(result, duckdb_over(odd), sql_text.statement(name))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_at_scale(spark, sf001, lake_dir, name):
    result = JOBS[name](spark, sf001, lake=lake_dir)
    assert_same_rows(result, duckdb_over(sf001), sql_text.statement(name))


def test_unknown_joining_date_leaves_tenure_unknown(spark, odd):
    df = insights.member_ltv(spark, odd)
    unknown = df.where(F.col("tenure_days").isNull())
    assert unknown.count() > 0
    assert unknown.where(F.col("spend_per_30_days").isNotNull()).count() == 0
    assert df.where(F.col("tenure_days") < 1).count() == 0
