"""Plan shapes and cross-table laws: no cartesian products or row-at-a-time Python,
activity rolled up before the member join, and reports that add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import approx, gold, insights, silver
from memberlake.jobs.common import Run
from memberlake.plans import gold as gold_plans

READ_ONLY_JOBS = [
    insights.daily_active_members,
    insights.attendance_streaks,
    insights.rolling_attendance,
    insights.onboarding_lag,
    insights.class_duration_stats,
    insights.facility_utilization_daily,
    insights.member_activity_daily,
    insights.retail_revenue_by_plan,
    insights.top_spenders,
    insights.top_classes_by_month,
    insights.co_purchase_pairs,
    insights.weekly_revenue_change,
    insights.weekly_sales_forecast,
    insights.member_ltv,
    insights.churn_cohorts,
    insights.churn_rate_by_plan,
    insights.cancellation_reasons,
    insights.member_360,
    insights.inactive_members,
    insights.redelivered_rows,
    insights.normalize_sku,
    insights.parse_timestamps,
    insights.price_mismatch_report,
    insights.table_audit,
    approx.approx_daily_active_members,
    approx.duration_percentiles,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_row_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_member_reports_roll_up_before_the_member_join(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = Run(spark, sf0001)
        plan = _plan(gold_plans.checkin_behavior(run.checkin_days, run.as_of))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The check-in side reaches the join through a final aggregate on (member, day, class).
    assert "hashpartitioning(member_id" in plan
    assert plan.count("HashAggregate") >= 4


def test_weekday_plus_weekend_is_total(spark, odd):
    rows = gold.checkin_behavior(spark, odd).where(
        (F.col("weekday_checkins") + F.col("weekend_checkins") != F.col("total_checkins"))
        | (F.col("active_days") > F.col("total_checkins"))
    )
    assert rows.count() == 0


def test_revenue_tables_share_one_total(spark, odd):
    totals = {
        "daily": gold.retail_revenue_daily(spark, odd).agg(F.sum("daily_revenue")).first()[0],
        "product": gold.retail_revenue_by_product(spark, odd).agg(F.sum("product_revenue")).first()[0],
        "member": gold.retail_revenue_by_member(spark, odd).agg(F.sum("member_revenue")).first()[0],
        "day_product": gold.retail_revenue_by_day_product(spark, odd).agg(F.sum("daily_product_revenue")).first()[0],
        "demo": gold.retail_revenue_by_demo(spark, odd).agg(F.sum("total_revenue")).first()[0],
        "silver": silver.silver_retail(spark, odd).agg(F.sum("price")).first()[0],
    }
    assert len(set(totals.values())) == 1, totals


def test_member_tables_have_one_row_per_member(spark, odd):
    members = silver.silver_members(spark, odd).count()
    for job in (gold.member_retention, gold.features_churn, insights.member_360, insights.member_ltv):
        df = job(spark, odd)
        assert df.count() == members == df.select("member_id").distinct().count()


def test_results_do_not_depend_on_shuffle_width(spark, odd):
    before = sorted(gold.checkin_behavior(spark, odd).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(gold.checkin_behavior(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
