"""Analysis jobs over the silver tables of an extract.

Each takes ``(spark, raw_dir)`` plus an optional lake root and reporting day and
returns its result; the few that keep a table (quality report, quarantine) write it
to the lake first and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.jobs.common import Run
from memberlake.plans import dues, gold, insights, occupancy, quality, survival
from memberlake.sources.schemas import FACT_IDS, FEED_TABLES


# ---- engagement -------------------------------------------------------------------------
def daily_active_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Distinct members with a valid check-in per day."""
    return insights.daily_active_members(Run(spark, raw_dir, lake, as_of).checkin_days)


def dedupe_checkins(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid check-ins with one row per member, class and day."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.dedupe_checkins(run.raw.checkins, run.members)


LATEST_CHECKINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY checkin_date DESC, checkin_id ASC) AS INT) AS position, *
FROM (SELECT * FROM silver_checkins ORDER BY checkin_date DESC, checkin_id ASC LIMIT {n})
"""


def latest_checkins(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, n: int = 50) -> DataFrame:
    """The 50 most recent valid check-ins, through an ad-hoc SQL view of silver check-ins.

    The view ``silver_checkins`` stays registered in the session for further ad-hoc
    queries.  Spark runs the query as a per-task top-n and merges only those rows.
    """
    run = Run(spark, raw_dir, lake, as_of)
    run.checkins.createOrReplaceTempView("silver_checkins")
    return spark.sql(LATEST_CHECKINS_SQL.format(n=int(n)))


def attendance_streaks(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Longest and current runs of consecutive check-in days per member."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.attendance_streaks(run.checkin_days, run.as_of)


def rolling_attendance(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Weekly check-ins per member with a four-week moving average."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.rolling_attendance(run.checkin_days, run.as_of)


def member_visit_gaps(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Visit days and the gaps between consecutive visit days per member."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.member_visit_gaps(run.checkin_days, run.as_of)


def onboarding_lag(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """How soon members of each plan make their first valid check-in."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.onboarding_lag(run.members, run.checkin_days)


def class_duration_stats(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Attendance and duration statistics per class."""
    return insights.class_duration_stats(Run(spark, raw_dir, lake, as_of).checkins)


def facility_utilization_daily(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Visits, visitors, minutes and busiest hour per facility and day."""
    return insights.facility_utilization_daily(Run(spark, raw_dir, lake, as_of).facility_usage)


def member_activity_daily(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Per member and day: check-ins, facility visits, purchases and spend."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.member_activity_daily(
        run.raw.checkins, run.raw.facility_usage, run.raw.retail, run.members
    )


# ---- revenue ------------------------------------------------------------------------------
def retail_revenue_by_plan(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue, buyers and revenue per member for each plan."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.retail_revenue_by_plan(run.members, run.retail_days)


def top_spenders(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """The 100 members with the highest valid retail spend."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.top_spenders(gold.retail_revenue_by_member(run.retail_days))


def top_classes_by_month(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """The three most attended classes of each calendar month, ties included."""
    return insights.top_classes_by_month(Run(spark, raw_dir, lake, as_of).checkins)


def co_purchase_pairs(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Product pairs bought by one member on one day."""
    return insights.co_purchase_pairs(Run(spark, raw_dir, lake, as_of).retail_days)


def weekly_revenue_change(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Weekly revenue per product and its change against the week before."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.weekly_revenue_change(run.retail, run.as_of)


def weekly_sales_forecast(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Linear-trend forecast of each product's weekly revenue for the next four weeks."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.weekly_sales_forecast(run.retail, run.as_of)


# ---- members and churn ----------------------------------------------------------------------
def member_ltv(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Retail spend to date and per 30 days of tenure for every member."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.member_ltv(run.members, run.retail_days, run.cancellations, run.as_of)


def churn_cohorts(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Cancellations and retained share per joining-month cohort and months elapsed."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.churn_cohorts(run.members, run.cancellations, run.as_of)


def churn_rate_by_plan(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Members, cancelled members and churn rate per plan."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.churn_rate_by_plan(run.members, run.cancellations)


def cancellation_reasons(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid cancellations per reason with their share."""
    return insights.cancellation_reasons(Run(spark, raw_dir, lake, as_of).cancellations)


def member_360(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """One profile row per member: retention, facility use, spend and cancellation."""
    run = Run(spark, raw_dir, lake, as_of)
    return insights.member_360(
        run.members, run.checkin_days, run.usage_days, run.retail_days, run.cancellations, run.as_of
    )


def inactive_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Members neither cancelled nor seen in the last 30 days."""
    run = Run(spark, raw_dir, lake, as_of)
    retention = gold.member_retention(run.members, run.checkin_days, run.cancellations, run.as_of)
    return insights.inactive_members(retention)


# ---- quality ----------------------------------------------------------------------------------
def table_audit(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Rows, column types and NULL counts of each raw feed table."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.table_audit({t: run.raw[t] for t in FEED_TABLES})


def quality_report(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Rule violations per raw table, stored as a report table; nothing is quarantined."""
    run = Run(spark, raw_dir, lake, as_of)
    report = quality.quality_report({t: run.raw[t] for t in FEED_TABLES}, run.members)
    return run.publish(report, "quality", "quality_report")


def rejected_activity(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Quarantine the raw activity rows silver drops, with the first rule each breaks.

    The rows go to the quarantine table and their counts per table and reason to a
    summary table beside it; the stored quarantine rows are returned.
    """
    run = Run(spark, raw_dir, lake, as_of)
    rejected = quality.rejected_activity({t: run.raw[t] for t in FACT_IDS}, run.members)
    stored = run.publish(rejected, "quarantine", "rejected_activity", partition_by=("table_name",))
    summary = stored.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
    run.lake.write_and_commit(summary, "quarantine", "rejected_activity_counts")
    return stored


def redelivered_rows(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Ids delivered more than once per raw table, and whether the copies agree."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.redelivered_rows({t: run.raw[t] for t in FEED_TABLES})


def normalize_sku(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Canonical product codes of the tills' raw codes and whether the catalog knows them."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.normalize_sku(run.raw.retail, run.raw.product_catalog)


def parse_timestamps(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Receipt times of sales parsed from free text."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.parse_timestamps(run.raw.retail)


def price_mismatch_report(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Sales whose charged price differs from the catalog's list price."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.price_mismatch_report(run.raw.retail, run.raw.product_catalog)


def category_revenue(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid retail revenue per catalog category, matched by normalised till code."""
    run = Run(spark, raw_dir, lake, as_of)
    return quality.category_revenue(run.retail, run.raw.product_catalog)


# ---- use of the facilities ----------------------------------------------------------------
def facility_peak_occupancy(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """The most visits that each facility held at the same moment of each day."""
    return occupancy.facility_peak_occupancy(Run(spark, raw_dir, lake, as_of).facility_usage)


def gym_visits(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each member's facility uses joined into whole gym visits."""
    return occupancy.gym_visits(Run(spark, raw_dir, lake, as_of).facility_usage)


# ---- how long members stay ------------------------------------------------------------------
def membership_survival(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """How likely the members of each plan are to stay beyond any number of days."""
    run = Run(spark, raw_dir, lake, as_of)
    return survival.membership_survival(run.members, run.cancellations, run.as_of)


def churn_feature_history(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Weekly snapshots of each member's recent behaviour, labelled with whether they cancelled soon after."""
    run = Run(spark, raw_dir, lake, as_of)
    history = dues.member_plan_history(run.raw.members)
    return survival.churn_feature_history(run.members, run.cancellations, history, run.checkin_days, run.usage_days, run.retail_days)
