"""Gold jobs: each report built from silver, replacing its lake table.

A single-report job computes silver from the extract inside the same plan; the
refresh job reads the stored silver tables and writes all twelve reports.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.jobs.common import DEMOGRAPHICS, Run
from memberlake.jobs.silver import refresh_silver
from memberlake.plans import gold as plans
from memberlake.plans import silver
from memberlake.operators.joins import enrich
from memberlake.plans.silver import MEMBER_COLUMNS
from memberlake.sources import feeds
from memberlake.sources.schemas import MONEY


def _publish(run: Run, table: str, df: DataFrame) -> DataFrame:
    return run.publish(df, "gold", table)


def checkin_behavior(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Per member with a valid check-in: visit span, counts, weekday/weekend split, tenure, rate."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "checkin_behavior", plans.checkin_behavior(run.checkin_days, run.as_of))


def member_retention(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Every member with recency, visit rate and activity and cancellation flags."""
    run = Run(spark, raw_dir, lake, as_of)
    table = plans.member_retention(run.members, run.checkin_days, run.cancellations, run.as_of)
    return _publish(run, "member_retention", table)


def features_churn(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Per-member churn features: demographics, age band, label flags, check-in activity."""
    run = Run(spark, raw_dir, lake, as_of)
    behavior = plans.checkin_behavior(run.checkin_days, run.as_of)
    retention = plans.member_retention(run.members, run.checkin_days, run.cancellations, run.as_of)
    return _publish(run, "features_churn", plans.features_churn(behavior, retention))


def monthly_active_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Distinct checked-in members per month number."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "monthly_active_members", plans.monthly_active_members(run.checkin_days))


def most_popular_amenities(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Check-ins per month number and class."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "most_popular_amenities", plans.most_popular_amenities(run.checkins))


def facility_usage_by_demo(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Facility visits per facility, gender and age band."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "facility_usage_by_demo", plans.facility_usage_by_demo(run.usage_with_demo))


def facility_usage_by_time(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Facility visits per facility, weekday name and hour."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "facility_usage_by_time", plans.facility_usage_by_time(run.facility_usage))


def retail_revenue_by_demo(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue per product, gender and age band."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "retail_revenue_by_demo", plans.retail_revenue_by_demo(run.retail_with_demo))


def retail_revenue_daily(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue per day."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "retail_revenue_daily", plans.retail_revenue_daily(run.retail))


def retail_revenue_by_product(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue per product."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "retail_revenue_by_product", plans.retail_revenue_by_product(run.retail))


def retail_revenue_by_member(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue per member."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "retail_revenue_by_member", plans.retail_revenue_by_member(run.retail_days))


def retail_revenue_by_day_product(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Valid revenue per day and product."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish(run, "retail_revenue_by_day_product", plans.retail_revenue_by_day_product(run.retail))


GOLD_TABLES = (
    "checkin_behavior",
    "member_retention",
    "features_churn",
    "monthly_active_members",
    "most_popular_amenities",
    "facility_usage_by_demo",
    "facility_usage_by_time",
    "retail_revenue_by_demo",
    "retail_revenue_daily",
    "retail_revenue_by_product",
    "retail_revenue_by_member",
    "retail_revenue_by_day_product",
)


class GoldInput(NamedTuple):
    """What the gold tables are built from: silver rows, or roll-ups of them (see ``memberlake.plans.rollups``)."""

    members: DataFrame
    cancellations: DataFrame
    checkin_days: DataFrame
    checkins: DataFrame
    usage_by_member: DataFrame
    usage_by_time: DataFrame
    sales_by_member: DataFrame
    sales_by_day: DataFrame


def write_gold(run: Run, given: GoldInput) -> list[tuple[str, str, int]]:
    """Rebuild all twelve gold tables.

    The member-grain tables come first, and features_churn reads them back from
    storage.  Daily and product revenue roll up from the stored day-and-product
    table instead of rescanning silver retail.  Each table is committed after its
    data; the first failure stops the run.
    """
    lake = run.lake
    counts: list[tuple[str, str, int]] = []

    def write(table: str, df: DataFrame) -> None:
        counts.append(("gold", table, lake.write_and_commit(df, "gold", table)))

    members = given.members
    write("checkin_behavior", plans.checkin_behavior(given.checkin_days, run.as_of))
    write("member_retention", plans.member_retention(members, given.checkin_days, given.cancellations, run.as_of))
    write(
        "features_churn",
        plans.features_churn(lake.read("gold", "checkin_behavior"), lake.read("gold", "member_retention")),
    )
    write("monthly_active_members", plans.monthly_active_members(given.checkin_days))
    write("most_popular_amenities", plans.most_popular_amenities(given.checkins))
    write("facility_usage_by_demo", plans.facility_usage_by_demo(enrich(given.usage_by_member, members, DEMOGRAPHICS)))
    write("facility_usage_by_time", plans.facility_usage_by_time(given.usage_by_time))
    write("retail_revenue_by_demo", plans.retail_revenue_by_demo(enrich(given.sales_by_member, members, DEMOGRAPHICS)))
    write("retail_revenue_by_day_product", plans.retail_revenue_by_day_product(given.sales_by_day))
    by_day_product = lake.read("gold", "retail_revenue_by_day_product")
    write("retail_revenue_daily", plans.daily_from_day_product(by_day_product))
    write("retail_revenue_by_product", plans.product_from_day_product(by_day_product))
    per_member = given.sales_by_member.groupBy("member_id", "product_name").agg(F.sum("price").cast(MONEY).alias("revenue"))
    write("retail_revenue_by_member", plans.retail_revenue_by_member(per_member))
    order = {name: i for i, name in enumerate(GOLD_TABLES)}
    return sorted(counts, key=lambda row: order[row[1]])


def refresh_gold(run: Run) -> list[tuple[str, str, int]]:
    """Rebuild all twelve gold tables from the stored silver tables of ``run``'s lake, whatever loads they hold."""
    members = run.lake.read("silver", "members").select(*MEMBER_COLUMNS)
    checkins, usage, retail, cancellations = (
        feeds.read_feed(run.lake, table) for table in ("checkins", "facility_usage", "retail", "cancellations")
    )
    return write_gold(run, GoldInput(members, cancellations, silver.checkin_days_of(checkins), checkins, usage, usage, retail, retail))


def gold_refresh(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Build silver from the extract, then rebuild all twelve gold tables and report row counts."""
    run = Run(spark, raw_dir, lake, as_of)
    refresh_silver(run)
    return run.lake.counts_frame(refresh_gold(run))
