"""Gold layer: the twelve reporting tables built from silver.

Per-member reports read daily roll-ups of valid activity (per member and day;
see :mod:`memberlake.plans.silver`), built before the member join, so a member who
owns a large share of all activity reaches every member-keyed shuffle, join and
per-member aggregate as one row per day.  Reports by class, facility, product or
demographics read silver rows (with the member's demographics carried through the
one validation join); their aggregates combine on the map side right after the
join, which leaves adaptive execution free to split a skewed join partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.functions import age_group, day_name, is_weekend, money, ratio_half_up
from memberlake.operators.joins import enrich
from memberlake.plans.silver import MEMBER_COLUMNS

ACTIVE_WINDOW_DAYS = 30  # a member is active with a check-in at most this many days ago


def _rows(table: DataFrame):
    """Rows of a group; a rolled-up table's ``n_rows`` tells how many rows each of its own stands for."""
    return F.sum("n_rows").cast("long") if "n_rows" in table.columns else F.count(F.lit(1))


def checkin_behavior(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member with a valid check-in: visit span, counts, weekday/weekend split, rate.

    ``days`` is the check-in roll-up per member and day
    (:func:`memberlake.plans.silver.checkin_days`), so active days are its rows.
    ``days_active`` runs from the first check-in to ``as_of`` (no +1, negative for
    future-dated rows); the weekly rate is NULL when it is 0.
    """
    weekend = is_weekend("checkin_date")
    stats = days.groupBy("member_id").agg(
        F.min("checkin_date").alias("first_checkin_date"),
        F.max("checkin_date").alias("last_checkin_date"),
        F.sum("checkins").cast("long").alias("total_checkins"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum(F.when(~weekend, F.col("checkins"))), F.lit(0)).cast("long").alias("weekday_checkins"),
        F.coalesce(F.sum(F.when(weekend, F.col("checkins"))), F.lit(0)).cast("long").alias("weekend_checkins"),
    )
    days_active = F.datediff(F.lit(as_of), F.col("first_checkin_date"))
    return stats.select(
        "member_id",
        "first_checkin_date",
        "last_checkin_date",
        "total_checkins",
        "active_days",
        "weekday_checkins",
        "weekend_checkins",
        days_active.alias("days_active"),
        ratio_half_up(F.col("total_checkins"), days_active / 7).alias("avg_checkins_per_week"),
    )


def member_checkin_stats(days: DataFrame) -> DataFrame:
    """First and last check-in date and the number of check-ins per member."""
    return days.groupBy("member_id").agg(
        F.min("checkin_date").alias("first_checkin_date"),
        F.max("checkin_date").alias("last_checkin_date"),
        F.sum("checkins").cast("long").alias("total_checkins"),
    )


def member_retention(
    members: DataFrame, days: DataFrame, cancellations: DataFrame, as_of: dt.date
) -> DataFrame:
    """Every member with recency, weekly rate, a 30-day activity flag and a cancellation flag."""
    stats = member_checkin_stats(days)
    cancelled = cancellations.select("member_id", F.lit(1).alias("__cancelled"))
    joined = enrich(members.select(*MEMBER_COLUMNS), stats, ["first_checkin_date", "last_checkin_date", "total_checkins"])
    joined = enrich(joined, cancelled, ["__cancelled"])
    since_last = F.datediff(F.lit(as_of), F.col("last_checkin_date"))
    since_first = F.datediff(F.lit(as_of), F.col("first_checkin_date"))
    weeks = F.when(since_first < 7, F.lit(1.0)).otherwise(since_first / 7)
    return joined.select(
        *MEMBER_COLUMNS,
        "first_checkin_date",
        "last_checkin_date",
        "total_checkins",
        since_last.alias("days_since_last_checkin"),
        since_first.alias("days_since_first_checkin"),
        weeks.alias("weeks_active"),
        ratio_half_up(F.col("total_checkins"), weeks).alias("avg_checkins_per_week"),
        F.when(since_last <= ACTIVE_WINDOW_DAYS, 1).otherwise(0).alias("active_in_last_30_days"),
        F.when(F.col("__cancelled").isNotNull(), 1).otherwise(0).alias("is_cancelled"),
    )


def features_churn(behavior: DataFrame, retention: DataFrame) -> DataFrame:
    """Per-member churn features: demographics, age band, label flags and check-in activity.

    The retention table holds every member with all member columns.  The weekly rate
    is :func:`checkin_behavior`'s (NULL without check-ins), not the retention table's.
    """
    activity = behavior.select(
        "member_id", "avg_checkins_per_week", "total_checkins", "weekday_checkins", "weekend_checkins"
    )
    base = retention.select(
        *MEMBER_COLUMNS,
        F.col("age").alias("member_age"),
        age_group("age").alias("age_group"),
        "is_cancelled",
        "active_in_last_30_days",
    )
    joined = enrich(
        base, activity, ["avg_checkins_per_week", "total_checkins", "weekday_checkins", "weekend_checkins"]
    )
    return joined.select(
        *MEMBER_COLUMNS,
        "member_age",
        "age_group",
        "is_cancelled",
        "active_in_last_30_days",
        "avg_checkins_per_week",
        "total_checkins",
        "weekday_checkins",
        "weekend_checkins",
    )


def monthly_active_members(days: DataFrame) -> DataFrame:
    """Distinct members with a check-in per month number (the same month of different years merged)."""
    return days.groupBy(F.month("checkin_date").alias("month")).agg(
        F.count_distinct("member_id").alias("monthly_active_members")
    )


def most_popular_amenities(checkins: DataFrame) -> DataFrame:
    """Check-ins per month number and class as stored (silver rows)."""
    return checkins.groupBy(F.month("checkin_date").alias("month"), "class_name").agg(
        _rows(checkins).alias("checkin_count")
    )


def facility_usage_by_demo(usage: DataFrame) -> DataFrame:
    """Visits per facility, gender (as stored) and age band.

    ``usage`` holds silver facility rows with the visiting member's ``gender`` and
    ``age`` (carried through the validation join, or added from members).
    """
    return usage.groupBy(
        F.col("facility").alias("facility_type"), "gender", age_group("age").alias("age_group")
    ).agg(_rows(usage).alias("usage_count"))


def facility_usage_by_time(usage: DataFrame) -> DataFrame:
    """Visits per facility, weekday name and hour of the (zone-free) start time.

    ``usage`` holds silver rows, or a roll-up that has the ``hour`` in place of the time.
    """
    return usage.groupBy(
        F.col("facility").alias("facility_type"),
        day_name("facility_usage_date").alias("day_of_week"),
        (F.col("hour") if "hour" in usage.columns else F.hour("timestamp")).alias("hour"),
    ).agg(_rows(usage).alias("usage_count"))


def retail_revenue_by_demo(retail: DataFrame) -> DataFrame:
    """Revenue per product, gender and age band; ``retail`` holds silver sales with ``gender`` and ``age``."""
    return retail.groupBy("product_name", "gender", age_group("age").alias("age_group")).agg(
        money(F.sum("price")).alias("total_revenue")
    )


def retail_revenue_by_day_product(retail: DataFrame) -> DataFrame:
    """Revenue per sale date and product (silver rows); the finest revenue grain, the others roll up from it."""
    return retail.groupBy(F.col("retail_date").alias("purchase_date"), "product_name").agg(
        money(F.sum("price")).alias("daily_product_revenue")
    )


def retail_revenue_daily(retail: DataFrame) -> DataFrame:
    """Revenue per sale date (silver rows)."""
    return retail.groupBy(F.col("retail_date").alias("purchase_date")).agg(money(F.sum("price")).alias("daily_revenue"))


def retail_revenue_by_product(retail: DataFrame) -> DataFrame:
    """Revenue per product as stored (silver rows)."""
    return retail.groupBy("product_name").agg(money(F.sum("price")).alias("product_revenue"))


def retail_revenue_by_member(retail_days: DataFrame) -> DataFrame:
    """Revenue per member with at least one valid sale, from the retail roll-up."""
    return retail_days.groupBy("member_id").agg(money(F.sum("revenue")).alias("member_revenue"))


def daily_from_day_product(by_day_product: DataFrame) -> DataFrame:
    """Roll daily revenue up from the stored day-and-product table (a few thousand rows)."""
    return by_day_product.groupBy("purchase_date").agg(
        money(F.sum("daily_product_revenue")).alias("daily_revenue")
    )


def product_from_day_product(by_day_product: DataFrame) -> DataFrame:
    """Roll product revenue up from the stored day-and-product table."""
    return by_day_product.groupBy("product_name").agg(
        money(F.sum("daily_product_revenue")).alias("product_revenue")
    )
