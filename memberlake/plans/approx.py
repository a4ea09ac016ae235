"""Approximate reports with stated error bounds, for when exact distinct counts and
quantiles cost too much at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) at 1% relative
standard deviation, well inside a 5% bound; quantiles use Spark's
Greenwald–Khanna ``percentile_approx`` at accuracy 10,000 (rank error n / 10,000).
Both aggregate partially on the map side, so only small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.operators.sketches import frequent_keys

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_daily_active_members(checkins: DataFrame) -> DataFrame:
    """Estimated distinct members per check-in day (silver rows)."""
    return checkins.groupBy(F.col("checkin_date").alias("activity_date")).agg(
        F.approx_count_distinct("member_id", DISTINCT_RSD).alias("active_members_est")
    )


def approx_monthly_active_members(checkins: DataFrame) -> DataFrame:
    """Estimated distinct members per month number (silver rows)."""
    return checkins.groupBy(F.month("checkin_date").alias("month")).agg(
        F.approx_count_distinct("member_id", DISTINCT_RSD).alias("monthly_active_members_est")
    )


def approx_buyers_per_product(retail: DataFrame) -> DataFrame:
    """Estimated distinct buyers per product (silver rows)."""
    return retail.groupBy("product_name").agg(
        F.approx_count_distinct("member_id", DISTINCT_RSD).alias("buyers_est")
    )


def duration_percentiles(checkins: DataFrame) -> DataFrame:
    """Per class: exact row count and approximate 50th, 90th and 99th duration percentiles."""
    quantiles = F.percentile_approx("duration_mins", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    stats = checkins.groupBy("class_name").agg(F.count(F.lit(1)).alias("rows"), quantiles.alias("__q"))
    return stats.select(
        "class_name",
        "rows",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def frequent_visitors(checkins: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Members with more than ``support`` of all check-ins, found in one pass over silver rows (see :func:`frequent_keys`)."""
    found = frequent_keys(checkins, "member_id", support, error)
    return found.select("member_id", F.col("estimate").alias("checkins_est"), F.col("share").alias("share_est"))
