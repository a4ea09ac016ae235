"""Approximate-report jobs over the silver tables of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.jobs.common import Run
from memberlake.plans import approx


def approx_daily_active_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Distinct active members per day, estimated within a few percent."""
    return approx.approx_daily_active_members(Run(spark, raw_dir, lake, as_of).checkins)


def approx_monthly_active_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Distinct active members per month number, estimated within a few percent."""
    return approx.approx_monthly_active_members(Run(spark, raw_dir, lake, as_of).checkins)


def approx_buyers_per_product(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Distinct buyers per product, estimated within a few percent."""
    return approx.approx_buyers_per_product(Run(spark, raw_dir, lake, as_of).retail)


def duration_percentiles(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of class duration per class."""
    return approx.duration_percentiles(Run(spark, raw_dir, lake, as_of).checkins)


def frequent_visitors_approx(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Members with an outsized share of valid check-ins, found in one bounded-memory pass."""
    return approx.frequent_visitors(Run(spark, raw_dir, lake, as_of).checkins)
