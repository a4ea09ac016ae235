"""Class jobs: rosters, fill rates, fee revenue, no-shows and the demand forecast of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.jobs.common import Run
from memberlake.plans import classes, forecast


def _rosters(run: Run) -> DataFrame:
    return classes.class_rosters(run.raw["class_bookings"], run.raw["class_schedule"])


def class_rosters(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each class session's final roster and waiting list, from the app's booking log."""
    return _rosters(Run(spark, raw_dir, lake, as_of))


def class_fill_rates(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Fill rates and waiting lists per class and starting hour."""
    run = Run(spark, raw_dir, lake, as_of)
    return classes.class_fill_rates(classes.session_seats(_rosters(run), run.raw["class_schedule"]))


def revenue_by_class(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Fee revenue per class and month."""
    run = Run(spark, raw_dir, lake, as_of)
    return classes.revenue_by_class(classes.session_seats(_rosters(run), run.raw["class_schedule"]))


def class_no_shows(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Booked seats that stayed empty, per class and instructor."""
    run = Run(spark, raw_dir, lake, as_of)
    return classes.class_no_shows(_rosters(run), run.raw["class_schedule"], run.raw.checkins)


def class_demand_forecast(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each class's daily attendance for the next two weeks, and the forecast's test on the last two."""
    run = Run(spark, raw_dir, lake, as_of)
    return forecast.class_demand_forecast(run.checkins, run.as_of)
