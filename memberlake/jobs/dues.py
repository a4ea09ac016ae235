"""Dues jobs: plan history, reconciliation, arrears and recurring revenue of an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.jobs.common import Run
from memberlake.plans import dues, insights


def _expected(run: Run) -> DataFrame:
    history = dues.member_plan_history(run.raw.members)
    return dues.expected_dues(history, run.cancellations, run.raw["plan_prices"], run.as_of)


def _paid(run: Run) -> DataFrame:
    return dues.paid_dues(run.raw["membership_dues"])


def member_plan_history(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """The periods in which each member had a plan."""
    return dues.member_plan_history(Run(spark, raw_dir, lake, as_of).raw.members)


def dues_reconciliation(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Member months whose collected dues differ from what the member's plan costs."""
    run = Run(spark, raw_dir, lake, as_of)
    return dues.dues_reconciliation(_expected(run), _paid(run))


def dues_arrears(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Members behind on their dues, with the age of each debt."""
    run = Run(spark, raw_dir, lake, as_of)
    return dues.dues_arrears(_expected(run), _paid(run), run.as_of)


def recurring_revenue_changes(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each month's change in collected dues by new, returning, upgraded, downgraded and lost members."""
    return dues.recurring_revenue_changes(_paid(Run(spark, raw_dir, lake, as_of)))


def lifetime_value_with_dues(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each member's value to date from dues and retail purchases together."""
    run = Run(spark, raw_dir, lake, as_of)
    ltv = insights.member_ltv(run.members, run.retail_days, run.cancellations, run.as_of)
    return dues.lifetime_value_with_dues(ltv, _paid(run))
