"""Membership dues: plan history, what members owe and paid, and how the collected dues change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions import money, month_start, months_between_starts, plain_name
from memberlake.operators.joins import enrich

BILLED_FROM = dt.date(2024, 1, 1)  # billing is recorded from this month on


def _zero():
    return F.lit(0).cast("decimal(16,2)")


def member_plan_history(members: DataFrame) -> DataFrame:
    """The periods in which each member had a plan, from the sign-up feed.

    A plan applies from its date to the member's next date with another one (exclusive); the last
    period is open.  Plans are compared without case and surrounding white space, and of several on
    one date the first in code-point order counts.  Rows without a positive key or a date are left out.
    """
    dated = members.where((F.col("member_id") > 0) & F.col("timestamp").isNotNull())
    daily = dated.groupBy("member_id", F.to_date("timestamp").alias("valid_from")).agg(F.min(plain_name("plan")).alias("plan"))
    by_date = Window.partitionBy("member_id").orderBy("valid_from")
    starts = daily.withColumn("before", F.lag("plan").over(by_date)).where(~F.col("plan").eqNullSafe(F.col("before")))
    ended = starts.withColumn("valid_to", F.lead("valid_from").over(by_date))
    return ended.select("member_id", "plan", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def _next_month(day: str):
    """The first month that starts on ``day`` or after it."""
    return month_start(F.add_months(F.date_sub(day, 1), 1))


def _months(first, last):
    """The first days of the months from ``first`` to ``last``, both first days themselves."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def monthly_fees(prices: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(plan, month, fee): the latest price on or before each month's first day."""
    named = prices.select(plain_name("plan").alias("plan"), "valid_from", "monthly_fee")
    until = F.lead("valid_from").over(Window.partitionBy("plan").orderBy("valid_from"))
    span = _months(F.greatest(_next_month("valid_from"), F.lit(first)), F.least(month_start(F.date_sub("until", 1)), F.lit(last)))
    months = named.withColumn("until", until).withColumn("month", F.explode(span))
    return months.select("plan", "month", F.col("monthly_fee").alias("fee"))


def expected_dues(history: DataFrame, cancellations: DataFrame, prices: DataFrame, as_of: dt.date) -> DataFrame:
    """(member_id, month, expected): what each member owes for each month up to that of ``as_of``.

    The plan on the month's first day counts, at the latest price on or before it (0.00 without
    one).  Nothing is owed for months that start after the member cancelled.
    """
    first, last = BILLED_FROM, as_of.replace(day=1)
    known = enrich(history, cancellations, ["cancellation_date"])
    ends = F.least(F.lit(last), month_start(F.date_sub("valid_to", 1)), month_start("cancellation_date"))  # passes over NULLs
    owed = known.withColumn("month", F.explode(_months(F.greatest(_next_month("valid_from"), F.lit(first)), ends)))
    fees = monthly_fees(prices, first, last)
    return owed.join(fees, ["plan", "month"], "left").select("member_id", "month", money(F.coalesce("fee", _zero())).alias("expected"))


def paid_dues(dues: DataFrame) -> DataFrame:
    """(member_id, month, collected) of paid charges; charges sent twice count once, unknown payers not at all."""
    paid = dues.where((F.col("status") == "paid") & F.col("member_id").isNotNull()).dropDuplicates(["charge_id"])
    return paid.groupBy("member_id", month_start("due_month").alias("month")).agg(money(F.sum("amount")).alias("collected"))


def dues_reconciliation(expected: DataFrame, paid: DataFrame) -> DataFrame:
    """Member months in which the dues collected differ from those expected, and how."""
    both = expected.join(paid, ["member_id", "month"], "full").select(
        "member_id", "month", money(F.coalesce("expected", _zero())).alias("expected"), money(F.coalesce("collected", _zero())).alias("collected")
    )
    issue = (
        F.when(F.col("expected") == 0, "not_due")
        .when(F.col("collected") == 0, "unpaid")
        .when(F.col("collected") < F.col("expected"), "short")
        .otherwise("over")
    )
    return both.where("expected <> collected").withColumn("issue", issue)


def dues_arrears(expected: DataFrame, paid: DataFrame, as_of: dt.date) -> DataFrame:
    """Members with unpaid dues, by the age of the debt; payments settle the oldest months first."""
    settled = paid.groupBy("member_id").agg(F.sum("collected").alias("settled"))
    by_month = Window.partitionBy("member_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = enrich(expected.withColumn("owed", F.sum("expected").over(by_month)), settled, ["settled"])
    left = F.col("owed") - F.coalesce("settled", _zero())
    open_months = running.withColumn("open", F.greatest(F.least(left, F.col("expected")), _zero())).where("open > 0")
    age = F.datediff(F.lit(as_of), F.col("month"))
    part = lambda name, test: money(F.coalesce(F.sum(F.when(test, F.col("open"))), _zero())).alias(name)
    return open_months.groupBy("member_id").agg(
        F.min("month").alias("oldest_month"),
        money(F.sum("open")).alias("total_due"),
        part("due_30", age <= 30),
        part("due_60", age.between(31, 60)),
        part("due_90", age.between(61, 90)),
        part("due_older", age > 90),
    )


def recurring_revenue_changes(paid: DataFrame) -> DataFrame:
    """Each month's collected dues, explained by members who are new, back, paying more or less, or gone.

    Every member month is compared with the member's previous and next one; a loss is booked in the
    month after the last one paid.  Months without any charge are included.
    """
    span = paid.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select(F.explode(_months(F.col("first"), F.col("last"))).alias("month"))
    by_month = Window.partitionBy("member_id").orderBy("month")
    rows = paid.where("collected <> 0").select("month", "collected", F.lag(F.struct("month", "collected")).over(by_month).alias("previous"), F.lead("month").over(by_month).alias("next"))
    kept = F.coalesce(months_between_starts("month", F.col("previous.month")) == 1, F.lit(False))
    growth = F.when(kept, F.col("collected") - F.col("previous.collected"))
    entry = lambda month, **parts: F.struct(
        month.alias("month"), *[money(parts.get(name, _zero())).alias(name) for name in ("closing", "new_dues", "returned", "expansion", "contraction", "lost")]
    )
    now = entry(
        F.col("month"),
        closing=F.col("collected"),
        new_dues=F.when(F.col("previous").isNull(), F.col("collected")),
        returned=F.when(F.col("previous").isNotNull() & ~kept, F.col("collected")),
        expansion=F.when(growth > 0, growth),
        contraction=F.when(growth < 0, -growth),
    )
    following = F.add_months("month", 1)
    gone = F.when(~F.col("next").eqNullSafe(following), entry(following, lost=F.col("collected")))
    entries = rows.select(F.explode(F.array_compact(F.array(now, gone))).alias("entry")).select("entry.*")
    names = ["new_dues", "returned", "expansion", "contraction", "lost", "closing"]
    sums = entries.groupBy("month").agg(*[F.sum(name).alias(name) for name in names])
    series = months.join(sums, "month", "left").select("month", *[money(F.coalesce(name, _zero())).alias(name) for name in names])
    opening = money(F.coalesce(F.lag("closing").over(Window.orderBy("month")), _zero()))  # one row for each month
    return series.select("month", opening.alias("opening"), *names)


def lifetime_value_with_dues(ltv: DataFrame, paid: DataFrame) -> DataFrame:
    """Each member's dues paid and retail spend to date, with the share of the dues."""
    dues = paid.groupBy("member_id").agg(F.sum("collected").alias("dues"))
    joined = enrich(ltv.select("member_id", "total_spend"), dues, ["dues"]).select(
        "member_id", money(F.coalesce("dues", _zero())).alias("dues_paid"), F.col("total_spend").alias("retail_spend")
    )
    total = joined.withColumn("lifetime_value", money(F.col("dues_paid") + F.col("retail_spend")))
    share = F.try_divide(F.col("dues_paid").cast("double"), F.col("lifetime_value").cast("double"))
    return total.withColumn("dues_share", share)
