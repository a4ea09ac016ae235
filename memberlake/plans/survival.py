"""How long members stay, and weekly snapshots of what they did before they left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions import money, plain_name
from memberlake.operators.joins import enrich

CANCELLATIONS_FROM = dt.date(2025, 3, 23)  # cancellations are recorded from this day on
FIRST_SNAPSHOT, LAST_SNAPSHOT = dt.date(2025, 4, 20), dt.date(2025, 6, 1)
WINDOW_DAYS = 28  # what a snapshot looks back on, and how far ahead its label looks


def membership_survival(members: DataFrame, cancellations: DataFrame, as_of: dt.date, recorded_from: dt.date = CANCELLATIONS_FROM) -> DataFrame:
    """Per plan and tenure at which members cancelled: the share that stays longer (Kaplan-Meier).

    Members are observed from joining, or from the first day with recorded cancellations if that is
    later, until they cancel or ``as_of``.  Those who joined earlier enter the count at the tenure they
    had by then, so that long memberships are not overrated.  Members who had left before are unknown.

    Members are first counted by plan and tenure; the running sums see one row for each tenure.
    """
    known = enrich(members.where(F.col("join_date") <= F.lit(as_of)), cancellations, ["cancellation_date"])
    leaves = F.when(F.col("cancellation_date") <= F.lit(as_of), F.col("cancellation_date"))
    observed = known.withColumn("leaves", leaves).where(F.col("leaves").isNull() | (F.col("leaves") >= F.lit(recorded_from)))
    tenure = lambda day: F.datediff(day, F.col("join_date"))
    spans = observed.select(
        plain_name("plan").alias("plan"),
        tenure(F.greatest("join_date", F.lit(recorded_from))).alias("start"),
        tenure(F.coalesce("leaves", F.lit(as_of))).alias("end"),
        F.col("leaves").isNotNull().cast("int").alias("left"),
    )
    # A member is at risk from start to end, both included: one more at start, one less behind end.
    events = F.array(
        F.struct(F.col("start").alias("tenure_days"), F.lit(1).alias("change"), F.lit(0).alias("cancelled")),
        F.struct(F.col("end").alias("tenure_days"), F.lit(0).alias("change"), F.col("left").alias("cancelled")),
        F.struct((F.col("end") + 1).alias("tenure_days"), F.lit(-1).alias("change"), F.lit(0).alias("cancelled")),
    )
    daily = spans.select("plan", F.inline(events)).groupBy("plan", "tenure_days").agg(F.sum("change").alias("change"), F.sum("cancelled").alias("cancelled"))
    so_far = Window.partitionBy("plan").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    steps = daily.withColumn("at_risk", F.sum("change").over(so_far)).where("cancelled > 0")
    # The product of the shares that stay; it is 0 from a tenure on at which everyone left.
    stay = 1 - F.col("cancelled") / F.col("at_risk")
    logs = F.sum(F.when(stay > 0, F.ln(stay)).otherwise(0.0)).over(so_far)
    survival = F.when(F.min(stay).over(so_far) <= 0, F.lit(0.0)).otherwise(F.exp(logs))
    return steps.select("plan", "tenure_days", "at_risk", "cancelled", survival.alias("survival"))


def churn_feature_history(
    members: DataFrame,
    cancellations: DataFrame,
    plan_history: DataFrame,
    checkin_days: DataFrame,
    usage_days: DataFrame,
    retail_days: DataFrame,
    first: dt.date = FIRST_SNAPSHOT,
    last: dt.date = LAST_SNAPSHOT,
) -> DataFrame:
    """Weekly snapshots of every member who had joined and not cancelled by then.

    Features cover the 28 days up to the snapshot; ``cancelled_28d`` tells whether the member
    cancelled in the 28 days after it.  Nothing dated after a snapshot changes its features.

    Activity comes rolled up per member and day.  Each day goes to the at most four snapshots that see
    it, so rows grow with the window, not with the number of snapshots.
    """
    week = F.expr("INTERVAL 7 DAYS")
    snapshots = F.sequence(F.lit(first), F.lit(last), week)
    gone = enrich(members.select("member_id", "join_date"), cancellations, ["cancellation_date"])
    present = gone.withColumn("snapshot_date", F.explode(snapshots)).where(
        "join_date <= snapshot_date and (cancellation_date is null or cancellation_date > snapshot_date)"
    )

    def seen(days: DataFrame, day: str, *sums) -> DataFrame:
        """Sums of the days in each snapshot's window."""
        near = F.filter(snapshots, lambda s: (s >= F.col(day)) & (s < F.date_add(F.col(day), WINDOW_DAYS)))
        return days.withColumn("snapshot_date", F.explode(near)).groupBy("member_id", "snapshot_date").agg(*sums)

    # The latest check-in may lie before the window: every check-in day is carried on to the next one.
    until = F.lead("checkin_date").over(Window.partitionBy("member_id").orderBy("checkin_date"))
    latest = checkin_days.select("member_id", "checkin_date", until.alias("until")).withColumn(
        "snapshot_date", F.explode(F.filter(snapshots, lambda s: (s >= F.col("checkin_date")) & (F.col("until").isNull() | (s < F.col("until")))))
    )
    plans = plan_history.select("member_id", "plan", F.explode(
        F.filter(snapshots, lambda s: (s >= F.col("valid_from")) & (F.col("valid_to").isNull() | (s < F.col("valid_to"))))
    ).alias("snapshot_date"))
    keys = ["member_id", "snapshot_date"]
    joined = present.join(plans, keys, "left").join(latest.select(*keys, "checkin_date"), keys, "left")
    for part in (
        seen(checkin_days, "checkin_date", F.sum("checkins").alias("checkins")),
        seen(usage_days, "facility_usage_date", F.sum("visits").alias("visits")),
        seen(retail_days, "retail_date", F.sum("revenue").alias("spend")),
    ):
        joined = joined.join(part, keys, "left")
    soon = F.col("cancellation_date") <= F.date_add("snapshot_date", WINDOW_DAYS)
    return joined.select(
        "snapshot_date",
        "member_id",
        "plan",
        F.datediff("snapshot_date", "join_date").alias("tenure_days"),
        F.coalesce("checkins", F.lit(0)).cast("long").alias("checkins_28d"),
        F.coalesce("visits", F.lit(0)).cast("long").alias("facility_visits_28d"),
        money(F.coalesce("spend", F.lit(0))).alias("spend_28d"),
        F.datediff("snapshot_date", "checkin_date").alias("days_since_checkin"),
        F.when(soon, 1).otherwise(0).alias("cancelled_28d"),
    )
