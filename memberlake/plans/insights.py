"""Analyses beyond the standing reports: engagement, revenue, churn and member profiles.

Per-member analyses read the daily roll-ups of valid activity (see
:mod:`memberlake.plans.silver`); analyses by class, facility or product read
silver rows.  Wherever a per-member series is
expanded (weeks, streak runs) its length is bounded by the calendar span, never
by the number of events, and every per-key window holds at most one row per day
or week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions import month_start, months_between_starts, money, week_start
from memberlake.operators.joins import enrich, valid_rollup
from memberlake.operators.keyed import first_per_key, ranked_top
from memberlake.plans.gold import member_retention
from memberlake.plans.silver import MIN_SILVER_PRICE, MIN_VISIT_MINUTES, silver_checkins

def _zero_money():
    """0.00 in the money type."""
    return F.lit(0).cast("decimal(16,2)")


# ---- engagement --------------------------------------------------------------------
def daily_active_members(days: DataFrame) -> DataFrame:
    """Distinct members with a check-in per day: the roll-up has one row for each."""
    return days.groupBy(F.col("checkin_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("active_members")
    )


def dedupe_checkins(checkins: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One check-in per (member, class as stored, day): the lowest check-in id.

    Given silver rows, keeps the first of each group.  Given raw rows and the member
    table, de-duplicates first (a shuffle on member, class and day) and validates
    after, which is equivalent because validity depends only on member and day.
    """
    if members is None:
        return first_per_key(checkins, ["member_id", "class_name", "checkin_date"], [F.col("checkin_id").asc()])
    first = first_per_key(
        checkins.where(F.col("member_id") > 0), ["member_id", "class_name", "timestamp"], [F.col("checkin_id").asc()]
    )
    return silver_checkins(first, members)


def latest_checkins(checkins: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most recent check-ins, newest first, lowest id first on equal dates."""
    return ranked_top(checkins, [F.col("checkin_date").desc(), F.col("checkin_id").asc()], n)


def attendance_streaks(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member: longest run of consecutive check-in days (earliest on ties) and the run ending on ``as_of``.

    ``days`` is the check-in roll-up, one row per member and day, so a member
    contributes at most one row per calendar day to the window that numbers them.
    """
    days = days.select("member_id", "checkin_date")
    position = F.row_number().over(Window.partitionBy("member_id").orderBy("checkin_date"))
    islands = days.withColumn("__island", F.date_sub("checkin_date", position))
    runs = islands.groupBy("member_id", "__island").agg(
        F.min("checkin_date").alias("start"),
        F.max("checkin_date").alias("end"),
        F.count(F.lit(1)).cast("int").alias("length"),
    )
    best = F.min(F.struct((-F.col("length")).alias("neg_length"), F.col("start").alias("start")))
    summary = runs.groupBy("member_id").agg(
        best.alias("__best"),
        F.max(F.when(F.col("end") == F.lit(as_of), F.col("length"))).alias("__current"),
    )
    return summary.select(
        "member_id",
        (-F.col("__best.neg_length")).cast("int").alias("longest_streak_days"),
        F.col("__best.start").alias("longest_streak_start"),
        F.coalesce(F.col("__current"), F.lit(0)).cast("int").alias("current_streak_days"),
    )


def member_visit_gaps(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member with a check-in: visit days, mean and longest gap between consecutive visit days,
    and days from the last visit to ``as_of``.

    Gaps are whole days between consecutive distinct visit days (1 = consecutive);
    with a single visit day the gap statistics are NULL.  ``days`` is the check-in
    roll-up (one row per member and day), so each member's window is bounded by
    the calendar.
    """
    previous = F.lag("checkin_date").over(Window.partitionBy("member_id").orderBy("checkin_date"))
    gaps = days.select("member_id", "checkin_date", F.datediff("checkin_date", previous).alias("__gap"))
    return gaps.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.avg("__gap").cast("double").alias("mean_gap_days"),
        F.max("__gap").alias("longest_gap_days"),
        F.datediff(F.lit(as_of), F.max("checkin_date")).alias("days_since_last_visit"),
    )


def _week_grid(keys: DataFrame, first_week: str, last_week: dt.date) -> DataFrame:
    """Expand each key row into one row per Monday from ``first_week`` to ``last_week``."""
    weeks = F.sequence(F.col(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
    return keys.withColumn("week_start", F.explode(weeks)).drop(first_week)


def rolling_attendance(days: DataFrame, as_of: dt.date, weeks: int = 16, span: int = 4) -> DataFrame:
    """Per member and week: check-ins and the mean over that week and up to ``span - 1`` earlier ones.

    Covers the ``weeks`` Monday-based weeks ending with the week of ``as_of``; each
    member's series starts at their first check-in week in that range and includes
    weeks without check-ins.
    """
    last_week = _monday(as_of)
    first_day = last_week - dt.timedelta(days=7 * (weeks - 1))
    in_range = days.where(F.col("checkin_date").between(F.lit(first_day), F.lit(as_of)))
    weekly = in_range.groupBy("member_id", week_start("checkin_date").alias("week_start")).agg(
        F.sum("checkins").cast("long").alias("week_checkins")
    )
    starts = weekly.groupBy("member_id").agg(F.min("week_start").alias("__first"))
    grid = _week_grid(starts, "__first", last_week)
    series = grid.join(weekly, ["member_id", "week_start"], "left").select(
        "member_id", "week_start", F.coalesce("week_checkins", F.lit(0)).alias("week_checkins")
    )
    trailing = Window.partitionBy("member_id").orderBy("week_start").rowsBetween(-(span - 1), 0)
    return series.withColumn("avg_4_weeks", F.avg("week_checkins").over(trailing).cast("double"))


def onboarding_lag(members: DataFrame, days: DataFrame) -> DataFrame:
    """Per plan: members, members with a check-in, mean days to the first one, and how many within a week."""
    firsts = days.groupBy("member_id").agg(F.min("checkin_date").alias("__first"))
    joined = enrich(members.where(F.col("join_date").isNotNull()).select("member_id", "plan", "join_date"), firsts, ["__first"])
    lag = F.datediff("__first", "join_date")
    return joined.groupBy("plan").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("__first").alias("activated"),
        F.avg(lag).cast("double").alias("avg_days_to_first"),
        F.count_if(lag <= 7).alias("activated_within_7_days"),
    )


def class_duration_stats(checkins: DataFrame) -> DataFrame:
    """Attendance and duration statistics per class as stored (silver rows)."""
    return checkins.groupBy("class_name").agg(
        F.count(F.lit(1)).alias("checkins"),
        F.count_distinct("member_id").alias("members"),
        F.min("duration_mins").alias("min_duration"),
        F.max("duration_mins").alias("max_duration"),
        F.avg("duration_mins").cast("double").alias("avg_duration"),
        F.sum("duration_mins").cast("long").alias("total_minutes"),
    )


def facility_utilization_daily(usage: DataFrame) -> DataFrame:
    """Per facility and day: visits, distinct visitors, minutes and the busiest hour (earliest on ties).

    Reads silver rows.
    """
    day = F.col("facility_usage_date").alias("usage_date")
    hourly = usage.groupBy("facility", day, F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum("duration_mins").alias("__minutes")
    )
    busiest = F.min(F.struct((-F.col("__n")).alias("neg"), F.col("hour").alias("hour")))
    per_day = hourly.groupBy("facility", "usage_date").agg(
        F.sum("__n").alias("visits"),
        F.sum("__minutes").cast("long").alias("minutes"),
        busiest.alias("__busiest"),
    )
    visitors = usage.groupBy("facility", day).agg(F.count_distinct("member_id").alias("visitors"))
    joined = per_day.join(visitors, ["facility", "usage_date"], "inner")
    return joined.select(
        "facility",
        "usage_date",
        "visits",
        "visitors",
        "minutes",
        F.col("__busiest.hour").cast("int").alias("peak_hour"),
    )


def _stacked_activity(checkins: DataFrame, usage: DataFrame, retail: DataFrame) -> DataFrame:
    """The three raw feeds, each with its own silver filter, as one (member, day, counts) frame.

    Columns: member_id, __day, c (check-ins), v (facility visits), m (facility
    minutes), p (purchases), s (spend).
    """
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    day = F.to_date("timestamp").alias("__day")
    return (
        checkins.select(
            "member_id", day, one.alias("c"), zero.alias("v"), zero.alias("m"), zero.alias("p"), _zero_money().alias("s")
        )
        .unionByName(
            usage.where(F.col("duration_mins") > MIN_VISIT_MINUTES).select(
                "member_id", day, zero.alias("c"), one.alias("v"), F.col("duration_mins").cast("long").alias("m"),
                zero.alias("p"), _zero_money().alias("s"),
            )
        )
        .unionByName(
            retail.where(F.col("price") > F.lit(MIN_SILVER_PRICE)).select(
                "member_id", day, zero.alias("c"), zero.alias("v"), zero.alias("m"), one.alias("p"),
                money(F.col("price")).alias("s"),
            )
        )
    )


def _activity_days(checkins: DataFrame, usage: DataFrame, retail: DataFrame, members: DataFrame) -> DataFrame:
    """Valid activity of all three feeds per member and day, from one roll-up and one member join.

    Validity depends only on the member and the day, so this equals summing the
    three silver tables, with one member shuffle instead of three.
    """
    totals = [
        F.sum("c").alias("checkins"),
        F.sum("v").alias("facility_visits"),
        F.sum("m").alias("facility_minutes"),
        F.sum("p").alias("purchases"),
        money(F.sum("s")).alias("spend"),
    ]
    return valid_rollup(_stacked_activity(checkins, usage, retail), members, F.col("__day"), "activity_date", [], totals)


def member_activity_daily(checkins: DataFrame, usage: DataFrame, retail: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and day: valid check-ins, facility visits, purchases and spend, from raw rows."""
    days = _activity_days(checkins, usage, retail, members)
    return days.select("member_id", "activity_date", "checkins", "facility_visits", "purchases", "spend")


# ---- revenue -------------------------------------------------------------------------
def retail_revenue_by_plan(members: DataFrame, retail_days: DataFrame) -> DataFrame:
    """Per plan: members, buyers, revenue (0.00 without sales) and revenue per member."""
    spend = retail_days.groupBy("member_id").agg(money(F.sum("revenue")).alias("__spend"))
    joined = enrich(members.select("member_id", "plan"), spend, ["__spend"])
    per_plan = joined.groupBy("plan").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("__spend").alias("buyers"),
        money(F.coalesce(F.sum("__spend"), _zero_money())).alias("revenue"),
    )
    return per_plan.withColumn("revenue_per_member", F.col("revenue").cast("double") / F.col("members"))


def top_spenders(by_member: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` members with the highest revenue, lowest id first on ties."""
    return ranked_top(by_member, [F.col("member_revenue").desc(), F.col("member_id").asc()], n)


def top_classes_by_month(checkins: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most attended classes of each calendar month (silver rows); equal counts share a rank."""
    counts = checkins.groupBy(
        F.year("checkin_date").alias("year"), F.month("checkin_date").alias("month"), "class_name"
    ).agg(F.count(F.lit(1)).alias("checkin_count"))
    rank = F.dense_rank().over(Window.partitionBy("year", "month").orderBy(F.col("checkin_count").desc()))
    return counts.withColumn("class_rank", rank.cast("int")).where(F.col("class_rank") <= top)


def co_purchase_pairs(retail_days: DataFrame) -> DataFrame:
    """Pairs of products bought by one member on one day, with basket counts and support.

    Baskets are first reduced to their sorted product sets and identical sets are
    counted, so pairs are expanded once per distinct basket composition, weighted
    by how many baskets share it, never once per basket.
    """
    baskets = retail_days.groupBy("member_id", "retail_date").agg(
        F.array_sort(F.collect_set("product_name")).alias("items")
    )
    compositions = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("__baskets"))
    total = compositions.agg(F.sum("__baskets")).scalar()
    pairs = F.flatten(
        F.transform(
            "items",
            lambda a, i: F.transform(
                F.slice("items", i + 2, F.greatest(F.size("items") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("product_a"), b.alias("product_b")),
            ),
        )
    )
    exploded = compositions.select(F.explode(pairs).alias("pair"), "__baskets")
    counted = exploded.groupBy(
        F.col("pair.product_a").alias("product_a"), F.col("pair.product_b").alias("product_b")
    ).agg(F.sum("__baskets").alias("baskets"))
    return counted.withColumn("support", F.col("baskets") / total)


def _monday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def weekly_revenue_change(retail: DataFrame, as_of: dt.date, weeks: int = 16) -> DataFrame:
    """Per product and Monday week: revenue (0.00 if none), previous week's revenue and the change (silver rows)."""
    last_week = _monday(as_of)
    first_week = last_week - dt.timedelta(days=7 * (weeks - 1))
    in_range = retail.where(F.col("retail_date").between(F.lit(first_week), F.lit(as_of)))
    weekly = in_range.groupBy("product_name", week_start("retail_date").alias("week_start")).agg(
        money(F.sum("price")).alias("revenue")
    )
    products = in_range.select("product_name").distinct().withColumn("__first", F.lit(first_week))
    grid = _week_grid(products, "__first", last_week)
    series = grid.join(weekly, ["product_name", "week_start"], "left").select(
        "product_name", "week_start", money(F.coalesce("revenue", _zero_money())).alias("revenue")
    )
    previous = F.lag("revenue").over(Window.partitionBy("product_name").orderBy("week_start"))
    with_prev = series.withColumn("prev_revenue", previous)
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(17,2)")
    pct = F.when(F.col("prev_revenue") != 0, change.cast("double") / F.col("prev_revenue").cast("double"))
    return with_prev.select("product_name", "week_start", "revenue", "prev_revenue", change.alias("change"), pct.alias("pct_change"))


def weekly_sales_forecast(retail: DataFrame, as_of: dt.date, days: int = 100, horizon: int = 4) -> DataFrame:
    """Per product, a least-squares linear trend of weekly revenue and its next ``horizon`` weeks.

    Uses the ``days`` days ending on ``as_of``; week 0 is the Monday week holding the
    first day, weeks without sales count as 0.
    """
    first_day = as_of - dt.timedelta(days=days - 1)
    week0 = _monday(first_day)
    last_week = _monday(as_of)
    n_weeks = (last_week - week0).days // 7 + 1
    in_range = retail.where(F.col("retail_date").between(F.lit(first_day), F.lit(as_of)))
    weekly = in_range.groupBy("product_name", week_start("retail_date").alias("week_start")).agg(
        F.sum("price").cast("double").alias("revenue")
    )
    products = in_range.select("product_name").distinct().withColumn("__first", F.lit(week0))
    grid = _week_grid(products, "__first", last_week)
    series = grid.join(weekly, ["product_name", "week_start"], "left").select(
        "product_name",
        (F.datediff("week_start", F.lit(week0)) / 7).cast("double").alias("week"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    fit = series.groupBy("product_name").agg(
        F.regr_slope("revenue", "week").alias("__b"), F.regr_intercept("revenue", "week").alias("__a")
    )
    ahead = F.sequence(F.lit(n_weeks), F.lit(n_weeks + horizon - 1))
    forecast = fit.withColumn("__week", F.explode(ahead))
    return forecast.select(
        "product_name",
        F.date_add(F.lit(week0), F.col("__week") * 7).alias("week_start"),
        (F.col("__a") + F.col("__b") * F.col("__week")).cast("double").alias("forecast_revenue"),
    )


# ---- members and churn -----------------------------------------------------------------
def member_ltv(members: DataFrame, retail_days: DataFrame, cancellations: DataFrame, as_of: dt.date) -> DataFrame:
    """Per member: retail spend to date and spend per 30 days of tenure (at least one day)."""
    spend = retail_days.groupBy("member_id").agg(money(F.sum("revenue")).alias("__spend"))
    joined = enrich(members.select("member_id", "join_date"), spend, ["__spend"])
    joined = enrich(joined, cancellations, ["cancellation_date"])
    tenure_end = F.coalesce(F.col("cancellation_date"), F.lit(as_of))
    # greatest() skips NULLs, so an unknown joining date must stay NULL explicitly.
    tenure_days = F.when(F.col("join_date").isNotNull(), F.greatest(F.datediff(tenure_end, F.col("join_date")), F.lit(1)))
    total = money(F.coalesce(F.col("__spend"), _zero_money()))
    return joined.select(
        "member_id",
        total.alias("total_spend"),
        tenure_end.alias("tenure_end"),
        tenure_days.alias("tenure_days"),
        (total.cast("double") * 30 / tenure_days).alias("spend_per_30_days"),
    )


def churn_cohorts(members: DataFrame, cancellations: DataFrame, as_of: dt.date) -> DataFrame:
    """Per joining-month cohort and months elapsed: size, cancellations, running total, retained share.

    Cancellations after ``as_of``'s month are not counted.  The grid has one row per
    cohort and month up to ``as_of``'s month, so it grows with the calendar only.
    """
    report_month = as_of.replace(day=1)
    cohorts = members.where(F.col("join_date").isNotNull()).groupBy(
        month_start("join_date").alias("cohort_month")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    months = months_between_starts(F.lit(report_month), F.col("cohort_month"))
    grid = cohorts.withColumn(
        "months_elapsed", F.explode(F.when(months >= 0, F.sequence(F.lit(0), months)))
    )
    cancelled = cancellations.where(F.col("cancellation_date") < F.add_months(F.lit(report_month), 1))
    counts = cancelled.groupBy(
        month_start("join_date").alias("cohort_month"),
        months_between_starts("cancellation_date", "join_date").alias("months_elapsed"),
    ).agg(F.count(F.lit(1)).alias("cancellations"))
    series = grid.join(counts, ["cohort_month", "months_elapsed"], "left").withColumn(
        "cancellations", F.coalesce("cancellations", F.lit(0)).cast("long")
    )
    running = Window.partitionBy("cohort_month").orderBy("months_elapsed").rowsBetween(Window.unboundedPreceding, 0)
    with_total = series.withColumn("cumulative_cancellations", F.sum("cancellations").over(running).cast("long"))
    return with_total.select(
        "cohort_month",
        F.col("months_elapsed").cast("int").alias("months_elapsed"),
        "cohort_size",
        "cancellations",
        "cumulative_cancellations",
        (1 - F.col("cumulative_cancellations") / F.col("cohort_size")).cast("double").alias("retained_share"),
    )


def churn_rate_by_plan(members: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per plan as stored: members, cancelled members and their ratio."""
    flagged = enrich(members.select("member_id", "plan"), cancellations.select("member_id", "cancel_id"), ["cancel_id"])
    per_plan = flagged.groupBy("plan").agg(
        F.count(F.lit(1)).alias("members"), F.count("cancel_id").alias("cancelled")
    )
    return per_plan.withColumn("churn_rate", F.col("cancelled") / F.col("members"))


def cancellation_reasons(cancellations: DataFrame) -> DataFrame:
    """Valid cancellations per reason as stored, with their share of all valid cancellations."""
    total = cancellations.agg(F.count(F.lit(1))).scalar()
    counts = cancellations.groupBy("reason").agg(F.count(F.lit(1)).alias("cancellations"))
    return counts.withColumn("share", F.col("cancellations") / total)


def member_360(
    members: DataFrame,
    checkin_days: DataFrame,
    usage_days: DataFrame,
    retail_days: DataFrame,
    cancellations: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """One profile row per member: attendance, facility use, spend and cancellation."""
    retention = member_retention(members, checkin_days, cancellations, as_of).select(
        "member_id", "plan", "join_date", "total_checkins", "last_checkin_date", "active_in_last_30_days", "is_cancelled"
    )
    visits = usage_days.groupBy("member_id").agg(
        F.sum("visits").alias("__visits"), F.sum("minutes").cast("long").alias("__minutes")
    )
    spend = retail_days.groupBy("member_id").agg(money(F.sum("revenue")).alias("__spend"))
    joined = enrich(retention, visits, ["__visits", "__minutes"])
    joined = enrich(joined, spend, ["__spend"])
    joined = enrich(joined, cancellations, ["cancellation_date", "reason"])
    return joined.select(
        "member_id",
        "plan",
        "join_date",
        "total_checkins",
        "last_checkin_date",
        "active_in_last_30_days",
        F.coalesce("__visits", F.lit(0)).cast("long").alias("facility_visits"),
        F.coalesce("__minutes", F.lit(0)).cast("long").alias("facility_minutes"),
        money(F.coalesce("__spend", _zero_money())).alias("total_spend"),
        "is_cancelled",
        "cancellation_date",
        "reason",
    )


def inactive_members(retention: DataFrame) -> DataFrame:
    """Win-back list: members neither cancelled nor seen in the last 30 days."""
    idle = retention.where((F.col("is_cancelled") == 0) & (F.col("active_in_last_30_days") == 0))
    return idle.select("member_id", "plan", "join_date", "last_checkin_date", "days_since_last_checkin")
