"""Class and dues reports against SQL and over made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlake.jobs import classes as class_jobs
from memberlake.jobs import dues as dues_jobs
from memberlake.jobs import insights
from memberlake.jobs.common import Run
from memberlake.plans import classes, dues, forecast, occupancy, sql_text
from tests.checks import assert_same_rows, duckdb_over

DAY, TIME = dt.date.fromisoformat, dt.datetime.fromisoformat
JOBS = {
    job.__name__: job
    for job in (
        class_jobs.class_rosters, class_jobs.class_fill_rates, class_jobs.revenue_by_class, class_jobs.class_no_shows,
        dues_jobs.member_plan_history, dues_jobs.dues_reconciliation, dues_jobs.dues_arrears, dues_jobs.recurring_revenue_changes,
        dues_jobs.lifetime_value_with_dues, insights.facility_peak_occupancy, insights.gym_visits,
        insights.membership_survival, insights.churn_feature_history,
    )
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert assert_same_rows(JOBS[name](spark, odd), duckdb_over(odd), sql_text.statement(name)) > 0


def replay(bookings, capacity, starts_at):
    """Walks through one session's bookings as they were made."""
    order = sorted(bookings, key=lambda b: (b[1], b[0]))
    result, place = {}, 0
    for i, (booking, booked, cancelled) in enumerate(order):
        active = sum(1 for _, _, c in order[:i] if c is None or c > booked)
        if cancelled is not None and cancelled < starts_at:
            result[booking] = ("withdrawn", None)
            continue
        place += 1
        if place > capacity:
            result[booking] = ("waitlisted", place - capacity)
        else:
            result[booking] = ("promoted" if active >= capacity else "seated", None)
    return result


def test_roster_equals_replay(spark):
    """Few distinct times, so that bookings and cancellations often fall together, some in the wrong order."""
    rng = random.Random(5)
    start = TIME("2025-06-02 10:00:00")
    time = lambda: start - dt.timedelta(minutes=rng.randrange(-2, 12))
    sessions = [(s, start, rng.randrange(0, 6), s % 10 == 9) for s in range(40)]
    bookings = [(i, rng.randrange(42), i, time(), time() if rng.random() < 0.4 else None) for i in range(500)]
    schedule = spark.createDataFrame(sessions, "session_id long, starts_at timestamp_ntz, capacity int, called_off boolean")
    rows = spark.createDataFrame(bookings + bookings[:50], "booking_id long, session_id long, member_id long, booked_at timestamp_ntz, cancelled_at timestamp_ntz")
    expected = {}
    for session, starts_at, capacity, called_off in sessions:
        if not called_off:
            expected |= replay([(b[0], b[3], b[4]) for b in bookings if b[1] == session], capacity, starts_at)
    result = classes.class_rosters(rows, schedule).collect()
    assert len(result) == len(expected)
    assert {row.booking_id: (row.status, row.queue_position) for row in result} == expected


def test_dues_by_hand(spark):
    members = spark.createDataFrame(
        [(1, " Basic", DAY("2025-02-01")), (1, "ELITE", DAY("2025-04-02")), (1, "elite ", DAY("2025-05-09")), (2, "basic", DAY("2025-03-15")), (3, "gone", DAY("2025-05-01"))],
        "member_id long, plan string, timestamp date",
    )
    history = dues.member_plan_history(members)
    assert sorted(map(tuple, history.collect())) == [
        (1, "basic", DAY("2025-02-01"), DAY("2025-04-02"), False),
        (1, "elite", DAY("2025-04-02"), None, True),
        (2, "basic", DAY("2025-03-15"), None, True),
        (3, "gone", DAY("2025-05-01"), None, True),
    ]
    cancelled = spark.createDataFrame([(2, DAY("2025-05-01"))], "member_id long, cancellation_date date")
    prices = spark.createDataFrame(
        [("Basic", DAY("2024-01-01"), Decimal("10.00")), ("basic ", DAY("2025-03-02"), Decimal("12.00")), ("Elite", DAY("2025-05-01"), Decimal("50.00"))],
        "plan string, valid_from date, monthly_fee decimal(6,2)",
    )
    expected = dues.expected_dues(history, cancelled, prices, DAY("2025-06-30"))
    owed = {(row.member_id, row.month.month): row.expected for row in expected.collect()}
    # The new basic price starts a day too late for March, and the change to elite a day too late for April.
    assert owed == {
        (1, 2): 10, (1, 3): 10, (1, 4): 12, (1, 5): 50, (1, 6): 50, (2, 4): 12, (2, 5): 12, (3, 5): 0, (3, 6): 0,
    }
    charges = [
        (1, 1, "2025-02-01", 10, "paid"), (1, 1, "2025-02-01", 10, "paid"), (2, 1, "2025-03-01", 4, "paid"), (3, 1, "2025-04-01", 15, "paid"),
        (4, 1, "2025-05-01", 50, "failed"), (5, 3, "2025-05-01", 7, "paid"), (6, None, "2025-05-01", 7, "paid"), (7, 1, "2025-06-01", 50, "refunded"),
    ]
    charges = [(i, m, DAY(d), Decimal(a), s) for i, m, d, a, s in charges]
    paid = dues.paid_dues(spark.createDataFrame(charges, "charge_id long, member_id long, due_month date, amount decimal(6,2), status string"))
    issues = {(row.member_id, row.month.month): row.issue for row in dues.dues_reconciliation(expected, paid).collect()}
    assert issues == {(1, 3): "short", (1, 4): "over", (1, 5): "unpaid", (1, 6): "unpaid", (2, 4): "unpaid", (2, 5): "unpaid", (3, 5): "not_due"}
    arrears = {row.member_id: tuple(row)[1:] for row in dues.dues_arrears(expected, paid, DAY("2025-06-30")).collect()}
    assert arrears == {  # member 1 paid 29 of 132
        1: (DAY("2025-04-01"), 103, 50, 50, 3, 0),
        2: (DAY("2025-04-01"), 24, 0, 12, 12, 0),
    }


def test_recurring_revenue_adds_up(spark, odd):
    rows = dues_jobs.recurring_revenue_changes(spark, odd).orderBy("month").collect()
    for before, row in zip([None, *rows], rows):
        assert row.opening == (before.closing if before else 0)
        assert row.closing == row.opening + row.new_dues + row.returned + row.expansion - row.contraction - row.lost


def test_peak_occupancy_by_hand(spark):
    """Touching visits don't overlap, and a visit past midnight counts on both days."""
    uses = [(1, "Pool", "2025-06-01 10:00:00", 30), (2, "Pool", "2025-06-01 10:30:00", 30), (3, "Pool", "2025-06-01 23:50:00", 20), (3, "Pool", "2025-06-01 23:50:00", 20),
            (4, "Spa", "2025-06-01 23:00:00", 60), (5, "Pool", "2025-06-02 00:09:00", 11), (6, "Pool", "2025-06-02 00:09:00", 12)]
    usage = spark.createDataFrame([(i, f, TIME(t), m) for i, f, t, m in uses], "usage_id long, facility string, timestamp timestamp_ntz, duration_mins int")
    assert sorted(map(tuple, occupancy.facility_peak_occupancy(usage).collect())) == [
        ("Pool", DAY("2025-06-01"), 1, TIME("2025-06-01 10:00:00")),
        ("Pool", DAY("2025-06-02"), 3, TIME("2025-06-02 00:09:00")),
        ("Spa", DAY("2025-06-01"), 1, TIME("2025-06-01 23:00:00")),
    ]


@pytest.mark.parametrize("scale", ["odd", "sf001"])
def test_forecast_beats_the_repeated_week(spark, request, scale):
    run = Run(spark, request.getfixturevalue(scale))
    rows = forecast.class_demand_forecast(run.checkins, run.as_of).collect()
    seen = {(r.name, r.day): r["count"] for r in run.checkins.groupBy(F.lower(F.trim("class_name")).alias("name"), F.col("checkin_date").alias("day")).count().collect()}
    tests = [r for r in rows if r.kind == "test"]
    assert len(rows) == 2 * len(tests) == 28 * len({r.class_name for r in rows}) and all(r.forecast >= 0 for r in rows)
    assert all(r.actual == seen.get((r.class_name, r.activity_date), 0) for r in tests)
    weeks = lambda r: 7 if r.activity_date < DAY("2025-06-24") else 14
    repeated = sum(abs(seen.get((r.class_name, r.activity_date - dt.timedelta(days=weeks(r))), 0) - r.actual) for r in tests)
    assert sum(abs(r.forecast - r.actual) for r in tests) < repeated


def test_forecast_ignores_later_days(spark, odd):
    run = Run(spark, odd)
    known = lambda rows: {(r.class_name, r.activity_date): r.forecast for r in forecast.class_demand_forecast(rows, run.as_of).where("kind = 'test'").collect()}
    before = known(run.checkins.where("checkin_date <= '2025-06-16'"))
    assert before == pytest.approx(known(run.checkins))
