"""Silver and gold tables over a few made-up rows, with results worked out by hand.

The rows sit on the edges of the rules: joining days, thresholds, bands, repeated keys.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from memberlake.operators.joins import enrich
from memberlake.plans import gold, silver

AS_OF = dt.date(2025, 6, 30)
DAY, TIME = dt.date.fromisoformat, dt.datetime.fromisoformat

MEMBERS = [
    (1, 24, "F", "Basic", "2024-06-01"),
    (1, 24, "F", "Elite", "2025-03-01"),  # a later row of the same member
    (2, 25, "M", "Basic", "2025-05-01"),
    (3, 34, "F", "Elite", "2025-06-30"),
    (4, 35, "M", "Family", "2025-01-01"),
    (5, 49, "F", "Student", "2025-01-01"),
    (6, 50, "M", "Basic", "2025-01-01"),
    (7, None, "M", "Basic", "2025-01-01"),
    (0, 30, "F", "Basic", "2025-01-01"),
    (None, 30, "F", "Basic", "2025-01-01"),
]
CHECKINS = [
    (1, 1, "Yoga", "2024-06-01"),  # on the joining day, a Saturday
    (2, 1, "Yoga", "2025-06-01"),
    (3, 1, "Spin", "2025-06-01"),
    (4, 2, "Spin", "2025-04-30"),  # the day before joining
    (5, 2, "Spin", "2025-05-31"),
    (6, 3, "Yoga", "2025-06-30"),
    (7, 4, "Yoga", "2025-05-30"),
    (8, 5, "Spin", "2025-06-27"),
    (9, 99, "Yoga", "2025-06-02"),
    (10, None, "Yoga", "2025-06-02"),
]
USAGE = [
    (1, 1, 10, "Pool", "2025-06-02 07:00:00"),  # not over ten minutes
    (2, 1, 11, "Pool", "2025-06-02 07:30:00"),
    (3, 6, 40, "Sauna", "2025-06-07 23:59:00"),
    (4, 7, 40, "Sauna", "2025-06-08 00:00:00"),
    (5, 0, 40, "Pool", "2025-06-02 08:00:00"),
]
RETAIL = [
    (1, 1, "Sticker", "1.00", "2025-06-02"),
    (2, 2, "Bar", "2.99", "2025-06-02"),
    (3, 2, "Bar", "2.99", "2025-06-02"),
    (4, 4, "Shirt", "24.99", "2025-06-03"),
    (5, 99, "Shirt", "24.99", "2025-06-03"),
    (6, 5, "Bar", "0.00", "2025-06-03"),
]
CANCELLATIONS = [
    (1, 2, "2025-04-01"),  # before joining, so it must not hide the next
    (2, 2, "2025-06-10"),
    (3, 2, "2025-06-10"),
    (4, 2, "2025-06-20"),
]


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    members = silver.silver_members(
        make(
            [(m, age, gender, plan, DAY(day), "10000", "A. Name") for m, age, gender, plan, day in MEMBERS],
            "member_id long, age int, gender string, plan string, timestamp date, zipcode string, name string",
        )
    )
    checkins = make([(*row, DAY(day)) for *row, day in CHECKINS], "checkin_id long, member_id long, class_name string, timestamp date")
    usage = make(
        [(*row, TIME(time)) for *row, time in USAGE],
        "usage_id long, member_id long, duration_mins int, facility string, timestamp timestamp_ntz",
    )
    retail = make(
        [(i, m, name, Decimal(price), DAY(day)) for i, m, name, price, day in RETAIL],
        "purchase_id long, member_id long, product_name string, price decimal(7,2), timestamp date",
    )
    requests = make([(i, m, DAY(day), "moved") for i, m, day in CANCELLATIONS], "cancel_id long, member_id long, timestamp date, reason string")
    return {
        "members": members,
        "checkins": silver.silver_checkins(checkins, members),
        "usage": silver.silver_facility_usage(usage, members),
        "retail": silver.silver_retail(retail, members),
        "cancellations": silver.silver_cancellations(requests, members),
        "purchases": silver.silver_retail_purchases(retail),
        "days": silver.checkin_days(checkins, members),
        "retail_days": silver.retail_days(retail, members),
    }


def rows(df, *columns):
    return {tuple(r) for r in df.select(*(columns or df.columns)).collect()}


def test_silver_keeps_the_right_rows(tables):
    assert {r for r in rows(tables["members"], "member_id", "plan") if r[0] < 3} == {(1, "Basic"), (2, "Basic")}
    kept = {"members": "member_id", "checkins": "checkin_id", "usage": "usage_id", "retail": "purchase_id", "purchases": "purchase_id", "cancellations": "cancel_id"}
    assert {name: sorted(x for x, in rows(tables[name], key)) for name, key in kept.items()} == {
        "members": [1, 2, 3, 4, 5, 6, 7],
        "checkins": [1, 2, 3, 5, 6, 7, 8],
        "usage": [2, 3, 4],
        "retail": [2, 3, 4],
        "purchases": [1, 2, 4, 5],
        "cancellations": [2],
    }


def test_activity_reports(tables):
    assert rows(gold.monthly_active_members(tables["days"])) == {(5, 2), (6, 3)}
    assert rows(gold.most_popular_amenities(tables["checkins"])) == {(5, "Spin", 1), (5, "Yoga", 1), (6, "Spin", 2), (6, "Yoga", 3)}
    with_demo = enrich(tables["usage"], tables["members"], ["gender", "age"])
    assert rows(gold.facility_usage_by_demo(with_demo)) == {("Pool", "F", "<25", 1), ("Sauna", "M", "50+", 2)}
    assert rows(gold.facility_usage_by_time(tables["usage"])) == {("Pool", "Monday", 7, 1), ("Sauna", "Saturday", 23, 1), ("Sauna", "Sunday", 0, 1)}


def test_revenue_reports(tables):
    bar, shirt = Decimal("5.98"), Decimal("24.99")
    second, third = DAY("2025-06-02"), DAY("2025-06-03")
    with_demo = enrich(tables["retail"], tables["members"], ["gender", "age"])
    assert rows(gold.retail_revenue_by_demo(with_demo)) == {("Bar", "M", "25–34", bar), ("Shirt", "M", "35–49", shirt)}
    assert rows(gold.retail_revenue_daily(tables["retail"])) == {(second, bar), (third, shirt)}
    assert rows(gold.retail_revenue_by_product(tables["retail"])) == {("Bar", bar), ("Shirt", shirt)}
    assert rows(gold.retail_revenue_by_member(tables["retail_days"])) == {(2, bar), (4, shirt)}
    assert rows(gold.retail_revenue_by_day_product(tables["retail"])) == {(second, "Bar", bar), (third, "Shirt", shirt)}


def test_member_reports(tables):
    behavior = gold.checkin_behavior(tables["days"], AS_OF)
    columns = ["member_id", "total_checkins", "active_days", "weekday_checkins", "weekend_checkins", "days_active", "avg_checkins_per_week"]
    assert rows(behavior, *columns) == {
        (1, 3, 2, 0, 3, 394, 0.05),
        (2, 1, 1, 0, 1, 30, 0.23),
        (3, 1, 1, 1, 0, 0, None),
        (4, 1, 1, 1, 0, 31, 0.23),
        (5, 1, 1, 1, 0, 3, 2.33),
    }
    retention = gold.member_retention(tables["members"], tables["days"], tables["cancellations"], AS_OF)
    assert rows(retention, "member_id", "avg_checkins_per_week", "active_in_last_30_days", "is_cancelled") == {
        (1, 0.05, 1, 0),
        (2, 0.23, 1, 1),
        (3, 1.0, 1, 0),
        (4, 0.23, 0, 0),
        (5, 1.0, 1, 0),
        (6, None, 0, 0),
        (7, None, 0, 0),
    }
    features = gold.features_churn(behavior, retention)
    assert rows(features, "member_id", "age_group", "avg_checkins_per_week", "is_cancelled") == {
        (1, "<25", 0.05, 0),
        (2, "25–34", 0.23, 1),
        (3, "25–34", None, 0),
        (4, "35–49", 0.23, 0),
        (5, "35–49", 2.33, 0),
        (6, "50+", None, 0),
        (7, "50+", None, 0),
    }
