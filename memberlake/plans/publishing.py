"""Checks that a day of an activity feed must pass before its rows are published."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.plans.silver import MIN_SILVER_PRICE, MIN_VISIT_MINUTES

MAX_UNKNOWN_PERCENT = 10


def day_checks(
    facts: dict[str, DataFrame], members: DataFrame, as_of: dt.date, max_unknown_percent: int = MAX_UNKNOWN_PERCENT
) -> DataFrame:
    """One row per table and day with its row counts and the first check that it fails.

    A day fails as ``future_date`` after ``as_of``, as ``unknown_members`` when more than
    ``max_unknown_percent`` of its rows name no known member, and as ``no_valid_rows`` when silver
    would keep none of them.  Rows are counted per member and day before the member join, so a member
    with very many rows doesn't weigh on it.
    """
    sound = {
        "facility_usage": F.col("duration_mins") > MIN_VISIT_MINUTES,
        "retail": F.col("price") > F.lit(MIN_SILVER_PRICE),
    }
    counted = reduce(
        DataFrame.unionByName,
        (
            rows.groupBy(F.lit(table).alias("table_name"), F.to_date("timestamp").alias("activity_date"), "member_id").agg(
                F.count(F.lit(1)).alias("n"), F.count_if(sound.get(table, F.lit(True))).alias("n_sound")
            )
            for table, rows in facts.items()
        ),
    )
    known = members.select(F.col("member_id").alias("__key"), "join_date")
    joined = counted.join(known, F.col("member_id") == F.col("__key"), "left")
    total = lambda condition, n: F.sum(F.when(condition, F.col(n)).otherwise(0))
    days = joined.groupBy("table_name", "activity_date").agg(
        F.sum("n").alias("row_count"),
        total(F.col("__key").isNull(), "n").alias("unknown_members"),
        total(F.col("activity_date") >= F.col("join_date"), "n_sound").alias("valid_rows"),
    )
    failed = (
        F.when(F.col("activity_date") > F.lit(as_of), "future_date")
        .when(F.col("unknown_members") * 100 > F.col("row_count") * max_unknown_percent, "unknown_members")
        .when(F.col("valid_rows") == 0, "no_valid_rows")
    )
    return days.withColumn("failed_check", failed).withColumn("published", F.col("failed_check").isNull())
