"""Silver layer: cleaned, validated tables built from the raw (or bronze) feed.

Every activity fact is kept only for a known member and only from the member's
joining date on.  Repeated deliveries of a fact stay: silver validates, it does not
de-duplicate (see :func:`memberlake.plans.insights.dedupe_checkins` for that).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.operators.joins import valid_activity, valid_rollup
from memberlake.operators.keyed import first_per_key
from memberlake.sources.schemas import MONEY, require_columns

MIN_VISIT_MINUTES = 10  # facility visits of this many minutes or fewer are noise
MIN_SILVER_PRICE = 1  # sales at or below this price are not revenue in silver
MIN_PURCHASE_PRICE = 0  # the purchases table keeps every paid sale

MEMBER_COLUMNS = ["member_id", "join_date", "age", "zipcode", "plan", "name", "gender", "timestamp"]


def silver_members(members: DataFrame) -> DataFrame:
    """One row per positive member key: the earliest sign-up, with its joining date.

    A NULL sign-up date counts as earliest; equal dates are settled by the smallest
    (plan, name, zipcode, age, gender), NULLs first, so the result never depends on
    how the input is partitioned.  Text is kept as given.
    """
    require_columns(members, "member_id", "timestamp", what="members")
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "plan", "name", "zipcode", "age", "gender")]
    earliest = first_per_key(members.where(F.col("member_id") > 0), ["member_id"], order)
    return earliest.select(
        "member_id",
        F.to_date("timestamp").alias("join_date"),
        "age",
        "zipcode",
        "plan",
        "name",
        "gender",
        "timestamp",
    )


def silver_checkins(checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Check-ins of known members on or after joining, plus ``join_date`` and ``checkin_date``."""
    kept = valid_activity(checkins, members, F.col("timestamp"))
    return kept.withColumn("checkin_date", F.to_date("timestamp"))


def silver_facility_usage(
    usage: DataFrame, members: DataFrame, min_minutes: int = MIN_VISIT_MINUTES, carry=()
) -> DataFrame:
    """Facility visits of known members on or after joining, longer than ``min_minutes``.

    ``timestamp`` keeps its time of day; ``facility_usage_date`` is its date.
    ``carry`` appends further member columns (see ``valid_activity``).
    """
    long_enough = usage.where(F.col("duration_mins") > min_minutes)
    kept = valid_activity(long_enough, members, F.to_date("timestamp"), carry=carry)
    return kept.withColumn("facility_usage_date", F.to_date("timestamp"))


def silver_retail(retail: DataFrame, members: DataFrame, min_price: float = MIN_SILVER_PRICE, carry=()) -> DataFrame:
    """Sales to known members on or after joining, priced strictly above ``min_price``.

    ``carry`` appends further member columns (see ``valid_activity``).
    """
    priced = retail.where(F.col("price") > F.lit(min_price))
    kept = valid_activity(priced, members, F.col("timestamp"), carry=carry)
    return kept.withColumn("retail_date", F.to_date("timestamp"))


def silver_cancellations(cancellations: DataFrame, members: DataFrame) -> DataFrame:
    """One cancellation per member: the earliest valid request, lowest id on ties.

    Validation comes first, so a request made before joining never hides a later
    valid one.  Requests are first reduced to the lowest id per member and day (a
    shuffle on both), so a member with very many requests reaches the member join
    with at most one row per day.
    """
    first_of_day = F.min(F.struct("cancel_id", "reason"))
    per_day = (
        cancellations.where(F.col("member_id") > 0)
        .groupBy("member_id", "timestamp")
        .agg(first_of_day.alias("__first"))
        .select("member_id", "timestamp", F.col("__first.cancel_id").alias("cancel_id"), F.col("__first.reason").alias("reason"))
    )
    valid = valid_activity(per_day, members, F.col("timestamp"))
    earliest = first_per_key(valid, ["member_id"], [F.col("timestamp").asc(), F.col("cancel_id").asc()])
    return earliest.select(
        "cancel_id",
        "member_id",
        "reason",
        "timestamp",
        "join_date",
        F.to_date("timestamp").alias("cancellation_date"),
    )


def silver_retail_purchases(retail: DataFrame, min_price: float = MIN_PURCHASE_PRICE) -> DataFrame:
    """Sales de-duplicated per (member, day, product), lowest purchase id kept, price > ``min_price``.

    No membership check.  De-duplication comes before the price test, so a group
    whose surviving sale was free disappears even if another copy was paid.  Adds
    ``year`` and ``month`` for the product/year/month layout.
    """
    survivors = first_per_key(
        retail,
        ["member_id", "timestamp", "product_name"],
        [F.col("purchase_id").asc()],
    )
    paid = survivors.where(F.col("price") > F.lit(min_price))
    return paid.select(
        "purchase_id",
        "member_id",
        "timestamp",
        "product_name",
        "price",
        F.year("timestamp").alias("year"),
        F.month("timestamp").alias("month"),
    )


PURCHASES_LAYOUT = ("product_name", "year", "month")


# ---- daily roll-ups of valid activity --------------------------------------------------
# Per-member reports never need single events, only counts and sums per member and
# day.  Building them from raw facts rolls up first and validates after (see
# ``valid_rollup``): a member who owns a large share of all rows then reaches the
# member join, and every per-member step after it, as one row per day.  Building
# them from stored silver rows (already valid) is a plain aggregation.  Both give
# the same columns.  Reports by class, facility, product or demographics read
# silver rows instead: nothing keyed by member follows their join, so adaptive
# execution stays free to split a skewed join partition.

CHECKIN_DAY_COLUMNS = ["member_id", "checkin_date", "checkins"]
CLASS_DAY_COLUMNS = ["member_id", "checkin_date", "class_name", "checkins"]
USAGE_DAY_COLUMNS = ["member_id", "facility_usage_date", "visits", "minutes"]
RETAIL_DAY_COLUMNS = ["member_id", "retail_date", "product_name", "purchases", "revenue"]


def _usage_aggregates():
    return [F.count(F.lit(1)).alias("visits"), F.sum("duration_mins").cast("long").alias("minutes")]


def _retail_aggregates():
    return [F.count(F.lit(1)).alias("purchases"), F.sum("price").cast(MONEY).alias("revenue")]


def checkin_days(checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Valid check-ins per member and day, from raw rows."""
    count = [F.count(F.lit(1)).alias("checkins")]
    return valid_rollup(checkins, members, F.to_date("timestamp"), "checkin_date", [], count).select(
        *CHECKIN_DAY_COLUMNS
    )


def checkin_days_of(silver_checkins: DataFrame) -> DataFrame:
    """The same roll-up from stored silver check-ins."""
    return silver_checkins.groupBy("member_id", "checkin_date").agg(F.count(F.lit(1)).alias("checkins"))


def class_days(checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Valid check-ins per member, day and class, from raw rows (per-member class preferences)."""
    count = [F.count(F.lit(1)).alias("checkins")]
    return valid_rollup(checkins, members, F.to_date("timestamp"), "checkin_date", ["class_name"], count).select(
        *CLASS_DAY_COLUMNS
    )


def usage_days(usage: DataFrame, members: DataFrame, min_minutes: int = MIN_VISIT_MINUTES) -> DataFrame:
    """Valid facility visits per member and day (visits, minutes), from raw rows."""
    long_enough = usage.where(F.col("duration_mins") > min_minutes)
    rolled = valid_rollup(long_enough, members, F.to_date("timestamp"), "facility_usage_date", [], _usage_aggregates())
    return rolled.select(*USAGE_DAY_COLUMNS)


def usage_days_of(silver_usage: DataFrame) -> DataFrame:
    """The same roll-up from stored silver facility usage."""
    return silver_usage.groupBy("member_id", "facility_usage_date").agg(*_usage_aggregates())


def retail_days(retail: DataFrame, members: DataFrame, min_price: float = MIN_SILVER_PRICE) -> DataFrame:
    """Valid sales per member, day and product (purchases, exact revenue), from raw rows."""
    priced = retail.where(F.col("price") > F.lit(min_price))
    rolled = valid_rollup(priced, members, F.to_date("timestamp"), "retail_date", ["product_name"], _retail_aggregates())
    return rolled.select(*RETAIL_DAY_COLUMNS)


def retail_days_of(silver_retail: DataFrame) -> DataFrame:
    """The same roll-up from stored silver retail."""
    return silver_retail.groupBy("member_id", "retail_date", "product_name").agg(*_retail_aggregates())
