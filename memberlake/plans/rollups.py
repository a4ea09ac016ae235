"""Roll-ups of the silver activity tables, from which gold is merged after each load.

Each is a sum over keys, so roll-ups of single loads add up to that of the whole table, even where a
member's or a day's rows came with several loads.  ``n_rows`` is the number of silver rows behind a
row; the other columns are named like those that gold reads from silver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.sources.schemas import MONEY


class Rollup(NamedTuple):
    """A silver feed summed over ``keys``, with ``hour`` standing for that of the start time."""

    feed: str
    keys: tuple[str, ...]
    count: str = "n_rows"
    price: bool = False

    def of(self, rows: DataFrame, *by: str) -> DataFrame:
        """The roll-up of silver rows, separately for each value of the columns ``by``."""
        if "hour" in self.keys:
            rows = rows.withColumn("hour", F.hour("timestamp"))
        return self._sum(rows, F.count(F.lit(1)), *by)

    def merged(self, parts: DataFrame) -> DataFrame:
        """Adds up roll-ups of several loads."""
        return self._sum(parts, F.sum(self.count).cast("long"))

    def _sum(self, rows: DataFrame, count, *by: str) -> DataFrame:
        price = [F.sum("price").cast(MONEY).alias("price")] if self.price else []
        columns = [*self.keys, self.count, *(["price"] if self.price else []), *by]
        return rows.groupBy(*self.keys, *by).agg(count.alias(self.count), *price).select(*columns)


ROLLUPS = {
    "checkin_days": Rollup("checkins", ("member_id", "checkin_date"), count="checkins"),
    "class_days": Rollup("checkins", ("checkin_date", "class_name")),
    "usage_by_member": Rollup("facility_usage", ("member_id", "facility")),
    "usage_by_time": Rollup("facility_usage", ("facility", "facility_usage_date", "hour")),
    "sales_by_member": Rollup("retail", ("member_id", "product_name"), price=True),
    "sales_by_day": Rollup("retail", ("retail_date", "product_name"), price=True),
}
# The roll-ups in the order in which gold takes them.
GOLD_ORDER = ("checkin_days", "class_days", "usage_by_member", "usage_by_time", "sales_by_member", "sales_by_day")


def daily_summary(checkin_days: DataFrame, usage_by_time: DataFrame, sales_by_day: DataFrame) -> DataFrame:
    """The club's day at a glance: check-ins, members, facility visits, sales and revenue, 0 where there are none."""
    none = F.lit(None).cast("long")

    def part(table: DataFrame, day: str, checkins=none, members=none, visits=none, sales=none, revenue=none) -> DataFrame:
        return table.select(
            F.col(day).alias("activity_date"), checkins.alias("checkins"), members.alias("active_members"),
            visits.alias("facility_visits"), sales.alias("sales"), revenue.cast(MONEY).alias("revenue"),
        )

    rows = (
        part(checkin_days, "checkin_date", checkins=F.col("checkins"), members=F.lit(1).cast("long"))
        .unionByName(part(usage_by_time, "facility_usage_date", visits=F.col("n_rows")))
        .unionByName(part(sales_by_day, "retail_date", sales=F.col("n_rows"), revenue=F.col("price")))
    )
    total = lambda name, kind="long": F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    counts = [total(name) for name in ("checkins", "active_members", "facility_visits", "sales")]
    return rows.groupBy("activity_date").agg(*counts, total("revenue", MONEY))
