"""How full the facilities are, and how single uses make up a gym visit.

Times are taken as stored, without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.operators.keyed import first_per_key

MAX_GAP_MINUTES = 30  # uses further apart belong to different gym visits


def _uses(usage: DataFrame) -> DataFrame:
    """Silver facility rows with their end; rows sent twice count once."""
    end = F.col("timestamp") + F.make_dt_interval(mins=F.col("duration_mins"))
    return usage.dropDuplicates(["usage_id"]).withColumn("end", end)


def facility_peak_occupancy(usage: DataFrame) -> DataFrame:
    """Per facility and day: the most visits present at one moment, and the first such moment.

    A visit counts from its start up to, not including, its end.  It is cut at midnight, so each day
    stands for itself.  Starts and ends of the same moment are summed up before the running total
    over a day, which therefore never has more rows than the day has moments.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    days = F.sequence(F.to_date("timestamp"), F.to_date(F.col("end") - F.make_dt_interval(secs=F.lit(0.000001))))
    pieces = _uses(usage).withColumn("usage_date", F.explode(days))
    start = F.greatest(F.col("timestamp"), midnight(F.col("usage_date")))
    end = F.least(F.col("end"), midnight(F.date_add("usage_date", 1)))
    moments = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = pieces.select("facility", "usage_date", F.inline(moments)).groupBy("facility", "usage_date", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("facility", "usage_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = changes.withColumn("present", F.sum("change").over(so_far))
    peak = first_per_key(present, ["facility", "usage_date"], [F.col("present").desc(), F.col("at").asc()])
    return peak.select("facility", "usage_date", F.col("present").cast("long").alias("peak_visits"), F.col("at").alias("peak_at"))


def gym_visits(usage: DataFrame, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Whole gym visits: a member's uses that start at most ``max_gap`` minutes after all earlier ones have ended.

    Two running values over a member's uses, which Spark spills to disk where they are very many.
    """
    uses = _uses(usage)
    by_start = Window.partitionBy("member_id").orderBy("timestamp", "usage_id")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("timestamp") > F.col("before") + F.make_dt_interval(mins=F.lit(max_gap)), F.lit(True))
    marked = uses.withColumn("before", before).withColumn("begins", begins.cast("int"))
    numbered = marked.withColumn("visit", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("member_id", "visit").agg(
        F.min("timestamp").alias("started_at"),
        F.max("end").alias("ended_at"),
        F.count(F.lit(1)).alias("uses"),
        F.sum("duration_mins").cast("long").alias("minutes_used"),
        F.array_sort(F.collect_set("facility")).alias("facilities"),
    ).drop("visit")
