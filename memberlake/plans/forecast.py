"""Daily attendance forecasts per class, tested on days that the forecast has not seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.functions import plain_name


def class_demand_forecast(checkins: DataFrame, as_of: dt.date, days: int = 100, horizon: int = 14) -> DataFrame:
    """Forecasts each class's daily attendance for ``horizon`` days, and for the last ``horizon`` known ones.

    Uses silver check-ins of the ``days`` days up to ``as_of``; days without attendance count as 0.
    A forecast is a straight trend through the daily attendance, times the weekday's usual share
    (its attendance over that of the trend).  ``kind`` is ``test`` for known days, forecast only from
    the days before them and shown with their ``actual`` attendance, and ``future`` for the days
    after ``as_of``, forecast from all days.

    Rows are counted per class and day first; everything after that is as small as the calendar.
    """
    first = as_of - dt.timedelta(days=days - 1)
    named = checkins.where(F.col("class_name").isNotNull() & F.col("checkin_date").between(F.lit(first), F.lit(as_of)))
    counts = named.groupBy(plain_name("class_name").alias("class_name"), F.col("checkin_date").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    last = F.lit(as_of + dt.timedelta(days=horizon))
    grid = counts.select("class_name").distinct().withColumn("activity_date", F.explode(F.sequence(F.lit(first), last)))
    known = F.col("activity_date") <= F.lit(as_of)
    series = grid.join(counts, ["class_name", "activity_date"], "left").select(
        "class_name",
        "activity_date",
        F.when(known, F.coalesce("actual", F.lit(0))).alias("actual"),
        F.datediff("activity_date", F.lit(first)).cast("double").alias("day"),
        F.dayofweek("activity_date").alias("weekday"),
    )

    tested_from = as_of - dt.timedelta(days=horizon - 1)
    kinds = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.lit(start).alias("start"))
            for kind, start in (("test", tested_from), ("future", as_of + dt.timedelta(days=1)))
        ]
    )
    both = series.select("*", F.inline(kinds))
    seen = both.where("activity_date < start")
    trend = seen.groupBy("class_name", "kind").agg(
        F.regr_intercept("actual", "day").alias("level"), F.regr_slope("actual", "day").alias("slope")
    )
    straight = F.greatest(F.col("level") + F.col("slope") * F.col("day"), F.lit(0.0))
    shares = (
        seen.join(trend, ["class_name", "kind"])
        .groupBy("class_name", "kind", "weekday")
        .agg(F.try_divide(F.sum("actual"), F.sum(straight)).alias("share"))
    )
    wanted = both.where(F.col("activity_date").between(F.col("start"), F.date_add("start", horizon - 1)))
    forecast = wanted.join(trend, ["class_name", "kind"]).join(shares, ["class_name", "kind", "weekday"], "left")
    return forecast.select(
        "class_name", "activity_date", "kind", (straight * F.coalesce("share", F.lit(1.0))).alias("forecast"), F.col("actual").cast("long").alias("actual")
    )
