"""Class sessions: who gets a seat, how full classes are, what they earn and who stays away.

All reports start from the roster.  A session's bookings form one group; it holds as many rows as
people want to attend, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.functions import money, month_start, plain_name
from memberlake.operators.joins import enrich

TAKEN = ("seated", "promoted")


def class_rosters(bookings: DataFrame, schedule: DataFrame) -> DataFrame:
    """The final roster and waiting list of every session that takes place, one row per booking.

    Bookings sent twice count once; those of unknown or called-off sessions are left out.  A booking
    is withdrawn if it was cancelled before the session started.  Seats go to the others in order of
    booking (then of booking_id), so a freed seat passes to the first in the queue: ``promoted``
    holds a seat although the session was full when the booking was made.

    Each booking is replayed as two events, made and cancelled, and running totals over a session's
    events give the seats taken at any booking.
    """
    open_sessions = schedule.where(~F.col("called_off")).select("session_id", "starts_at", "capacity")
    known = bookings.dropDuplicates(["booking_id"]).join(open_sessions, "session_id")
    withdrawn = F.coalesce(F.col("cancelled_at") < F.col("starts_at"), F.lit(False))
    made = F.struct(F.col("booked_at").alias("at"), F.lit(1).alias("phase"), F.lit(0).alias("step"), F.lit(1).alias("change"))
    # A cancellation counts before the bookings of the same moment; one dated before its own booking
    # takes effect right behind it.
    late = F.col("cancelled_at") > F.col("booked_at")
    cancelled = F.struct(
        F.greatest("cancelled_at", "booked_at").alias("at"), F.when(late, 0).otherwise(1).alias("phase"), F.lit(1).alias("step"), F.lit(-1).alias("change")
    )
    events = F.array_compact(F.array(made, F.when(F.col("cancelled_at").isNotNull(), cancelled)))
    replay = known.withColumn("withdrawn", withdrawn).withColumn("event", F.explode(events))
    order = Window.partitionBy("session_id").orderBy("event.at", "event.phase", "booking_id", "event.step")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_booking = F.col("event.change") == 1
    placed = replay.withColumns(
        {
            "active": F.sum("event.change").over(so_far) - 1,
            "place": F.sum(F.when(is_booking & ~F.col("withdrawn"), 1).otherwise(0)).over(so_far),
        }
    ).where(is_booking)
    status = (
        F.when(F.col("withdrawn"), "withdrawn")
        .when(F.col("place") > F.col("capacity"), "waitlisted")
        .when(F.col("active") >= F.col("capacity"), "promoted")
        .otherwise("seated")
    )
    queue = F.when(status == "waitlisted", F.col("place") - F.greatest("capacity", F.lit(0)))
    return placed.select("booking_id", "session_id", "member_id", status.alias("status"), queue.cast("int").alias("queue_position"))


def session_seats(rosters: DataFrame, schedule: DataFrame) -> DataFrame:
    """Sessions that take place, with their seats ``taken`` and people ``waitlisted`` (0 without bookings)."""
    counts = rosters.groupBy("session_id").agg(
        F.count_if(F.col("status").isin(*TAKEN)).alias("taken"), F.count_if(F.col("status") == "waitlisted").alias("waitlisted")
    )
    held = enrich(schedule.where(~F.col("called_off")), counts, ["taken", "waitlisted"], key="session_id")
    return held.fillna(0, ["taken", "waitlisted"])


def class_fill_rates(seats: DataFrame) -> DataFrame:
    """Per class and starting hour: sessions, seats, how many were taken, and waiting lists."""
    grouped = seats.groupBy("class_name", F.hour("starts_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("capacity").cast("long").alias("seats"),
        F.sum("taken").alias("taken"),
        F.sum("waitlisted").alias("waitlisted"),
        F.count_if(F.col("waitlisted") > 0).alias("sessions_with_waitlist"),
    )
    return grouped.withColumn("fill_rate", F.try_divide(F.col("taken").cast("double"), F.col("seats")))


def revenue_by_class(seats: DataFrame) -> DataFrame:
    """Per class and month: seats taken and the fees they bring."""
    return seats.groupBy("class_name", month_start(F.to_date("starts_at")).alias("month")).agg(
        F.sum("taken").alias("seats"), money(F.sum(F.col("fee") * F.col("taken"))).alias("revenue")
    )


def class_no_shows(rosters: DataFrame, schedule: DataFrame, checkins: DataFrame) -> DataFrame:
    """Per class and instructor: seats of known members and how many of them stayed empty.

    A check-in has a day but no time, so one covers all of a member's seats in that class that day.
    """
    sessions = schedule.select("session_id", "class_name", "instructor", F.to_date("starts_at").alias("day"))
    seats = rosters.where(F.col("status").isin(*TAKEN) & F.col("member_id").isNotNull()).join(sessions, "session_id")
    seats = seats.select("class_name", "instructor", "member_id", "day", plain_name("class_name").alias("class"))
    came = checkins.select("member_id", F.to_date("timestamp").alias("day"), plain_name("class_name").alias("class")).distinct()
    matched = seats.join(came.withColumn("came", F.lit(1)), ["member_id", "day", "class"], "left")
    grouped = matched.groupBy("class_name", "instructor").agg(
        F.count(F.lit(1)).alias("seats"), F.count_if(F.col("came").isNull()).alias("no_shows")
    )
    return grouped.withColumn("no_show_rate", F.col("no_shows") / F.col("seats"))
