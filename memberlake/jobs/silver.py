"""Silver jobs: build each cleaned table from the extract, replace it in the lake, commit it.

Each job takes ``(spark, raw_dir)`` plus an optional lake root and reporting day,
and returns the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.jobs.common import Run
from memberlake.plans import silver as plans
from memberlake.plans.silver import PURCHASES_LAYOUT
from memberlake.sources import feeds


def _publish_feed(run: Run, table: str, rows: DataFrame) -> DataFrame:
    feeds.replace_feed(run.lake, table, rows)
    return feeds.read_loads(run.lake, table).select(*rows.columns)


def silver_members(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """One row per member: the earliest sign-up of each positive key, with its joining date."""
    run = Run(spark, raw_dir, lake, as_of)
    return run.publish(run.members, "silver", "members")


def silver_checkins(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Check-ins of known members dated on or after joining."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish_feed(run, "checkins", run.checkins)


def silver_facility_usage(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Facility visits of known members, on or after joining, longer than ten minutes."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish_feed(run, "facility_usage", run.facility_usage)


def silver_retail(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Sales to known members, on or after joining, priced above 1.00."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish_feed(run, "retail", run.retail)


def silver_cancellations(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Each member's earliest valid cancellation request."""
    run = Run(spark, raw_dir, lake, as_of)
    return _publish_feed(run, "cancellations", run.cancellations)


def silver_retail_purchases(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """De-duplicated paid sales laid out by product, year and month."""
    run = Run(spark, raw_dir, lake, as_of)
    return run.publish(run.retail_purchases, "silver", "retail_purchases", partition_by=PURCHASES_LAYOUT)


SILVER_TABLES = ("members", "checkins", "facility_usage", "retail", "cancellations", "retail_purchases")


def refresh_silver(run: Run) -> list[tuple[str, str, int]]:
    """Rebuild every silver table of ``run``: members first, then the facts.

    Facts are validated against the stored members table, not a recomputation, so
    the members shuffle runs once.  Each table is committed after its data; the
    first failure stops the run.
    """
    counts = []
    rows = run.lake.write_and_commit(run.members, "silver", "members")
    counts.append(("silver", "members", rows))
    stored_members = run.lake.read("silver", "members", schema=run.members.schema)
    facts = {
        "checkins": plans.silver_checkins(run.raw.checkins, stored_members),
        "facility_usage": plans.silver_facility_usage(run.raw.facility_usage, stored_members),
        "retail": plans.silver_retail(run.raw.retail, stored_members),
        "cancellations": plans.silver_cancellations(run.raw.cancellations, stored_members),
    }
    for table, df in facts.items():
        counts.append(("silver", table, feeds.replace_feed(run.lake, table, df)))
    rows = run.lake.write_and_commit(run.retail_purchases, "silver", "retail_purchases", partition_by=PURCHASES_LAYOUT)
    counts.append(("silver", "retail_purchases", rows))
    return counts


def silver_refresh(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Rebuild all six silver tables in one run and report their row counts."""
    run = Run(spark, raw_dir, lake, as_of)
    return run.lake.counts_frame(refresh_silver(run))
