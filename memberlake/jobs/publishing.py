"""Publishing the activity tables from checked days only.

There are two sets of published tables, and readers use the one whose commit record is newest.  A run
writes the other set and commits it last, so readers see either the old tables or the new ones, also
when a run stops midway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.jobs.common import Run
from memberlake.plans import publishing as plans
from memberlake.plans import silver
from memberlake.sources import schemas
from memberlake.sources.lake import Lake

SETS = ("published_a", "published_b")
WHOLE_SET = "all_tables"

_SILVER = {
    "checkins": silver.silver_checkins,
    "facility_usage": silver.silver_facility_usage,
    "retail": silver.silver_retail,
    "cancellations": silver.silver_cancellations,
}


def published_set(lake: Lake) -> str | None:
    """Name of the set of tables that readers use, None before the first run has ended."""
    records = [lake.commit_path(name, WHOLE_SET) for name in SETS]
    there = [path for path in records if lake.exists(path)]
    if not there:
        return None
    newest = lake.spark.read.schema(schemas.COMMIT_RECORD).json(there).where("success").orderBy(F.desc("ts")).first()
    return newest and newest["layer"]


def read_published(lake: Lake, table: str) -> DataFrame:
    """A published activity table; ``quarantine_<table>`` holds the raw rows of failed days with their ``failed_check``."""
    return lake.read(published_set(lake), table)


def checked_publish(
    spark: SparkSession,
    raw_dir: str,
    lake: str | None = None,
    as_of=None,
    max_unknown_percent: int = plans.MAX_UNKNOWN_PERCENT,
) -> DataFrame:
    """Check each day of the four activity feeds and publish silver tables made of passing days.

    Returns the checks: one row per table and day.  Raw rows of failed days go to quarantine.  Another
    run over the same input publishes the same rows.
    """
    run = Run(spark, raw_dir, lake, as_of)
    target = SETS[1] if published_set(run.lake) == SETS[0] else SETS[0]
    run.lake.commit(target, WHOLE_SET, 0, success=False)

    def stored(df: DataFrame, table: str) -> DataFrame:
        run.lake.write(df, target, table, count=False)
        return run.lake.read(target, table, schema=df.schema)

    members = stored(run.members, "members")
    facts = {table: run.raw[table] for table in schemas.FACT_IDS}
    checks = stored(plans.day_checks(facts, members, run.as_of, max_unknown_percent), "day_checks")
    for table, rows in facts.items():
        days = checks.where(F.col("table_name") == table).select(F.col("activity_date").alias("__day"), "failed_check")
        same_day = F.to_date(rows["timestamp"]).eqNullSafe(F.col("__day"))
        passing = rows.join(days.where("failed_check IS NULL"), same_day, "left_semi")
        stored(_SILVER[table](passing, members), table)
        stored(rows.join(days.where("failed_check IS NOT NULL"), same_day).drop("__day"), f"quarantine_{table}")
    run.lake.commit(target, WHOLE_SET, checks.where("published").count())
    return checks
