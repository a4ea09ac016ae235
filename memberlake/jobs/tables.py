"""General table jobs: scanning a landing table, writing one partitioned by a column,
and ad-hoc SQL over the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from memberlake.jobs.common import Run
from memberlake.sources.raw import read_raw


def scan_table(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, table: str = "checkins") -> DataFrame:
    """A landing-zone table read with its declared schema (no inference, pushdown-ready)."""
    return read_raw(spark, raw_dir, table)


def write_partitioned(
    spark: SparkSession,
    raw_dir: str,
    lake: str | None = None,
    as_of=None,
    table: str = "checkins",
    column: str = "class_name",
) -> DataFrame:
    """Replace a lake copy of a raw table laid out by any one column, commit it, and read it back."""
    run = Run(spark, raw_dir, lake, as_of)
    return run.publish(run.raw[table], "landing", f"{table}_by_{column}", partition_by=(column,))


ADHOC_VIEWS = ("members", "checkins", "facility_usage", "retail", "cancellations")
DEFAULT_ADHOC_SQL = """
SELECT c.class_name, m.plan, count(*) AS checkins, count(DISTINCT c.member_id) AS members
FROM silver_checkins c JOIN silver_members m ON c.member_id = m.member_id
GROUP BY c.class_name, m.plan
"""


def adhoc_sql(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, sql: str = DEFAULT_ADHOC_SQL
) -> DataFrame:
    """Expose the silver tables as session views ``silver_<table>`` and run ``sql`` over them.

    The default query counts check-ins and distinct members per class and plan.
    """
    run = Run(spark, raw_dir, lake, as_of)
    for table in ADHOC_VIEWS:
        getattr(run, table).createOrReplaceTempView(f"silver_{table}")
    return spark.sql(sql)
