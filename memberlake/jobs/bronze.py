"""Bronze and whole-lake jobs: landing, commit records, day slices and backfills, format
round trips and the full daily refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.jobs.common import Run
from memberlake.jobs.gold import refresh_gold
from memberlake.jobs.silver import refresh_silver
from memberlake.sources import bronze, schemas


def land_feed(run: Run, tables=schemas.FEED_TABLES) -> dict[str, bronze.Landed]:
    """Land each raw table in bronze (members first), committing each after its data."""
    return {table: bronze.land(run.lake, table, run.raw[table]) for table in tables}


def bronze_ingest(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Land the five raw tables in bronze, one folder per date, and report rows per table and day.

    Raw tables are read with their declared schemas.  The report counts the stored copy (rows
    without a date form a day of their own).  The run also stores, in ``_reports/bronze_ingest``, the
    rows read from each raw table beside the rows written, so that a loss shows.
    """
    run = Run(spark, raw_dir, lake, as_of)
    landed = land_feed(run)
    audit = [(table, result.rows_read, result.rows_written) for table, result in landed.items()]
    spark.createDataFrame(audit, "table_name string, rows_read bigint, rows_written bigint").write.mode(
        "overwrite"
    ).json(run.lake.report_path("bronze_ingest"))
    days = [(table, day, rows) for table, result in landed.items() for day, rows in result.days]
    return spark.createDataFrame(days, "table_name string, partition_date date, row_count bigint")


def commit_record(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Land raw check-ins in bronze as a full load, then return the commit record stored after it."""
    run = Run(spark, raw_dir, lake, as_of)
    bronze.land(run.lake, "checkins", run.raw.checkins)
    return spark.read.schema(schemas.COMMIT_RECORD).json(run.lake.commit_path("bronze", "checkins"))


DEFAULT_SLICE_DAY = dt.date(2025, 6, 2)
DEFAULT_BACKFILL_DAY = dt.date(2025, 6, 15)


def day_slice(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, day: dt.date = DEFAULT_SLICE_DAY
) -> DataFrame:
    """One day of facility usage read from the date-partitioned bronze layout.

    Lands the bronze copy first unless the lake has a finished one.  Only the day's folder is
    read; rows come back in their raw form with the original start time.
    """
    run = Run(spark, raw_dir, lake, as_of)
    if not run.lake.committed("bronze", "facility_usage"):
        bronze.land(run.lake, "facility_usage", run.raw.facility_usage)
    rows = bronze.read_day(run.lake, "facility_usage", day)
    keep = bronze.KEEP_ORIGINAL["facility_usage"]
    return rows.select(
        "usage_id", "member_id", "duration_mins", F.col(keep).alias("timestamp"), "facility"
    )


def partition_backfill(
    spark: SparkSession,
    raw_dir: str,
    lake: str | None = None,
    as_of=None,
    table: str = "checkins",
    day: dt.date = DEFAULT_BACKFILL_DAY,
) -> DataFrame:
    """Reload one day of a bronze table from the raw rows dated that day; other days stay as they are.

    Returns the rows the bronze table holds for that day afterwards, in raw form.
    """
    run = Run(spark, raw_dir, lake, as_of)
    raw_rows = run.raw[table].where(F.to_date(bronze.DAY_COLUMN) == F.lit(day))
    bronze.replace_day(run.lake, table, day, raw_rows)
    return bronze.bronze_as_raw(run.lake, table).where(F.to_date(bronze.DAY_COLUMN) == F.lit(day))


def lakehouse_refresh(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Full daily run: land bronze, rebuild silver from bronze, rebuild gold from silver.

    Layers run in order and each table is committed after its data; the first
    failure stops the run.  Returns rows per layer and table.
    """
    run = Run(spark, raw_dir, lake, as_of)
    counts = [("bronze", table, result.rows_written) for table, result in land_feed(run).items()]
    run.raw = bronze.BronzeTables(run.lake)
    counts += refresh_silver(run)
    counts += refresh_gold(run)
    return run.lake.counts_frame(counts)


DEFAULT_CONVERSION_FORMAT = "orc"


def format_conversion(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, fmt: str = DEFAULT_CONVERSION_FORMAT
) -> DataFrame:
    """Rewrite silver retail purchases in table format ``fmt`` and read them back by path.

    Any format with a Spark data source on the classpath works (orc, parquet, json,
    or a table format such as delta when its package is installed); the copy is
    replaced on every run and read back with the source schema.
    """
    run = Run(spark, raw_dir, lake, as_of)
    table = run.retail_purchases
    run.lake.write_and_commit(table, "silver", f"retail_purchases_{fmt}", fmt=fmt)
    stored = run.lake.read("silver", f"retail_purchases_{fmt}", fmt=fmt, schema=table.schema)
    return stored.select(*table.columns)
