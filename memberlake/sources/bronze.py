"""The bronze layer: raw tables landed as-is, laid out by the date of their time column."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.sources import schemas
from memberlake.sources.lake import Lake

DAY_COLUMN = "timestamp"  # bronze folders are named after the date of this column
# Tables whose time column carries a time of day; bronze keeps the original value here.
KEEP_ORIGINAL = {"facility_usage": "event_ts"}


def to_bronze(table: str, raw: DataFrame) -> DataFrame:
    """A raw table in bronze form: ``timestamp`` replaced by its date, every row and other column kept."""
    keep = KEEP_ORIGINAL.get(table)
    out = raw
    if keep:
        out = out.withColumn(keep, F.col(DAY_COLUMN))
    return out.withColumn(DAY_COLUMN, F.to_date(DAY_COLUMN))


def bronze_columns(table: str) -> list[str]:
    cols = [f.name for f in schemas.RAW_TABLES[table].fields]
    keep = KEEP_ORIGINAL.get(table)
    return cols + ([keep] if keep else [])


def bronze_schema(table: str):
    """Schema of a bronze table, its date partition column included."""
    fields = []
    for field in schemas.RAW_TABLES[table].fields:
        if field.name == DAY_COLUMN:
            fields.append(schemas.T.StructField(DAY_COLUMN, schemas.T.DateType(), True))
        else:
            fields.append(field)
    keep = KEEP_ORIGINAL.get(table)
    if keep:
        fields.append(schemas.T.StructField(keep, schemas.RAW_TABLES[table][DAY_COLUMN].dataType, True))
    return schemas.T.StructType(fields)


ROWS_PER_TASK = 2_000_000  # a landing task writes about so many rows at most


class Landed(NamedTuple):
    """What a landing read from the raw table, and what the stored copy holds for each day."""

    rows_read: int
    days: list[tuple[dt.date | None, int]]

    @property
    def rows_written(self) -> int:
        return sum(rows for _, rows in self.days)


def land(lake: Lake, table: str, raw: DataFrame) -> Landed:
    """Replace the bronze copy of ``table`` with ``raw``, one folder per date, then commit it.

    Rows are counted in the raw input before the write, and once, by day, in the stored copy after
    it; the latter is committed.
    """
    rows_read = raw.count()
    lake.commit("bronze", table, 0, success=False)
    width = int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(width, -(-rows_read // ROWS_PER_TASK))
    lake.write(to_bronze(table, raw), "bronze", table, partition_by=(DAY_COLUMN,), count=False, tasks=tasks)
    days = read_bronze(lake, table).groupBy(DAY_COLUMN).count().collect()
    landed = Landed(rows_read, [tuple(row) for row in days])
    lake.commit("bronze", table, landed.rows_written)
    return landed


def read_bronze(lake: Lake, table: str) -> DataFrame:
    """The bronze table with its columns in landing order (the date column in its raw place)."""
    stored = lake.read("bronze", table, schema=bronze_schema(table))
    return stored.select(*bronze_columns(table))


def bronze_as_raw(lake: Lake, table: str) -> DataFrame:
    """A bronze table in raw form: the original time value restored where bronze kept it."""
    df = read_bronze(lake, table)
    keep = KEEP_ORIGINAL.get(table)
    if keep:
        df = df.withColumn(DAY_COLUMN, F.col(keep)).drop(keep)
    return df.select(*[f.name for f in schemas.RAW_TABLES[table].fields])


def read_day(lake: Lake, table: str, day: dt.date) -> DataFrame:
    """One day of a bronze table.  The filter is on the partition column, so only that folder is listed and read."""
    return read_bronze(lake, table).where(F.col(DAY_COLUMN) == F.lit(day))


def replace_day(lake: Lake, table: str, day: dt.date, raw_rows: DataFrame) -> int:
    """Replace one day of a bronze table with the raw rows dated that day (none leaves the day empty).

    Other days' folders are not touched.  The day's commit record says "not finished" until its data
    is written.
    """
    lake.commit("bronze", table, 0, partition_date=day, success=False)
    rows = to_bronze(table, raw_rows).where(F.col(DAY_COLUMN) == F.lit(day))
    written = lake.write_day(rows.select(*bronze_columns(table)), "bronze", table, DAY_COLUMN, day)
    lake.commit("bronze", table, written, partition_date=day)
    return written


class BronzeTables:
    """Raw-table accessors reading the bronze copies of a lake."""

    def __init__(self, lake: Lake):
        self.lake = lake

    def __getitem__(self, table: str) -> DataFrame:
        return bronze_as_raw(self.lake, table)

    members = property(lambda self: self["members"])
    checkins = property(lambda self: self["checkins"])
    facility_usage = property(lambda self: self["facility_usage"])
    retail = property(lambda self: self["retail"])
    cancellations = property(lambda self: self["cancellations"])
