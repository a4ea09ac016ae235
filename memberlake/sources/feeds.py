"""The silver activity tables: one table for each feed, whichever load brought its rows.

A table is laid out by load, ``silver/<table>/load=<name>/``.  A full load replaces the table; a day's
load or a stream's batch adds a folder of its own, which a repeated load of the same name replaces.
Reports read all loads together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from memberlake.operators.keyed import first_per_key
from memberlake.sources.lake import Lake, utc_now_text
from memberlake.sources.schemas import SILVER_FEEDS

LOAD = "load"


def replace_feed(lake: Lake, table: str, rows: DataFrame) -> int:
    """Replace a feed's silver table by one full load, commit it and return its row count."""
    name = "full-" + "".join(c for c in utc_now_text() if c.isdigit())
    lake.commit("silver", table, 0, success=False)
    folder = lake.path("silver", table)
    writer = rows.withColumn(LOAD, F.lit(name)).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(LOAD).parquet(folder)
    lake.forget(folder)
    count = read_loads(lake, table).count()
    lake.commit("silver", table, count)
    return count


def add_loads(lake: Lake, table: str, rows: DataFrame, names: list[str]) -> None:
    """Add the loads ``names`` to a feed's silver table; ``rows`` carry theirs in the column ``load``."""
    lake.replace_partitions(rows, lake.path("silver", table), LOAD, names)


def loads_of(lake: Lake, table: str) -> list[str]:
    """Names of the loads that a feed's silver table is made of."""
    return [name.removeprefix(f"{LOAD}=") for name in lake.folders(lake.path("silver", table)) if name.startswith(f"{LOAD}=")]


def read_loads(lake: Lake, table: str) -> DataFrame:
    """All rows of a feed's silver table as stored, with the ``load`` that brought them."""
    schema = StructType([*SILVER_FEEDS[table].fields, StructField(LOAD, StringType())])
    if not loads_of(lake, table):
        return lake.spark.createDataFrame([], schema)
    return lake.read("silver", table, schema=schema)


def read_feed(lake: Lake, table: str) -> DataFrame:
    """A feed's silver table.

    Day loads keep every valid cancellation request, as days may arrive out of order; the earliest
    request of each member, lowest id on ties, is picked here.
    """
    rows = read_loads(lake, table).drop(LOAD)
    if table == "cancellations":
        return first_per_key(rows, ["member_id"], [F.col("timestamp").asc(), F.col("cancel_id").asc()])
    return rows
