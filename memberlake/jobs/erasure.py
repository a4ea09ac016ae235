"""Erasing former members' personal data from every layer of a lake."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake import config
from memberlake.jobs.bronze import lakehouse_refresh
from memberlake.jobs.common import Run
from memberlake.plans.rollups import ROLLUPS
from memberlake.plans.silver import PURCHASES_LAYOUT
from memberlake.sources import bronze, feeds, schemas
from memberlake.sources.erasure import record_erased
from memberlake.sources.lake import Lake

#: Gold tables with a row for each member; the others name nobody.
MEMBER_REPORTS = ("checkin_behavior", "member_retention", "features_churn", "retail_revenue_by_member")

DEFAULT_LEFT_BY = dt.date(2025, 4, 30)


def former_members(cancellations: DataFrame, signups: DataFrame, left_by: dt.date) -> DataFrame:
    """Ids of members who cancelled on or before ``left_by`` and have no sign-up dated after that."""
    left = cancellations.where(F.col("cancellation_date") <= F.lit(left_by)).select("member_id", "cancellation_date")
    again = signups.select(F.col("member_id").alias("__key"), F.to_date("timestamp").alias("__day"))
    rejoined = (F.col("member_id") == F.col("__key")) & (F.col("__day") > F.col("cancellation_date"))
    return left.join(again, rejoined, "left_anti").select("member_id").distinct()


def _erase(lake: Lake, stored: DataFrame, gone: DataFrame, layer: str, table: str, part: str | None = None, layout=()) -> tuple[int, int]:
    """Rewrites a table without the members in ``gone``; returns the rows erased and those left.

    With ``part`` given, only that column's partitions with rows to erase are rewritten, in one pass.  Other
    tables are replaced whole: the rows to keep are staged first, as such a write may not overwrite
    what it reads, and the stage is emptied afterwards.
    """
    erased_id = stored["member_id"] == gone["erased_id"]
    found = stored.join(gone, erased_id, "left_semi")
    hits = dict(found.groupBy((F.col(part) if part else F.lit(None)).alias("part")).count().collect())
    erased, total = sum(hits.values()), stored.count()
    if erased:
        lake.commit(layer, table, 0, success=False)
        if part:
            dated = [value for value in hits if value is not None]
            touched = stored.where(F.col(part).isin(dated) | (F.col(part).isNull() & F.lit(None in hits)))
            kept = touched.join(gone, erased_id, "left_anti")
            lake.replace_partitions(kept, lake.path(layer, table), part, [None if value is None else str(value) for value in hits])
        else:
            kept = stored.join(gone, erased_id, "left_anti")
            stage = f"{lake.root}/_staging/{layer}/{table}"
            lake.write(kept, layer, table, path=stage, count=False)
            lake.write(lake.read_path(stage, schema=kept.schema), layer, table, partition_by=layout, count=False)
            lake.write(lake.spark.createDataFrame([], kept.schema), layer, table, path=stage, count=False)
        lake.commit(layer, table, total - erased)
    return erased, total - erased


def erase_members(lake: Lake, member_ids: DataFrame) -> list[tuple[str, str, int, int]]:
    """Erase ``member_ids`` (one column) from all layers; returns layer, table, rows erased and rows left.

    The ids are registered first.  From then on all loads into this lake leave out these members' raw
    rows, so a run that stopped midway is finished by running it again, or by a refresh.
    """
    gone = record_erased(lake, member_ids)
    report = []

    def erase(stored: DataFrame, layer: str, table: str, **how) -> None:
        report.append((layer, table, *_erase(lake, stored, gone, layer, table, **how)))

    for table in schemas.FEED_TABLES:
        erase(bronze.read_bronze(lake, table), "bronze", table, part=bronze.DAY_COLUMN)
    erase(lake.read("silver", "members"), "silver", "members")
    for table in schemas.FACT_IDS:
        erase(feeds.read_loads(lake, table), "silver", table, part=feeds.LOAD)
    erase(lake.read("silver", "retail_purchases"), "silver", "retail_purchases", layout=PURCHASES_LAYOUT)
    for table in MEMBER_REPORTS:
        erase(lake.read("gold", table), "gold", table)
    for name, rollup in ROLLUPS.items():  # only lakes with incremental refreshes have these
        if "member_id" in rollup.keys and lake.folders(lake.path("_rollups", name)):
            _erase(lake, lake.read("_rollups", name), gone, "_rollups", name, part=feeds.LOAD)
    return report


def member_erasure(
    spark: SparkSession,
    raw_dir: str,
    lake: str | None = None,
    as_of=None,
    member_ids: DataFrame | None = None,
    left_by: dt.date = DEFAULT_LEFT_BY,
) -> DataFrame:
    """Erase members from the bronze, silver and gold tables, and report the rows erased and left.

    Without ``member_ids``, these are the members who cancelled by ``left_by`` and haven't joined again.
    All their rows go, valid or not; rows without a member id stay.  A lake that hasn't been refreshed
    yet is refreshed first.  Without ``lake``, that is a new one, apart from the lake of other jobs.
    """
    lake = lake or f"{config.lake_root(spark)}/erasure-{uuid.uuid4().hex}"
    run = Run(spark, raw_dir, lake, as_of)
    if not run.lake.committed("gold", "retail_revenue_by_member"):
        lakehouse_refresh(spark, raw_dir, lake, as_of)
    if member_ids is None:
        signups = bronze.read_bronze(run.lake, "members")
        member_ids = former_members(feeds.read_feed(run.lake, "cancellations"), signups, left_by)
    return spark.createDataFrame(
        erase_members(run.lake, member_ids), "layer string, table_name string, erased_rows bigint, kept_rows bigint"
    )
