"""What every job shares: the extract it reads, the lake it writes and the reporting day."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from memberlake import config
from memberlake.plans import silver
from memberlake.sources.erasure import without_erased
from memberlake.sources.lake import Lake
from memberlake.sources.raw import RawTables


DEMOGRAPHICS = ("gender", "age")


class Run:
    """One job run over a landing-zone extract.

    Silver tables are built lazily and memoised as DataFrame objects, so a job that
    uses one silver table in several branches gets a single plan in which Spark can
    reuse the shared scans and shuffles.  Raw rows of members erased from the lake are left out.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        lake: str | None = None,
        as_of: dt.date | str | None = None,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.raw = RawTables(spark, raw_dir, lambda rows: without_erased(self.lake, rows))
        self._lake_arg = lake
        self.as_of = config.as_of_date(spark, as_of)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, config.lake_root(self.spark, self._lake_arg))

    # ---- silver, computed from the extract ----------------------------------------
    @cached_property
    def members(self) -> DataFrame:
        """Spread anew, so that joins shuffle both sides and adaptive execution can split a hot member."""
        return silver.silver_members(self.raw.members).hint("rebalance")

    @cached_property
    def checkins(self) -> DataFrame:
        return silver.silver_checkins(self.raw.checkins, self.members)

    @cached_property
    def facility_usage(self) -> DataFrame:
        return silver.silver_facility_usage(self.raw.facility_usage, self.members)

    @cached_property
    def retail(self) -> DataFrame:
        return silver.silver_retail(self.raw.retail, self.members)

    @cached_property
    def cancellations(self) -> DataFrame:
        return silver.silver_cancellations(self.raw.cancellations, self.members)

    @cached_property
    def retail_purchases(self) -> DataFrame:
        return silver.silver_retail_purchases(self.raw.retail)

    # ---- per-member daily roll-ups of valid activity, built before the member join ---
    @cached_property
    def checkin_days(self) -> DataFrame:
        return silver.checkin_days(self.raw.checkins, self.members)

    @cached_property
    def class_days(self) -> DataFrame:
        return silver.class_days(self.raw.checkins, self.members)

    @cached_property
    def usage_days(self) -> DataFrame:
        return silver.usage_days(self.raw.facility_usage, self.members)

    @cached_property
    def retail_days(self) -> DataFrame:
        return silver.retail_days(self.raw.retail, self.members)

    # ---- silver rows with the member's demographics, from one validation join ---------
    @cached_property
    def usage_with_demo(self) -> DataFrame:
        return silver.silver_facility_usage(self.raw.facility_usage, self.members, carry=DEMOGRAPHICS)

    @cached_property
    def retail_with_demo(self) -> DataFrame:
        return silver.silver_retail(self.raw.retail, self.members, carry=DEMOGRAPHICS)

    # ---- publishing -----------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, table: str, partition_by=()) -> DataFrame:
        """Replace a lake table with ``df``, record its commit, and return the stored rows.

        The stored table is read back with ``df``'s schema, so partition columns keep
        their types and the column order is ``df``'s.
        """
        self.lake.write_and_commit(df, layer, table, partition_by=partition_by)
        stored = self.lake.read(layer, table, schema=df.schema)
        return stored.select(*df.columns)
