"""Reading the landing zone: one Parquet table per feed, read with its declared schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from memberlake.sources import schemas


def raw_path(raw_dir: str, table: str) -> str:
    """Location of a landing-zone table: ``<raw_dir>/<table>.parquet`` (file or folder)."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one landing-zone table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because nothing here
    materialises the frame.
    """
    schema = schemas.RAW_TABLES[table]
    return spark.read.schema(schema).parquet(raw_path(raw_dir, table))


class RawTables:
    """Lazy accessors to the landing-zone tables of one extract, each passed through ``screen``."""

    def __init__(self, spark: SparkSession, raw_dir: str, screen: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark = spark
        self.raw_dir = raw_dir
        self.screen = screen

    def __getitem__(self, table: str) -> DataFrame:
        return self.screen(read_raw(self.spark, self.raw_dir, table))

    @property
    def members(self) -> DataFrame:
        return self["members"]

    @property
    def checkins(self) -> DataFrame:
        return self["checkins"]

    @property
    def facility_usage(self) -> DataFrame:
        return self["facility_usage"]

    @property
    def retail(self) -> DataFrame:
        return self["retail"]

    @property
    def cancellations(self) -> DataFrame:
        return self["cancellations"]

    @property
    def product_catalog(self) -> DataFrame:
        return self["product_catalog"]

    @property
    def load_markers(self) -> DataFrame:
        return self["load_markers"]

    @property
    def processed_loads(self) -> DataFrame:
        return self["processed_loads"]
