"""The lake on storage: layer/table layout, table writes and commit records.

Layout under one root (any Hadoop URI)::

    <root>/<layer>/<table>/...            data (Parquet unless stated)
    <root>/_commits/<layer>/<table>/<p>/  one-row JSON commit record per load
    <root>/_state/<name>/                 job bookkeeping (processed days, cursors)
    <root>/_reports/<name>/               run reports written before state changes

A write is not atomic, so the commit record is written only after the data, and a
reader that needs certainty checks the record.  No plan ever reads and overwrites
the same path, except to replace single partitions, which Spark writes aside first.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.sources import schemas

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of rows without a partition value


def utc_now_text() -> str:
    """Commit time as ISO-8601 UTC text with microseconds, e.g. 2025-06-02T04:10:12.000000Z."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


class Lake:
    """Paths and writes of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Frames read in this run, by path: one file listing per table, dropped on rewrite.
        self._reads: dict[tuple, DataFrame] = {}

    # ---- layout -------------------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def commit_path(self, layer: str, table: str, partition_date: dt.date | None = None) -> str:
        part = "full" if partition_date is None else f"day={partition_date.isoformat()}"
        return f"{self.root}/_commits/{layer}/{table}/{part}"

    def state_path(self, name: str) -> str:
        return f"{self.root}/_state/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/_reports/{name}"

    # ---- reads --------------------------------------------------------------------
    def read(self, layer: str, table: str, fmt: str = "parquet", schema=None) -> DataFrame:
        return self.read_path(self.path(layer, table), fmt, schema)

    def read_path(self, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
        """A stored table; repeated reads in one run share one file listing."""
        key = (path, fmt, schema if schema is None or isinstance(schema, str) else schema.json())
        if key not in self._reads:
            reader = self.spark.read.format(fmt)
            if schema is not None:
                reader = reader.schema(schema)
            self._reads[key] = reader.load(path)
        return self._reads[key]

    def forget(self, path: str) -> None:
        """Drop the frames read from ``path``, after it was written."""
        for key in [k for k in self._reads if k[0] == path or k[0].startswith(path + "/") or path.startswith(k[0] + "/")]:
            del self._reads[key]

    def exists(self, path: str) -> bool:
        """True when ``path`` exists on the lake's file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def folders(self, path: str) -> list[str]:
        """Names of the folders right below ``path`` (none when it doesn't exist)."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(status.getPath().getName() for status in found if status.isDirectory())

    def committed(self, layer: str, table: str, partition_date: dt.date | None = None) -> bool:
        """True when the last load of a table (or of one of its days) was recorded as finished."""
        folder = self.commit_path(layer, table, partition_date)
        return self.exists(folder) and not self.spark.read.schema(schemas.COMMIT_RECORD).json(folder).where("success").isEmpty()

    # ---- writes -------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        *,
        partition_by: list[str] | tuple[str, ...] = (),
        mode: str = "overwrite",
        fmt: str = "parquet",
        path: str | None = None,
        count: bool = True,
        tasks: int | None = None,
    ) -> int | None:
        """Write ``df`` as a table; return the rows the replaced table now holds.

        Returns None for appends and when ``count`` is false (callers that know the
        count more cheaply, e.g. from their input, skip listing the output again).

        The count is read back from the stored files (Parquet answers it from file
        footers), not by running the plan twice.  Partitioned writes are rebalanced
        on the partition columns first: each output folder gets few files, and
        adaptive execution splits an oversized day instead of leaving it to one task.
        With ``tasks`` given, so many tasks write ranges of folders of equal size instead,
        which is faster for small tables with many folders.
        """
        target = path or self.path(layer, table)
        out = df
        if partition_by and tasks:
            out = df.repartitionByRange(tasks, *partition_by, F.xxhash64(*df.columns))
        elif partition_by:
            out = df.hint("rebalance", *partition_by)
        writer = out.write.mode(mode).format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(target)
        self.forget(target)
        if mode != "overwrite" or not count:
            return None
        return self.read_path(target, fmt, df.schema).count()

    def write_day(self, df: DataFrame, layer: str, table: str, day_column: str, day: dt.date) -> int:
        """Replace one day's partition of a date-partitioned table, leaving other days as they are.

        ``df`` holds that day's rows (possibly none).  They are written straight into
        the partition folder, so the replacement happens even when the day is empty,
        which a dynamic partition overwrite would silently skip.
        """
        folder = f"{self.path(layer, table)}/{day_column}={day.isoformat()}"
        return self.write(df.drop(day_column), layer, table, path=folder)

    def replace_partitions(self, df: DataFrame, path: str, column: str, touched: list[str | None]) -> None:
        """Replace the ``column`` partitions named in ``touched`` by the rows of ``df``, leaving others as they are.

        A dynamic overwrite skips partitions without new rows, so those that hold old rows are emptied.
        ``df`` may read the table itself: Spark writes all new files before it replaces any old one.
        """
        folder_of = lambda value: f"{column}={NULL_PARTITION if value is None else value}"
        stale = set(map(folder_of, touched)) & set(self.folders(path))
        if stale:
            stale -= {folder_of(row[0]) for row in df.select(F.col(column).cast("string")).distinct().collect()}
        writer = df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(column).parquet(path)
        for folder in sorted(stale):
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
        self.forget(path)

    def commit(
        self,
        layer: str,
        table: str,
        row_count: int,
        partition_date: dt.date | None = None,
        success: bool = True,
    ) -> DataFrame:
        """Store the one-row JSON commit record of a finished load and return it.

        The record is one JSON line in ``part-00000.json`` of the record's folder,
        written in place through the Hadoop file system (no Spark job for one row);
        ``spark.read.json`` reads it like any JSON table.
        """
        folder = self.commit_path(layer, table, partition_date)
        record = {
            "layer": layer,
            "table_name": table,
            "partition_date": partition_date.isoformat() if partition_date else None,
            "row_count": int(row_count),
            "success": bool(success),
            "ts": utc_now_text(),
        }
        self._write_text(f"{folder}/part-00000.json", json.dumps(record) + "\n")
        return self.spark.read.schema(schemas.COMMIT_RECORD).json(folder)

    def _write_text(self, path: str, text: str) -> None:
        """Create or replace one small UTF-8 file on the lake's file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def write_and_commit(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        *,
        partition_by: list[str] | tuple[str, ...] = (),
        fmt: str = "parquet",
    ) -> int:
        """Replace a table and record its commit.

        The record says "not finished" while the table is written, so a failed write leaves no
        success record, not even that of an earlier load.
        """
        self.commit(layer, table, 0, success=False)
        rows = self.write(df, layer, table, partition_by=partition_by, fmt=fmt)
        self.commit(layer, table, rows)
        return rows

    def commits(self) -> DataFrame:
        """Every commit record stored in this lake."""
        return self.spark.read.schema(schemas.COMMIT_RECORD).json(f"{self.root}/_commits/*/*/*")

    def counts_frame(self, rows: list[tuple[str, str, int]]) -> DataFrame:
        """A small (layer, table_name, row_count) report of a refresh run."""
        return self.spark.createDataFrame(rows, schemas.TABLE_COUNTS)
