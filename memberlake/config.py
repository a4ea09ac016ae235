"""Run-wide settings: the reporting day, session defaults and where the lake lives."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Reporting day of the current extract.  Jobs take ``as_of`` as a parameter; this is
# only its default, and the session setting ``spark.memberlake.asOf`` overrides it.
DEFAULT_AS_OF = dt.date(2025, 6, 30)

AS_OF_CONF = "spark.memberlake.asOf"
LAKE_ROOT_CONF = "spark.memberlake.lakeRoot"

# Session settings the jobs are designed for.  Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions (one member card can hold a
# large share of all activity); the UTC zone keeps date and hour arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    # Streaming de-duplication keeps every key it has seen; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


# Additional settings for a large cluster reading tens of terabytes.  Adaptive
# execution starts from many shuffle partitions and coalesces them to ~256 MB, so
# one setting fits both a small daily load and a full rebuild; scans split files
# into 512 MB tasks; a skewed join partition is split when it is 4x the median and
# over 512 MB; Parquet writes cap files at ~5M rows so one busy day never becomes
# one huge file.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxRecordsPerFile": "5000000",
}


def as_of_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """Resolve the reporting day: explicit argument, then session setting, then default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return as_of


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and scratch lakes live here, never on a machine-local path.  The
    setting is read from the session; callers that run without one (tests, a
    laptop) must set it before calling.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD/DataFrame checkpoints go to the shared folder."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def lake_root(spark: SparkSession, lake: str | None = None) -> str:
    """Root of the lake a job writes to.

    An explicit argument wins, then ``spark.memberlake.lakeRoot``.  Without either,
    each call gets its own scratch lake under the shared folder, so independent runs
    never overwrite files another run's result still reads.
    """
    if lake:
        return lake.rstrip("/")
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_folder(spark)}/memberlake-lake/{uuid.uuid4().hex}"
