"""Streaming jobs: validated ingest, de-duplication, late-arrival quarantine and running reports.

Stateful reports keep no watermark on purpose: a late row must still update its
day or hour.  Their state is bounded by the calendar (days, hours, facilities),
except de-duplication, whose state grows with the distinct keys it has seen;
run those with the RocksDB state store (see ``memberlake.config.RECOMMENDED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.jobs.common import Run
from memberlake.plans import silver as plans
from memberlake.sources import feeds, schemas
from memberlake.sources.lake import Lake
from memberlake.sources.erasure import without_erased
from memberlake.sources.raw import raw_path

STREAM_LOAD = "stream-"  # the loads of silver check-ins that the stream brings are named so
LATE_AFTER_HOURS = 72  # rows landing later than this after their day starts are quarantined


def feed_stream(spark: SparkSession, raw_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing-zone table as an append-only file stream with its declared schema.

    A table stored as a folder is streamed as that folder; a single-file table is
    picked out of ``raw_dir`` by name.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = raw_path(raw_dir, table)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(raw_dir)


def _checkpoint(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def _stored_members(run: Run) -> DataFrame:
    """Silver members written once and read back, so each micro-batch joins a stored table."""
    run.lake.write_and_commit(run.members, "silver", "members")
    return run.lake.read("silver", "members")


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_files(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append a stream to a Parquet folder exactly once (the sink's log records each batch)."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run_to_end(writer.start())


def _replace_each_batch(df: DataFrame, path: str, checkpoint: str) -> None:
    """Keep a complete-mode result in a Parquet table, rewritten from state after each batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    query = (
        df.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)


def stream_ingest(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream check-in files, validate them against members and append them to silver check-ins.

    Each batch becomes a load of the silver table, named after its number, which a repeated batch
    replaces.  Reports read these rows like those of any other load.  Returns what the stream has
    brought so far.
    """
    run = Run(spark, raw_dir, lake, as_of)
    members = _stored_members(run)
    valid = plans.silver_checkins(feed_stream(spark, raw_dir, "checkins", max_files_per_trigger), members)

    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"{STREAM_LOAD}{batch_id:09d}"
        feeds.add_loads(run.lake, "checkins", batch.withColumn(feeds.LOAD, F.lit(name)), [name])

    query = (
        valid.writeStream.foreachBatch(add)
        .option("checkpointLocation", _checkpoint(run.lake, "stream_ingest"))
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    stored = feeds.read_loads(run.lake, "checkins")
    return stored.where(F.col(feeds.LOAD).startswith(STREAM_LOAD)).select(*valid.columns)


def streaming_dedupe_checkins(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Land each check-in id once: later copies are dropped across batches and restarts."""
    run = Run(spark, raw_dir, lake, as_of)
    rows = without_erased(run.lake, feed_stream(spark, raw_dir, "checkins", max_files_per_trigger))
    unique = rows.dropDuplicates(["checkin_id"])
    target = run.lake.path("bronze", "checkins_unique")
    _append_files(unique, target, _checkpoint(run.lake, "streaming_dedupe_checkins"))
    return spark.read.schema(unique.schema).parquet(target)


def lateness_hours(day: str = "timestamp", arrived: str = "ingest_ts"):
    """Hours from the start (00:00 UTC) of ``day`` to ``arrived``, independent of the session zone."""
    start_micros = F.unix_date(F.col(day)).cast("long") * 86_400_000_000
    return (F.unix_micros(F.col(arrived)) - start_micros) / 3_600_000_000.0


def late_arrivals_quarantine(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Split the check-in stream: rows landing over 72 hours after their day go to quarantine, the rest to bronze.

    Lateness depends only on the row.  Each branch is its own exactly-once file
    sink with its own checkpoint; on-time rows are laid out by date like the rest of
    bronze.  Returns the quarantine.
    """
    run = Run(spark, raw_dir, lake, as_of)
    rows = without_erased(run.lake, feed_stream(spark, raw_dir, "checkins", max_files_per_trigger))
    rows = rows.withColumn("lateness_hours", lateness_hours())
    late = rows.where(F.col("lateness_hours") > LATE_AFTER_HOURS)
    on_time = rows.where(~(F.col("lateness_hours") > LATE_AFTER_HOURS)).drop("lateness_hours")
    quarantine = run.lake.path("quarantine", "late_checkins")
    _append_files(late, quarantine, _checkpoint(run.lake, "late_arrivals_quarantine"))
    _append_files(
        on_time,
        run.lake.path("bronze", "checkins_on_time"),
        _checkpoint(run.lake, "on_time_checkins"),
        partition_by=("timestamp",),
    )
    return spark.read.schema(late.schema).parquet(quarantine)


def streaming_facility_occupancy(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Hourly visits and minutes per facility from the facility-usage stream, validated as in silver.

    Tumbling one-hour event-time windows on the zone-free start time; no watermark,
    so late rows still update their hour.  The result table is rewritten from the
    streaming state after each batch.
    """
    run = Run(spark, raw_dir, lake, as_of)
    members = _stored_members(run)
    valid = plans.silver_facility_usage(feed_stream(spark, raw_dir, "facility_usage", max_files_per_trigger), members)
    hourly = valid.groupBy("facility", F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("duration_mins").cast("long").alias("minutes")
    )
    result = hourly.select("facility", F.col("window.start").alias("window_start"), "visits", "minutes")
    target = run.lake.path("gold", "facility_occupancy_hourly")
    _replace_each_batch(result, target, _checkpoint(run.lake, "streaming_facility_occupancy"))
    return spark.read.schema(result.schema).parquet(target)


def streaming_daily_revenue(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running revenue per day from the retail stream, validated as in silver.

    Update mode emits only the days a batch changed; each is upserted by replacing
    that day's folder of the result table (dynamic partition overwrite), which a
    replayed batch repeats harmlessly.
    """
    run = Run(spark, raw_dir, lake, as_of)
    members = _stored_members(run)
    valid = plans.silver_retail(feed_stream(spark, raw_dir, "retail", max_files_per_trigger), members)
    daily = valid.groupBy(F.col("retail_date").alias("purchase_date")).agg(
        F.sum("price").cast(schemas.MONEY).alias("daily_revenue")
    )
    target = run.lake.path("gold", "retail_revenue_daily_stream")

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("purchase_date")
            .parquet(target)
        )

    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", _checkpoint(run.lake, "streaming_daily_revenue"))
        .trigger(availableNow=True)
        .start()
    )
    _run_to_end(query)
    return spark.read.schema(daily.schema).parquet(target).select("purchase_date", "daily_revenue")


def streaming_active_members(
    spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct active members per day from the check-in stream, validated as in silver.

    Each (day, member) pair is kept once in the de-duplication state, so re-delivered
    rows never count a member twice; the per-day counts are rewritten from state.
    """
    run = Run(spark, raw_dir, lake, as_of)
    members = _stored_members(run)
    valid = plans.silver_checkins(feed_stream(spark, raw_dir, "checkins", max_files_per_trigger), members)
    pairs = valid.select(F.col("checkin_date").alias("activity_date"), "member_id").dropDuplicates()
    daily = pairs.groupBy("activity_date").agg(F.count(F.lit(1)).alias("active_members"))
    target = run.lake.path("gold", "daily_active_members_stream")
    _replace_each_batch(daily, target, _checkpoint(run.lake, "streaming_active_members"))
    return spark.read.schema(daily.schema).parquet(target)
