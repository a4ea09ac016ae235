"""Bronze landing, commit records, day-level reloads, incremental loads and full refreshes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import bronze, gold, incremental, silver
from memberlake.plans import sql_text
from memberlake.sources import bronze as bronze_layer
from memberlake.sources import feeds
from memberlake.sources.lake import Lake
from tests.checks import assert_same_rows, duckdb_over

JOBS = {
    "bronze_ingest": bronze.bronze_ingest,
    "day_slice": bronze.day_slice,
    "partition_backfill": bronze.partition_backfill,
    "new_partitions": incremental.new_partitions,
    "format_conversion": bronze.format_conversion,
    "lakehouse_refresh": bronze.lakehouse_refresh,
    "silver_refresh": silver.silver_refresh,
    "gold_refresh": gold.gold_refresh,
}


def test_commit_record_follows_the_data(spark, sf0001, lake_dir):
    record = bronze.commit_record(spark, sf0001, lake=lake_dir).collect()
    assert len(record) == 1
    row = record[0]
    raw_rows = spark.read.parquet(os.path.join(sf0001, "checkins.parquet")).count()
    assert (row.layer, row.table_name, row.partition_date, row.success) == ("bronze", "checkins", None, True)
    assert row.row_count == raw_rows
    assert dt.datetime.strptime(row.ts, "%Y-%m-%dT%H:%M:%S.%fZ")
    stored = Lake(spark, lake_dir).read("bronze", "checkins").count()
    assert stored == raw_rows


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for name in names:
            path = os.path.join(root, name)
            out[path] = (os.path.getsize(path), os.path.getmtime(path))
    return out


def test_backfill_touches_only_its_day(spark, sf0001, lake_dir):
    bronze.bronze_ingest(spark, sf0001, lake=lake_dir)
    table = os.path.join(lake_dir, "bronze", "checkins")
    before = {p: v for p, v in _files(table).items() if "timestamp=2025-06-15" not in p}
    rows = bronze.partition_backfill(spark, sf0001, lake=lake_dir).count()
    after = {p: v for p, v in _files(table).items() if "timestamp=2025-06-15" not in p}
    assert before == after
    expected = spark.read.parquet(os.path.join(sf0001, "checkins.parquet")).where(
        F.col("timestamp") == dt.date(2025, 6, 15)
    ).count()
    assert rows == expected
    # A day whose raw rows are gone ends up empty rather than keeping old content.
    day = dt.date(2025, 6, 15)
    raw_copy = os.path.join(lake_dir, "raw-without-day")
    spark.read.parquet(os.path.join(sf0001, "checkins.parquet")).where(F.col("timestamp") != day).write.parquet(
        os.path.join(raw_copy, "checkins.parquet")
    )
    assert bronze.partition_backfill(spark, raw_copy, lake=lake_dir, day=day).count() == 0
    lake = Lake(spark, lake_dir)
    assert bronze_layer.read_day(lake, "checkins", day).count() == 0
    assert {p: v for p, v in _files(table).items() if "timestamp=2025-06-15" not in p} == before


def test_day_slice_reads_one_partition(spark, sf0001, lake_dir):
    plan = bronze.day_slice(spark, sf0001, lake=lake_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(timestamp" in plan and "2025-06-02" in plan


def test_second_new_partitions_run_finds_nothing(spark, sf0001, lake_dir):
    first = incremental.new_partitions(spark, sf0001, lake=lake_dir).count()
    assert first > 0
    lake = Lake(spark, lake_dir)
    loaded = feeds.read_feed(Lake(spark, lake_dir), "checkins").count()
    assert incremental.new_partitions(spark, sf0001, lake=lake_dir).count() == 0
    assert feeds.read_feed(Lake(spark, lake_dir), "checkins").count() == loaded


def test_new_partitions_repeated_after_a_stop_does_not_double_rows(spark, sf0001, lake_dir, tmp_path):
    incremental.new_partitions(spark, sf0001, lake=lake_dir)
    lake = Lake(spark, lake_dir)
    loaded = feeds.read_feed(Lake(spark, lake_dir), "checkins").count()
    # Simulate a stop before the days were recorded: restore the processed-days state.
    state = lake.state_path(incremental.PROCESSED)
    seeded = spark.read.parquet(os.path.join(sf0001, "processed_loads.parquet"))
    copy = str(tmp_path / "state")
    seeded.write.parquet(copy)
    spark.read.parquet(copy).write.mode("overwrite").parquet(state)
    incremental.new_partitions(spark, sf0001, lake=lake_dir)
    assert feeds.read_feed(Lake(spark, lake_dir), "checkins").count() == loaded


def test_refresh_reruns_give_same_counts(spark, sf0001, lake_dir):
    first = sorted(bronze.lakehouse_refresh(spark, sf0001, lake=lake_dir).collect())
    second = sorted(bronze.lakehouse_refresh(spark, sf0001, lake=lake_dir).collect())
    assert first == second
    layers = {row.layer for row in first}
    assert layers == {"bronze", "silver", "gold"}
    silver_rows = sorted(silver.silver_refresh(spark, sf0001, lake=lake_dir).collect())
    assert silver_rows == [r for r in first if r.layer == "silver"] or sorted(silver_rows) == sorted(
        r for r in first if r.layer == "silver"
    )
    gold_rows = sorted(gold.gold_refresh(spark, sf0001, lake=lake_dir).collect())
    assert gold_rows == sorted(r for r in first if r.layer == "gold")


def test_day_loads_keep_each_members_earliest_cancellation(spark, sf001, lake_dir):
    incremental.new_partitions(spark, sf001, lake=lake_dir)
    lake = Lake(spark, lake_dir)
    picked = feeds.read_feed(lake, "cancellations")
    assert picked.count() == picked.select("member_id").distinct().count()
    earliest = feeds.read_loads(lake, "cancellations").groupBy("member_id").agg(F.min("timestamp").alias("first"))
    joined = picked.join(earliest, "member_id")
    assert joined.where(F.col("timestamp") != F.col("first")).count() == 0


def test_bronze_ingest_reports_rows_read_and_written(spark, sf0001, lake_dir):
    bronze.bronze_ingest(spark, sf0001, lake=lake_dir).collect()
    audit = {r.table_name: r for r in spark.read.json(os.path.join(lake_dir, "_reports", "bronze_ingest")).collect()}
    assert set(audit) == {"members", "checkins", "facility_usage", "retail", "cancellations"}
    for table, row in audit.items():
        raw_rows = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).count()
        assert row.rows_read == row.rows_written == raw_rows


def test_failed_rewrite_leaves_no_success_record(spark, lake_dir):
    lake = Lake(spark, lake_dir)
    lake.write_and_commit(spark.range(10), "silver", "numbers")
    with pytest.raises(Exception):
        lake.write_and_commit(spark.range(10).select(F.raise_error(F.lit("stopped")).cast("string").alias("id")), "silver", "numbers")
    assert [r.success for r in lake.commits().collect()] == [False]


def test_new_days_survive_a_stopped_first_state_write(spark, sf0001, lake_dir):
    state = Lake(spark, lake_dir).state_path(incremental.PROCESSED)
    os.makedirs(state.removeprefix("file:"))  # what a write leaves that was stopped before it finished
    assert incremental.new_partitions(spark, sf0001, lake=lake_dir).count() == 90


def test_day_slice_lands_again_after_a_failed_landing(spark, odd, lake_dir):
    Lake(spark, lake_dir).commit("bronze", "facility_usage", 0, success=False)
    assert_same_rows(bronze.day_slice(spark, odd, lake=lake_dir), duckdb_over(odd), sql_text.statement("day_slice"))


def test_failed_day_reload_leaves_no_success_record(spark, sf0001, lake_dir):
    lake, day = Lake(spark, lake_dir), dt.date(2025, 6, 15)
    raw = spark.read.parquet(os.path.join(sf0001, "checkins.parquet")).where(F.col("timestamp") == day)
    bronze_layer.replace_day(lake, "checkins", day, raw)
    assert lake.committed("bronze", "checkins", day)
    with pytest.raises(Exception):
        bronze_layer.replace_day(lake, "checkins", day, raw.withColumn("duration_mins", F.raise_error(F.lit("stopped")).cast("int")))
    assert not lake.committed("bronze", "checkins", day)


def test_replay_empties_a_day_whose_only_row_became_invalid(spark, lake_dir):
    """Member 1's earlier sign-up date turns out to be wrong once the later feed has loaded."""
    day = dt.date.fromisoformat
    checkins = spark.createDataFrame(
        [(1, 1, day("2025-05-01")), (2, 1, day("2025-06-02")), (3, 2, day("2025-06-03"))], "checkin_id long, member_id long, timestamp date"
    )
    members = lambda *rows: spark.createDataFrame([(i, day(d)) for i, d in rows], "member_id long, join_date date")
    incremental.first_load_checkins(Lake(spark, lake_dir), checkins, members((1, "2025-05-01")))
    result = incremental.replay_late_members(Lake(spark, lake_dir), checkins, members((1, "2025-06-01"), (2, "2025-06-01")))
    assert sorted(row.checkin_id for row in result.collect()) == [2, 3]
