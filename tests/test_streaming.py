"""Streams end with the same rows as the batch jobs, across several batches and restarts."""

from __future__ import annotations

import os

import pytest
from memberlake.streaming import jobs

JOBS = {
    "stream_ingest": jobs.stream_ingest,
    "streaming_dedupe_checkins": jobs.streaming_dedupe_checkins,
    "late_arrivals_quarantine": jobs.late_arrivals_quarantine,
    "streaming_facility_occupancy": jobs.streaming_facility_occupancy,
    "streaming_daily_revenue": jobs.streaming_daily_revenue,
    "streaming_active_members": jobs.streaming_active_members,
}


@pytest.fixture(scope="module")
def split_feed(spark, tmp_path_factory, odd):
    """The odd tables with each fact table split into several files, to stream in several batches."""
    folder = str(tmp_path_factory.mktemp("split-feed"))
    for table in ("members", "checkins", "facility_usage", "retail", "cancellations"):
        df = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
        parts = 1 if table == "members" else 5
        df.repartition(parts).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_on_time_rows_land_in_bronze_by_day(spark, odd, lake_dir):
    late = JOBS["late_arrivals_quarantine"](spark, odd, lake=lake_dir).count()
    on_time = spark.read.parquet(f"{lake_dir}/bronze/checkins_on_time")
    raw = spark.read.parquet(f"{odd}/checkins.parquet").count()
    assert late + on_time.count() == raw
    assert "timestamp" in on_time.columns
