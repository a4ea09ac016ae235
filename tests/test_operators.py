"""Operators and roll-ups: key ordering, commit-record listing, and raw vs stored roll-ups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import silver as silver_jobs
from memberlake.jobs.common import Run
from memberlake.operators.keyed import first_per_key, keys_first
from memberlake.plans import quality, silver
from memberlake.sources.lake import Lake


def test_keys_first_keeps_the_rest_in_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0, True)], "x int, k string, y double, z boolean")
    assert keys_first(df, ["k", "z"]).columns == ["k", "z", "x", "y"]


def test_first_per_key_breaks_ties_by_the_given_order(spark):
    # Made-up rows: two keys with tied first sort values.
    df = spark.createDataFrame(
        [(1, "2025-01-02", 5), (1, "2025-01-01", 9), (1, "2025-01-01", 3), (2, None, 1), (2, "2024-12-31", 0)],
        "k int, d string, id int",
    )
    kept = first_per_key(df, ["k"], [F.col("d").asc_nulls_first(), F.col("id").asc()])
    assert sorted((r.k, r.d, r.id) for r in kept.collect()) == [(1, "2025-01-01", 3), (2, None, 1)]


@pytest.mark.parametrize(
    "name, raw_rollup, stored_rollup, silver_table",
    [
        ("checkins", silver.checkin_days, silver.checkin_days_of, silver.silver_checkins),
        ("facility_usage", silver.usage_days, silver.usage_days_of, silver.silver_facility_usage),
        ("retail", silver.retail_days, silver.retail_days_of, silver.silver_retail),
    ],
    ids=["checkins", "facility_usage", "retail"],
)
def test_rollups_from_raw_rows_equal_rollups_of_silver_rows(spark, odd, name, raw_rollup, stored_rollup, silver_table):
    run = Run(spark, odd)
    from_raw = raw_rollup(run.raw[name], run.members)
    from_silver = stored_rollup(silver_table(run.raw[name], run.members)).select(*from_raw.columns)
    assert from_raw.exceptAll(from_silver).count() == 0
    assert from_silver.exceptAll(from_raw).count() == 0


def test_commit_records_list_every_committed_table(spark, sf0001, lake_dir):
    silver_jobs.silver_refresh(spark, sf0001, lake=lake_dir).collect()
    records = Lake(spark, lake_dir).commits().collect()
    assert {r.table_name for r in records} == set(silver_jobs.SILVER_TABLES)
    assert all(r.success and r.layer == "silver" and r.row_count >= 0 for r in records)


def test_rejection_reasons_are_the_listed_ones(spark, odd):
    run = Run(spark, odd)
    facts = {t: run.raw[t] for t in ("checkins", "facility_usage", "retail", "cancellations")}
    seen = {r.reason for r in quality.rejected_activity(facts, run.members).select("reason").distinct().collect()}
    assert seen <= set(quality.REJECT_REASONS)
    assert {"null_member", "bad_key", "unknown_member", "before_join"} <= seen
