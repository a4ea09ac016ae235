"""Publishing checked days only, and erasing former members from a lake."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import bronze, erasure, publishing
from memberlake.jobs.common import Run
from memberlake.plans import silver, sql_text
from memberlake.plans.publishing import day_checks
from memberlake.sources.erasure import record_erased
from tests.checks import assert_same_rows, duckdb_over, normalise

DAY = dt.date.fromisoformat


@pytest.mark.parametrize("scale", ["odd", "sf0001"])
def test_published_tables_hold_the_passing_days(spark, request, lake_dir, scale):
    folder = request.getfixturevalue(scale)
    checks = publishing.checked_publish(spark, folder, lake=lake_dir)
    assert_same_rows(checks, duckdb_over(folder), sql_text.statement("checked_publish"))
    run = Run(spark, folder, lake_dir)
    days = {(r.table_name, r.activity_date): r.failed_check for r in checks.collect()}
    assert set(days.values()) > {None, "future_date"}
    passed = lambda table: run.raw[table].where(F.to_date("timestamp").isin([d for (t, d), why in days.items() if t == table and not why]))
    first = publishing.published_set(run.lake)
    for table, rows in (("checkins", silver.silver_checkins), ("facility_usage", silver.silver_facility_usage),
                        ("retail", silver.silver_retail), ("cancellations", silver.silver_cancellations)):
        published = normalise(publishing.read_published(run.lake, table).collect())
        assert published == normalise(rows(passed(table), run.members).collect())
        held = publishing.read_published(run.lake, f"quarantine_{table}")
        assert held.count() + passed(table).count() == run.raw[table].count()
        assert all(days[table, r.day] == r.failed_check for r in held.select(F.to_date("timestamp").alias("day"), "failed_check").collect())
    before = normalise(publishing.read_published(run.lake, "retail").collect())
    run.lake.commit("published_b", publishing.WHOLE_SET, 0, success=False)  # a second run stopped midway
    assert publishing.published_set(run.lake) == first
    publishing.checked_publish(spark, folder, lake=lake_dir)
    assert publishing.published_set(run.lake) != first
    assert normalise(publishing.read_published(Run(spark, folder, lake_dir).lake, "retail").collect()) == before


def test_each_check(spark):
    """Ten rows with one unknown member pass, nine fail; a day of unsound rows has nothing valid."""
    rows = [(1, DAY("2025-06-01"), 5)] * 9 + [(None, DAY("2025-06-01"), 5)]
    rows += [(1, DAY("2025-06-02"), 5)] * 8 + [(7, DAY("2025-06-02"), 5)]
    rows += [(1, DAY("2025-06-03"), 1), (1, DAY("2025-06-03"), None), (1, DAY("2025-07-01"), 5), (1, DAY("2025-01-01"), 5)]
    retail = spark.createDataFrame(rows, "member_id bigint, timestamp date, price int")
    members = spark.createDataFrame([(1, DAY("2025-05-01"))], "member_id bigint, join_date date")
    found = day_checks({"retail": retail}, members, DAY("2025-06-30")).orderBy("activity_date").drop("table_name").collect()
    assert [(str(r.activity_date), *r[1:5]) for r in found] == [
        ("2025-01-01", 1, 0, 0, "no_valid_rows"),
        ("2025-06-01", 10, 1, 9, None),
        ("2025-06-02", 9, 1, 8, "unknown_members"),
        ("2025-06-03", 2, 0, 0, "no_valid_rows"),
        ("2025-07-01", 1, 0, 1, "future_date"),
    ]


def test_erased_members_leave_every_layer_and_stay_out(spark, odd, lake_dir):
    bronze.lakehouse_refresh(spark, odd, lake=lake_dir)
    files = lambda: {
        table: normalise(spark.read.parquet(f"{lake_dir}/{table}").drop("load").collect())
        for table in ("bronze/members", "bronze/facility_usage", "silver/retail", "silver/retail_purchases", "gold/features_churn",
                      "gold/monthly_active_members", "gold/retail_revenue_daily")
    }
    before = files()
    report = erasure.member_erasure(spark, odd, lake=lake_dir)
    assert_same_rows(report, duckdb_over(odd), sql_text.statement("member_erasure"))
    gone = {r[0] for r in spark.read.parquet(f"{lake_dir}/_state/erased_members").collect()}
    assert gone and all(r.erased_rows for r in report.collect() if r.table_name == "members")
    after = files()
    for table, rows in before.items():
        names = spark.read.parquet(f"{lake_dir}/{table}").drop("load").columns
        at = names.index("member_id") if "member_id" in names else None
        assert after[table] == {row: n for row, n in rows.items() if at is None or row[at] not in gone}, table
    assert spark.read.option("recursiveFileLookup", True).schema("member_id bigint").parquet(f"{lake_dir}/_staging").count() == 0
    again = erasure.member_erasure(spark, odd, lake=lake_dir).collect()
    assert not any(r.erased_rows for r in again) and [r.kept_rows for r in again] == [r.kept_rows for r in report.collect()]
    reloaded = {(r.layer, r.table_name): r.row_count for r in bronze.lakehouse_refresh(spark, odd, lake=lake_dir).collect()}
    assert all(reloaded[r.layer, r.table_name] == r.kept_rows for r in again)


def test_rows_without_a_day_or_member(spark, odd, lake_dir):
    """Rows without a date have a partition of their own, which is rewritten too."""
    run = Run(spark, odd, lake_dir)
    rows = [(1, 5, None), (2, None, None), (3, 6, DAY("2025-06-01")), (4, 5, DAY("2025-06-02"))]
    stored = spark.createDataFrame(rows, "cancel_id bigint, member_id bigint, timestamp date")
    run.lake.write(stored, "bronze", "cancellations", partition_by=("timestamp",))
    gone = record_erased(run.lake, spark.createDataFrame([(5,), (None,)], "member_id bigint"))
    read = lambda: run.lake.read("bronze", "cancellations", schema=stored.schema)
    assert erasure._erase(run.lake, read(), gone, "bronze", "cancellations", part="timestamp") == (2, 2)
    assert {r.cancel_id for r in read().collect()} == {2, 3}


def test_partitions_are_rewritten_in_one_pass(spark, odd, lake_dir):
    """Tables laid out by day need no second copy of the rows to keep; days left empty stay readable."""
    run = Run(spark, odd, lake_dir)
    rows = [(1, 5, DAY("2025-06-01")), (2, 6, DAY("2025-06-01")), (3, 5, DAY("2025-06-02")), (4, 6, DAY("2025-06-03"))]
    stored = spark.createDataFrame(rows, "cancel_id bigint, member_id bigint, timestamp date")
    run.lake.write(stored, "bronze", "cancellations", partition_by=("timestamp",))
    gone = record_erased(run.lake, spark.createDataFrame([(5,)], "member_id bigint"))
    read = lambda: run.lake.read("bronze", "cancellations", schema=stored.schema)
    assert erasure._erase(run.lake, read(), gone, "bronze", "cancellations", part="timestamp") == (2, 2)
    assert {tuple(r) for r in read().collect()} == {rows[1], rows[3]}
    assert not run.lake.exists(f"{lake_dir}/_staging/bronze/cancellations")
