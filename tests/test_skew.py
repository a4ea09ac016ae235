"""A member holding a third of all activity: results stay exact and plans stay bounded."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from memberlake.jobs.common import Run
from tests.conftest import data_dir

HOT = 7


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Made-up members and check-ins; member 7 holds one third of all check-ins."""
    folder = tmp_path_factory.mktemp("skewed")
    rng = random.Random(11)
    start = dt.date(2025, 3, 23)
    members = pa.table(
        {
            "member_id": pa.array(list(range(1, 301)), pa.int64()),
            "age": pa.array([rng.randrange(18, 70) for _ in range(300)], pa.int32()),
            "timestamp": pa.array([start - dt.timedelta(days=rng.randrange(0, 400)) for _ in range(300)], pa.date32()),
            "zipcode": pa.array(["10001"] * 300),
            "plan": pa.array([rng.choice(["Standard", "Plus"]) for _ in range(300)]),
            "name": pa.array([f"Member {i}" for i in range(300)]),
            "gender": pa.array([rng.choice(["F", "M", None]) for _ in range(300)]),
        }
    )
    n = 9_000
    member_ids = [HOT if i % 3 == 0 else rng.randrange(1, 320) for i in range(n)]
    days = [start + dt.timedelta(days=rng.randrange(0, 100)) for _ in range(n)]
    checkins = pa.table(
        {
            "checkin_id": pa.array(list(range(1, n + 1)), pa.int64()),
            "member_id": pa.array(member_ids, pa.int64()),
            "class_name": pa.array([rng.choice(["Mobility", "Kettlebell", "Cycle Sprint"]) for _ in range(n)]),
            "duration_mins": pa.array([rng.randrange(20, 80) for _ in range(n)], pa.int32()),
            "timestamp": pa.array(days, pa.date32()),
            "ingest_ts": pa.array(
                [dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc) for d in days], pa.timestamp("us", tz="UTC")
            ),
        }
    )
    pq.write_table(members, os.path.join(folder, "members.parquet"))
    pq.write_table(checkins, os.path.join(folder, "checkins.parquet"))
    return str(folder)


def test_hot_member_reaches_the_join_as_one_row_per_day(spark, skewed_dir):
    run = Run(spark, skewed_dir)
    days = run.checkin_days
    hot_rows = days.where(f"member_id = {HOT}").count()
    distinct_days = spark.read.parquet(os.path.join(skewed_dir, "checkins.parquet")).where(
        f"member_id = {HOT}"
    ).select("timestamp").distinct().count()
    assert hot_rows <= distinct_days <= 100


def test_joins_split_a_hot_member(spark, tmp_path):
    """With several input files and low thresholds, adaptive execution splits the house card's rows."""
    for table in ("members", "checkins"):
        spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{table}.parquet")).repartition(12).write.parquet(str(tmp_path / f"{table}.parquet"))
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    before = {key: spark.conf.get(key) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        checkins = Run(spark, str(tmp_path)).checkins
        checkins.collect()
        assert "skew=true" in checkins._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
