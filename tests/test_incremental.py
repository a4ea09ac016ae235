"""Incremental refreshes: gold equals a full rebuild, whichever loads brought the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from memberlake.jobs import incremental
from memberlake.jobs.common import Run
from memberlake.jobs.gold import GOLD_TABLES, refresh_gold
from memberlake.plans import sql_text
from memberlake.sources import feeds
from memberlake.sources.lake import Lake
from memberlake.streaming import jobs as streaming
from tests.checks import assert_same_rows, duckdb_over, normalise


def gold_rows(spark, lake_dir, tables=GOLD_TABLES):
    lake = Lake(spark, lake_dir)
    return {table: normalise(lake.read("gold", table).collect()) for table in tables}


def rebuilt(spark, folder, lake_dir):
    refresh_gold(Run(spark, folder, lake_dir))
    return gold_rows(spark, lake_dir)


@pytest.fixture()
def with_history(spark, odd, lake_dir):
    """A lake that holds the days processed so far."""
    run = Run(spark, odd, lake_dir)
    incremental.load_days(run, run.raw.processed_loads.distinct())
    return lake_dir


def test_refresh_equals_sql_and_full_rebuild(spark, odd, with_history):
    result = incremental.incremental_refresh(spark, odd, lake=with_history)
    statement = sql_text.statement("incremental_refresh")
    assert assert_same_rows(result, duckdb_over(odd), statement) > 0
    merged = gold_rows(spark, with_history)
    # A second run finds no new day and changes nothing.
    assert_same_rows(incremental.incremental_refresh(spark, odd, lake=with_history), duckdb_over(odd), statement)
    assert gold_rows(spark, with_history) == merged
    assert rebuilt(spark, odd, with_history) == merged


def test_stop_before_days_are_recorded(spark, odd, with_history, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "_record", stop)
        with pytest.raises(RuntimeError):
            incremental.incremental_refresh(spark, odd, lake=with_history)
    result = incremental.incremental_refresh(spark, odd, lake=with_history)
    assert_same_rows(result, duckdb_over(odd), sql_text.statement("incremental_refresh"))


def test_streamed_and_daily_loads_reach_gold(spark, odd, lake_dir):
    """Rows that a stream or a plain day load added are merged as well, also of days that both brought."""
    streaming.stream_ingest(spark, odd, lake=lake_dir)
    incremental.new_partitions(spark, odd, lake=lake_dir)
    incremental.incremental_refresh(spark, odd, lake=lake_dir)
    lake = Lake(spark, lake_dir)
    merged = gold_rows(spark, lake_dir)
    total = lake.read("gold", "checkin_behavior").agg(F.sum("total_checkins")).first()[0]
    assert total == feeds.read_feed(lake, "checkins").count()
    assert any(name.startswith("stream-") for name in feeds.loads_of(lake, "checkins"))
    assert rebuilt(spark, odd, lake_dir) == merged
