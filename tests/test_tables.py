"""Scanning, a one-column partitioned copy and ad-hoc SQL over silver views."""

from __future__ import annotations

import pytest

from memberlake.jobs import tables

JOBS = {
    "scan_table": tables.scan_table,
    "write_partitioned": tables.write_partitioned,
    "adhoc_sql": tables.adhoc_sql,
}


def test_scan_prunes_and_pushes_down(spark, odd):
    df = tables.scan_table(spark, odd).where("member_id = 100042").select("checkin_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(member_id), EqualTo(member_id,100042)]" in plan
    assert "ReadSchema: struct<checkin_id:bigint,member_id:bigint>" in plan
