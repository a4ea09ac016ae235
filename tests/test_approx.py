"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import random

import pandas as pd

from memberlake.jobs import approx, insights
from memberlake.operators.sketches import frequent_keys
from memberlake.plans import sql_text
from tests.checks import duckdb_over


def _within(estimate, exact):
    return abs(estimate - exact) <= 0.05 * exact + 1


def test_daily_and_monthly_distinct_estimates(spark, sf001):
    exact = {r.activity_date: r.active_members for r in insights.daily_active_members(spark, sf001).collect()}
    est = {r.activity_date: r.active_members_est for r in approx.approx_daily_active_members(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    assert all(_within(est[d], exact[d]) for d in exact)
    con = duckdb_over(sf001)
    monthly = dict(con.execute(sql_text.statement("monthly_active_members")).fetchall())
    est_m = {r.month: r.monthly_active_members_est for r in approx.approx_monthly_active_members(spark, sf001).collect()}
    assert monthly.keys() == est_m.keys()
    assert all(_within(est_m[m], monthly[m]) for m in monthly)


def test_buyers_per_product_estimate(spark, sf001):
    con = duckdb_over(sf001)
    exact = dict(
        con.execute(
            sql_text.statement("silver_retail").replace(
                "SELECT * FROM (\nSELECT * FROM silver_retail\n) AS result",
                "SELECT product_name, count(DISTINCT member_id) FROM silver_retail GROUP BY 1",
            )
        ).fetchall()
    )
    est = {r.product_name: r.buyers_est for r in approx.approx_buyers_per_product(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    assert all(_within(est[p], exact[p]) for p in exact)


def test_frequent_keys_against_exact_counts(spark):
    # Made-up skewed keys: one key holds a third of the rows, a few are frequent, many are rare.
    rng = random.Random(7)
    keys = [1] * 30_000 + [2] * 900 + [3] * 200 + [4] * 40 + [rng.randrange(10, 200_000) for _ in range(59_000)]
    rng.shuffle(keys)
    df = spark.createDataFrame(pd.DataFrame({"k": keys})).repartition(7)
    n = len(keys)
    exact = pd.Series(keys).value_counts()
    found = {r.k: r.estimate for r in frequent_keys(df, "k", support=0.001, error=0.0005).collect()}
    for key, count in exact.items():
        if count > 0.001 * n:
            assert key in found
        if count <= 0.0005 * n:
            assert key not in found
    for key, estimate in found.items():
        assert exact[key] - 0.0005 * n <= estimate <= exact[key]
