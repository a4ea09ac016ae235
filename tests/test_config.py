"""Session settings the library recommends are valid runtime settings."""

from __future__ import annotations

from memberlake.config import CLUSTER_CONF, RECOMMENDED_CONF, as_of_date


def test_cluster_settings_apply_at_runtime(spark):
    for key, value in {**CLUSTER_CONF, **RECOMMENDED_CONF}.items():
        previous = spark.conf.get(key, None)
        spark.conf.set(key, value)
        assert spark.conf.get(key) == value
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def test_reporting_day_resolution(spark):
    assert str(as_of_date(spark, "2025-01-31")) == "2025-01-31"
    spark.conf.set("spark.memberlake.asOf", "2024-12-31")
    try:
        assert str(as_of_date(spark)) == "2024-12-31"
    finally:
        spark.conf.unset("spark.memberlake.asOf")
    assert str(as_of_date(spark)) == "2025-06-30"
