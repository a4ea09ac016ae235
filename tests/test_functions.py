"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from memberlake.functions import age_group, normalize_sku, parse_receipt_time, week_start


def test_receipt_times_in_every_layout_and_zone(spark):
    # Made-up receipt texts: each layout, padding, junk and impossible dates.
    texts = [
        ("2025-06-02 07:15:33", dt.datetime(2025, 6, 2, 7, 15, 33)),
        ("2025-06-02T07:15:33Z", dt.datetime(2025, 6, 2, 7, 15, 33)),
        ("06/02/2025 07:15", dt.datetime(2025, 6, 2, 7, 15)),
        ("20250602071533", dt.datetime(2025, 6, 2, 7, 15, 33)),
        ("  2025-03-30 02:30:00 ", dt.datetime(2025, 3, 30, 2, 30)),
        ("02/30/2025 07:15", None),
        ("2025-06-02 24:00:00", None),
        ("2025-06-02 07:15", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    for zone in ("UTC", "Europe/Berlin", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r.ts for r in df.select(parse_receipt_time("t").alias("ts")).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [want for _, want in texts], zone


def test_sku_normalisation_is_idempotent(spark):
    # Made-up till codes in several spellings, one with non-ASCII letters.
    raw = [" Citrus-Hydration-Tab ", "CITRUS__HYDRATION__TAB", "citrus hydration tab\t", "Ünïcode--Bar", None, ""]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    once = df.select(normalize_sku("s").alias("n"))
    twice = once.select(normalize_sku("n").alias("n"))
    first = [r.n for r in once.collect()]
    assert first[:3] == ["CITRUS_HYDRATION_TAB"] * 3
    assert first[4] is None
    assert first == [r.n for r in twice.collect()]


def test_age_bands_and_week_start(spark):
    ages = [None, 0, 24, 25, 34, 35, 49, 50, 139]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    bands = [r.g for r in df.select(age_group("a").alias("g")).collect()]
    assert bands == ["50+", "<25", "<25", "25–34", "25–34", "35–49", "35–49", "50+", "50+"]
    days = spark.createDataFrame([(dt.date(2025, 6, d),) for d in (29, 30)] + [(dt.date(2025, 7, 6),)], "d date")
    mondays = [r.w for r in days.select(week_start(F.col("d")).alias("w")).collect()]
    assert mondays == [dt.date(2025, 6, 23), dt.date(2025, 6, 30), dt.date(2025, 6, 30)]


def test_receipt_time_with_a_trailing_line_break_is_unknown(spark):
    from memberlake.functions.columns import parse_receipt_time

    df = spark.createDataFrame([("2025-06-02 07:15:33\n",), ("2025-06-02 07:15:33",)], "t string")
    assert [r[0] is None for r in df.select(parse_receipt_time("t")).collect()] == [True, False]
