"""Declared schemas of the landing-zone tables and checks on required columns.

Raw files are always read with these schemas, never inferred, so a drifting
upstream export fails loudly at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE = T.DecimalType(6, 2)
# Sums of prices: wide enough for any realistic lake, and one type for every revenue table.
MONEY = T.DecimalType(16, 2)

MEMBERS = _schema(
    ("member_id", T.LongType()),
    ("age", T.IntegerType()),
    ("timestamp", T.DateType()),
    ("zipcode", T.StringType()),
    ("plan", T.StringType()),
    ("name", T.StringType()),
    ("gender", T.StringType()),
)

CHECKINS = _schema(
    ("checkin_id", T.LongType()),
    ("member_id", T.LongType()),
    ("class_name", T.StringType()),
    ("duration_mins", T.IntegerType()),
    ("timestamp", T.DateType()),
    ("ingest_ts", T.TimestampType()),
)

FACILITY_USAGE = _schema(
    ("usage_id", T.LongType()),
    ("member_id", T.LongType()),
    ("duration_mins", T.IntegerType()),
    ("timestamp", T.TimestampNTZType()),
    ("facility", T.StringType()),
)

RETAIL = _schema(
    ("purchase_id", T.LongType()),
    ("member_id", T.LongType()),
    ("timestamp", T.DateType()),
    ("product_name", T.StringType()),
    ("price", PRICE),
    ("sku", T.StringType()),
    ("receipt_time", T.StringType()),
)

CANCELLATIONS = _schema(
    ("cancel_id", T.LongType()),
    ("member_id", T.LongType()),
    ("timestamp", T.DateType()),
    ("reason", T.StringType()),
)

PRODUCT_CATALOG = _schema(
    ("sku", T.StringType()),
    ("product_name", T.StringType()),
    ("list_price", PRICE),
    ("category", T.StringType()),
)

LOAD_MARKERS = _schema(
    ("marker_id", T.LongType()),
    ("layer", T.StringType()),
    ("table_name", T.StringType()),
    ("partition_date", T.DateType()),
    ("success", T.BooleanType()),
    ("ts", T.StringType()),
)

PROCESSED_LOADS = _schema(
    ("table_name", T.StringType()),
    ("partition_date", T.DateType()),
    ("processed_ts", T.TimestampType()),
)

CLASS_SCHEDULE = _schema(
    ("session_id", T.LongType()),
    ("class_name", T.StringType()),
    ("starts_at", T.TimestampNTZType()),
    ("capacity", T.IntegerType()),
    ("instructor", T.StringType()),
    ("fee", PRICE),
    ("called_off", T.BooleanType()),
)

CLASS_BOOKINGS = _schema(
    ("booking_id", T.LongType()),
    ("session_id", T.LongType()),
    ("member_id", T.LongType()),
    ("booked_at", T.TimestampNTZType()),
    ("cancelled_at", T.TimestampNTZType()),
)

MEMBERSHIP_DUES = _schema(
    ("charge_id", T.LongType()),
    ("member_id", T.LongType()),
    ("due_month", T.DateType()),
    ("charged_on", T.DateType()),
    ("amount", PRICE),
    ("status", T.StringType()),
)

PLAN_PRICES = _schema(
    ("price_id", T.LongType()),
    ("plan", T.StringType()),
    ("valid_from", T.DateType()),
    ("monthly_fee", PRICE),
)

RAW_TABLES: dict[str, T.StructType] = {
    "members": MEMBERS,
    "checkins": CHECKINS,
    "facility_usage": FACILITY_USAGE,
    "retail": RETAIL,
    "cancellations": CANCELLATIONS,
    "product_catalog": PRODUCT_CATALOG,
    "load_markers": LOAD_MARKERS,
    "processed_loads": PROCESSED_LOADS,
    "class_schedule": CLASS_SCHEDULE,
    "class_bookings": CLASS_BOOKINGS,
    "membership_dues": MEMBERSHIP_DUES,
    "plan_prices": PLAN_PRICES,
}

# The five tables of the daily landing feed, in load order (members first).
FEED_TABLES = ("members", "checkins", "facility_usage", "retail", "cancellations")
# Activity facts validated against members, with their event-id column.
FACT_IDS = {
    "checkins": "checkin_id",
    "facility_usage": "usage_id",
    "retail": "purchase_id",
    "cancellations": "cancel_id",
}
# Silver activity tables as stored.
_SILVER_DATES = {"checkins": "checkin_date", "facility_usage": "facility_usage_date", "retail": "retail_date"}
SILVER_FEEDS: dict[str, T.StructType] = {
    table: T.StructType([*RAW_TABLES[table].fields, *_schema(("join_date", T.DateType()), (day, T.DateType())).fields])
    for table, day in _SILVER_DATES.items()
} | {
    "cancellations": _schema(
        ("cancel_id", T.LongType()),
        ("member_id", T.LongType()),
        ("reason", T.StringType()),
        ("timestamp", T.DateType()),
        ("join_date", T.DateType()),
        ("cancellation_date", T.DateType()),
    )
}
# First column of each feed table: its row identifier.
ID_COLUMNS = {"members": "member_id", **FACT_IDS}

COMMIT_RECORD = _schema(
    ("layer", T.StringType()),
    ("table_name", T.StringType()),
    ("partition_date", T.DateType()),
    ("row_count", T.LongType()),
    ("success", T.BooleanType()),
    ("ts", T.StringType()),
)

TABLE_COUNTS = _schema(
    ("layer", T.StringType()),
    ("table_name", T.StringType()),
    ("row_count", T.LongType()),
)


def require_columns(df: DataFrame, *columns: str, what: str = "input") -> DataFrame:
    """Fail early, with a readable message, when an input lacks a needed column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; has {df.columns}")
    return df
