"""Column functions shared by the plans.  All are built-in Spark expressions (JVM side,
inside whole-stage code generation); none is a Python UDF."""

from memberlake.functions.columns import (
    AGE_BANDS,
    age_group,
    day_name,
    is_weekend,
    money,
    month_start,
    months_between_starts,
    normalize_sku,
    parse_receipt_time,
    plain_name,
    ratio_half_up,
    week_start,
)

__all__ = [
    "AGE_BANDS",
    "age_group",
    "day_name",
    "is_weekend",
    "money",
    "month_start",
    "months_between_starts",
    "normalize_sku",
    "parse_receipt_time",
    "plain_name",
    "ratio_half_up",
    "week_start",
]
