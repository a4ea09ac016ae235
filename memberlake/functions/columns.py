"""Scalar column expressions: dates, demographic bands, money, text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberlake.sources.schemas import MONEY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Age bands of the demographic reports: (label, lowest age, highest age), bounds
# inclusive; labels use an en dash (U+2013).  Anything else, NULL included, is '50+'.
AGE_BANDS = (
    ("<25", None, 24),
    ("25–34", 25, 34),
    ("35–49", 35, 49),
)
OLDEST_BAND = "50+"


def age_group(age: ColumnOrName, unknown_label: str | None = None) -> Column:
    """Age band of an age.  NULL ages fall into '50+' unless ``unknown_label`` is given."""
    age = _col(age)
    expr = None
    for label, low, high in AGE_BANDS:
        test = age <= high if low is None else age.between(low, high)
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if unknown_label is not None:
        expr = expr.when(age.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def is_weekend(day: ColumnOrName) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_col(day)).isin(1, 7)


def day_name(day: ColumnOrName) -> Column:
    """Full English weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_col(day), "EEEE")


def week_start(day: ColumnOrName) -> Column:
    """Monday of the week containing ``day``."""
    day = _col(day)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7))


def month_start(day: ColumnOrName) -> Column:
    """First day of the month containing ``day``."""
    return F.trunc(_col(day), "month")


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = _col(later), _col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def ratio_half_up(numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2) -> Column:
    """``numerator / denominator`` as a double rounded half up; NULL when dividing by zero."""
    return F.round(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")), scale)


def money(total: ColumnOrName) -> Column:
    """An exact decimal amount in the lake's money type."""
    return _col(total).cast(MONEY)


def plain_name(text: ColumnOrName) -> Column:
    """A name without surrounding white space and in lower case, for comparing spellings."""
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


# Layouts of free-text receipt times, tried in this order.  Each is a pattern the
# whole (trimmed) text must match, with the capture groups holding year, month,
# day, hour, minute and second (None: seconds are 0):
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ssZ (the Z ignored), MM/dd/yyyy HH:mm, yyyyMMddHHmmss
RECEIPT_LAYOUTS = (
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})\z", (3, 1, 2, 4, 5, None)),
    (r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})\z", (1, 2, 3, 4, 5, 6)),
)


def _captured(text: Column, pattern: str, group: int | None) -> Column:
    """Capture group ``group`` of ``pattern`` in ``text`` as an int (0 for None, NULL if absent)."""
    if group is None:
        return F.lit(0)
    return F.regexp_extract(text, pattern, group).try_cast("int")


def parse_receipt_time(text: ColumnOrName) -> Column:
    """Wall-clock timestamp (no zone) of a receipt time in any known layout, else NULL.

    The first layout whose pattern matches the whole trimmed text is used; its
    fields are assembled into a zone-free timestamp directly, so the session time
    zone never shifts the result.  Impossible dates and times give NULL; parsing
    never fails.
    """
    trimmed = F.trim(_col(text))
    parsed = None
    for shape, groups in RECEIPT_LAYOUTS:
        year, month, day, hour, minute, second = (_captured(trimmed, shape, i) for i in groups)
        value = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
        test = trimmed.rlike(shape) & (second < 60)
        parsed = F.when(test, value) if parsed is None else parsed.when(test, value)
    return parsed.otherwise(F.lit(None).cast("timestamp_ntz"))


def normalize_sku(raw: ColumnOrName) -> Column:
    """Canonical product code: trimmed, upper case, each run of other characters one '_'."""
    trimmed = F.regexp_replace(_col(raw), r"^\s+|\s+$", "")
    return F.regexp_replace(F.upper(trimmed), r"[^A-Z0-9]+", "_")
