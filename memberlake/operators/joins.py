"""Joins of activity facts with the member dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_activity(
    facts: DataFrame,
    members: DataFrame,
    event_date: Column,
    key: str = "member_id",
    start: str = "join_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Events of known members dated on or after the member's start; appends ``start``.

    An inner equi-join with a range test: rows with a NULL or non-positive key, an
    unknown member, a NULL start or an earlier date are dropped.  There is no upper
    bound.  ``members`` must hold one row per key (a silver dimension), so the join
    never multiplies facts.  No broadcast is forced: the dimension grows with the
    data, and adaptive execution picks the strategy and splits a skewed member's
    partition on the fact side.  ``carry`` names further member columns to append
    (e.g. demographics), so a report needing them joins members once, not twice.
    """
    dim = members.select(
        F.col(key).alias("__key"), F.col(start).alias("__start"), *[F.col(c).alias(f"__carry_{c}") for c in carry]
    )
    kept = facts.where(F.col(key) > 0).join(dim, F.col(key) == F.col("__key"), "inner")
    kept = kept.where(event_date >= F.col("__start"))
    return kept.select(
        *facts.columns, F.col("__start").alias(start), *[F.col(f"__carry_{c}").alias(c) for c in carry]
    )


def enrich(
    facts: DataFrame,
    dim: DataFrame,
    columns: Sequence[str],
    key: str = "member_id",
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` of a dimension keyed by ``key`` (one row per key), keeping all facts.

    Only the needed dimension columns are projected before the join, so same-named
    columns of the two sides never clash.
    """
    right = dim.select(F.col(key).alias("__key"), *columns)
    joined = facts.join(right, facts[key] == right["__key"], how)
    return joined.drop("__key")


def valid_rollup(
    facts: DataFrame,
    members: DataFrame,
    event_date: Column,
    day: str,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
    key: str = "member_id",
    start: str = "join_date",
) -> DataFrame:
    """Aggregate facts per (member, day, keys), then keep the groups valid for the member.

    Validity (known member, day on or after joining) depends only on the member and
    the day, so rolling up first gives the same totals as validating every row.  The
    roll-up combines on the map side and is shuffled on (member, day, keys), which
    spreads a member who owns a large share of all rows over many tasks; the join
    and any per-member step after it then see at most one row per day and key for
    that member, however many events it has.
    """
    rolled = facts.where(F.col(key) > 0).groupBy(F.col(key), event_date.alias(day), *keys).agg(*aggregates)
    return valid_activity(rolled, members, F.col(day), key=key, start=start)
