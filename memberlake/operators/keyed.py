"""Keyed, domain-free operators: first row per key, key-first column order, ranked top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row in ``order`` (give a full order to make ties stable).

    Written as ``row_number() == 1`` so Spark plans a partial group limit on the map
    side: every task ships at most one row per key into the shuffle, so a key holding
    a large share of the rows costs no more than any other.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move ``keys`` to the front, keeping the other columns in their order."""
    return df.select(*keys, *[c for c in df.columns if c not in keys])


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based ``position``.

    Spark runs this as a per-task top-n followed by a merge of at most n rows per task,
    so nothing but the n winners ever reaches a single partition.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *df.columns)
