"""Frequent keys in one pass with bounded memory and bounded error.

Each task keeps a Misra–Gries summary of at most ``capacity`` counters over its
rows: counts of a batch are added to the summary, and when it holds more than
``capacity`` keys the ``capacity + 1``-th largest count is subtracted from every
counter and non-positive counters are dropped.  A key's counter then undercounts
it by at most ``n / (capacity + 1)`` for a task of ``n`` rows, and the summaries of
all tasks add up (they are mergeable), so the shuffle carries at most
``capacity`` rows per task however many distinct keys exist and however skewed
they are.  Summed over tasks the undercount is at most ``N / (capacity + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlake.config import ensure_checkpoint_dir


def _summaries(key: str, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch[key].dropna().value_counts()
            if counts.empty:
                continue
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame(
            {
                key: summary.index.astype("int64"),
                "__count": summary.to_numpy(dtype="int64"),
                "__total": False,
            }
        )
        total = pd.DataFrame({key: [0], "__count": [rows], "__total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def frequent_keys(df: DataFrame, key: str, support: float, error: float) -> DataFrame:
    """Keys of ``df`` holding more than ``support`` of its rows, with estimated counts.

    Guarantees, for ``N`` rows: every key with more than ``support * N`` rows is
    returned; no key with at most ``(support - error) * N`` rows is; each estimate
    is at most ``error / 2 * N`` below the true count and never above it.  The key
    must be a 64-bit integer column; NULL keys are not counted.

    Returns ``key``, ``estimate`` (rows) and ``share`` (estimate / N).
    """
    if not 0 < error <= support < 1:
        raise ValueError("need 0 < error <= support < 1")
    capacity = math.ceil(2 / error)
    schema = f"{key} long, __count long, __total boolean"
    summaries = df.select(F.col(key).cast("long").alias(key)).mapInPandas(_summaries(key, capacity), schema)
    # Keys and total both come from the stored summaries, so ``df`` is read once.
    ensure_checkpoint_dir(df.sparkSession)
    merged = summaries.groupBy(key, "__total").agg(F.sum("__count").alias("__count")).checkpoint()
    total = merged.where(F.col("__total")).agg(F.sum("__count")).scalar()
    found = merged.where(~F.col("__total") & (F.col("__count") > F.lit(support - error) * total))
    return found.select(
        key,
        F.col("__count").alias("estimate"),
        (F.col("__count") / total).cast("double").alias("share"),
    )
