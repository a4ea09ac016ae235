"""Hard negatives against a brute-force search over made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from memberlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, is_anchor):
    usable = {}
    for vec_id, label, vector in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(usable.get(vec_id, row), row)
    result = set()
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, (own, other) in usable.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            window = [row for row in scored if row[2] != label and 50 * -score <= 100 * -row[0] <= 95 * -score]
            result |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:3], 1)}
    return result


def mined(spark, rows, every=5):
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"rank": F.lit("x"), "block": F.lit(None)})
    result = mining.hard_negatives(vectors, F.col("vec_id") % every == 0).collect()
    assert len(result) == len(set(result))
    return set(map(tuple, result))


def made(n, dims, seed, spread=0.15, labels=4):
    """Vectors around one centre for each label; components are eighths, so that many scores are equal."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(dims)] for _ in range(labels)]
    rows = []
    for i in range(n):
        label = rng.randrange(labels)
        rows.append((i, label if rng.random() < 0.8 else (label + 1) % labels, [round(8 * (c + rng.gauss(0, spread))) / 8 for c in centres[label]]))
    return rows


@pytest.mark.parametrize("n, dims, block", [(400, 20, 500_000), (400, 20, 30), (150, 3, 40), (300, 64, 100)])
def test_equals_brute_force(spark, monkeypatch, n, dims, block):
    monkeypatch.setattr(mining, "MAX_BLOCK_ROWS", block)
    rows = made(n, dims, seed=n + dims)
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert expected and mined(spark, rows) == expected


def test_odd_rows(spark):
    """NULLs, infinite components, vectors of other lengths, zero vectors and repeated ids."""
    rows = made(60, 10, seed=3)
    rows += [(None, 1, rows[0][2]), (100, None, rows[0][2]), (105, 1, None), (110, 1, [0.5, None]), (115, 1, [float("inf")] * 10), (120, 1, [float("nan")] * 10)]
    rows += [(125, 1, []), (130, 1, [0.0] * 10), (135, 2, [0.5] * 4), (136, 3, [0.5] * 14), rows[5], (5, 3, [0.25] * 10), (7, 0, [0.25] * 10)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 5 == 0)


def test_one_label_and_empty_table(spark):
    assert mined(spark, [(i, 1, [0.5, i / 8]) for i in range(20)]) == set()
    assert mined(spark, []) == set()


def test_index_finds_what_scores_high_enough():
    """Also with thresholds at which most dimensions are left out of the index."""
    rng = np.random.default_rng(1)
    vectors, labels = np.floor(rng.normal(0, 60, (500, 40))), rng.integers(0, 3, 500)
    index = mining.Index(np.arange(500), labels, vectors)
    scores = vectors[:50] @ vectors.T
    for share in (0.9, 0.5, 0.1, -1):
        least = scores.max(1) * share
        a, r, s = index.search(vectors[:50], labels[:50], least, False)
        wanted = np.argwhere((scores >= least[:, None]) & (labels[:50, None] != labels))
        assert {(i, j) for i, j in zip(a.tolist(), r.tolist())} == set(map(tuple, wanted.tolist()))
        assert (s == scores[a, r]).all()
