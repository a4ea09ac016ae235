"""Stages of the corpus pipeline on documents whose ids are missing or repeated.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import corpus_pipeline


def _text(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n)) + "."


def test_only_duplicate_rows_are_removed(spark):
    a, b, c, d = map(_text, range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, a), (None, c), (None, c), (4, d), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    texts = [t for _, t in kept]
    assert sorted(filter(None, texts)) == sorted([a, b, c, d]) and len(kept) == 6
    assert (3, b) in kept and (4, d) in kept


def test_passages_are_cut_from_the_text_they_stand_in(spark):
    shared = _text(10, 60)
    rows = [(1, f"{_text(11)}\n{shared}\n{_text(12)}"), (2, _text(13, 300)), (2, f"{_text(14)}\n{shared}\n{_text(15)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert rows[0][1] in cut and rows[1][1] in cut and rows[2][1] not in cut
