"""Repeated lines against a brute-force version, on made-up rows and on documents."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pandas as pd
import pytest

from memberlake.llm.repeated_lines import documents_without_repeated_lines, drop_repeated_lines
from tests.conftest import data_dir

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts: list[str | None], least: int, min_chars: int = 1) -> list[tuple[str, int, int]]:
    split = [(text or "").split("\n") for text in texts]
    key = lambda line: line.strip(SPACE).translate(LOWER)
    seen = Counter(k for lines in split for k in {key(line) for line in lines} if len(k) >= min_chars)
    kept = [[line for line in lines if seen[key(line)] < least] for lines in split]
    return [("\n".join(new), len(old), len(old) - len(new)) for old, new in zip(split, kept)]


# Made-up texts: white space and case around a key, non-ASCII case, empty lines, NULLs, copies.
ODD = [
    "Menu\nfirst", " menu \nsecond\n", "\tMENU\r\nthird", "Menu\nMenu\nmenu", "ÄMenu\nämenu", "", None, "\n\n", "  \n\t",
    "first \nfirst", "first", "alone", "alone", "Menu",
]


@pytest.mark.parametrize("least, min_chars", [(1, 1), (2, 1), (3, 1), (3, 5), (100, 1)])
def test_equals_brute_force_on_odd_rows(spark, least, min_chars):
    rows = [(i, text) for i, text in enumerate(ODD)]
    result = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), least, min_chars).collect()
    expected = [(i, *row) for i, row in enumerate(brute_force(ODD, least, min_chars))]
    assert sorted(tuple(r) for r in result) == expected


def test_keeps_other_columns_and_rows(spark):
    """Columns named like the results or like helpers, NULL ids and rows sent twice."""
    rows = [(None, "a\nb", 5, "x"), (None, "a\nb", 5, "x"), (1, "a\nc", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, digest string")
    result = drop_repeated_lines(docs, 3)
    assert result.columns == ["doc_id", "text", "n_lines", "digest", "n_dropped"]
    assert Counter(map(tuple, result.collect())) == Counter({(None, "b", 2, "x", 1): 2, (1, "c", 2, None, 1): 1})


def test_empty_table_and_long_text(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(empty).collect() == []
    text = "\n".join(f"line {i % 150_000}" for i in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, "line 7\nLINE 8")], "doc_id long, text string")
    long, short = sorted(drop_repeated_lines(docs, 2).collect())
    assert (long.n_lines, long.n_dropped, short.text) == (300_000, 4, "")
    assert long.text == brute_force([text, "line 7\nLINE 8"], 2)[0][0]


def test_documents_equal_brute_force(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        docs = pd.read_parquet(os.path.join(folder, "documents.parquet"))
        expected = Counter(
            (doc_id, n_lines, n_dropped, hashlib.sha256(text.encode()).hexdigest())
            for doc_id, (text, n_lines, n_dropped) in zip(docs.doc_id, brute_force(docs.text.tolist(), 10))
        )
        assert Counter(map(tuple, documents_without_repeated_lines(spark, folder).collect())) == expected
