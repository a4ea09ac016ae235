"""The trie of conversation openings against a plain dictionary of prefixes, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from memberlake.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        todo = [prefix]
        while todo:
            yield (node := todo.pop())
            todo += children[node]

    rows = set()
    for prefix, convs in members.items():
        subtree = list(below(prefix))
        ends = sorted(c for c in convs if len(conversations[c]) == len(prefix))
        rows.add(
            (
                min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs), len(children[prefix]),
                sum(not children[node] for node in subtree),
                sum((len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


def nodes_of(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = trie.prefix_trie(turns, ids).collect()
    assert len(result) == len(set(result))
    return set(map(tuple, result))


@pytest.mark.parametrize("block", [1, 2, 3, 7, 1000])
def test_equals_brute_force(spark, monkeypatch, block):
    """Blocks of any size, many copies of one conversation, and conversations without turns."""
    monkeypatch.setattr(trie, "BLOCK_ROWS", block)
    rng = random.Random(block)
    texts = ["", "a", "bc", "a:b", "é€𝄞"]
    made = {c - 20: [(rng.choice(["user", "1"]), rng.choice(texts)) for _ in range(rng.randrange(5))] for c in range(150)}
    made |= {1000 + c: [("user", "bc"), ("user", "a")] for c in range(60)}
    assert nodes_of(spark, made) == brute_force(made)


def test_only_conversations_without_turns(spark):
    assert nodes_of(spark, {3: [], 2: []}) == brute_force({3: [], 2: []})


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_nulls_repeated_rows_and_other_columns(spark):
    """NULL turns come first, NULL texts are empty, a row sent twice is two turns, rows without id are left out."""
    rows = [(1, None, None, "x", "n"), (1, 1, "user", None, None), (2, 5, "", "x", None), (2, 6, "user", "", None), (2, 6, "user", "", None), (None, 1, "a", "b", None)]
    turns = spark.createDataFrame(rows, TURNS + ", depth string")
    expected = brute_force({1: [("", "x"), ("user", "")], 2: [("", "x"), ("user", ""), ("user", "")]})
    assert set(map(tuple, trie.prefix_trie(turns).collect())) == expected


def test_long_conversation(spark):
    long = [("user", str(i % 7)) for i in range(3_000)]
    made = {1: long, 2: long[:2_900] + [("user", "end")], 3: long}
    result = nodes_of(spark, made)
    assert len(result) == 3_002
    root = next(row for row in result if row[1] == 0)
    assert root[3:7] == (3, 1, 2, 2 * 2_900 + 100)
