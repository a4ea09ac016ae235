"""Span hashes tell texts apart that power sums modulo 2**64 confuse, and so do the operators built on them.

The two strings are the usual example of such a pair, made up of a and b.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from memberlake.llm import byte_pairs, packing, quality
from memberlake.llm.pieces import encode_joined
from memberlake.llm.textblocks import hash_spans

S, T = "a", "b"
for _ in range(11):
    S, T = S + T, T + S


@pytest.fixture(scope="module")
def pair(spark):
    return spark.createDataFrame([(1, f" {S} {T}"), (2, f"{S}\n{T}\n{S}")], "doc_id long, text string").coalesce(1)


def test_hashes_of_spans():
    rng = random.Random(2)
    texts = [S, T, "", "a", "b", "ab", "ba", "a" * 8, "a" * 9, "abcdefgh12345678", "12345678abcdefgh", "a\0", "\0", "\0\0"]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(30))) for _ in range(500)]
    hashes = {}
    for gap in ("", " ", "xyz"):  # wherever a text stands
        data = np.frombuffer((gap + gap.join(texts)).encode(), np.uint8)
        starts = np.cumsum([len(gap)] + [len(t) + len(gap) for t in texts[:-1]])
        found = hash_spans(data, starts, starts + np.array([len(t) for t in texts]))
        for text, value in zip(texts, found.tolist()):
            assert hashes.setdefault(text, value) == value
    assert len(set(hashes.values())) == len(hashes)


def test_byte_pairs_decode(pair):
    rows = {r.doc_id: r.decoded_sha256 for r in byte_pairs.encoded_digests(pair).collect()}
    assert rows == {r.doc_id: hashlib.sha256(r.text.encode()).hexdigest() for r in pair.collect()}


def test_token_ids(pair):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    lengths = {r.doc_id: r.n for r in packing.token_pieces(pair).groupBy("doc_id").sum("length").toDF("doc_id", "n").collect()}
    assert lengths == {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in pair.collect()}


def test_repeated_lines(pair):
    rows = {r.doc_id: r.n_dup_lines for r in quality.assess(pair, None, ["doc_id"]).collect()}
    assert rows == {1: 0, 2: 1}


def test_joined_texts_have_their_own_tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rng = random.Random(4)
    known = packing._pieces(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    made = [rng.choice([" ", "\n", "  ", "\t ", ""]) + "".join(rng.choice("ab'é日👍1.<|>s ") for _ in range(rng.randrange(1, 9))) for _ in range(6_000)]
    made += [" <|endoftext|>", " x<|endoftext|>y", "<|endoftext|>"]
    assert [x.tolist() for x in known.encode(made)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in made]
