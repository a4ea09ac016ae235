"""Byte-level BPE: encoding by merge ranks and decoding, for pieces of any length.

Merging a very long piece (a long number, an encoded file, a run of one letter) pair by pair
over the whole list takes quadratic time.  Here all pairs wait in buckets by rank, a bitmap tree
finds the lowest filled bucket in a few steps, and the symbols form a linked list, so each merge
touches only its neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from memberlake.llm import pieces
from memberlake.llm.textblocks import blocks

RANKS = "byte_bpe_multi_50k.tiktoken"

#: Texts encoded together; larger blocks share more of the queue's steps and take more memory.
BLOCK_BYTES = 4 << 20

#: Contractions, words, numbers and signs with a leading space, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"


class RankQueue:
    """Positions waiting in one bucket per merge rank; finds the first filled rank.

    Three levels of 64-bit words mark which ranks, groups of 64 ranks and groups of 4,096 ranks
    hold anything; the lowest set bit of each level leads to the next.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Adds each position to the bucket of its rank; ranks below 0 stand for no merge."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
                continue
            self.buckets[rank] = [positions[start:stop]]
            group, block = rank >> 6, rank >> 12
            self.low[group] = self.low.get(group, 0) | 1 << (rank & 63)
            self.middle[block] = self.middle.get(block, 0) | 1 << (group & 63)
            self.top |= 1 << block

    def lowest(self) -> int:
        """The lowest rank with waiting positions, or -1."""
        if not self.top:
            return -1
        block = (self.top & -self.top).bit_length() - 1
        bits = self.middle[block]
        group = block << 6 | (bits & -bits).bit_length() - 1
        bits = self.low[group]
        return group << 6 | (bits & -bits).bit_length() - 1

    def take(self, rank: int) -> np.ndarray:
        """Empties a bucket; its positions come once each, from left to right."""
        group, block = rank >> 6, rank >> 12
        self.low[group] &= ~(1 << (rank & 63))
        if not self.low[group]:
            self.middle[block] &= ~(1 << (group & 63))
            if not self.middle[block]:
                self.top &= ~(1 << block)
        return np.unique(np.concatenate(self.buckets.pop(rank)))


class Merges:
    """Which two neighbouring tokens make a token, and which one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], -1)


def merge(texts: list[bytes], merges: Merges) -> list[np.ndarray]:
    """Token ids of each piece: always merges the neighbours of lowest rank, leftmost first.

    All pieces share one queue and one linked list, in which no link leads out of a piece, so
    the merges of a rank happen at once in all of them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.concatenate(([0], np.cumsum([len(x) for x in texts], dtype=np.int64)))
    n = len(data)
    if not n:
        return [np.zeros(0, np.int64) for _ in texts]
    token = merges.bytes[data]
    after, before = np.arange(1, n + 1), np.arange(-1, n - 1)  # neighbours, or -1
    filled = np.diff(edges) > 0
    after[edges[1:][filled] - 1] = -1
    before[edges[:-1][filled]] = -1
    makes = np.full(n, -1)  # what a symbol and the next one make now
    pairs = np.flatnonzero(after >= 0)
    makes[pairs] = merges.of(token[pairs], token[pairs + 1])
    alive = np.ones(n, bool)
    queue = RankQueue()
    queue.add(makes[pairs], pairs)
    while (rank := queue.lowest()) >= 0:
        at = queue.take(rank)
        at = at[makes[at] == rank]  # the others are stale: a symbol has changed since
        if len(at) > 1 and (touching := after[at[:-1]] == at[1:]).any():
            # In a run such as "aaaa" every second pair is used up by the one before it.
            run = np.concatenate(([True], ~touching))
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        if not len(at):
            continue
        second = after[at]
        following = after[second]
        token[at], alive[second], makes[second] = rank, False, -1
        after[at] = following
        inner = following >= 0
        before[following[inner]] = at[inner]
        makes[at] = -1
        changed = np.unique(np.concatenate((at[inner], before[at][before[at] >= 0])))
        makes[changed] = merges.of(token[changed], token[after[changed]])
        queue.add(makes[changed], changed)
    kept = np.concatenate(([0], np.cumsum(alive)))[edges].tolist()
    token = token[alive]
    return [token[a:b] for a, b in zip(kept, kept[1:])]


class Codec:
    """Encodes Arrow text blocks to ids and ids back to bytes."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.merges = Merges(self.ranks)
        self.split = regex.compile(SPLIT).findall
        self.ids: dict[bytes, bytes] = {}
        self.known = pieces.Pieces(pieces.before_white_space, self.encode)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [[piece.encode("utf-8") for piece in self.split(text)] for text in texts]
        if len(self.ids) > pieces.REMEMBERED:
            self.ids = {}
        new = list({piece for own in split for piece in own} - self.ids.keys())
        self.ids.update(zip(new, [x.astype("<u4").tobytes() for x in merge(new, self.merges)]))
        return [b"".join([self.ids[piece] for piece in own]) for own in split]

    def decode(self, ids: bytes) -> bytes:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encoded_digests(texts: DataFrame, key: str = "doc_id", text: str = "text", ranks: str = RANKS, folder: str | None = None) -> DataFrame:
    """Encodes every text, decodes the ids, and returns the count and both SHA-256 digests.

    NULL texts are empty: no tokens, and the digest of no bytes.  ``folder`` holds the rank file
    and defaults to the environment variable ``TOKENIZER_DIR``.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for block in blocks(batch.column(1), BLOCK_BYTES):
                values, which, rows = coder.known.of(block)
                which = which.tolist()
                ends = np.searchsorted(rows, np.arange(block.last - block.first + 1)).tolist()
                for start, end in zip(ends, ends[1:]):
                    ids = b"".join([values[i] for i in which[start:end]])
                    counts.append(len(ids) // 4)
                    ids_sha.append(hashlib.sha256(ids).hexdigest())
                    text_sha.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(digests, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    return encoded_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
