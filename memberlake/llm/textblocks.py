"""Vectorised helpers for texts in Arrow batches: blocks of bytes, words, hashes, shingles.

A column of texts is one run of UTF-8 bytes plus the offset of each row.  The helpers find words
and hash them for thousands of texts at once, in blocks of about a megabyte so that memory stays
bounded; only a single text longer than a block makes a longer block.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: For steps with many arrays as long as the text: these stay small, and within a processor's own cache.
SMALL_BLOCK = 1 << 18

#: White space of the word rule: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15


class Block(NamedTuple):
    """Rows ``first`` up to ``last`` of a batch: their bytes and where each row starts."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word spans of a block: byte positions, and the row (counted within the block) of each."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a string column in blocks of whole rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, body = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(where, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, each with about a megabyte in the column ``text``.

    For steps that make a Python string of every text: they hold the strings of one small batch only.
    """
    for batch in batches:
        for block in blocks(batch.column(text)):
            yield batch.slice(block.first, block.last - block.first)


def find_words(block: Block) -> Words:
    """Maximal runs of bytes that are not white space; a word never crosses two rows."""
    if not len(block.data):
        return Words(*(np.zeros(0, np.int64) for _ in range(3)))
    gap = SPACE[block.data]
    cut = np.zeros(len(gap) + 1, bool)
    cut[block.offsets] = True
    before = np.concatenate(([True], gap[:-1])) | cut[:-1]
    after = np.concatenate((gap[1:], [True])) | cut[1:]
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return Words(starts, ends, rows_of(block, starts))


def rows_of(block: Block, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(block.offsets, positions, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes wherever they stand.

    Spans are read eight bytes at a time.  Each eight are mixed, then mixed again with their number in
    the span, and only then summed, so that exchanging parts of a text changes its hash.
    """
    lengths = (ends - starts).astype(np.int64)
    counts = (lengths + 7) // 8
    total = int(counts.sum())
    at = np.cumsum(counts) - counts
    number = np.arange(total) - np.repeat(at, counts)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, np.uint64, padded, strides=(1,))[np.repeat(starts, counts) + 8 * number]
    filled = np.flatnonzero(counts)
    beyond = (counts[filled] * 8 - lengths[filled]).astype(np.uint64) * np.uint64(8)
    eights[at[filled] + counts[filled] - 1] &= np.uint64(0xFFFFFFFFFFFFFFFF) >> beyond
    parts = mix(mix(eights + np.uint64(_BASE)) + number.astype(np.uint64) * np.uint64(_BASE))
    sums = np.zeros(len(lengths), np.uint64)
    if len(filled):
        sums[filled] = np.add.reduceat(parts, at[filled])
    return mix(sums + lengths.astype(np.uint64) * np.uint64(_BASE))


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and their rows, in row order.

    A row with fewer words (but at least one) gives its whole word sequence as one shingle.
    """
    n = len(hashes)
    if not n:
        return hashes, rows
    starts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
    lengths = np.diff(np.append(starts, n))
    short = starts[lengths < size]
    used = np.zeros(n, bool)
    if n >= size:
        used[: n - size + 1] = rows[: n - size + 1] == rows[size - 1 :]
    at = np.flatnonzero(used)
    full = hashes[at] if len(at) else np.zeros(0, np.uint64)
    for step in range(1, size):
        full = mix(full * np.uint64(_BASE) + hashes[at + step])
    if not len(short):
        return full, rows[at]
    length = lengths[lengths < size]
    whole = hashes[short]
    for step in range(1, size - 1):
        more = length > step
        whole = np.where(more, mix(whole * np.uint64(_BASE) + hashes[np.minimum(short + step, n - 1)]), whole)
    whole = mix(whole ^ length.astype(np.uint64))
    where = np.concatenate((at, short))
    order = np.argsort(where, kind="stable")
    return np.concatenate((full, whole))[order], rows[where[order]]


def row_slices(rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Where each row's entries start in an array sorted by row; one more entry ends the last."""
    return np.searchsorted(rows, np.arange(n_rows + 1), "left")
