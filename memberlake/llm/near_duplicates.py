"""Near-duplicate documents by b-bit MinHash.

Documents are compared as sets of word shingles.  Bands of MinHash minima find candidate groups;
within them, signatures of two bits for each minimum estimate the similarity by counting bits, and
what may be similar enough is decided on the full sets.  Documents with equal sets are one case,
so thousands of copies cost no more than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from memberlake.llm.components import similar_components
from memberlake.llm.textblocks import LOWER, Block, blocks, find_words, hash_spans, mix, row_slices, shingles

#: Minima for each document.
MINIMA = 256

#: Chance of missing a pair at the threshold that banding may have at most.
MISS = 1e-4

_draws = np.random.default_rng(2024)
_FACTORS = _draws.integers(1, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draws.integers(0, 1 << 63, MINIMA, np.uint64)


def band_rows(percent: int, minima: int = MINIMA, miss: float = MISS) -> int:
    """The most minima in a band that still finds pairs at the threshold almost surely."""
    return max(r for r in range(1, 17) if r == 1 or (1 - (percent / 100) ** r) ** (minima // r) <= miss)


def word_shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the lower-cased words of a block, and their rows."""
    low = block._replace(data=LOWER[block.data])
    words = find_words(low)
    return shingles(hash_spans(low.data, words.starts, words.ends), words.rows, size)


def minima(values: np.ndarray, starts: np.ndarray, count: int = MINIMA) -> np.ndarray:
    """The minimum of each of ``count`` hashes over every run of values, one row for each run."""
    out = np.empty((len(starts), count), np.uint32)
    for k in range(count):
        out[:, k] = np.minimum.reduceat(((values * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def band_hashes(low: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each full band of ``rows`` minima."""
    n = low.shape[1] // rows
    grouped = low[:, : n * rows].reshape(len(low), n, rows).astype(np.uint64)
    out = np.broadcast_to(np.arange(n, dtype=np.uint64), (len(low), n))
    for k in range(rows):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return out.view(np.int64)


def pack_bits(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of all minima, as rows of bytes: all lowest bits first."""
    return np.concatenate([np.packbits((low >> np.uint32(b) & np.uint32(1)).astype(np.uint8), axis=1) for b in (0, 1)], axis=1)


def _lists(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, width), pa.int32()), pa.array(values.ravel()))


def _sketch(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            n = block.last - block.first
            values, owners = word_shingles(block, size)
            at = row_slices(owners, n)
            sets = [np.unique(values[a:b]) for a, b in zip(at, at[1:])]
            counts = np.array([len(x) for x in sets], np.int64)
            filled = np.flatnonzero(counts)
            bands = np.zeros((n, MINIMA // rows), np.int64)
            if len(filled):
                bands[filled] = band_hashes(minima(np.concatenate(sets), (np.cumsum(counts) - counts)[filled]), rows)
            names = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, n), pa.array(counts), pa.array(names, pa.binary()), _lists(bands)], ["id", "n_shingles", "same", "bands"]
            )


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            values, owners = word_shingles(block, size)
            at = row_slices(owners, block.last - block.first)
            sets = [np.unique(values[a:b]) for a, b in zip(at, at[1:])]
            ends = np.concatenate(([0], np.cumsum([len(x) for x in sets])))
            filled = np.flatnonzero(np.diff(ends))
            bits = [None] * len(sets)
            if len(filled):
                for i, row in zip(filled.tolist(), pack_bits(minima(np.concatenate(sets), ends[:-1][filled]))):
                    bits[i] = row.tobytes()
            elements = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(sets)), elements, pa.array(bits, pa.binary())], ["id", "elements", "bits"])


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are split at ASCII white space and lower-cased (A to Z); shingles have ``words`` words,
    and a shorter text is one shingle.  Returns ``key`` (an integer), ``n_shingles``,
    ``component_id`` (the smallest key that can be reached over links, itself included) and
    ``kept`` (whether that is the document's own key).  NULL and wordless texts have no shingles
    and no links.  Rows with a NULL key are returned unlinked and kept; a repeated key gives one
    row for each of its rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = band_rows(percent)
    sketches = texts.mapInArrow(partial(_sketch, size=words, rows=rows), "id bigint, n_shingles bigint, same binary, bands array<bigint>").checkpoint()
    # One id stands for all documents with the same set, whose bands are the same too.
    filled = sketches.where("n_shingles > 0 and id is not null")
    cases = filled.groupBy("same").agg(F.min("id").alias("case"), F.first("bands").alias("bands")).checkpoint()

    def load(ids: DataFrame) -> DataFrame:
        found = texts.join(ids, "id", "left_semi")
        return found.mapInArrow(partial(_sets, size=words), "id bigint, elements array<bigint>, bits binary").dropDuplicates(["id"])

    agree = 0.25 + 0.75 * percent / 100  # chance that two minima's bits are equal at the threshold
    spread = (agree * (1 - agree) / MINIMA) ** 0.5 / 0.75
    joined = similar_components(cases.select(F.col("case").alias("id"), "bands"), load, percent, percent / 100 - 4 * spread)
    component = F.coalesce("component", "case", "id")
    return (
        sketches.join(cases.drop("bands"), "same", "left")
        .withColumn("case", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("case")))
        .join(joined.withColumnRenamed("id", "case"), "case", "left")
        .select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 percent alike."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
