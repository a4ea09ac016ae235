"""Quality rules: exact text statistics and a calibrated classifier on hashed n-grams.

A text fails the base rules when it is nearly empty or mostly repeats itself.  The others are
judged by logistic regression on hashed word and character n-grams, trained on labelled documents
and calibrated on labelled documents it was not trained on, so that its output is a probability
and one fixed threshold works for every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from memberlake.llm.storage import stored
from memberlake.llm.textblocks import SMALL_BLOCK, Block, blocks, find_words, hash_spans, mix, row_slices, rows_of, shingles

#: Hash buckets for word n-grams and again as many for character n-grams.
BUCKETS = 1 << 14

#: Labelled documents used for training and calibration, at most.
LABELLED = 6_000

#: Tasks among which the labelled documents are dealt, so that no task holds the vectors of all.
LABELLED_PARTS = 24

#: Documents are kept from this probability of good quality on.
KEEP = 0.5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Model(NamedTuple):
    """Weights by hash bucket, and intercept and slope after calibration."""

    weights: np.ndarray
    intercept: float
    slope: float


def _features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets and rows of all word n-grams (1 and 2 words), and of character n-grams (4 bytes)."""
    words = find_words(block)
    hashes = hash_spans(block.data, words.starts, words.ends)
    pairs, pair_rows = shingles(hashes, words.rows, 2)
    word_rows = np.concatenate((words.rows, pair_rows))
    word_buckets = np.concatenate((hashes, pairs)) & np.uint64(BUCKETS - 1)
    data = block.data.astype(np.uint32)
    if len(data) < 4:
        return word_buckets.astype(np.int64), word_rows, np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))
    inside = np.flatnonzero(np.arange(len(grams)) + 4 <= ends[: len(grams)])
    return word_buckets.astype(np.int64), word_rows, grams[inside].astype(np.int64) + BUCKETS, rows_of(block, inside)


def _sparse(block: Block) -> Iterator[tuple[list[int], list[float]]]:
    """For each row the share of its n-grams in each bucket, for training."""
    n = block.last - block.first
    parts = []
    words, word_rows, grams, gram_rows = _features(block)
    for buckets, rows in ((words, word_rows), (grams, gram_rows)):
        keys, counts = np.unique(rows * (2 * BUCKETS) + buckets, return_counts=True)
        own = keys // (2 * BUCKETS)
        parts.append((own, keys % (2 * BUCKETS), counts / np.bincount(rows, minlength=n)[own]))
    rows, buckets, shares = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((buckets, rows))
    at = row_slices(rows[order], n)
    for a, b in zip(at, at[1:]):
        yield buckets[order[a:b]].tolist(), shares[order[a:b]].tolist()


def feature_vectors(texts: DataFrame) -> DataFrame:
    """``quality``, ``part`` and the ``features`` of each text as a sparse vector.

    The vectors are stored in their own layout and read as such, so that training needs no Python
    process beside the one that splits the texts.  They take many times the room of the texts, which
    are therefore dealt among several tasks first.
    """
    schema, layout = (StructType().add("quality", DoubleType()).add("part", IntegerType()).add("features", x) for x in (VectorUDT(), VectorUDT.sqlType()))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), SMALL_BLOCK):
                n = block.last - block.first
                indices, values = zip(*_sparse(block))
                parts = [pa.array([0] * n, pa.int8()), pa.array([2 * BUCKETS] * n, pa.int32()), pa.array(indices, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))]
                kept = [batch.column(x).slice(block.first, n) for x in ("quality", "part")]
                yield pa.RecordBatch.from_arrays([*kept, pa.StructArray.from_arrays(parts, ["type", "size", "indices", "values"])], ["quality", "part", "features"])

    dealt = texts.select("text", "quality", "part").repartition(LABELLED_PARTS)
    return stored(dealt.mapInArrow(vectors, layout), "features", schema)


def train(labelled: DataFrame, sample: int = LABELLED) -> Model | None:
    """Fits on ``labelled`` (doc_id, text, quality 0 or 1), or gives None without both labels.

    At most ``sample`` rows are used, those with the lowest hashes of their id; four fifths train
    the model and the rest calibrate it.
    """
    chosen = (
        labelled.where(F.col("quality").isin(0, 1) & F.col("text").isNotNull())
        .select("text", F.col("quality").cast("double"), F.xxhash64("doc_id").alias("_hash"))
        .orderBy("_hash", "quality", "text")
        .limit(sample)
        .select("text", "quality", F.pmod("_hash", F.lit(5)).cast("int").alias("part"))
    )
    rows = feature_vectors(chosen)
    seen = {(r["quality"], r["part"] > 0) for r in rows.select("quality", "part").distinct().collect()}
    if len({q for q, fit in seen if fit}) < 2:
        return None
    fitted = LogisticRegression(labelCol="quality", maxIter=40, regParam=0.01).fit(rows.where("part > 0"))
    weights, intercept = fitted.coefficients.toArray(), float(fitted.intercept)
    if len({q for q, fit in seen if not fit}) < 2:
        return Model(weights, intercept, 1.0)
    margins = VectorSlicer(inputCol="rawPrediction", outputCol="margin", indices=[1])
    held = margins.transform(fitted.transform(rows.where("part = 0"))).select("quality", "margin")
    scale = LogisticRegression(labelCol="quality", featuresCol="margin", regParam=0.001).fit(held)
    slope = float(scale.coefficients[0])
    return Model(weights * slope, intercept * slope + float(scale.intercept), slope)


def _base(block: Block) -> dict[str, np.ndarray]:
    """The exact statistics of each row of a block."""
    n = block.last - block.first
    words = find_words(block)
    hashes = hash_spans(block.data, words.starts, words.ends)
    n_words = np.bincount(words.rows, minlength=n)

    def per_row(mark: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mark)))[block.offsets])

    # Code points of words: bytes that start one, without the white space.
    points = (block.data & 0xC0) != 0x80
    spaces = (block.data == 0x20) | ((block.data >= 0x09) & (block.data <= 0x0D))

    # Words inside windows of five words that occur twice or more in their row.
    repeated = np.zeros(len(hashes) + 5, np.int64)
    if len(hashes) >= 5:
        at = np.flatnonzero(words.rows[:-4] == words.rows[4:])
        window = mix(hashes[at] ^ mix(words.rows[at].astype(np.uint64) + np.uint64(1)))
        for step in range(1, 5):
            window = mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[at + step])
        order = np.argsort(window, kind="stable")
        same = window[order][1:] == window[order][:-1]
        found = np.zeros(len(at), bool)
        found[1:] |= same
        found[:-1] |= same
        twice = at[order[found]]
        np.add.at(repeated, twice, 1)
        np.add.at(repeated, twice + 5, -1)
    covered = np.cumsum(repeated)[: len(hashes)] > 0

    # Lines with a word that equal an earlier line of their row.
    breaks = np.zeros(len(block.data) + 1, bool)
    breaks[np.flatnonzero(block.data == 0x0A) + 1] = True
    breaks[block.offsets] = True
    starts = np.flatnonzero(breaks[:-1])
    ends = np.append(starts[1:], len(block.data))
    ends -= (block.data[np.maximum(ends - 1, 0)] == 0x0A) if len(starts) else 0
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = rows_of(block, starts)
    lines = hash_spans(block.data, starts, ends)
    order = np.lexsort((lines, rows))
    again = (lines[order][1:] == lines[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return {
        "n_words": n_words,
        "word_chars": per_row(points & ~spaces),
        "n_symbols": per_row(_SYMBOL[block.data]),
        "n_dup_lines": np.bincount(rows[order][1:][again], minlength=n),
        "n_repeat_words": np.bincount(words.rows[covered], minlength=n),
    }


def assess(texts: DataFrame, model: Model | None, carry: list[str], text: str = "text", keep: float = KEEP) -> DataFrame:
    """Statistics, rule verdict and probability of good quality for every text.

    Returns the columns named in ``carry``, then ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``quality`` (the
    probability); carried columns of the same names are replaced.  NULL and empty texts have no
    words and fail.  Without a model the base rules alone decide.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    carry = [x for x in carry if x not in {*counts, "base_failed", "kept", "quality"}]
    others = [x for x in carry if x != text]  # a carried text is sent to Python once, not twice
    places = [others.index(x) + 1 if x != text else 0 for x in carry]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0), SMALL_BLOCK):
                n = block.last - block.first
                base = _base(block)
                chance = np.ones(n)
                if model is not None:
                    margin = np.full(n, model.intercept)
                    words, word_rows, grams, gram_rows = _features(block)
                    for buckets, rows in ((words, word_rows), (grams, gram_rows)):
                        margin += np.bincount(rows, model.weights[buckets], n) / np.maximum(np.bincount(rows, minlength=n), 1)
                    chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                failed = (base["n_words"] < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * base["n_words"])
                found = [*(base[x].astype(np.int64) for x in counts), failed, ~failed & (chance >= keep), chance]
                kept = [batch.column(i).slice(block.first, n) for i in places]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found)], [*carry, *counts, "base_failed", "kept", "quality"])

    added = StructType.fromDDL(", ".join(f"{x} bigint" for x in counts) + ", base_failed boolean, kept boolean, quality double")
    schema = StructType([*(texts.schema[x] for x in carry), *added.fields])
    return texts.select(F.col(text).alias("_text"), *others).mapInArrow(score, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, sample: int = LABELLED) -> DataFrame:
    """Texts with their quality label, of ``sample`` documents at most: those with the lowest hashes of their id.

    A document labelled both good and bad is left out.  The documents are chosen by id alone, so that
    only their texts leave the table.
    """
    agreed = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("_most"))
    known = docs.select("doc_id").join(agreed.where("quality = _most"), "doc_id").select("doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(stored(chosen, "labelled"), "doc_id")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document, judged by a model of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return assess(docs, train(labelled_documents(docs, labels)), carry=["doc_id"])
