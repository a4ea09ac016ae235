"""Scoring documents by how well a language model predicts them.

The model is prediction by partial matching over bytes: the longest known context predicts the
next byte, and a byte that never followed it is looked up under the next shorter context, without
the bytes already ruled out there.  The trie holds every byte sequence of the training documents,
however rare, as a table of counts spread over the cluster.  Frequent sequences are scored where the
texts are, all others by a join.  Beside it stands the usual baseline, one probability for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberlake.llm.storage import stored
from memberlake.llm.textblocks import LOWER, SPACE, Block, blocks, find_words, hash_spans, row_slices

#: Bytes of context.
ORDER = 6

#: Contexts of up to so many bytes are known to all tasks; longer ones are dealt out.
TOP = 2

#: Byte sequences that make up this share of the training text are scored on the spot, the others by a join.
FREQUENT = 2.0**-25

#: About so many sequences are dealt out together.
GROUP_ITEMS = 1 << 19

#: Words that make up this share of all words are counted on the spot, the others by a join.
COMMON = 2.0**-22

#: Taken off every count and given to bytes not seen in the context.
DISCOUNT = 0.6

#: Ends a text; copies of it stand before the text as its first context.
END = 0x0A

#: Counts that a task holds before it sums them up, and those it hands on at once.
PENDING_ITEMS = 4 << 20
BATCH_ITEMS = 1 << 16

#: The table of frequent full sequences has 2 to this power places.
PLACES = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Level(NamedTuple):
    """Contexts of one length: their next bytes with counts, and sums for the escape."""

    keys: np.ndarray  # the next byte, then the context from its latest byte on
    counts: np.ndarray
    contexts: np.ndarray
    seen: np.ndarray  # each context's known next bytes, and the sum of their counts
    mass: np.ndarray
    below: np.ndarray  # the sum of the same bytes' counts under the next shorter context


def symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the normalised texts, each with the ``ORDER`` before it, and where rows start.

    A text is normalised to its lower-cased words with single spaces between, then ``END``.  Each
    number holds the byte itself first (highest), then the bytes before it from the latest on, so
    that numbers cut off at any length sort alike.
    """
    n = block.last - block.first
    data = np.full(len(block.data) + n, 0x20, np.uint8)
    offsets = block.offsets.tolist()
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        data[start + i : end + i] = block.data[start:end]
    gap = SPACE[data]
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    edges = block.offsets + np.arange(n + 1)
    kept = np.concatenate(([0], np.cumsum(keep)))
    keep[edges[1:][kept[edges[1:]] == kept[edges[:-1]]] - 1] = True  # a text without words is one END
    data = np.where(gap, np.uint8(0x20), LOWER[data])[keep]
    rows = np.concatenate(([0], np.cumsum(keep)))[edges]
    data[rows[1:] - 1] = END
    wide = data.astype(np.uint64)
    grams = wide << np.uint64(8 * ORDER)
    for back in range(1, ORDER + 1):
        grams[back:] |= wide[:-back] << np.uint64(8 * (ORDER - back))
    for known in range(ORDER):  # before a text stands only END
        at = rows[:-1] + known
        at = at[at < rows[1:]]
        rest = 8 * (ORDER - known)
        grams[at] = grams[at] >> np.uint64(rest) << np.uint64(rest) | np.uint64(int.from_bytes(bytes([END]) * (ORDER - known), "big"))
    return grams, rows


def _count(batches: Iterator[pa.RecordBatch], of) -> Iterator[pa.RecordBatch]:
    """Counts equal items; those of a task are summed up before they leave it, as far as they fit."""
    pending: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        items, counts = (np.concatenate(x) for x in zip(*pending))
        order = np.argsort(items)
        items = items[order]
        first = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1])))
        return items[first], np.add.reduceat(counts[order], first)

    def out(items: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(items), BATCH_ITEMS):
            part = slice(start, start + BATCH_ITEMS)
            yield pa.RecordBatch.from_arrays([pa.array(items[part].view(np.int64)), pa.array(counts[part])], ["item", "n"])

    for batch in batches:
        for block in blocks(batch.column(0)):
            values = of(block)
            if len(values):
                pending.append(np.unique(values, return_counts=True))
            if sum(len(x) for x, _ in pending) > PENDING_ITEMS:
                pending = [merged()]
                if len(pending[0][0]) > PENDING_ITEMS // 2:
                    yield from out(*pending.pop())
    if pending:
        yield from out(*merged())


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    low = block._replace(data=LOWER[block.data])
    words = find_words(low)
    return hash_spans(low.data, words.starts, words.ends), words.rows


def sequences(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each byte follows each ``ORDER`` bytes (``item``, ``n``), over every position of every text."""
    items = texts.select(text).mapInArrow(lambda x: _count(x, lambda b: symbols(b)[0]), "item bigint, n bigint")
    return items.groupBy("item").agg(F.sum("n").alias("n"))


def learn(texts: DataFrame, text: str = "text", counted: DataFrame | None = None) -> list[Level]:
    """The top of the trie of all ``texts``: contexts of no bytes to ``TOP`` bytes.

    ``counted`` are the ``sequences`` of the texts, if they are at hand.  ``extend`` adds the longer
    contexts.  Without texts all levels are empty.
    """
    counted = sequences(texts, text) if counted is None else counted
    short = counted.groupBy(F.shiftright("item", 8 * (ORDER - TOP)).alias("item")).agg(F.sum("n").alias("n")).toArrow()
    return extend([], short.column("item").to_numpy().view(np.uint64), short.column("n").to_numpy(), TOP)


def extend(levels: list[Level], items: np.ndarray, counts: np.ndarray, depth: int) -> list[Level]:
    """``levels`` followed by those of longer contexts, up to ``depth`` bytes.

    ``items`` are sequences of ``depth`` + 1 bytes: for each context of the first new level, all of them or none.
    """
    levels = list(levels)
    for length in range(len(levels), depth + 1):
        keys, own = np.unique(items >> np.uint64(8 * (depth - length)), return_inverse=True)
        levels.append(_level(keys, np.bincount(own, counts), levels))
    return levels


def _level(keys: np.ndarray, counts: np.ndarray, shorter: list[Level]) -> Level:
    contexts, own = np.unique(keys & np.uint64((1 << 8 * len(shorter)) - 1), return_inverse=True)
    below = np.zeros(len(contexts))
    if shorter:
        below = np.bincount(own, shorter[-1].counts[np.searchsorted(shorter[-1].keys, keys >> np.uint64(8))])
    return Level(keys, counts, contexts, np.bincount(own), np.bincount(own, counts), below)


class Frequent(NamedTuple):
    """Frequent sequences with their log10 probability, sorted, and most of them in a hash table too."""

    keys: np.ndarray
    values: np.ndarray
    table_keys: np.ndarray
    table_values: np.ndarray


def frequent_sequences(counted: DataFrame, least: float) -> Frequent:
    """Those of the ``sequences`` that occur ``least`` times; the more frequent one wins a place in the table."""
    context = F.col("item").bitwiseAND(F.lit((1 << 8 * ORDER) - 1))
    chance = (F.col("n") - DISCOUNT) / F.sum("n").over(Window.partitionBy(context))
    found = counted.select("item", "n", F.log10(chance).alias("value")).where(F.col("n") >= least).toArrow()
    keys, counts, values = found.column("item").to_numpy().view(np.uint64), found.column("n").to_numpy(), found.column("value").to_numpy()
    table_keys, table_values = np.full(1 << PLACES, ~np.uint64(0)), np.zeros(1 << PLACES)
    order = np.argsort(counts, kind="stable")
    place = (keys[order] * _SPREAD) >> np.uint64(64 - PLACES)
    table_keys[place], table_values[place] = keys[order], values[order]
    order = np.argsort(keys)
    return Frequent(keys[order], values[order], table_keys, table_values)


def look_up(grams: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """The log10 probability of each position, 0 where its sequence isn't frequent, and these positions."""
    place = (grams * _SPREAD) >> np.uint64(64 - PLACES)
    out = frequent.table_values[place]
    other = np.flatnonzero(frequent.table_keys[place] != grams)
    out[other] = 0.0
    if not len(frequent.keys):
        return out, other
    other = other[np.argsort(grams[other])]  # neighbours are looked up together
    at = np.minimum(np.searchsorted(frequent.keys, grams[other]), len(frequent.keys) - 1)
    hit = frequent.keys[at] == grams[other]
    out[other[hit]] = frequent.values[at[hit]]
    return out, np.sort(other[~hit])


def log_probabilities(wanted: DataFrame, counted: DataFrame, levels: list[Level], groups: int) -> DataFrame:
    """The log10 probability (``value``) of each ``item`` in ``wanted``, known or not.

    Sequences are dealt out by the latest bytes of their context, so that each group has all longer
    contexts that its items may need; the shorter ones are in ``levels``.
    """
    shared = wanted.sparkSession.sparkContext.broadcast(levels)
    latest = F.shiftright("item", 8 * (ORDER - TOP - 1)).bitwiseAND(F.lit((1 << 8 * (TOP + 1)) - 1))
    both = counted.select("item", "n").union(wanted.select("item", F.lit(0).cast("bigint")))

    def values(group: pa.Table) -> pa.Table:
        items, counts = group.column("item").to_numpy().view(np.uint64), group.column("n").to_numpy()
        known = counts > 0
        asked = items[~known]
        value = code_length(asked, extend(shared.value, items[known], counts[known], ORDER))
        return pa.table({"item": pa.array(asked.view(np.int64)), "value": pa.array(value)})

    return both.withColumn("cell", F.pmod(F.xxhash64(latest), F.lit(groups))).groupBy("cell").applyInArrow(values, "item bigint, value double")


def code_length(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The log10 probability of each position's last byte after the bytes before it."""
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    ruled_out, n_out = np.zeros(len(grams)), np.zeros(len(grams))
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        if not len(level.keys) or not len(left):
            continue
        gram = grams[left] >> np.uint64(8 * (ORDER - depth))
        at = np.minimum(np.searchsorted(level.keys, gram), len(level.keys) - 1)
        hit = level.keys[at] == gram
        context = gram & np.uint64((1 << 8 * depth) - 1)
        here = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        known = level.contexts[here] == context
        room = np.where(known, level.mass[here] - ruled_out, 1.0)
        out[left[hit]] += np.log10((level.counts[at[hit]] - DISCOUNT) / room[hit])
        missed = ~hit
        gone = missed & known
        escape = DISCOUNT * (level.seen[here[gone]] - n_out[gone])
        with np.errstate(divide="ignore", invalid="ignore"):
            chance = np.where(room[gone] > 0, escape / room[gone], 1.0)
        out[left[gone]] += np.log10(np.clip(chance, 1e-9, 1.0))
        ruled_out, n_out = np.where(known, level.below[here], ruled_out)[missed], np.where(known, level.seen[here], n_out)[missed]
        left = left[missed]
    out[left] -= np.log10(256)
    return out


def score(texts: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores ``texts`` by what ``training`` (a column of the same name) teaches.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (those in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability with one smoothed probability for each
    word) and ``score`` (log10 probability under the trie).  NULL texts count as empty: one end.
    """
    counts = (
        training.select(text)
        .mapInArrow(lambda x: _count(x, lambda b: _words(b)[0]), "item bigint, n bigint")
        .groupBy("item")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    ends = training.count()
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("items")).first()
    tokens = sums["n"] + ends
    room = tokens + 0.5 * (sums["items"] + 2)
    common = counts.where(F.col("n") >= tokens * COMMON).toArrow()
    order = np.argsort(common.column("item").to_numpy().view(np.uint64))
    words = common.column("item").to_numpy().view(np.uint64)[order], common.column("n").to_numpy()[order]
    counted = stored(sequences(training, text), "sequences")
    levels = learn(training, text, counted)
    frequent = frequent_sequences(counted, levels[0].mass.sum() * FREQUENT)
    shared = texts.sparkSession.sparkContext.broadcast((frequent, words))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_values, (frequent, times) = shared.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = block.last - block.first
                hashes, rows = _words(block)
                n_tokens = np.bincount(rows, minlength=n) + 1
                hit, weight = np.zeros(len(hashes), bool), np.zeros(len(hashes))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    hit = frequent[at] == hashes
                    weight = np.where(hit, np.log10(times[at] + 0.5), 0.0)
                rare = hashes[~hit].view(np.int64)
                edges = row_slices(rows[~hit], n)
                grams, starts = symbols(block)
                values, others = look_up(grams, sequence_values)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, n),
                        pa.array(n_tokens),
                        pa.array(np.bincount(rows[hit], minlength=n) + (ends > 0)),
                        pa.array(np.bincount(rows, weight, n) + np.log10(ends + 0.5)),
                        pa.array(np.add.reduceat(values, starts[:-1])),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rare)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(others, starts), pa.int32()), pa.array(grams[others].view(np.int64))),
                    ],
                    ["key", "n_tokens", "known", "base", "score", "rare", "others"],
                )

    kind = texts.schema[key].dataType.simpleString()
    scored = texts.select(key, text).mapInArrow(
        scores, f"key {kind}, n_tokens bigint, known bigint, base double, score double, rare array<bigint>, others array<bigint>"
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # Words outside the common ones are looked up in the full counts, and so are the other sequences.
    rare = scored.select("row", F.explode("rare").alias("item")).join(counts, "item", "left")
    rare = rare.select("row", F.col("n").isNotNull().cast("bigint").alias("more"), F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("weight"), F.lit(0.0).alias("value"))
    others = scored.select("row", F.explode("others").alias("item"))
    items = counted.count() + (scored.agg(F.sum(F.size("others"))).first()[0] or 0)
    values = log_probabilities(others.select("item").distinct(), counted, levels, 1 + items // GROUP_ITEMS)
    others = others.join(values, "item").select("row", F.lit(0).cast("bigint").alias("more"), F.lit(0.0).alias("weight"), "value")
    rest = rare.union(others).groupBy("row").agg(*(F.sum(x).alias(x) for x in ("more", "weight", "value")))
    return scored.join(rest, "row", "left").select(
        F.col("key").alias(key),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("weight", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(room))).alias("base_score"),
        (F.col("score") + F.coalesce("value", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
