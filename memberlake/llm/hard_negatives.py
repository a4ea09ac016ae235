"""Hard negatives for training embeddings: rows of another label that score nearly like a true match.

The search is a threshold join.  Rows are dealt into blocks, and every block gets an index from which
a row's first dimensions are left out as long as their norm alone cannot lift it to the threshold.
Anchors stream past each block: scores are summed over the indexed dimensions, pairs that the norms of
the rest cannot lift to the threshold are dropped, and only the others are scored in full.  The
threshold starts high and falls until an anchor has found what it looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256

#: Positives for each anchor, and negatives for each of those.
POSITIVES, NEGATIVES = 5, 3

#: A negative scores at least and at most so many hundredths of the positive.
LOWEST, HIGHEST = 50, 95

MAX_BLOCK_ROWS = 500_000  # rows of an index, at most
_STEP = 8  # dimensions are left out of the index in runs of this length
_ANCHORS = 256  # anchors scored at once
_STARTS = (0.8, 0.6, 0.4, 0.2)  # thresholds for positives, as shares of the highest possible score

Found = tuple[np.ndarray, np.ndarray, np.ndarray]  # anchors, rows and scores


class Index:
    """The rows of one block, ready for searches above a threshold."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = _norms(vectors)

    def search(self, anchors: np.ndarray, labels: np.ndarray, least: np.ndarray, same: bool) -> Found:
        """All pairs of an anchor and a row with equal (or else different) labels that score ``least`` or more."""
        norms = _norms(anchors)
        if (least > 0).all():
            reach = (norms / least[:, None]).max(0)
            skipped = (self.norms * reach < 1 - 1e-9).sum(1) - 1
        else:
            skipped = np.zeros(len(self.ids), np.int64)
        found = []
        for steps in np.unique(skipped[skipped < self.norms.shape[1] - 1]):
            rows, cut = np.flatnonzero(skipped == steps), steps * _STEP
            partial = anchors[:, cut:] @ self.vectors[rows, cut:].T
            likely = partial + norms[:, steps, None] * self.norms[rows, steps] >= least[:, None] - 0.5
            likely &= (self.labels[rows] == labels[:, None]) == same
            a, r = np.nonzero(likely)
            scores = partial[a, r] + np.einsum("ij,ij->i", anchors[a, :cut], self.vectors[rows[r], :cut])
            kept = scores >= least[a]
            found.append((a[kept], rows[r[kept]], scores[kept]))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(np.concatenate(part) for part in zip(*found))


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Norms of the first 0, 8, 16, ... dimensions, up to all of them."""
    squares = np.add.reduceat(vectors**2, np.arange(0, vectors.shape[1], _STEP), axis=1)
    return np.sqrt(np.concatenate((np.zeros((len(vectors), 1)), np.cumsum(squares, 1)), 1))


def _best(index: Index, found: Found, most: int) -> Found:
    """The ``most`` highest scores of each anchor, smaller ids first among equals."""
    a, r, s = found
    order = np.lexsort((index.ids[r], -s, a))
    a, r, s = a[order], r[order], s[order]
    first = np.searchsorted(a, a, "left")
    kept = np.arange(len(a)) - first < most
    return a[kept], r[kept], s[kept]


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing dimensions are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, 1, *sizes.tolist())))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _positives(index: Index, batch: pa.RecordBatch, anchors: np.ndarray) -> Iterator[dict]:
    """The best rows of each anchor's own label."""
    ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    highest = _norms(anchors)[:, -1] * index.norms[:, -1].max()
    left = np.arange(len(ids))
    for share in (*_STARTS, None):
        least = np.full(len(left), -np.inf) if share is None else np.maximum(highest[left] * share, 1)
        a, r, s = index.search(anchors[left], labels[left], least, True)
        other = index.ids[r] != ids[left[a]]
        a, r, s = a[other], r[other], s[other]
        full = (np.bincount(a, minlength=len(left)) >= POSITIVES) | (share is None)
        a, r, s = _best(index, (a[full[a]], r[full[a]], s[full[a]]), POSITIVES)
        yield {"anchor_id": ids[left[a]], "positive_id": index.ids[r], "positive_score": s.astype(np.int64)}
        left = left[~full]
        if not len(left):
            return


def _negatives(index: Index, batch: pa.RecordBatch, anchors: np.ndarray) -> Iterator[dict]:
    """For each anchor and positive, the best rows of other labels within the positive's window."""
    ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
    sizes = np.diff(batch.column("positives").offsets.to_numpy())
    pairs = batch.column("positives").flatten()
    known = np.arange(sizes.max()) < sizes[:, None]
    positive, score = (np.zeros(known.shape, np.int64) for _ in range(2))
    positive[known], score[known] = pairs.field("positive_id").to_numpy(), pairs.field("positive_score").to_numpy()
    low, high = -(-LOWEST * score // 100), HIGHEST * score // 100
    open_ = known & (low <= high)
    floor = np.where(open_, low, np.iinfo(np.int64).max).min(1)
    top = np.where(open_, high, np.iinfo(np.int64).max).min(1)
    left = np.flatnonzero(open_.any(1))
    for share in (0.75, 0.5, 0.25, 0):
        if not len(left):
            return
        least = np.ceil(floor[left] + (top[left] - floor[left]) * share)
        a, r, s = index.search(anchors[left], labels[left], least, False)
        windows, full = [], np.ones(len(left), bool)
        for j in range(known.shape[1]):
            inside = (s >= low[left[a], j]) & (s <= high[left[a], j]) & open_[left[a], j]
            windows.append(inside)
            full &= (np.bincount(a[inside], minlength=len(left)) >= NEGATIVES) | (least <= low[left, j]) | ~open_[left, j]
        for j, inside in enumerate(windows):
            inside &= full[a]
            own, r_, s_ = _best(index, (a[inside], r[inside], s[inside]), NEGATIVES)
            yield {
                "anchor_id": ids[left[own]],
                "positive_id": positive[left[own], j],
                "positive_score": score[left[own], j],
                "negative_id": index.ids[r_],
                "negative_score": s_.astype(np.int64),
            }
        left = left[~full]


def _join(rows: DataFrame, anchors: DataFrame, blocks: int, find: Callable, columns: list[str]) -> DataFrame:
    """Streams all anchors past each block of rows; a task holds one block at a time."""
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "anchor": F.lit(False)})
    copies = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))), "anchor": F.lit(True)})
    together = dealt.unionByName(copies, allowMissingColumns=True).repartition(blocks, "block")
    schema = pa.schema([(name, pa.int64()) for name in columns])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, index = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("anchor").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                piece, block, anchor = batch.slice(start, end - start), keys[start] // 2, keys[start] % 2
                if block != current:
                    current, parts, index = block, [], None
                if not anchor:
                    parts.append(piece)
                    continue
                if index is None and parts:
                    index, parts = _index(parts), []
                for at in range(0, piece.num_rows if index else 0, _ANCHORS):
                    some = piece.slice(at, _ANCHORS)
                    vectors = _matrix(some.column("vector"), index.vectors.shape[1])
                    if vectors.shape[1] > index.vectors.shape[1]:  # what the rows lack counts as 0
                        vectors = vectors[:, : index.vectors.shape[1]]
                    for found in find(index, some, vectors):
                        yield pa.RecordBatch.from_pydict(found, schema)

    order = ["block", "anchor", "vec_id", "label", "vector"]
    return together.sortWithinPartitions(*order).mapInArrow(search, ", ".join(f"{name} bigint" for name in columns))


def _index(parts: list[pa.RecordBatch]) -> Index:
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, first = np.unique(table.column("vec_id").to_numpy(), return_index=True)
    column = table.column("vector").combine_chunks()
    return Index(ids, table.column("label").to_numpy()[first], _matrix(column)[first])


def _first(table: DataFrame, keys: list[str], score: str, tie: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), tie)
    return table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Mines hard negatives from ``vectors`` (vec_id, label, embedding) for the rows where ``is_anchor``.

    Components are scaled and rounded down; a score is the inner product of two such vectors, exact
    while it stays below 2**53.  An anchor's positives are the five best other rows with its label.
    For each of them the result holds the three best rows with other labels that score 50 to 95
    hundredths of the positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Equal scores are ordered by vec_id, and fewer rows are
    returned where there are no more.

    Rows without vec_id or label, without a vector, or with a NULL or non-finite component take no
    part.  Of rows with the same vec_id the one with the smallest label and vector counts.  Where
    vectors differ in length, missing components are 0.  Other columns are ignored.

    The rows of a block grow with the root of all rows, up to a bound; with them the copies of anchors
    that are sent to all blocks stay few beside the rows themselves.
    """
    whole = lambda x: F.floor(x.cast("double") * SCALE)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where("vec_id is not null and label is not null and embedding is not null").where(
        F.coalesce(F.forall("embedding", finite), F.lit(False))
    )
    vector = F.transform("embedding", whole).alias("vector")
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), vector]
    rows = usable.select(*columns)
    chosen = usable.where(is_anchor).select(*columns).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = chosen.select("vec_id", "row.*")

    n = usable.count()
    blocks = max(1, int(np.ceil(max(n**0.5 / 16, n / MAX_BLOCK_ROWS))))
    near = _join(rows, anchors, blocks, _positives, ["anchor_id", "positive_id", "positive_score"])
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    positives = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = anchors.join(positives, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    far = _join(rows, known, blocks, _negatives, names)
    result = _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return result.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
