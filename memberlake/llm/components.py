"""Connected components, and groups of similar sets found through shared hash bands."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Sets compared with each other in one task; larger groups are dealt out in pairs of blocks.
BLOCK_SETS = 512


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id that each linked id can reach, as (``id``, ``component``).

    Every round takes the lowest label among the neighbours and then the label of that label, so
    the number of rounds grows with the logarithm of the longest chain.  Ids without links, and
    links from an id to itself, give no rows.
    """
    pairs = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id <> other")
    edges = pairs.union(pairs.select("other", "id")).distinct().checkpoint()
    labels = edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")).checkpoint()
    while True:
        known = labels.select(F.col("id").alias("other"), F.col("component").alias("_near"))
        near = edges.join(known, "other").groupBy("id").agg(F.min("_near").alias("_near"))
        lower = labels.join(near, "id").select("id", F.least("component", "_near").alias("_low"), F.col("component").alias("_old"))
        jump = labels.select(F.col("id").alias("_low"), F.col("component").alias("_next"))
        new = lower.join(jump, "_low").select("id", F.least("_low", "_next").alias("component"), "_old").checkpoint()
        labels = new.drop("_old")
        if new.where("component <> _old").isEmpty():
            return labels


def band_groups(bands: DataFrame, few_copies: bool = False) -> DataFrame:
    """(``first``, ``id``) of all ids in a band with several ids, where ``first`` is the smallest of these.

    Of further columns in ``bands``, each pair keeps the smallest value.  ``few_copies`` says that no
    band is in very many rows.  Each band is then shuffled once and its smallest id found in place,
    instead of being joined to the bands again.
    """
    carried = [x for x in bands.columns if x not in ("id", "bands")]
    entries = bands.select("id", *carried, F.explode("bands").alias("band"))
    if few_copies:
        in_band = Window.partitionBy("band")
        stars = entries.withColumns({"first": F.min("id").over(in_band), "last": F.max("id").over(in_band)}).where("first <> last")
    else:
        first = entries.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
        stars = entries.join(first, "band")
    if carried:
        return stars.groupBy("first", "id").agg(*(F.min(x).alias(x) for x in carried)).checkpoint()
    return stars.select("first", "id").distinct().checkpoint()


def similar_components(
    bands: DataFrame, load: Callable[[DataFrame], DataFrame], percent: int, floor: float = 0.0, few_copies: bool = False
) -> DataFrame:
    """Components of sets whose Jaccard similarity is at least ``percent`` / 100.

    ``bands`` has an ``id`` (long) and its hash ``bands`` (array of long) for each distinct set.
    All sets of a band go to the group of its smallest id, and only sets of one group are compared:
    any two sets with a common band meet, and groups don't grow by chains of weak matches.
    ``load`` takes a table of ids, with any further columns of ``bands``, and gives their distinct ``elements`` sorted as unsigned numbers
    (array of long) and ``bits`` (a packed signature, or NULL).  Pairs whose signatures estimate a
    similarity under ``floor`` are passed over; all others are decided on the full sets.

    Comparing happens in blocks of about ``BLOCK_SETS`` sets, and a block reports only links that
    join parts not yet joined in it, so the output stays below its input.  Returns (``id``,
    ``component``) with the smallest id of each component, for ids with a link.
    """
    groups = band_groups(bands, few_copies)
    sizes = groups.groupBy("first").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A set meets every block of its group; small groups share a task.
    cells = (
        groups.join(sizes, "first")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "first", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "blocks")
    )
    tasks = int(bands.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    shared = F.when(F.col("blocks") > 1, F.xxhash64("first", "low", "high")).otherwise(F.pmod(F.xxhash64("first"), F.lit(tasks)))
    sets = load(groups.drop("first").dropDuplicates(["id"]))
    dealt = cells.join(sets, "id").select(shared.alias("cell"), "first", "low", "high", "own", "id", "elements", "bits")

    def compare(cell: pa.Table) -> pa.Table:
        table = cell.combine_chunks()
        order = np.lexsort([table.column(x).to_numpy() for x in ("id", "high", "low", "first")])
        keys = np.stack([table.column(x).to_numpy()[order] for x in ("first", "low", "high")])
        edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(order)]
        column = table.column("elements").combine_chunks() if isinstance(table.column("elements"), pa.ChunkedArray) else table.column("elements")
        values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        ids, owners, bits = table.column("id").to_numpy(), table.column("own").to_numpy(), table.column("bits").to_pylist()
        found = []
        for start, end in zip(edges, edges[1:]):
            rows = order[start:end]
            found += _links(ids[rows], owners[rows], [values[offsets[i] : offsets[i + 1]] for i in rows], [bits[i] for i in rows], percent, floor)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return connected_components(dealt.groupBy("cell").applyInArrow(compare, "a bigint, b bigint"))


def _links(ids: np.ndarray, owners: np.ndarray, sets: list[np.ndarray], bits: list[bytes | None], percent: int, floor: float) -> Iterator[tuple[int, int]]:
    """Links between the sets of two blocks (or within one) that join separate parts."""
    n = len(ids)
    part = np.arange(n)
    sizes = np.array([len(x) for x in sets])
    signed = all(x is not None for x in bits)
    packed = np.stack([np.frombuffer(x, np.uint64) for x in bits]) if signed else None
    across = len(set(owners.tolist())) > 1
    found = []
    for i in range(n - 1):
        if not sizes[i]:
            continue
        rest = slice(i + 1, n)
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        likely = (part[rest] != part[i]) & (100 * small >= percent * large) & (small > 0)
        if across:
            likely &= owners[rest] != owners[i]
        if signed and likely.any():
            at = np.flatnonzero(likely)
            likely[at[estimate(packed[i], packed[i + 1 + at]) < floor]] = False
        for j in (np.flatnonzero(likely) + i + 1).tolist():
            if part[i] == part[j]:
                continue
            few, many = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
            at = np.searchsorted(many, few)
            at[at == len(many)] = 0
            both = int((many[at] == few).sum())
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                found.append((int(ids[i]), int(ids[j])))
                part[part == part[j]] = part[i]
    return found


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of packed 2-bit MinHash signatures, corrected for minima that agree by chance.

    The first half of a signature holds the lowest bits of all minima, the second half the next.
    """
    half = len(one) // 2
    differ = (one[:half] ^ others[:, :half]) | (one[half:] ^ others[:, half:])
    same = 1 - np.bitwise_count(differ).sum(1) / (64 * half)
    return (same - 0.25) / 0.75
