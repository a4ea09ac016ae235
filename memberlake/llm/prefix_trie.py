"""The trie of shared conversation openings, from sorted conversations.

Conversations that begin alike stand together when sorted by their turns.  What two neighbours have
in common is the number of turns that both begin with, and a prefix belongs to all rows around it
whose neighbours share at least its length.  A sparse table of range minima over these numbers lets
every prefix search its left and its right end by itself.

Sorted rows are handled in blocks.  A prefix that ends within its block is finished there; only the
few that reach into the next block are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from memberlake.llm.storage import stored

#: Conversations handled at once.
BLOCK_ROWS = 1_000

_KEY = 16  # bytes of a turn's hash
_PARTS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "shared bigint, before bigint, ends string, first_end bigint, open boolean, node binary, parent binary"
)
_ARROW = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "shared", "before")]
    + [("ends", pa.string()), ("first_end", pa.int64()), ("open", pa.bool_()), ("node", pa.binary()), ("parent", pa.binary())]
)


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, in order: its turns' hashes in one value, and their lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("chars")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    paths = ordered.select("conv_id", F.unhex(F.array_join("all.key", "")).alias("path"), F.col("all.chars").alias("chars"))
    return (
        paths.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )


def _common(a: bytes, b: bytes) -> int:
    """Turns that two conversations both begin with."""
    n = min(len(a), len(b)) // _KEY
    if a[: n * _KEY] == b[: n * _KEY]:
        return n
    x, y = (np.frombuffer(v, np.uint64, 2 * n).reshape(n, 2) for v in (a, b))
    return int((x != y).any(1).argmax())


def _edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, what its first and last row share with the rows outside (-1: there are none).

    Two rows for each part come to the driver, however many conversations there are.
    """
    ends = ordered.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("part").collect()
    common = [-1, *(_common(bytes(a["high"]), bytes(b["low"])) for a, b in zip(ends, ends[1:])), -1]
    return {row["part"]: (common[i], common[i + 1]) for i, row in enumerate(ends)}


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the minimum of the 2**k values from each place on."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def _extents(common: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that begin with the same ``depths`` turns as ``rows``.

    ``common`` holds what each row shares with the one before it.
    """
    left, right = rows.copy(), rows.copy()
    levels = _range_minima(common)
    for k in range(len(levels) - 1, -1, -1):
        step, lows = 1 << k, levels[k]
        at = left - step + 1
        left = np.where((at > 0) & (lows[np.maximum(at, 0)] >= depths), left - step, left)
    for k in range(len(levels) - 1, -1, -1):
        step, lows = 1 << k, levels[k]
        at = right + 1
        inside = right + step < len(common)
        right = np.where(inside & (lows[np.minimum(at, len(lows) - 1)] >= depths), right + step, right)
    return left, right


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """The hash of each prefix of up to ``depth`` turns."""
    state = hashlib.md5(b"")
    names = [state.digest()]
    for at in range(0, depth * _KEY, _KEY):
        state.update(path[at : at + _KEY])
        names.append(state.digest())
    return names


def _block_nodes(block: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The prefixes of a block of sorted conversations.

    ``before`` and ``after`` are the turns that the first row shares with the row before the block,
    and the last with the row after it.
    """
    ids = block.column("conv_id").to_numpy()
    paths = block.column("path").to_pylist()
    n = len(ids)
    lengths = np.array([len(path) // _KEY for path in paths])
    common = np.array([before, *map(_common, paths, paths[1:]), after])
    inner = common[:n].copy()
    inner[0] = -1

    # Every prefix of every conversation looks for its rows; those with the same rows and length are one node.
    first = np.concatenate(([0], np.cumsum(lengths + 1)))
    rows = np.repeat(np.arange(n), lengths + 1)
    depths = np.arange(first[-1]) - first[rows]
    left, right = _extents(inner, rows, depths)
    _, chosen, node_of = np.unique(left * (depths.max() + 1) + depths, return_index=True, return_inverse=True)
    left, right, depth = left[chosen], right[chosen], depths[chosen]
    count = right - left + 1

    lowest = _range_minima(ids)
    level = np.frexp(count)[1] - 1
    smallest = np.empty(len(count), np.int64)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        smallest[at] = np.minimum(lowest[k][left[at]], lowest[k][right[at] - (1 << k) + 1])

    # Characters in the first turns of a row, and those that it shares with the row before it.
    chars = block.column("chars")
    sums = np.concatenate(([0], np.cumsum(chars.flatten().to_numpy())))
    starts = np.concatenate(([0], np.cumsum(lengths)))
    upto = lambda row, turns: sums[starts[row] + turns] - sums[starts[row]]
    repeated = np.concatenate(([0], np.cumsum(upto(np.arange(n), np.maximum(common[:n], 0)))))
    continued = (left == 0) & (before >= depth)
    leaf = np.concatenate(([0], np.cumsum(common[1:] < lengths)))

    open_ = continued | ((right == n - 1) & (after >= depth))
    parent = np.where(depth > 0, node_of[first[left] + np.maximum(depth - 1, 0)], -1)
    children = np.bincount(parent[(depth > 0) & ~continued], minlength=len(depth))
    heads, tails = _prefix_names(paths[0], before), _prefix_names(paths[-1], after)
    name = [None if not o else heads[d] if c else tails[d] for o, c, d in zip(open_.tolist(), continued.tolist(), depth.tolist())]

    # The conversations that end at a node are its first rows.
    ends = [""] * len(depth)
    first_end = np.full(len(depth), -1)
    own = node_of[first[:-1] + lengths]
    cuts = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1], [True])))
    for a, b in zip(cuts, cuts[1:]):
        ends[own[a]] = ",".join(map(str, ids[a:b].tolist()))
        first_end[own[a]] = ids[a]

    columns = [
        smallest,
        depth,
        pa.array(smallest[parent], mask=depth == 0),
        count,
        children,
        leaf[right + 1] - leaf[left],
        repeated[right + 1] - repeated[left + ~continued],
        upto(left, np.maximum(depth - 1, 0)),
        ends,
        first_end,
        open_,
        name,
        [name[p] if p >= 0 else None for p in parent.tolist()],
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the ids that end at each node, which come in order; only one piece is held at a time."""
    node, state = None, None
    for batch in batches:
        done = []
        for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if name != node:
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = name, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ends.as_py().encode())
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), zip(*done))), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct openings of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first (ties by a hash of role and text); NULL roles and texts
    count as empty, rows without conv_id are left out, rows sent twice are two turns, and other columns
    are ignored.  ``conversations`` names conversations (conv_id) that may have no turns.  Without any
    conversation there are no nodes.

    A node stands for the conversations that begin with the same turns, its members.  Returns per
    node, all long but for the last: ``conv_id``, the smallest member; ``depth``, its turns;
    ``parent_conv_id``, the parent's conv_id (NULL for the root, which has no turns); ``n_convs``, its
    members; ``n_children``; ``n_leaves``, nodes without children at or below it; ``saved_tokens``, the
    characters that need not be read again if every turn at or below it is read once for all members;
    ``ends_sha256``, the SHA-256 of the members without further turns, as ascending numbers joined by
    commas.  (``conv_id``, ``depth``) is unique.

    Memory is needed for the hashes of the longest conversation and of a block of conversations.
    """
    ordered = _sorted_conversations(turns, conversations)
    edges = _edges(ordered)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, before, after = None, -1, -1
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                if waiting is None:
                    before, after = edges[block.column("part")[0].as_py()]
                else:
                    common = _common(waiting.column("path")[-1].as_py(), block.column("path")[0].as_py())
                    yield _block_nodes(waiting, before, common)
                    before = common
                waiting = block
        if waiting is not None:
            yield _block_nodes(waiting, before, after)

    parts = stored(ordered.mapInArrow(nodes, _PARTS), "trie-parts")
    across = parts.where("open")
    pieces = across.where("ends <> ''").select("node", "first_end", "ends")
    hashed = pieces.repartition("node").sortWithinPartitions("node", "first_end").mapInArrow(_hash_ends, "node binary, ends_sha256 string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "shared")]
    joined = across.groupBy("node", "parent", "depth", "before").agg(F.min("conv_id").alias("conv_id"), *sums)
    joined = stored(joined.join(hashed, "node", "left"), "trie-joined")

    saved = (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens")
    counts = ["n_convs", "n_children", "n_leaves", saved]
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    within = parts.where("not open").withColumn("ends_sha256", F.sha2("ends", 256))
    whole = within.where("parent is null").select("conv_id", "depth", "parent_conv_id", *counts, "ends_sha256")
    below = within.where("parent is not null").select("parent", "conv_id", "depth", *counts, "ends_sha256")
    below = below.unionByName(joined.select("parent", "conv_id", "depth", *counts, ends))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.unionByName(below.join(above, "parent", "left").select(*whole.columns))
