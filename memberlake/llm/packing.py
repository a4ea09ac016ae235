"""Packing documents into training sequences of a fixed length with as little padding as possible.

The packing is solved on the histogram of piece lengths, which has at most one row per length
whatever the size of the corpus, so one plan serves all documents.  Two quick plans come first: best
fit, and the fullest filling around the longest piece left, repeated while its lengths last.  Where
both need more sequences than the tokens fill, bin completion searches for a plan with fewer.  The
pieces then take their places in the plan on the executors.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from memberlake.llm import pieces
from memberlake.llm.textblocks import blocks

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE = 2048

#: Fillings tried around one longest piece before the best found so far is taken.
SEARCH_STEPS = 20_000

#: Lengths looked at in search of a plan with fewer sequences before the plan at hand is kept (some
#: seconds).  Packing has no fast exact way; the limit costs padding at most, never a piece.
PLAN_STEPS = 2_000_000

#: Fillings, each with the number of sequences that use it.
Plan = list[tuple[list[int], int]]


@lru_cache(maxsize=2)
def _pieces(path: str) -> pieces.TokenPieces:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    sizes = np.zeros(tokenizer.get_vocab_size() + 1, np.int64)
    for token, number in tokenizer.get_vocab().items():  # other tokens have one character for each byte
        sizes[number] = len(token.encode()) if token in added else len(token)

    def encode(texts: list[str]) -> list[np.ndarray]:
        # One by one, since an encoding takes some hundred bytes for each token until its ids are taken.
        return [np.array(tokenizer.encode(x, add_special_tokens=False).ids, np.uint32) for x in texts]

    return pieces.TokenPieces(pieces.before_white_space, lambda texts: pieces.encode_joined(texts, encode, sizes))


def token_pieces(
    texts: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = SEQUENCE, end: int = 0, tokenizer: str = TOKENIZER, folder: str | None = None
) -> DataFrame:
    """Cuts every tokenised text, followed by the ``end`` id, into pieces of at most ``capacity``.

    Only longer texts are cut, into full pieces after a first one that takes the rest.  Returns
    the key, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` of each piece.  NULL and
    empty texts are one piece with the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _pieces(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for block in blocks(batch.column(1)):
                ids, at = known.of(block)
                for i, (first, last) in enumerate(zip(at, at[1:])):
                    own = np.append(ids[first:last], np.uint32(end)).astype("<u4")
                    edges = [0, *range(len(own) % capacity or capacity, len(own) + 1, capacity)]
                    for j, (a, b) in enumerate(zip(edges, edges[1:])) if len(own) > capacity else [(0, (0, len(own)))]:
                        row.append(block.first + i)
                        piece.append(j)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(own[a:b].tobytes()))
            arrays = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays(arrays, [key, "piece", "start", "length", "ids_crc32"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_filling(room: int, lengths: list[int], counts: dict[int, int], steps: int = SEARCH_STEPS) -> list[int]:
    """The lengths that fill ``room`` best, by branch and bound over fillings of available pieces.

    ``lengths`` holds the available lengths in falling order.  Longer pieces are tried first, so
    a filling is found before those it dominates (the same space in smaller pieces).  A branch
    ends when its waste cannot fall below the best filling's; the first incumbent is the best-fit
    filling, and an exact filling ends the search.
    """
    best, best_waste, left = [], room, steps
    rest = [0] * (len(lengths) + 1)  # tokens in all pieces from here on
    for i in range(len(lengths) - 1, -1, -1):
        rest[i] = rest[i + 1] + lengths[i] * counts[lengths[i]]
    taken: list[tuple[int, int]] = []

    def search(space: int, start: int) -> None:
        nonlocal best, best_waste, left
        if space < best_waste:
            best, best_waste = taken.copy(), space
        low, high = start, len(lengths)
        while low < high:  # the longest length that still fits
            middle = (low + high) // 2
            low, high = (middle + 1, high) if lengths[middle] > space else (low, middle)
        for i in range(low, len(lengths)):
            if space - rest[i] >= best_waste:
                return
            for copies in range(min(counts[lengths[i]], space // lengths[i]), 0, -1):
                if not best_waste or left <= 0:
                    return
                left -= 1
                taken.append((lengths[i], copies))
                search(space - copies * lengths[i], i + 1)
                taken.pop()

    search(room, 0)
    return [length for length, copies in best for _ in range(copies)]


def best_fit(histogram: dict[int, int], capacity: int) -> Plan:
    """Each piece, from the longest on, goes where it leaves the least room."""
    opened: list[tuple[int, list[int], int]] = []  # room, filling and number of such sequences, by room
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left > 0:
            at = bisect_left(opened, length, key=lambda x: x[0])
            room, filling, times = opened.pop(at) if at < len(opened) else (capacity, [], left)
            copies = min(room // length, left)
            filled = min(times, left // copies)
            insort(opened, (room - copies * length, filling + [length] * copies, filled), key=lambda x: x[0])
            if filling and times > filled:
                insort(opened, (room, filling, times - filled), key=lambda x: x[0])
            left -= copies * filled
    return [(filling, times) for _, filling, times in opened]


def _undominated(capacity: int, counts: Counter, waste: int, steps: list[int]) -> list[tuple[int, list[int]]]:
    """Fillings around the longest piece in ``counts`` that waste at most ``waste``, fullest first.

    Left out are those in which pieces can give way to one other piece that takes their space or more.
    """
    lengths = sorted((x for x in counts if counts[x]), reverse=True)
    steps[0] -= len(lengths)
    longest, found = lengths[0], []
    free = counts - Counter([longest])
    rest = [0] * (len(lengths) + 1)
    for i in range(len(lengths) - 1, -1, -1):
        rest[i] = rest[i + 1] + lengths[i] * free[lengths[i]]

    def dominated(space: int, filling: list[int]) -> bool:
        steps[0] -= len(lengths)
        sums = 1  # bit s is set if some of the pieces add up to s
        for length in filling:
            sums |= sums << length
        for x in lengths:
            if free[x] > filling.count(x):
                low = max(x - space, 0)
                if sums >> low & (1 << x - low + (x not in filling)) - 1:
                    return True
        return False

    def extend(space: int, start: int, filling: list[int]) -> None:
        if space <= waste and not dominated(space, filling):
            found.append((space, [longest, *filling]))
        for i in range(start, len(lengths)):
            steps[0] -= 1
            if steps[0] <= 0 or space - rest[i] > waste:
                return
            for copies in range(min(free[lengths[i]], space // lengths[i]), 0, -1):
                extend(space - copies * lengths[i], i + 1, filling + [lengths[i]] * copies)

    extend(capacity - longest, 0, [])
    return sorted(found)


def complete(histogram: dict[int, int], capacity: int, target: int, steps: int = PLAN_STEPS) -> Plan | None:
    """A plan of at most ``target`` sequences by bin completion, or None if none is found.

    Fills one sequence after the other around the longest piece left and goes back to the next
    filling as soon as the waste so far exceeds what ``target`` sequences may waste.
    """
    counts = Counter(histogram)
    spare = target * capacity - sum(x * n for x, n in counts.items())
    budget = [steps]

    def options() -> Iterator[tuple[list[int], int, int]]:
        for waste, filling in _undominated(capacity, counts, spare, budget):
            times = min(counts[x] // n for x, n in Counter(filling).items())
            times = min(times, spare // waste) if waste else times
            for n in sorted({times, 1}, reverse=True):
                yield filling, n, waste * n

    def take(filling: list[int], times: int) -> None:
        for length in filling:
            counts[length] -= times

    taken: list[tuple[list[int], int, int]] = []
    open_choices = [options()] if spare >= 0 else []
    while open_choices and budget[0] > 0:
        choice = next(open_choices[-1], None)
        if choice is None:
            open_choices.pop()
            if taken:
                filling, times, waste = taken.pop()
                take(filling, -times)
                spare += waste
            continue
        taken.append(choice)
        take(*choice[:2])
        spare -= choice[2]
        if not any(counts.values()):
            return [(filling, times) for filling, times, _ in taken]
        open_choices.append(options())
    return None


def fewest_sequences(histogram: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan can do without.

    Pieces over half of ``capacity`` need one each.  Of the others, those of at least ``least`` tokens
    only fit beside pieces that leave so much room; what doesn't fit there needs more sequences.
    """
    length = np.arange(capacity + 1)
    n = np.array([histogram.get(x, 0) for x in range(capacity + 1)], np.int64)
    tokens, half = np.cumsum(n * length), capacity // 2
    large, room = n[half + 1 :].sum(), np.cumsum((n * (capacity - length))[half + 1 :])
    bounds = [0]
    for least in range(1, half + 1):
        beside = room[capacity - least - half - 1] if capacity - least > half else 0
        bounds.append(-(-int(tokens[half] - tokens[least - 1] - beside) // capacity))
    return int(large) + max(bounds)


def plan(histogram: dict[int, int], capacity: int = SEQUENCE) -> Plan:
    """Fillings and how many sequences use each, so that every piece is in exactly one."""
    size = lambda fillings: sum(times for _, times in fillings)
    best = fullest_first(histogram, capacity)
    fewest = fewest_sequences(histogram, capacity)
    if size(best) > fewest:
        best = min(best, best_fit(histogram, capacity), key=size)
    while size(best) > fewest:
        better = complete(histogram, capacity, size(best) - 1)
        if better is None:
            break
        best = better
    return best


def fullest_first(histogram: dict[int, int], capacity: int) -> Plan:
    """The fullest filling around the longest piece left, again and again."""
    counts = {length: n for length, n in histogram.items() if n > 0}
    lengths, fillings = sorted(counts, reverse=True), []
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        rest = [x for x in lengths if counts[x] > 0]
        filling = [longest, *best_filling(capacity - longest, rest, counts)]
        counts[longest] += 1
        times = min(counts[x] // filling.count(x) for x in set(filling))
        for length in filling:
            counts[length] -= times
        fillings.append((filling, times))
        lengths = [x for x in lengths if counts[x] > 0]
    return fillings


def pack(parts: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Needs about as many sequences as the tokens fill.  The histogram of lengths and the plan,
    both bounded by ``capacity`` and not by the number of pieces, are all that reaches the driver.
    The pieces are read twice, so give a stored or checkpointed table.  Pieces of one length are
    numbered within as many shares as there are shuffle partitions, so a length that a third of
    all pieces have is no single task's work.  No pieces give no rows.
    """
    spark = parts.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = parts.withColumn("_share", F.pmod(F.xxhash64(*parts.columns), F.lit(shares)))
    sizes = shared.groupBy("length", "_share").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    # One entry per place in a filling: which numbers of a length it takes, and where they go.
    used = dict.fromkeys(histogram, 0)
    places: dict[int, list[tuple[int, int, int]]] = {length: [] for length in histogram}
    sequence = 0
    for filling, times in plan(histogram, capacity):
        offset = 0
        for length in filling:
            places[length].append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    tables = {length: np.array(x, np.int64).reshape(-1, 3) for length, x in places.items()}

    before = sizes.withColumn("_before", F.sum("_n").over(Window.partitionBy("length").orderBy("_share")) - F.col("_n")).drop("_n")
    order = Window.partitionBy("length", "_share").orderBy(*parts.columns)
    numbered = (
        shared.withColumn("_place", F.row_number().over(order) - 1)
        .join(before, ["length", "_share"])
        .select(*parts.columns, (F.col("_before") + F.col("_place")).alias("_number"))
    )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            where = np.zeros((2, len(length)), np.int64)
            for value in np.unique(length).tolist():
                own, table = np.flatnonzero(length == value), tables[value]
                slot = np.searchsorted(table[:, 0], number[own], "right") - 1
                where[0, own] = table[slot, 1] + number[own] - table[slot, 0]
                where[1, own] = table[slot, 2]
            names = batch.schema.names
            kept = [batch.column(i) for i, name in enumerate(names) if name != "_number"]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, where)], [*(x for x in names if x != "_number"), "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema.fields)
    return numbered.mapInArrow(settle, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) and packs all of their pieces."""
    return pack(token_pieces(docs, capacity=capacity).checkpoint(), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their sequence and place in it."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
