"""Text steps hold little memory in a Python worker, which lives on from one query to the next."""

from __future__ import annotations

import gc
import os
import random
import tracemalloc

import pyarrow as pa

from memberlake.llm import packing
from memberlake.llm.textblocks import blocks, small_batches


def test_remembered_tokens_take_little_room():
    """A worker keeps them as long as it lives, so they may take some ten bytes for each token only."""
    rng = random.Random(5)
    words = [f" {''.join(rng.choice('abcdefghij') for _ in range(7))}" for _ in range(40_000)]  # made up for the test
    block = next(blocks(pa.array(["".join(words)])))
    known = packing._pieces.__wrapped__(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    known.of(next(blocks(pa.array([" first"]))))
    gc.collect()
    tracemalloc.start()
    known.of(block)
    gc.collect()
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * len(set(words))


def test_small_batches_have_all_rows():
    texts = ["a" * 400_000, None, "", "b" * 3_000_000, *["c" * 300_000] * 7, None]
    batch = pa.record_batch({"id": list(range(len(texts))), "text": texts})
    small = list(small_batches(iter([batch, batch.slice(0, 0)]), "text"))
    assert pa.Table.from_batches(small).equals(pa.Table.from_batches([batch]))
    assert len(small) > 3 and all(b.num_rows == 1 or sum(len(x or "") for x in b.column(1).to_pylist()) <= 1 << 20 for b in small)
