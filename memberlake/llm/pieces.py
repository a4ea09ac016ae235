"""Tokenising only the distinct pieces of a text batch.

Byte-pair tokenizers never merge across certain places, such as the start of a run of spaces.
Texts are cut there, every distinct piece is tokenised once and remembered, and the results are
put together again: the same ids as for the whole text, at a fraction of the work.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from memberlake.llm.textblocks import SPACE, Block, hash_spans, rows_of

#: Pieces remembered by a worker before it starts afresh; bounds memory, never changes results.
REMEMBERED = 800_000

#: Texts put into one for the tokenizer.
JOINED = 2_000

# Last bytes of the non-ASCII white-space characters, and the bytes that stand before them.
_WIDE_LAST = np.zeros(256, bool)
_WIDE_LAST[[0x80, 0x81, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_FIRST = np.zeros(256, bool)
_WIDE_FIRST[[0xC2, 0x80, 0x81, 0x9A]] = True


def before_white_space(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cuts for split patterns in which only white space may stand before a word.

    A cut stands where ASCII white space follows something that is no white space of any kind
    (ASCII separators count as white space here, since tools differ on them).
    """
    data = block.data
    gap = SPACE[data]
    blank = gap | ((data >= 0x1C) & (data <= 0x1F))
    wide = np.zeros(len(data), bool)
    wide[1:] = _WIDE_LAST[data[1:]] & _WIDE_FIRST[data[:-1]]
    cut = np.zeros(len(data), bool)
    cut[1:] = gap[1:] & ~blank[:-1] & ~wide[:-1]
    return _spans(block, cut)


def at_single_spaces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Cuts for tokenizers that put a space before the text and keep it at the start of pieces.

    A cut stands at a single space between two words, and that space is left out, as the tokenizer
    adds it to each piece again.  The space mark itself (U+2581, which ends in 0x81) may merge with
    a space, so no cut follows that byte.
    """
    data = block.data
    word = data != 0x20
    cut = np.zeros(len(data), bool)
    cut[1:-1] = ~word[1:-1] & word[:-2] & word[2:] & (data[:-2] != 0x81)
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(data))]
    cut[edges - 1] = False
    cut[edges] = False
    spaces = cut.copy()
    starts, ends = _spans(block, cut)
    return starts + spaces[starts], ends


def _spans(block: Block, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    cut[filled] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(cut))


def encode_joined(texts: list[str], encode: Callable[[list[str]], list[np.ndarray]], sizes: np.ndarray) -> list[np.ndarray]:
    """``encode`` of each text, with many texts put into one where tokens cannot reach across.

    A text that starts with white space and ends without is cut off from its neighbours like a piece
    of one text, see :func:`before_white_space`.  ``sizes`` holds the bytes of each token; they tell
    which tokens belong to which text.  Where they don't meet the ends of all texts, each is encoded
    by itself.
    """
    found: list = [None] * len(texts)
    joined = [i for i, text in enumerate(texts) if text[0] in " \t\n\v\f\r" and not text[-1].isspace()]
    groups = [joined[i : i + JOINED] for i in range(0, len(joined), JOINED)]
    for group, ids in zip(groups, encode(["".join([texts[i] for i in group]) for group in groups]) if groups else []):
        ends = np.cumsum([len(texts[i].encode()) for i in group])
        reached = np.cumsum(sizes[ids])
        cuts = np.searchsorted(reached, ends)
        if cuts[-1] < len(reached) and (reached[cuts] == ends).all() and cuts[-1] == len(reached) - 1:
            for i, own in zip(group, np.split(ids, cuts[:-1] + 1)):
                found[i] = own
    alone = [i for i, ids in enumerate(found) if ids is None]
    for i, ids in zip(alone, encode([texts[i] for i in alone])):
        found[i] = ids
    return found


class Pieces:
    """Values of text pieces, each computed once by ``encode`` (a list of texts to a list)."""

    def __init__(self, cut: Callable, encode: Callable[[list[str]], list]):
        self.cut, self.encode, self.known = cut, encode, {}

    def of(self, block: Block) -> tuple[list, np.ndarray, np.ndarray]:
        """The distinct values of a block, which of them each piece has, and each piece's row."""
        if not len(block.data):
            return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
        starts, ends = self.cut(block)
        keys, first, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known = {}
        values = [self.known.get(k) for k in keys.tolist()]
        new = [i for i, v in enumerate(values) if v is None]
        if new:
            raw = block.data.tobytes()
            texts = [raw[s:e].decode("utf-8") for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            for i, key, value in zip(new, keys[new].tolist(), self.encode(texts)):
                values[i] = self.known[key] = value
        return values, which, rows_of(block, np.minimum(starts, len(block.data) - 1))


class TokenPieces:
    """Token ids of text pieces, each computed once by ``encode`` (a list of texts to a list of arrays).

    All ids stand in one array and the pieces in others, sorted by hash.  Hundreds of thousands of
    small objects would take some ten times the room, and a worker keeps them for as long as it lives.
    """

    def __init__(self, cut: Callable, encode: Callable[[list[str]], list[np.ndarray]]):
        self.cut, self.encode = cut, encode
        self._forget()

    def _forget(self) -> None:
        self.keys, self.begins, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def of(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a whole block, and where those of each row start (one more entry ends the last)."""
        n = block.last - block.first
        if not len(block.data):
            return self.ids[:0], np.zeros(n + 1, np.int64)
        starts, ends = self.cut(block)
        keys, first, which = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = block.data.tobytes()
            found = self.encode([raw[s:e].decode("utf-8") for s, e in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            lengths = np.array([len(x) for x in found], np.int64)
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.ids = np.concatenate((self.ids, *found))
            at = np.searchsorted(self.keys, keys)
        begins, lengths = self.begins[at][which], self.lengths[at][which]
        reached = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(begins - reached[:-1], lengths) + np.arange(reached[-1])]
        return ids, reached[np.searchsorted(starts, block.offsets)]
