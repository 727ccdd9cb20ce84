"""Encode many texts through their distinct words.

Subword encoders never merge across the start of a word, so a text's ids are
those of its words in a row. Texts repeat their words: each distinct word of a
batch is encoded once, and the rest is array work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa


class WordEncoder:
    """``encode`` gives the ids of each of a list of words; ``starts`` marks the
    bytes of a buffer at which a word may start. Words seen lately are
    remembered in two generations of ``size`` entries, so memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]],
                 starts: Callable[[np.ndarray], np.ndarray], size: int = 300_000):
        self.encode, self.starts, self.size = encode, starts, size
        self.new: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def _words(self, words: list[bytes]) -> list[bytes]:
        found = list(map(self.new.get, words))
        gaps = [i for i, x in enumerate(found) if x is None]
        for i in gaps:
            found[i] = self.old.get(words[i])
        unseen = [i for i in gaps if found[i] is None]
        if unseen:
            ids = self.encode([words[i].decode() for i in unseen])
            packed = np.fromiter(chain.from_iterable(ids), np.int32).tobytes()
            ends = list(accumulate(map(len, ids), initial=0))
            for i, a, z in zip(unseen, ends, ends[1:]):
                found[i] = packed[4 * a:4 * z]
        self.new.update((words[i], found[i]) for i in gaps if len(words[i]) <= 64)
        if len(self.new) > self.size:
            self.old, self.new = self.new, {}
        return found

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and the borders of the
        texts among them. ``texts`` holds no nulls."""
        texts = texts.cast(pa.large_binary())
        n = len(texts)
        rows = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:rows[-1]]
        starts = np.flatnonzero(self.starts(data[rows[0]:])) + rows[0]
        # Each text also opens an empty word of its own, which takes the end id.
        before = np.searchsorted(starts, rows)
        opening, ending = before[:-1] + 2 * np.arange(n), before[1:] + 2 * np.arange(n) + 1
        cuts = np.full(len(starts) + 2 * n, -1, np.int64)
        cuts[opening], cuts[ending] = rows[:-1], rows[1:]
        cuts[cuts < 0] = starts
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts),
            [None, pa.py_buffer(np.append(cuts, rows[-1])), texts.buffers()[2] or pa.py_buffer(b"")])
        coded = words.dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        found = self._words(coded.dictionary.to_pylist())
        which[ending] = len(found)
        found.append(np.array([end_id], np.int32).tobytes())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        packed = np.frombuffer(b"".join(found), np.int32)
        first = np.cumsum(sizes) - sizes
        many = sizes[which]
        to = np.cumsum(many)
        ids = packed[np.repeat(first[which] - (to - many), many) + np.arange(to[-1] if n else 0)]
        return ids, np.concatenate([[0], to[ending]])
