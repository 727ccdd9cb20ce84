"""Group the equal windows of many sequences without sending every window.

Each window has a minimiser: the least hash among its short grams. Equal
windows have equal minimisers, and neighbouring windows mostly share theirs, so
a run of windows with one minimiser can travel to that minimiser's bucket as
one string.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Windows in one string at most; longer runs (a text that repeats one word)
#: are cut, so that no row grows with a text.
LONGEST_RUN = 256

_MIX = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    """Well-mixed hashes of all runs of ``gram`` units, a power of two."""
    out, step = units.astype(np.uint64), 1
    while step < gram:
        out = out[:-step] * np.uint64(2 * step + 0xBF58476D1CE4E5B9) + out[step:]
        out ^= out >> np.uint64(29)
        step *= 2
    out = out * _MIX
    return out ^ out >> np.uint64(32)


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    rest = width - step
    return pick(values[:-rest], values[rest:]) if rest else values


class Runs(NamedTuple):
    """Runs of windows: the first window of each, how many, the bucket, and
    whether the minimiser is a hot one."""

    first: np.ndarray
    many: np.ndarray
    bucket: np.ndarray
    hot: np.ndarray


class Minimisers:
    """The minimiser of every window of ``units``."""

    def __init__(self, units: np.ndarray, window: int, gram: int):
        if len(units) < window:
            self.least, self.grams = np.empty(0, np.int64), np.empty(0, np.int64)
            return
        self.grams, self.width = gram_hashes(units, gram), window - gram + 1
        self.least = sliding(np.minimum, self.grams, self.width).view(np.int64)

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """Each minimiser once, and how often its gram occurs."""
        found = np.unique(self.least)
        if not len(found):
            return found, found
        grams = self.grams.view(np.int64)
        at = np.minimum(np.searchsorted(found, grams), len(found) - 1)
        return found, np.bincount(at[found[at] == grams], minlength=len(found))

    def runs(self, wanted: np.ndarray, hot: np.ndarray) -> Runs:
        """Runs whose minimiser is in ``wanted``. Windows under a minimiser in
        ``hot`` are told apart by their greatest gram too, so that the inside of
        a passage makes the same strings in all its surroundings."""
        if not len(self.least) or not len(wanted):
            return Runs(*[np.empty(0, np.int64)] * 4)
        bucket, keep = self.least, np.isin(self.least, wanted)
        if len(hot):
            most = sliding(np.maximum, self.grams, self.width)
            finer = ((bucket.view(np.uint64) ^ most) * _MIX).view(np.int64)
            bucket = np.where(np.isin(bucket, hot), finer, bucket)
        edges = np.flatnonzero(np.diff(bucket)) + 1
        first, end = np.append(0, edges), np.append(edges, len(bucket))
        kept = keep[first]
        first, end = first[kept], end[kept]
        parts = -(-(end - first) // LONGEST_RUN)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, end = np.repeat(first, parts) + part * LONGEST_RUN, np.repeat(end, parts)
        return Runs(first, np.minimum(end - first, LONGEST_RUN), bucket[first], np.isin(self.least[first], hot))


def same_windows(units: np.ndarray, window: int) -> np.ndarray:
    """A number for the ``window`` units from each place on: equal numbers if
    and only if the units are equal. Sorts pairs of numbers of half the length,
    so nothing rests on hashes. Places too near the end get what is left."""
    _, of = np.unique(units, return_inverse=True)
    step = 1
    while step < window:
        move = min(step, window - step)
        after = np.append(of[move:] + 1, np.zeros(min(move, len(of)), np.int64))[:len(of)]
        _, of = np.unique(of.astype(np.int64) * (len(of) + 2) + after, return_inverse=True)
        step += move
    return of
