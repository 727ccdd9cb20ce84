"""Remove every byte that lies in a long string occurring more than once.

Strings that may repeat are brought together by minimiser, and an index of each
collection is built: its Burrows-Wheeler transform as runs of equal bytes, with
the text positions sampled at both ends of each run. Repetitive texts have few
runs. How far a place matches its neighbours in suffix order is compared only at
the samples; from there it drops by one with each byte of text, which gives the
matching statistics of all places in one pass over the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents
from cadence.llm.passages import Passage, covered, cut_passages

WINDOW = 200
_CODES = np.random.default_rng(11).integers(0, 2 ** 63, 256).astype(np.uint64)

BYTES = Passage(WINDOW, 32, bytes, lambda text: _CODES[np.frombuffer(text, np.uint8)], bytes)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of ``text`` in the order of what follows them, by doubling. Each
    zero is an end that equals no other. Places told apart are left alone."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    until = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)  # bytes before the end
    key, padded = np.zeros(n, np.int64), np.append(text, np.zeros(7, text.dtype)).astype(np.int64)
    for i in range(7):
        key = key << 8 | np.where(until >= i, padded[i:i + n], 0)
    order = np.argsort(key)
    new = np.append(True, np.diff(key[order]) != 0)
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = first
    # What ended within the key is settled: equal keys go by place.
    step = 7
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):
        at = order[open_]
        after = np.where(until[at] >= step, rank[np.minimum(at + step, n - 1)], at - n)
        pair = rank[at] * (2 * n) + after + n  # one number to sort by both
        by = np.argsort(pair)
        at, pair = at[by], pair[by]
        order[open_] = at
        new = np.append(True, np.diff(pair) != 0)
        rank[at] = open_[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        open_ = open_[~(new & np.append(new[1:], True))]
        step *= 2
    return order


def common_length(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes from ``a`` and from ``b`` on are equal, up to an end."""
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    out, live, done = np.zeros(len(a), np.int64), np.arange(len(a)), 0
    while len(live):
        x, y = eight[a[live] + done], eight[b[live] + done]
        stop = (x != y) | (x == 0)
        ends = stop.any(1)
        out[live] = done + np.where(ends, stop.argmax(1), 8)
        live, done = live[~ends], done + 8
    return out


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """For every place the length of the longest string from there on that also
    starts at another place. ``text`` has no zeros but the ends of its parts."""
    order = suffix_order(text)
    before = text[order - 1]  # the transform; the first place sees the last end
    border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1  # between runs
    # A run's first place is sampled with its upper neighbour in suffix order,
    # its last place with the lower one.
    upper, lower = order[border - 1], order[border]
    length = common_length(text, upper, lower)
    place = np.arange(len(text))
    out = np.zeros(len(text), np.int64)
    for sample in (upper, lower):
        reach = np.zeros(len(text), np.int64)
        reach[sample] = sample + length
        out = np.maximum(out, np.maximum.accumulate(reach) - place)
    return out


def repeated_bytes(packed: list[bytes], times: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each string the spans covered by repeated windows. Strings met more
    than once repeat as a whole. Zero bytes, which mark ends in the index, are
    written as 255, which no UTF-8 text has."""
    text = np.frombuffer(b"\0".join([p.replace(b"\0", b"\xff") for p in packed]) + b"\0", np.uint8)
    long = matching_statistics(text) >= WINDOW
    sizes = np.array([*map(len, packed)])
    start = np.cumsum(sizes + 1) - sizes - 1
    edge = np.diff(np.concatenate([[0], long, [0]]))
    begin, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0) + WINDOW - 1
    out = [[(0, int(n), 0)] if many > 1 else [] for n, many in zip(sizes, times)]
    of = np.searchsorted(start, begin, "right") - 1
    for s, a, b in zip(of.tolist(), (begin - start[of]).tolist(), (end - start[of]).tolist()):
        if times[s] == 1:
            out[s].append((a, b, 0))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            out = []
            for text, spans in zip(part["text"], part["spans"].to_pylist()):
                text = text.as_py().encode()
                gone = covered(len(text), spans)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                out.append((len(text), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept))
            yield pa.record_batch([part["doc_id"], *map(pa.array, zip(*out))],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept``, the bytes left.

    A byte goes if it lies in 200 bytes that also start anywhere else, in the
    same text too; strings are judged on the input and never cross texts. Of
    repeated rows every copy goes. A null text is empty.
    """
    return cut_passages(
        df, BYTES, shared=F.sum("n") > 1, about=F.count("*"), judge=repeated_bytes,
        again=F.when(F.sum("about") > 1, F.lit(0).cast("long")), applies=F.lit(True), cut=_cut,
        result="doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", id_col=id_col, text_col=text_col)


def document_repeated_bytes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document how much of it the corpus holds elsewhere, and a digest of
    the rest."""
    return remove_repeated_bytes(documents(spark, tables_root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
