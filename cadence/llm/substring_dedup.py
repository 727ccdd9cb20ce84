"""Remove long passages that an earlier document already has.

A passage is a window of 50 words. Windows that share a minimiser travel as one
packed string to its bucket, where sorting tells equal windows apart exactly and
gives each the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents
from cadence.llm.passages import Passage, covered, cut_passages
from cadence.llm.windows import same_windows

WINDOW = 50


# bytes.split cuts at blanks and control characters 9 to 13.
WORDS = Passage(WINDOW, 8, bytes.split, lambda ws: np.array([*map(xxhash.xxh3_64_intdigest, ws)], np.uint64), b" ".join)


def first_documents(packed: list[bytes], docs: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For each string the runs of windows that have one first document."""
    words = [p.split(b" ") for p in packed]
    known: dict[bytes, int] = {}
    units = np.array([known.setdefault(w, len(known)) for ws in words for w in ws])
    sizes = np.array([*map(len, words)])
    windows = sizes - WINDOW + 1
    of = np.repeat(np.arange(len(words)), windows)  # the string of each window
    place = np.arange(len(of)) - (np.cumsum(windows) - windows)[of]
    same = same_windows(units, WINDOW)[place + (np.cumsum(sizes) - sizes)[of]]
    _, which = np.unique(same, return_inverse=True)
    first = np.full(which.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, which, docs[of])
    first = first[which]
    edges = np.append(0, np.flatnonzero((np.diff(first) != 0) | (np.diff(of) != 0)) + 1)
    lasts = np.append(edges[1:], len(of)) - 1
    out: list[list[tuple[int, int, int]]] = [[] for _ in packed]
    for s, a, b, doc in zip(*(x.tolist() for x in (of[edges], place[edges], place[lasts] + WINDOW, first[edges]))):
        out[s].append((a, b, doc))
    return out


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            kept, counts = [], []
            for text, spans in zip(part["text"], part["spans"].to_pylist()):
                words = text.as_py().encode().split()
                gone = covered(len(words), spans)
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if spans else words))
                counts.append((len(words), int(gone.sum())))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "n_words": pa.array([c[0] for c in counts], pa.int64()),
                "n_removed": pa.array([c[1] for c in counts], pa.int64()), "kept": pa.array(kept, pa.binary())})


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by blanks.

    A word goes if it lies in a window whose words also start in a document
    with a smaller id; windows are judged on the input. Rows that share an id
    never remove each other's words. A null id comes before all others, and a
    null text has no words.
    """
    return cut_passages(
        df, WORDS, shared=F.min("doc_id") < F.max("doc_id"), about=F.min("doc_id"), judge=first_documents,
        again=F.min("about"), applies=F.col("s.about") < F.col("doc_id"), cut=_cut,
        result="doc_id long, n_words long, n_removed long, kept binary", id_col=id_col, text_col=text_col)


def document_repeats(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per document how many of its words earlier documents already have, and a
    digest of the rest."""
    return remove_repeats(documents(spark, tables_root)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
