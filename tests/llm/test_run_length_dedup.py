"""Matching statistics and removed bytes against plain search."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.llm import passages
from cadence.llm import run_length_dedup as R


def test_matching_statistics_equal_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(300):
        parts = [bytes(rng.integers(1, 1 + rng.integers(1, 4), rng.integers(1, 40)).astype(np.uint8)) for _ in range(rng.integers(1, 6))]
        text = b"\0".join(parts) + b"\0"
        got = R.matching_statistics(np.frombuffer(text, np.uint8))
        for i in range(len(text)):
            n = max((next((k for k in range(len(text)) if max(i, j) + k >= len(text) or text[i + k] != text[j + k]
                           or not text[i + k]), 0) for j in range(len(text)) if j != i), default=0)
            assert got[i] == n, (text, i)


def brute(rows):
    seen = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        for k in range(len(t) - 199):
            seen[t[k:k + 200]] = seen.get(t[k:k + 200], 0) + 1
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, int)
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k] += 1
                gone[k + 200 if k + 200 < len(gone) else -1] -= 1
        gone = np.cumsum(gone)[:len(t)] > 0
        out.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                    bytes(np.frombuffer(t, np.uint8)[~gone])))
    return sorted(out)


@pytest.mark.parametrize("hot", [2_000, 1])
def test_removed_bytes_equal_all_windows(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT", hot)
    monkeypatch.setattr(passages, "CHUNK", 3_000)
    w = [f"ü{i}" for i in range(700)]  # made-up words
    rows = [(5, " ".join(w[:120])), (2, " ".join(w[30:90])), (9, "x y\n" + " ".join(w[:120])), (9, " ".join(w[:60])),
            (1, None), (0, ""), (7, "a" * 199), (8, "ab" * 900), (10, "a" * 200), (12, "b" * 201), (13, "\0" * 300),
            (14, " ".join(w[300:340]) * 3), (15, " ".join(w[500:600])), (15, " ".join(w[500:600])),
            *((20 + i, " ".join([*w[i:i + 40], *w[400:470], *w[i + 3:i + 50]])) for i in range(30))]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in R.remove_repeated_bytes(df).collect())
    assert got == brute(rows)
    assert R.remove_repeated_bytes(df.limit(0)).count() == 0


def test_documents(spark, sf0001):
    t = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in R.document_repeated_bytes(spark, sf0001).collect())
    assert got == [x[:4] for x in brute(list(zip(t["doc_id"], t["text"])))]
