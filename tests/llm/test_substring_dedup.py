"""Repeated passages against a plain table of all windows."""

import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from cadence.llm import passages
from cadence.llm import substring_dedup as D
from cadence.llm.windows import same_windows


def brute(rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, ws in words:
        for k in range(len(ws) - 49):
            key = tuple(ws[k:k + 50])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, ws in words:
        gone = {k + j for k in range(len(ws) - 49) if first[tuple(ws[k:k + 50])] < i for j in range(50)}
        out.append((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return sorted(out)


def test_windows_are_told_apart_exactly():
    units = np.random.default_rng(1).integers(0, 2, 400)
    for window in (1, 3, 8, 13):
        same = same_windows(units, window)
        of = {}
        for i in range(len(units) - window + 1):
            assert of.setdefault(tuple(units[i:i + window]), same[i]) == same[i]
        assert len(set(of.values())) == len(of)


@pytest.mark.parametrize("hot", [2_000, 1])
def test_removed_words_equal_all_windows(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT", hot)
    monkeypatch.setattr(passages, "CHUNK", 5_000)
    w = [f"w{i}" for i in range(700)]  # made-up words
    rows = [(5, " ".join(w[:120])), (2, " ".join(w[30:90])), (9, "x y\n" + "\t".join(w[:120])), (9, " ".join(w[:60])),
            (1, None), (0, ""), (7, " ".join(w[:49])), (8, "For " * 900), (10, "For " * 60 + " ".join(w[60:300])),
            (11, " ".join(w[:119] + ["other"] + w[120:250])), (12, "a\xa0b " * 60), (13, "a\xa0b " * 60),
            (13, "a\xa0b " * 60), *((20 + i, " ".join([*w[i:i + 40], *w[400:470], *w[i + 3:i + 50]])) for i in range(30))]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, row int")
    got = sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in D.remove_repeats(df).collect())
    assert got == brute(rows)
    assert D.remove_repeats(df.limit(0)).count() == 0


def test_documents(spark, sf0001):
    t = pq.read_table(os.path.join(sf0001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in D.document_repeats(spark, sf0001).collect())
    assert got == [x[:3] for x in brute(list(zip(t["doc_id"], t["text"])))]


def test_shared_passage_below_a_window_fills_no_bucket(spark, monkeypatch):
    monkeypatch.setattr(passages, "HOT", 50)

    def judge(packed, about):
        assert len(packed) < 50
        return D.first_documents(packed, about)

    monkeypatch.setattr(D, "first_documents", judge)
    common = " ".join(f"c{i}" for i in range(45))  # made-up words
    rows = [(i, " ".join([*(f"a{i}-{k}" for k in range(30)), common, *(f"b{i}-{k}" for k in range(30))])) for i in range(300)]
    got = D.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.n_words, r.n_removed) for r in got.collect()} == {(105, 0)}
