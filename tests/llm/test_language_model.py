"""The language model: base figures by plain counting, and held-out gain."""

import math
import os
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadence.llm import language_model as L


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_tokens_are_words_and_ends():
    for texts in (["", "a"], ["A b", " c ", "", "d", "É\x0bx\xa0y"], ["", ""], ["a", "b"], ["x"]):
        for column in (pa.array(texts), pa.array(["junk ", *texts])[1:]):
            t = L.tokenize(column)
            want = [L.END if w is None else L.xxhash.xxh3_64_intdigest(w.encode()) for x in texts for w in words(x)]
            assert t.hashes[t.at].tolist() == want
            assert [b - a for a, b in zip(t.borders, t.borders[1:])] == [len(words(x)) for x in texts]


@pytest.mark.parametrize("held", [1_000_000, 70_000])
def test_scores(spark, sf001, monkeypatch, held):
    monkeypatch.setattr(L, "HELD_WORDS", held)
    t = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["doc_id", "text"]).to_pydict()
    out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in t["doc_id"]}
    count = Counter(w for i, x in zip(t["doc_id"], t["text"]) if not out[i] for w in words(x))
    total = math.log10(sum(count.values()) + len(count) + 1)
    got = {r.doc_id: r for r in L.document_scores(spark, sf001).collect()}
    assert len(got) == len(out)
    for i, text in zip(t["doc_id"], t["text"]):
        ws, r = words(text), got[i]
        assert (r.held_out, r.n_tokens, r.n_known) == (out[i], len(ws), sum(w in count for w in ws))
        assert r.base_score == pytest.approx(sum(math.log10(count[w] + 1) - total for w in ws))
    tested = [r for r in got.values() if r.held_out]
    gain = sum(r.score - r.base_score for r in tested) / sum(r.n_tokens for r in tested)
    print("log10 gain per token", gain)
    assert gain > 0.1


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (None, "a b", 0), (3, "a " * 100_000, 0)],
                               "doc_id long, text string, word int")
    got = L.score_texts(df, "doc_id = 2").collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 3, 100_001]
    assert all(math.isfinite(r.score) and r.score <= 0 for r in got)
    assert L.score_texts(df.limit(0), "false").count() == 0


def test_few_texts_in_many_files_send_few_sums(spark, monkeypatch):
    parts, gradient = [], L._gradient

    def counted(coded, model):
        parts.append(coded.rdd.getNumPartitions())
        return gradient(coded, model)

    monkeypatch.setattr(L, "_gradient", counted)
    coded = spark.createDataFrame([([0, 1, 0, 2],)] * 60, "ranks array<int>").repartition(30)
    many = L.train(coded, L.np.array([120, 60]), 60)
    assert parts == [1] * L.ROUNDS
    monkeypatch.setattr(L, "TOKENS_PER_SUM", 1e-5)  # as if there were many more texts
    spread = L.train(coded, L.np.array([120, 60]), 60)
    assert parts[-1] > 10 and L.np.allclose(many.weights, spread.weights, atol=1e-4)
