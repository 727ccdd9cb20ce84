"""The pipeline's decisions on a small made-up corpus."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    words = [f"term{i}" for i in range(2000)]

    def text(n=200):
        return " ".join(w for _ in range(n) for w in ("the", rng.choice(words)))

    item, copied = " ".join(rng.choices(words, k=30)), text()
    rows = [(1, copied), (2, copied), (3, text()), (4, "too short"), (5, None), (6, "% # " * 90),
            (7, f"{text()} {item} {text()}"), (8, text() + " token=abcdefghijkl1234"), (None, text())]  # invented secret
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [{1, 2, 3, 7, 8, None}, {1, 3, 7, 8, None}, {1, 3, 8, None}, {1, 3, 8, None}]
    assert docs.where("doc_id = 8").first().text.endswith(" [secret]")
    assert {r.doc_id for r in pipeline.run(spark, root).collect()} == kept[-1]
    empty = docs.limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0
