import random

import numpy as np
import pyarrow as pa
import pytest

from cadence.llm import toxicity

# Made-up words for the test: two stand for insults, one per language.
BAD = {"xx": "grumblik", "yy": "ofizzen"}


def made_up(rng, n):
    rows = []
    for i in range(n):
        lang = rng.choice(["xx", "yy"])
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 60))]
        toxic = rng.random() < .3
        if toxic:
            words[rng.randrange(len(words))] = BAD[lang] + rng.choice(["", "s", "er", "!"])
        rows.append((i, " ".join(words), lang, int(toxic)))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up(random.Random(4), 1500)
    docs = [(i, t, lang, "clash") for i, t, lang, _ in rows]
    odd = [(5000, None, None, None), (5001, "", "xx", None), (5002, "### ...", "zz", None), (None, "no id", "xx", None),
           (0, rows[0][1], rows[0][2], None), (5003, "abc " * 300_000 + "grumblik", "xx", None)]
    labels = spark.createDataFrame([(i, y) for i, _, _, y in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, score string")
    got = toxicity.score_toxicity(df.repartition(4), labels, "doc_id % 5 = 0").collect()
    return rows, got


def test_held_out_rows_are_told_apart(scored):
    rows, got = scored
    truth = {i: y for i, _, _, y in rows}
    held = [(r.predicted, truth[r.doc_id], r.flagged) for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 250
    assert np.mean([p == y for p, y, _ in held]) > 0.95
    assert np.mean([f == y for _, y, f in held]) > 0.95


def test_odd_rows_get_a_score(scored):
    rows, got = scored
    at = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + 6 and all(0 <= r.score <= 1 and r.predicted == (r.score >= .5) for r in got)
    assert at[5000].score == pytest.approx(at[5001].score, abs=1e-5) == at[5002].score < 0.5
    assert at[5003].predicted == 1  # at the very end of a long text
    one, other = [r.score for r in got if r.doc_id == 0]
    assert one == pytest.approx(other, abs=1e-5)


def test_blocks_and_neighbours_do_not_alter_an_answer(monkeypatch):
    texts = [t for _, t, _, _ in made_up(random.Random(5), 40)] + ["", "a", "b c"]
    words = toxicity.split_words(pa.array(texts))
    net = toxicity.train(words, np.arange(len(texts)) % 3 == 0)
    alone = np.concatenate([net.logits(toxicity.split_words(pa.array([t]))) for t in texts])
    for block in (1, 2, 7, 100_000):
        monkeypatch.setattr(toxicity, "BLOCK", block)
        assert np.allclose(net.logits(words), alone, atol=1e-5)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text", "xx")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    (row,) = toxicity.score_toxicity(docs, none).collect()
    assert row.predicted == 0 and not row.flagged
    assert toxicity.score_toxicity(docs.limit(0), none).collect() == []


def test_tasks_learn_together(spark):
    rows = [(t, y) for _, t, _, y in made_up(random.Random(6), 2000)]
    net = toxicity.train_together(spark.createDataFrame(rows, "text string, toxic int").repartition(6))
    _, texts, _, toxic = zip(*made_up(random.Random(7), 400))
    assert np.mean((net.logits(toxicity.split_words(pa.array(texts))) > 0) == toxic) > 0.95


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    learned, start, fit_line = [], toxicity.new_network, toxicity._fit_line

    def started(seen):
        learned.extend(seen[-1])
        return start(seen)

    def fitted(x, toxic, texts):
        learned.extend([(texts - toxic).sum(), toxic.sum()])
        return fit_line(x, toxic, texts)

    monkeypatch.setattr(toxicity, "new_network", started)
    monkeypatch.setattr(toxicity, "_fit_line", fitted)
    df = spark.range(25_000).selectExpr("id as doc_id", "concat('word ', id % 90) as text", "'xx' as lang")
    longest = spark.createDataFrame([(25_000, "word " * 250_000, "xx")], df.schema)
    toxicity.score_toxicity(df.union(longest), df.union(longest).selectExpr("doc_id", "int(doc_id % 9 = 0) as toxic"))
    clean, toxic = learned[0] + learned[2], learned[1] + learned[3]
    assert (clean, toxic) == (25_001 - 2778, 2778)
