"""Test items planted in made-up documents, whole and edited."""

import random

import numpy as np

from cadence.llm import decontaminate as D


def plain_alignment(a, b):
    """Textbook Smith-Waterman."""
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if x == y else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
    return max(map(max, rows))


def test_alignment_equals_the_textbook():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(1, 30))
        assert D.align(a, b)[0] == plain_alignment(a, b)


def test_planted_items_are_found_and_others_left(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"v{i}" for i in range(3000)]
    items = [" ".join(rng.choices(words, k=rng.randrange(20, 50))) for _ in range(30)]
    rows, want = [(1000, None), (1001, ""), (1002, "of the and " * 9), (1003, "of the")], set()
    for d in range(200):
        text = rng.choices(words, k=rng.randrange(5, 300))
        if d % 2:
            i = rng.randrange(30)
            item = items[i].upper().split()
            for _ in range(len(item) // 10):  # change, drop and insert words
                at = rng.randrange(len(item))
                item[at:at + 1] = rng.choice([["other"], [], [item[at], "more"]])
            at = rng.randrange(len(text))
            text[at:at] = item
            want.add((d, i))
        rows.append((d, ", ".join(text)))
    tests = spark.createDataFrame([*enumerate(items), (97, None), (98, "of the"), (99, "of the and")], "item_id long, text string")
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")
    for chars in (10 ** 7, 3000):  # the second takes several passes
        monkeypatch.setattr(D, "PASS_CHARS", chars)
        assert {(r.doc_id, r.item_id) for r in D.find_items(df, tests).collect()} == want
    assert D.find_items(df.limit(0), tests).count() == D.find_items(df, tests.limit(0)).count() == 0


def test_clean_rows_stay_whatever_their_id(spark):
    item = " ".join(f"q{i}" for i in range(20))  # made-up item
    rows = [(None, f"before {item} after"), (None, "clean text one"), (1, item), (1, "clean text two"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert {tuple(r) for r in D.keep_clean(df, tests).collect()} == {rows[1], rows[3], rows[4]}


def test_items_in_scripts_without_blanks(spark):
    # Made-up items and documents.
    items = ["水在标准大气压下的沸点是多少摄氏度", "日本で一番高い山の名前は何ですか", "เมืองหลวงของประเทศไทยชื่ออะไร"]
    rows = [(i, f"前文{t}後文 and more") for i, t in enumerate(items)] + [(9, "今天天气很好我们去公园散步吧")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in D.find_items(df, tests).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_everyday_phrases_are_no_test_items(spark):
    # Made-up items and documents.
    plain = "It was one of the best days of the year and we went to the sea in the morning"
    phrases = ["What is one of the", "Which of the best days are long", "one of the best days of the year", "we went to the sea"]
    telling = "Who first crossed lake Ombrizel alone"
    long = " ".join(f"q{i}" for i in range(16))
    edited = long.replace("q5 ", "").replace("q11", "other")
    rows = [(i, f"{plain} {i}") for i in range(2000)] + [(5000, f"Quiz. {telling}? Nobody knows"), (5001, f"Before {edited} after")]
    tests = spark.createDataFrame([*enumerate([*phrases, telling, long])], "item_id long, text string")
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {(r.doc_id, r.item_id) for r in D.find_items(df, tests).collect()} == {(5000, 4), (5001, 5)}
    few = df.where("doc_id < 3 or doc_id >= 5000")  # too few to tell a phrase
    assert {(r.doc_id, r.item_id) for r in D.find_items(few, tests).collect()} == {(5001, 5)}
