"""Quality figures against a plain Python count."""

import re
from collections import Counter

from pyspark.sql import functions as F

from cadence.llm import quality_rules as Q

# Made-up texts, odd ones included.
TEXTS = [
    None, "", " \t\n", "one", "a b c d e f g h a b c d e f g h", "x " * 50,
    "the line\nthe line\n\n  \nthe line \nof and " + "word " * 5,
    "a\x0bb\x0cc\xa0d e # * <tag> | & % $ 😀é",
    "- item one\n- item two…\nmore of the same...\n" * 4,
    " ".join(f"w{i % 37} the" for i in range(400)), "long" * 30_000,
    " ".join(f"plain{i} the of" for i in range(30)),
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    many = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if many[g] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_figures_match_a_plain_count(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS + TEXTS[:3])]
    df = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = Q.judge_quality(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(
            rows[r.doc_id][1]), r.doc_id
    assert got[0].broken_rules[0] == "length"
    assert got[11].kept


def test_repeated_lines_count_by_their_text(spark):
    body = " ".join(f"plain{i} the of" for i in range(30))
    long = " ".join(f"more{i} the of" for i in range(30))
    # Made-up texts: a short heading told twice, and most of a text told twice.
    df = spark.createDataFrame([(1, f"News\n{body}\nNews"), (2, f"{body}\n{body}\n{long}")], "doc_id long, text string")
    got = {r.doc_id: r for r in Q.judge_quality(df).collect()}
    assert got[1].kept and got[1].n_dup_lines == 1
    assert "repeated_lines" in got[2].broken_rules
    assert [r.doc_id for r in Q.keep_good(df).collect()] == [1]


def test_long_texts_are_kept(spark):
    df = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 550000), i -> concat('the word', i)), ' ')").alias("text"))
    got = Q.judge_quality(df).first()
    assert got.n_words == 1_100_000 and got.kept


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert Q.judge_quality(df).count() == 0


def test_no_python_in_the_plan(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = Q.judge_quality(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_clean_texts_in_other_languages_are_kept(spark):
    # Made-up texts.
    texts = ["Wczoraj rano poszliśmy razem nad rzekę, żeby zobaczyć stare łodzie. Pogoda była piękna, a woda spokojna jak nigdy "
             "przedtem. Dzieci bawiły się przy brzegu, podczas gdy dziadek opowiadał historie sprzed wielu lat.",
             "Dün sabah eski tekneleri görmek için birlikte nehre gittik. Hava güzeldi, su her zamankinden daha sakindi. Çocuklar kıyıda "
             "oynarken dedem yıllar önce yaşanmış hikâyeler anlattı ve hepimiz onu dinledik.",
             "Вчера утром мы вместе пошли к реке, чтобы посмотреть старые лодки. Погода была прекрасная, вода спокойная как никогда. "
             "Дети играли у берега, пока дедушка рассказывал истории многолетней давности.",
             "qwrt# zxcv plkj* mnbv$ " * 3 + " ".join(f"hjkl{i}%" if i % 9 == 0 else f"tyui{i}" for i in range(40))]
    df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert [r.kept for r in Q.judge_quality(df).orderBy("doc_id").collect()] == [True, True, True, False]
    assert sorted(r.doc_id for r in Q.keep_good(df).collect()) == [0, 1, 2]


def test_documents_match_a_plain_count(spark, tmp_path):
    spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in Q.document_quality(spark, str(tmp_path)).collect():
        n, *others, repeats = brute(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, *others, repeats)
        assert r.base_failed == (n < 20 or 100 * repeats > 30 * n) and not (r.base_failed and r.kept)
