import random
import re
from itertools import permutations

from cadence.llm.filter_audit import filter_interactions


def plain(rows, marks):
    """The audit, document by document and order by order."""
    first = {}
    for i, (doc, text, _) in enumerate(rows):
        key = (doc is None, doc or 0, i)
        first[text or ""] = min(first.get(text or "", key), key)
    docs = []
    for i, (doc, text, lang) in enumerate(rows):
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {f for f, bad in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            bool(re.search("[#$%&*|]", t)), first[t][2] != i]) if bad}
        docs.append((lang or "", fails, *marks.get(doc, (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for k, f in enumerate(order):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                mine = [d for d in docs if d[0] == part and f in d[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), k + 1] = [
                    len(left), len(gone), len(mine) - len([d for d in mine if not d[1] & set(order[:k])]),
                    len([d for d in mine if len(d[1]) == 1]), sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone)]
        for (p, order, step), v in out.items():
            if p == part:
                v.append(shapley[order[step - 1]])
    return out


def test_matches_a_plain_audit(spark):
    rng = random.Random(3)
    some = [f"w{i}" for i in range(400)]

    def text():
        words = rng.choices(some[:rng.choice([20, 400])], k=rng.choice([3, 150, 199, 200, 260]))
        if rng.random() < .3:
            words = [w.upper() for w in words]
        return rng.choice([" ", "\n", "\t ", " "]).join(words) + rng.choice(["", "", " #", "É"])

    texts = [text() for _ in range(60)]
    rows = [(i, rng.choice(texts + [None, "", " "]), rng.choice(["en", "de", None, ""])) for i in range(150)]
    rows += [(None, texts[0], "en"), (None, "on its own", "fr")]
    marks = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)}
    labels = spark.createDataFrame([(i, q, t, "x") for i, (q, t) in marks.items()] + [(None, 1, 1, "x"), (0, None, None, "x")],
                                   "doc_id long, quality int, toxic int, mask string")
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, toxic string")
    got = filter_interactions(docs.repartition(4), labels).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in got} == plain(rows, marks)
    assert len(got) == 600 * len({r[2] or "" for r in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).collect() == []
