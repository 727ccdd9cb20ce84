"""Fingerprints and groups against a plain comparison of all pairs."""

import random
import re

import xxhash

from cadence.llm import simhash as S


def brute_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, distance=3):
    root = {i: i for i, _ in prints}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: find(i) for i, _ in prints}


def test_fingerprints():
    for text in ["", " \n", "One", "one two", "A b C d É e", "a\xa0b c d\x0be", "x y z " * 400]:
        assert S.fingerprint(text) == brute_print(text)


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = list(enumerate({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) & (1 << 64) - 1
                             for b in base for _ in range(15)}))
    for tile in (20_000, 3):  # the second cuts every bucket into tiles
        monkeypatch.setattr(S, "TILE", tile)
        df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints], "node long, print long")
        roots = {r.node: r.root for r in S.components(S.close_links(df)).collect()}
        assert {i: roots.get(i, i) for i, _ in prints} == brute_groups(prints)


def test_rows_in_rows_out(spark):
    words = [f"word{i}" for i in range(400)]  # made-up text
    rows = [(5, " ".join(words)), (3, " ".join(words)), (9, " ".join([*words[:-1], "end"])), (7, None), (8, " "),
            (6, "else " * 9), (6, "else " * 9), (4, "long " * 100_000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, print int")
    got = sorted((r.doc_id, r.component_id) for r in S.near_duplicates(df).collect())
    want = brute_groups([(i, brute_print(t)) for i, t in dict(rows).items() if i != 4] + [(4, brute_print("long " * 5))])
    assert got == sorted((i, want[i]) for i, _ in rows)
    assert S.near_duplicates(df.limit(0)).count() == 0


def test_null_and_shared_ids_neither_join_nor_drop(spark):
    rng = random.Random(9)
    made = [" ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for _ in range(12)]  # made-up texts
    ids = [None] * 5 + [1] * 4 + [2, 3, 4]
    # Copies, also of two different texts that share the id 1.
    rows = [*zip(ids, made), (1, made[0]), (5, made[5]), (6, made[6]), (7, made[9]), (2, made[9])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in S.keep_one(df).collect()]
    assert sorted(t for _, t in kept) == sorted(made)
    assert {(1, made[5]), (1, made[6]), (2, made[9])} <= set(kept)
