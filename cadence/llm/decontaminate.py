"""Find documents that hold test items, also edited or paraphrased ones.

Three-word seeds of the items are looked up in every document. Only rare ones
count: an item's seeds that are far more common in the corpus than its others
say nothing about it. Where seeds hit, the item is aligned with the words around
them by Smith-Waterman, and the score decides.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents, texts

SEED = 3
#: Seeds this many times as common as the item's median seed are left out.
COMMON = 10
#: Characters of items handled in one pass over the documents. More items take
#: more passes, so what each task holds stays bounded.
PASS_CHARS = 20_000_000
#: An item is found when its alignment scores this share of its words, and as
#: many as this.
LEAST_SHARE = 0.5
LEAST_SCORE = 8
#: Items of fewer words may be everyday phrases. They count only where all of one
#: stands, and if one of their seeds comes at most once in so many documents.
LONG = 13
TELLING = 1000

_WORD = re.compile(r"\w+")
#: Characters of scripts that set no blanks between words: Thai, Lao, Burmese,
#: Khmer, Japanese and Chinese. Each counts as a word.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def _grams(units: np.ndarray) -> np.ndarray:
    a, b, c = (units[i:len(units) - SEED + 1 + i] for i in range(SEED))
    out = (a * np.uint64(0xBF58476D1CE4E5B9) + b) * np.uint64(0x94D049BB133111EB) + c
    return out ^ out >> np.uint64(31)


def _units(text: str) -> np.ndarray:
    """A hash per word, upper and lower case alike."""
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return np.array([*map(xxhash.xxh3_64_intdigest, _WORD.findall(text))], np.uint64)


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best local alignment of all of ``item`` within ``words``: its score
    (1 a match, -1 a change, gap or insertion) and the end in ``words``."""
    steps = np.arange(len(words) + 1)
    row, best = np.zeros(len(words) + 1, np.int64), (0, 0)
    for unit in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(words == unit, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        at = int(row.argmax())
        if row[at] > best[0]:
            best = int(row[at]), at
    return best


class Items(NamedTuple):
    """Test items and where their seeds are: sorted seeds, and for each the
    item and the place in it. ``sieve`` tells quickly what is no seed."""

    words: dict[int, np.ndarray]
    seed: np.ndarray
    item: np.ndarray
    place: np.ndarray
    sieve: np.ndarray
    least: dict[int, float]  # the score from which an item is found

    @staticmethod
    def of(words: dict[int, np.ndarray], common: dict[int, int] | None = None, documents: int = 0) -> Items:
        """``common`` tells how often the ``documents`` hold each seed."""
        rows, least = [], {}
        for i, units in words.items():
            grams = _grams(units) if len(units) >= SEED else []
            counts = [(common or {}).get(int(g), 0) for g in grams]
            limit = COMMON * max(1, float(np.median(counts))) if counts else 0
            least[i] = max(LEAST_SHARE * len(units), LEAST_SCORE)
            if len(units) < LONG:
                least[i] = len(units) if counts and min(counts) * TELLING <= documents else np.inf
            rows += [(int(g), i, k) for k, (g, n) in enumerate(zip(grams, counts)) if n <= limit]
        rows.sort()
        seed = np.array([r[0] for r in rows], np.uint64)
        sieve = np.zeros(1 << 22, bool)
        sieve[seed & np.uint64(len(sieve) - 1)] = True
        return Items(words, seed, np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64), sieve, least)

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """Places of ``grams`` that are seeds."""
        at = np.flatnonzero(self.sieve[grams & np.uint64(len(self.sieve) - 1)])
        if not len(at):
            return at
        return at[self.seed[np.minimum(np.searchsorted(self.seed, grams[at]), len(self.seed) - 1)] == grams[at]]

    def found_in(self, units: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, score, start, end) of the best alignment of each item found."""
        if len(units) < SEED:
            return
        grams = _grams(units)
        near: dict[int, set[int]] = defaultdict(set)
        for at in self.hits(grams):
            for k in range(*np.searchsorted(self.seed, [grams[at], grams[at] + np.uint64(1)])):
                near[int(self.item[k])].add(int(at - self.place[k]))
        for i, starts in near.items():
            item, best, done = self.words[i], (0, 0, 0), -1
            n, least, held = len(item), self.least[i], None
            for start in sorted(starts):
                if start + n <= done:  # within what was aligned last
                    continue
                a, z = max(0, start - n // 2), min(len(units), start + 2 * n)
                done = z
                held = held or Counter(item.tolist())
                # No alignment scores more than the words both sides share.
                if sum((held & Counter(units[a:z].tolist())).values()) < least:
                    continue
                score, end = align(item, units[a:z])
                best = max(best, (score, a + max(0, end - n), a + end), key=lambda b: b[0])
            if best[0] >= least:
                yield i, *best


def find_items(df: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and test item it holds: ``doc_id``, ``item_id``,
    ``score``, ``share`` of the item's words, and the words ``start`` to ``end``
    where it lies (about, as edits shift them).

    Items of under three words, null ones too, can't be told from chance and
    are not sought; those of under ``LONG`` words only where the documents are
    enough to tell that they are no everyday phrases. A null document holds no
    item. Items with equal ids are sought each, and told under that id.
    Repeated documents are told each.
    """
    docs = texts(df, id_col, text_col)
    tests = texts(items, item_id, item_text)
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    found = None
    for k in range(passes):
        rows = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        one = _find(docs, [(r.doc_id, r.text) for r in rows])
        found = one if found is None else found.unionByName(one)
    return found


def _find(docs: DataFrame, rows: list[tuple[int, str]]) -> DataFrame:
    ids = [i for i, _ in rows]
    words = {n: _units(t) for n, (_, t) in enumerate(rows)}
    spark = docs.sparkSession
    every = spark.sparkContext.broadcast(Items.of(words))

    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch["text"]:
                units = _units(text.as_py())
                if len(units) >= SEED:
                    grams = _grams(units)
                    seen.update(grams[every.value.hits(grams)].view(np.int64).tolist())
        yield pa.record_batch([pa.array(seen.keys(), pa.int64()), pa.array(seen.values(), pa.int64())], ["seed", "n"])

    counts = docs.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).collect()
    rare = spark.sparkContext.broadcast(Items.of(words, {r.seed % 2 ** 64: r.n for r in counts}, docs.count()))

    def find(batches):
        for batch in batches:
            out = [(doc.as_py(), ids[i], score, score / len(words_of[i]), a, z)
                   for words_of in [rare.value.words] for doc, text in zip(batch["doc_id"], batch["text"])
                   for i, score, a, z in rare.value.found_in(_units(text.as_py()))]
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()
            yield pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 6, kinds)],
                                  ["doc_id", "item_id", "score", "share", "start", "end"])

    return docs.mapInArrow(find, "doc_id long, item_id long, score long, share double, start long, end long")


def keep_clean(df: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that hold no test item, as they are. Rows are told
    apart by their text, as ids may be shared or missing."""
    rows = df.select(F.struct("*").alias("row"), F.xxhash64(df[text_col]).alias("key"), df[text_col].alias("text"))
    found = find_items(rows, items, "key").select(F.col("doc_id").alias("key")).distinct()
    return rows.drop("text").join(found, "key", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document that holds an item of the ``benchmark`` table."""
    return find_items(documents(spark, tables_root), spark.read.parquet(f"{tables_root}/benchmark.parquet"))
