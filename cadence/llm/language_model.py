"""Score texts with a maximum-entropy language model.

The probability of a word is factored: first its class given the words before
it, then the word within its class. The class comes from a softmax over hashed
n-gram and skip features; its weights are trained by rounds of gradient updates
that every task computes over its own documents. Classes group words by the
company they keep. Words too rare for a class share one, where their corpus
count decides. The more words a corpus repeats, the more of them have a class,
and the more features there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents, stored, texts
from cadence.llm.sums import summed

CLASSES = 32  # the last one is for rare words
#: Occurrences from which on a word has a class of its own choice.
CLASSED_FROM = 5
#: Words that every task holds; the counts of rarer ones are joined.
HELD_WORDS = 1_000_000
#: Most frequent words, by which the middles of the classes are found.
FITTED_WORDS = 65_536
#: Hashed features are about an eighth of the classed words, but no fewer
#: than these.
FEATURES = 16_384
#: Tokens that a training task reads for each number it sends, where there are
#: so many: what is sent then grows with the texts, not with their files.
TOKENS_PER_SUM = 4
ROUNDS = 2
COMPANY = 16  # most frequent words whose neighbourhood describes a word
SEED = 6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.isin(np.arange(256), [32, *range(9, 14)])
#: Stands for the end of a text; no word is empty.
END = xxhash.xxh3_64_intdigest(b"")


class Tokens(NamedTuple):
    """Distinct tokens of some texts by hash, the token at every place, and
    the borders of the texts."""

    hashes: np.ndarray
    at: np.ndarray
    borders: np.ndarray


def tokenize(column: pa.Array) -> Tokens:
    """Words in lower case (A to Z), each text followed by its end."""
    column = column.cast(pa.large_binary())
    n = len(column)
    rows = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = _LOWER[np.frombuffer(column.buffers()[2] or b"", np.uint8)[rows[0]:rows[-1]]]
    rows = rows - rows[0]
    inside = ~_GAP[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cut = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]  # a word ends with its text
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # Words and the gaps after them, so that the slices cover the buffer.
    slices = pa.LargeBinaryArray.from_buffers(pa.large_binary(), 2 * len(begin), [
        None, pa.py_buffer(np.append(np.stack([begin, end], 1).ravel(), len(data)).astype(np.int64)), pa.py_buffer(data)])
    coded = slices.dictionary_encode()
    used, at = np.unique(coded.indices.to_numpy()[::2], return_inverse=True)
    words = coded.dictionary.take(pa.array(used)).to_pylist()
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, words), END], np.uint64)
    stops = np.searchsorted(begin, rows[1:])
    return Tokens(hashes, np.insert(at, stops, len(words)), np.append(0, stops + np.arange(1, n + 1)))


class Vocabulary(NamedTuple):
    """Held words by rising hash, and their ranks by corpus count."""

    hashes: np.ndarray
    ranks: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Ranks; the number of held words for those that are not."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ranks[at], len(self.hashes)).astype(np.int32)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column in a row, and the borders of the lists."""
    return column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()


def _pairs(sums: dict[int, int], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())], names)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts."""
    def run(batches):
        sums: dict[int, int] = {}
        for part in _parts(batches):
            t = tokenize(part["text"])
            for h, n in zip(t.hashes.view(np.int64).tolist(), np.bincount(t.at, minlength=len(t.hashes)).tolist()):
                sums[h] = sums.get(h, 0) + n
            if len(sums) > 500_000:
                yield _pairs(sums, ["word", "n"])
                sums = {}
        yield _pairs(sums, ["word", "n"])

    return docs.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_texts(docs: DataFrame, vocabulary) -> DataFrame:
    """``docs`` with ``ranks``, the token at every place, and ``missing``, the
    hashes of the tokens that are not held, instead of the text."""
    def run(batches):
        for part in _parts(batches, 1000):
            t = tokenize(part["text"])
            ranks = vocabulary.value.look_up(t.hashes)[t.at]
            gaps = np.flatnonzero(ranks == len(vocabulary.value.hashes))
            yield pa.record_batch({
                "doc_id": part["doc_id"], "held_out": part["held_out"],
                "ranks": pa.ListArray.from_arrays(pa.array(t.borders, pa.int32()), pa.array(ranks)),
                "missing": pa.ListArray.from_arrays(pa.array(np.searchsorted(gaps, t.borders), pa.int32()),
                                                    pa.array(t.hashes[t.at[gaps]].view(np.int64)))})

    return docs.select("doc_id", "held_out", "text").mapInArrow(
        run, "doc_id long, held_out boolean, ranks array<int>, missing array<long>")


def _company(coded: DataFrame, classed: int) -> DataFrame:
    """How often each classed ``word`` follows, and precedes, the commonest
    words: ``n`` for each of them ``near`` it."""
    def run(batches):
        sums = np.zeros(classed * 2 * COMPANY, np.int32)
        for part in _parts(batches, 2000):
            rank, _ = _lists(part["ranks"])
            for a, b, side in ((rank[1:], rank[:-1], 0), (rank[:-1], rank[1:], 1)):
                keep = (a < classed) & (b < COMPANY)
                np.add.at(sums, a[keep] * 2 * COMPANY + b[keep] + side * COMPANY, 1)
        cell = np.flatnonzero(sums)
        yield from _parts([pa.record_batch([cell.astype(np.int32), sums[cell]], ["cell", "n"])], 100_000)

    return coded.select("ranks").mapInArrow(run, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n")).select(
        F.expr(f"int(cell div {2 * COMPANY})").alias("word"), (F.col("cell") % (2 * COMPANY)).alias("near"), "n")


class Classes(NamedTuple):
    """Middles of the classes, and the company that all words keep."""

    middles: np.ndarray
    total: np.ndarray

    def shares(self, company: np.ndarray) -> np.ndarray:
        return np.sqrt((company + 2 * self.total / self.total.sum()) / (company.sum(1, keepdims=True) + 2))

    def nearest(self, shares: np.ndarray) -> np.ndarray:
        return (shares @ self.middles.T - (self.middles ** 2).sum(1) / 2).argmax(1).astype(np.int8)


def fit_classes(company: np.ndarray, counts: np.ndarray) -> Classes:
    """Classes by k-means over the shares of company, frequent words first."""
    found = Classes(np.empty(0), company.sum(0) + 1)
    shares = found.shares(company)
    rng = np.random.default_rng(SEED)
    weight = np.sqrt(counts)
    found = found._replace(middles=shares[
        rng.choice(len(counts), min(len(counts), CLASSES - 1), replace=False, p=weight / weight.sum())])
    for _ in range(12):
        of = found.nearest(shares)
        for c in range(len(found.middles)):
            if (of == c).any():
                found.middles[c] = np.average(shares[of == c], axis=0, weights=weight[of == c])
    return found


def word_classes(coded: DataFrame, counts: np.ndarray) -> np.ndarray:
    """The class of each classed word by rank and, last, that of all others."""
    out = np.full(len(counts) + 1, CLASSES - 1, np.int8)
    if not len(counts):
        return out
    company = stored(_company(coded, len(counts)), "word-company")
    fitted = company.where(F.col("word") < FITTED_WORDS).toArrow()
    known = np.zeros((min(len(counts), FITTED_WORDS), 2 * COMPANY))
    known[fitted["word"].to_numpy(), fitted["near"].to_numpy()] = fitted["n"].to_numpy()
    classes = fit_classes(known, counts[:len(known)])

    def run(batches):
        for batch in batches:
            near, n = batch["near"].flatten(), batch["n"].flatten()
            known = np.zeros((len(batch), 2 * COMPANY))
            known[np.repeat(np.arange(len(batch)), np.diff(_lists(batch["n"])[1])), near.to_numpy()] = n.to_numpy()
            yield pa.record_batch([batch["word"], classes.nearest(classes.shares(known))], ["word", "class"])

    rows = company.groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("c"))
    found = rows.select("word", "c.near", "c.n").mapInArrow(run, "word int, class byte").toArrow()
    out[:-1] = classes.nearest(classes.shares(np.zeros((1, 2 * COMPANY))))  # never beside a common word
    out[found["word"].to_numpy()] = found["class"].to_numpy()
    return out


class Model(NamedTuple):
    """Class of each rank and, last, of rare words, log10 share of each classed word in its class, log10
    of the rare words' total, and the weights of the hashed features."""

    classes: np.ndarray
    within: np.ndarray
    rare: float
    weights: np.ndarray  # features and, last, the bias

    def features(self, rank: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class at each place; hashed features: the word before, the two
        classes before, and the two before that with the last one skipped."""
        classed = len(self.classes) - 1
        rank = np.minimum(rank, classed)
        of = self.classes[rank]
        word, one, two, three = (np.full(len(of), CLASSES) for _ in range(4))
        word[1:], one[1:], two[2:], three[3:] = rank[:-1], of[:-1], of[:-2], of[:-3]
        for k, back in enumerate((one, two, three)):  # nothing is known from before a text
            for j in range(k + 1):
                back[np.minimum(starts + j, len(of) - 1)[starts + j < len(of)]] = CLASSES
        word[starts] = classed + 1
        keys = np.stack([word * 4, (one * 64 + two) * 4 + 1, (two * 64 + three) * 4 + 2]).astype(np.uint64)
        size = np.uint64(len(self.weights) - 1)
        return of, ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % size).astype(np.int64)

    def class_shares(self, features: np.ndarray) -> np.ndarray:
        """The softmax over classes at each place."""
        x = self.weights[features[0]] + self.weights[-1]
        for f in features[1:]:
            x += self.weights[f]
        np.exp(x, out=x)  # a few steps of bounded size leave the sums small
        x /= x.sum(1, keepdims=True)
        return x


def _gradient(coded: DataFrame, model) -> tuple[np.ndarray, np.ndarray]:
    """Per feature and class, how much more often the class comes than the
    model says; per feature, how often it is seen. Summed over all tasks."""
    size = len(model.value.weights) - 1

    def work(batches):
        sums = np.zeros((size, CLASSES + 1), np.float32)
        for part in _parts(batches, 100):
            rank, borders = _lists(part["ranks"])
            of, features = model.value.features(rank, borders[:-1])
            miss = np.ones((CLASSES + 1, len(of)))
            miss[:-1] = -model.value.class_shares(features).T
            miss[of, np.arange(len(of))] += 1
            for f in features:
                both = np.sort(f << 32 | np.arange(len(f)))  # features with their places
                f, place = both >> 32, both & 0xFFFFFFFF
                new = np.diff(f, prepend=-1) != 0
                which = np.empty(len(f), np.int64)
                which[place] = np.cumsum(new) - 1
                sums[f[new]] += np.stack([np.bincount(which, m) for m in miss], 1)
        return sums

    sums = summed(coded.select("ranks"), work, (size, CLASSES + 1))
    return sums[:, :-1], sums[:, -1:]


def train(coded: DataFrame, counts: np.ndarray, rare: int) -> Model:
    """Fit the model on all texts of ``coded``. ``counts`` are those of the
    classed words by rank, ``rare`` is the total of all others."""
    classes = word_classes(coded, counts)
    sizes = np.bincount(classes[:-1], counts, CLASSES)
    within = np.log10(counts / sizes[classes[:-1]])
    sizes[-1] += rare
    size = max(FEATURES, 1 << (len(counts) // 8).bit_length())
    weights = np.zeros((size + 1, CLASSES), np.float32)
    weights[-1] = np.log((sizes + 1) / (sizes.sum() + CLASSES))
    model = Model(classes, within, 0.0, weights)
    share = np.exp(weights[-1])
    coded = coded.coalesce(1 + int(sizes.sum() / (TOKENS_PER_SUM * size * (CLASSES + 1))))
    for _ in range(ROUNDS):
        sent = coded.sparkSession.sparkContext.broadcast(model)
        more, seen = _gradient(coded, sent)
        # Scaled by what the class would get, a step is the log of the ratio
        # of seen to expected; features share it as they act together.
        step = np.log1p(np.maximum(more / (seen * share + 5), -0.98)) / 2
        model = model._replace(weights=np.vstack([model.weights[:-1] + step, model.weights[-1:]]).astype(np.float32))
    return model


def score_texts(df: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows of ``df`` for which the SQL condition ``held_out`` over
    ``doc_id`` is false, and score all rows.

    Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under word
    counts plus one) and ``score`` (that of the model). A null or empty text is
    its end alone. Repeated rows get equal scores.
    """
    spark = df.sparkSession
    docs = texts(df, id_col, text_col).withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
    learned = docs.where("not held_out").select("text")
    counted = stored(count_words(learned), "word-counts")
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counted.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(word)
    coded = stored(code_texts(docs, spark.sparkContext.broadcast(Vocabulary(word[order], order))), "coded-texts")
    classed = n[n >= CLASSED_FROM]
    rare = tokens - int(classed.sum())
    model = train(coded.where("not held_out"), classed, rare)
    model = model._replace(rare=float(np.log10(rare + distinct - len(classed) + 1)))
    logs = np.log10(np.append(n, 0) + 1)
    # For each rank, and last for words not held, its log10 count and what the
    # word adds to its class in the model.
    sent = spark.sparkContext.broadcast((model, logs, np.append(model.within, logs[len(classed):] - model.rare)))
    base = float(np.log10(tokens + distinct + 1))

    def rows(batches):
        """One row per text, and one per word whose count is not held."""
        model, logs, within = sent.value
        for part in _parts(batches, 100):
            rank, borders = _lists(part["ranks"])
            missing, gaps = _lists(part["missing"])
            of, features = model.features(rank, borders[:-1])
            own = np.log10(model.class_shares(features)[np.arange(len(of)), of]) + within[rank]
            n = len(part)
            every = pa.array(np.append(np.arange(n), np.repeat(np.arange(n), np.diff(gaps))))

            def told(sums):
                return np.append(sums, np.zeros(len(missing), sums.dtype))

            yield pa.record_batch({
                **{c: part[c].take(every) for c in ("doc_id", "held_out", "row")},
                "word": pa.array(np.append(np.zeros(n, np.int64), missing), mask=np.arange(len(every)) < n),
                "n_tokens": told(np.diff(borders).astype(np.int64)),
                "n_known": told((np.diff(borders) - np.diff(gaps)).astype(np.int64)),
                "base": told(np.add.reduceat(logs[rank], borders[:-1])),
                "score": told(np.add.reduceat(own.astype(float), borders[:-1]))})

    told = coded.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        rows, "doc_id long, held_out boolean, row long, word long, n_tokens long, n_known long, base double, score double")
    if distinct > HELD_WORDS:
        told = told.join(counted, "word", "left")
    else:
        told = told.withColumn("n", F.lit(None).cast("long"))
    more = F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = told.groupBy("row", "doc_id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"), (F.sum("n_known") + F.count("n")).alias("n_known"),
        F.sum(F.col("base") + more).alias("base"), F.sum(F.col("score") + more).alias("score"))
    return sums.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * base).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_root: str) -> DataFrame:
    """Score every document; one in seven by id is held out of training."""
    return score_texts(documents(spark, tables_root), "crc32(cast(doc_id as string)) % 7 = 2")
