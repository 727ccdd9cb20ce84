"""Score texts for toxicity with a convolutional classifier.

A word is embedded as the mean of hashed vectors of its leading letters and of
the word itself, so that unseen forms of a word resemble it. Filters that span
one to three words slide over the text, the strongest answer of each is kept,
and a logistic layer weighs them. All labelled texts are learned from: every task
trains on its share of them, and the changes are averaged after each round. One
text in four is held back from training; these set the scale of the scores and a
threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import documents, stored
from cadence.llm.sums import summed

#: Characters of labelled texts for each task that trains.
TASK_CHARS = 32_000_000

BUCKETS = 1 << 16  # the last one stands for the edge of a text
EMBEDDING = 8
PREFIXES = (4, 5, 6, 7)  # bytes
WORD_BYTES = 24  # longer words are told apart by these and their length
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
EPOCHS = 3
BATCH = 32
RATE = 0.1
FEW = 10  # texts that say as much of a bucket as the share of toxic texts overall
SEED = 11
#: Words handled at once, however long the text.
BLOCK = 200_000

_EDGE = max(WIDTHS)
#: Words are runs of letters and digits; every byte beyond ASCII belongs to one.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
#: For each column of filter weights, how many words before the filter's last it reads.
_BACK = np.concatenate([np.arange(FILTERS * w) // FILTERS for w in WIDTHS])


class Words(NamedTuple):
    """The buckets of every word, ``_EDGE`` empty words before each text, and
    where each text begins (with its last empty word) and ends."""

    buckets: np.ndarray  # word, piece
    begin: np.ndarray
    end: np.ndarray


def split_words(column: pa.Array) -> Words:
    """The words of some texts in lower case."""
    column = pc.utf8_lower(column).cast(pa.large_binary())
    rows = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[rows[0]:rows[-1]]
    rows = rows - rows[0]
    inside = np.append(_IN_WORD[data], False)
    before = np.append(False, inside[:-1])
    before[rows] = False  # a word ends with its text
    begin = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False)
    after[rows[1:] - 1] = False
    length = np.flatnonzero(inside & ~after) + 1 - begin
    data = np.append(data, np.zeros(WORD_BYTES, np.uint8))
    state, buckets = np.full(len(begin), 14695981039346656037, np.uint64), []
    for k in range(WORD_BYTES):
        more = k < length
        if not more.any():
            break
        state = np.where(more, (state ^ data[begin + k]) * np.uint64(1099511628211), state)
        if k + 1 in PREFIXES:
            buckets.append(state)
    buckets += [state] * (len(PREFIXES) - len(buckets))
    buckets.append((state ^ length.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
    held = np.stack([(b >> np.uint64(32)) % np.uint64(BUCKETS - 1) for b in buckets], 1).astype(np.int32)
    first = np.searchsorted(begin, rows)
    edges = np.arange(1, len(rows) + 1) * _EDGE
    return Words(np.insert(held, np.repeat(first[:-1], _EDGE), BUCKETS - 1, axis=0),
                 first[:-1] + edges[:-1] - 1, first[1:] + edges[:-1])


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 200) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


class Network(NamedTuple):
    """Embeddings by bucket, the filters (one column per filter and word they
    span), their biases, and the weights and bias of the last layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    lift: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        words = self.embeddings[buckets[:, 0]]
        for piece in buckets.T[1:]:
            words += self.embeddings[piece]
        words /= buckets.shape[1]
        return words

    def answers(self, buckets: np.ndarray) -> np.ndarray:
        """What each filter says at the word it ends with."""
        words = self.embed(buckets)
        parts, at = words @ self.filters, 0
        said = np.empty((len(words), len(self.lift)), np.float32)
        for n, width in enumerate(WIDTHS):
            mine = said[:, n * FILTERS:(n + 1) * FILTERS]
            mine[:] = self.lift[n * FILTERS:(n + 1) * FILTERS]
            for back in range(width):
                mine[back:] += parts[:len(parts) - back, at:at + FILTERS]
                at += FILTERS
        return said

    def strongest(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each filter, the word at which it answers most strongly, and that
        answer. The words before the first full filter only lead up to it."""
        lead, each = _EDGE - 1, np.arange(len(self.lift))
        at, best = np.full(len(each), lead), np.full(len(each), -np.inf, np.float32)
        for a in range(lead, len(buckets), BLOCK):
            said = self.answers(buckets[a - lead:a + BLOCK])[lead:]
            top = said.argmax(0)
            more = said[top, each] > best
            at[more], best[more] = a + top[more], said[top, each][more]
        return at, best

    def logits(self, w: Words) -> np.ndarray:
        """One per text; long ones are read in blocks."""
        best = np.full((len(w.begin), len(self.lift)), -np.inf, np.float32)
        for a in range(0, len(w.buckets), BLOCK):
            z = min(len(w.buckets), a + BLOCK)
            lead = min(a, _EDGE - 1)
            said = self.answers(w.buckets[a - lead:z])[lead:]
            here = slice(np.searchsorted(w.end, a, "right"), np.searchsorted(w.begin, z))
            edges = np.stack([np.maximum(w.begin[here], a), np.minimum(w.end[here], z)], 1).ravel() - a
            if len(edges):
                top = np.maximum.reduceat(said, edges[:-1] if edges[-1] == len(said) else edges, axis=0)[::2]
                best[here] = np.maximum(best[here], top)
        return np.maximum(best, 0) @ self.out + self.bias


def _log_odds(share: np.ndarray | float) -> np.ndarray:
    return np.log((share + 1e-3) / (1 - share + 1e-3))


def count_buckets(w: Words, toxic: np.ndarray) -> np.ndarray:
    """For each bucket, how many texts hold it: those that are not toxic, and
    those that are. All hold the last one."""
    seen = np.zeros((2, BUCKETS))
    for a, z, t in zip(w.begin, w.end, toxic):
        held = np.zeros(BUCKETS, bool)
        held[w.buckets[a:z]] = True
        seen[int(t)] += held
    return seen.T


def new_network(seen: np.ndarray) -> Network:
    """A network to start from, given what ``count_buckets`` found. Embeddings
    start from how much more often toxic texts hold their bucket, so that the
    strongest answers point at telling words from the first step on."""
    rng = np.random.default_rng(SEED)
    n = FILTERS * len(WIDTHS)
    net = Network(rng.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32),
                  rng.normal(0, 0.3, (EMBEDDING, len(_BACK))).astype(np.float32), np.zeros(n, np.float32),
                  rng.normal(0, 0.1, n).astype(np.float32), np.zeros(1, np.float32))
    share = seen[-1, 1] / max(1, seen[-1].sum())  # zero where nothing is known
    odds = _log_odds((seen[:, 1] + FEW * share) / (seen.sum(1) + FEW)) - _log_odds(share)
    net.embeddings[:, 0] = np.clip(odds, -3, 3)
    net.embeddings[-1] = 0
    net.filters[0] = np.abs(net.filters[0])
    net.out[:] = np.abs(net.out)
    net.bias[:] = _log_odds(share)
    return net


def _past(net: Network) -> Network:
    """For each weight, the squares of its changes so far: none yet."""
    return Network(*(np.full(p.shape, 1e-3, np.float32) for p in net))


def train(w: Words, toxic: np.ndarray, net: Network | None = None, past: Network | None = None) -> Network:
    """Go over the texts once in small batches and change ``net`` and ``past``
    in place; without them, start afresh."""
    net = net or new_network(count_buckets(w, toxic))
    past = past or _past(net)
    n = len(net.lift)
    # Each weight column belongs to a filter and to a word some places before its last.
    of = np.concatenate([np.tile(np.arange(k * FILTERS, (k + 1) * FILTERS), width) for k, width in enumerate(WIDTHS)])

    def step(k: int, change: np.ndarray, rows=slice(None)) -> None:
        past[k][rows] += change ** 2
        net[k][rows] -= RATE * change / np.sqrt(past[k][rows])

    for first in range(0, len(toxic), BATCH):
        grads = [np.zeros(p.shape, np.float32) for p in net[1:]]
        touched, moves = [], []
        for t in range(first, min(first + BATCH, len(toxic))):
            buckets = w.buckets[w.begin[t] - _EDGE + 1:w.end[t]]
            top, best = net.strongest(buckets)
            miss = 1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ net.out + net.bias[0], -30, 30))) - toxic[t]
            grads[2] += miss * np.maximum(best, 0)
            grads[3] += miss
            back = np.where(best > 0, miss * net.out, 0)
            grads[1] += back
            read = buckets[top[of] - _BACK]
            grads[0] += (back[of, None] * net.embed(read)).T
            used = np.flatnonzero(back[of])
            touched.append(read[used])
            moves.append((back[of] * net.filters).T[used] / buckets.shape[1])
        for k, g in enumerate(grads):
            step(k + 1, g / BATCH)
        rows, place = np.unique(np.concatenate(touched), return_inverse=True)
        change = np.zeros((len(rows), EMBEDDING), np.float32)
        np.add.at(change, place.reshape(-1), np.repeat(np.concatenate(moves), w.buckets.shape[1], axis=0))
        step(0, change / BATCH, rows)
        net.embeddings[-1] = 0
    return net


def _flat(net: Network) -> np.ndarray:
    return np.concatenate([p.ravel() for p in net])


def _moved(net: Network, by: np.ndarray) -> Network:
    """``net`` with ``by`` added to its weights in a row."""
    parts = np.split(by.astype(np.float32), np.cumsum([p.size for p in net])[:-1])
    return Network(*(p + x.reshape(p.shape) for p, x in zip(net, parts)))


def train_together(texts: DataFrame) -> Network:
    """Fit a network to all rows of ``texts`` (``text``, ``toxic``). In each
    round every task goes over its own rows; a weight then moves by the mean
    change of the tasks that changed it."""
    def count(batches):
        return sum((count_buckets(split_words(p["text"]), p["toxic"].to_numpy()) for p in _parts(batches)),
                   np.zeros((BUCKETS, 2)))

    net = new_network(summed(texts, count, (BUCKETS, 2)))
    past = _past(net)
    for _ in range(EPOCHS):
        sent = texts.sparkSession.sparkContext.broadcast((net, past))

        def work(batches):
            mine, squares = (Network(*(p.copy() for p in x)) for x in sent.value)
            for part in _parts(batches, 10 * BATCH):
                train(split_words(part["text"]), part["toxic"].to_numpy(), mine, squares)
            change = _flat(mine) - _flat(sent.value[0])
            return np.stack([change, _flat(squares) - _flat(sent.value[1]), change != 0], 1)

        change, squares, tasks = summed(texts, work, (len(_flat(net)), 3)).T
        net, past = _moved(net, change / np.maximum(tasks, 1)), _moved(past, squares / np.maximum(tasks, 1))
    return net


class Classifier(NamedTuple):
    """A network, the line that turns its answers into log odds, and the least
    score of a toxic text by language; ``None`` stands for all others."""

    network: Network
    slope: float
    offset: float
    thresholds: dict[str | None, float]

    def score(self, answers: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * answers.astype(float) + self.offset, -50, 50)))

    def scores(self, column: pa.Array) -> np.ndarray:
        return self.score(self.network.logits(split_words(column)))


def _fit_line(x: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the answers ``x``, each that
    of so many ``texts``, by Newton's method; a weak pull towards slope one
    decides where there is little to see."""
    line, wide = np.array([1.0, 0.0]), np.stack([x, np.ones(len(x))], 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(wide @ line, -30, 30)))
        slope = wide.T @ (texts * p - toxic) + [line[0] - 1, 0.1 * line[1]]
        bend = (wide * (texts * p * (1 - p))[:, None]).T @ wide + np.diag([1, 0.1])
        line = line - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return max(float(line[0]), 1e-3), float(line[1])


def _threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> float:
    """The least score to call toxic that gives the best F1, half way to the
    next lower score; one half where no text is toxic."""
    if not toxic.any():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    s, hits = scores[order], np.cumsum(toxic[order])
    last = np.append(s[1:] != s[:-1], True)  # equal scores fall on one side
    f1 = np.where(last, 2 * hits / (np.cumsum(texts[order]) + toxic.sum()), -1)
    k = int(f1.argmax())
    return float(s[k] + (s[k + 1] if k + 1 < len(s) else 0)) / 2


def calibrate(net: Network, texts: DataFrame) -> Classifier:
    """Set scores and thresholds by all rows of ``texts`` (``text``, ``lang``,
    ``toxic``). Texts count by their answer to two decimals, so that what comes
    back does not grow with them."""
    sent = texts.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        for part in _parts(batches):
            answers = sent.value.logits(split_words(part["text"])).astype(float)
            yield pa.record_batch({"lang": part["lang"], "toxic": part["toxic"], "answer": answers.round(2)})

    levels = texts.mapInArrow(run, "lang string, toxic int, answer double").groupBy("lang", "answer").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).orderBy("lang", "answer").toArrow()
    answers, toxic, many = (levels[c].to_numpy().astype(float) for c in ("answer", "toxic", "texts"))
    lang = np.array(levels["lang"].to_pylist(), object)
    found = Classifier(net, *_fit_line(answers, toxic, many), {})
    scores = found.score(answers)
    found.thresholds[None] = _threshold(scores, toxic, many)
    for one in {x for x in lang if x is not None}:
        own = lang == one
        if toxic[own].sum() >= 5:  # fewer say too little
            found.thresholds[one] = _threshold(scores[own], toxic[own], many[own])
    return found


def learn(rows: DataFrame, labels: DataFrame) -> Classifier:
    """Fit a classifier on all ``rows`` that have ``labels``. One in four, as a
    hash decides, is held back to calibrate it."""
    # The shuffle of the join also deals the texts out to the tasks that train.
    known = stored(rows.join(labels.hint("merge"), "doc_id").select(
        "text", "lang", "toxic", F.xxhash64("doc_id", "text").alias("lot")).sortWithinPartitions("lot"), "toxicity-labels")
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    back = F.pmod("lot", F.lit(4)) == 0
    learned = known.where(~back).select("text", "toxic").coalesce(1 + size // TASK_CHARS)
    return calibrate(train_together(learned), known.where(back))


def score_toxicity(df: DataFrame, labels: DataFrame, held_out: str = "false", id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and score all rows
    of ``df``. Labels for which the SQL condition ``held_out`` over ``doc_id``
    holds are not learned from.

    Per row: ``doc_id``, ``lang``, ``held_out``, ``score`` (0 to 1, from the text
    alone), ``predicted`` (1 from one half on), ``threshold`` of the row's
    language and ``flagged``, whether the score reaches it. A null or empty text
    gets the score of a text without words. Labels without an id or a value are
    passed over; of several for one id the greatest counts. Without any label,
    every score is near zero. Repeated rows get equal
    scores, but for rounding.
    """
    rows = df.select(df[id_col].cast("long").alias("doc_id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"),
                     df[lang_col].cast("string").alias("lang"))
    held = F.coalesce(F.expr(held_out), F.lit(False))
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
             .dropna().where(~held).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = df.sparkSession.sparkContext.broadcast(learn(rows, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = model.value.thresholds
        for part in _parts(batches):
            lang = part["lang"]
            yield pa.record_batch({
                "doc_id": part["doc_id"], "lang": lang, "held_out": part["held_out"],
                "score": model.value.scores(part["text"]),
                "threshold": pa.array([least.get(x, least[None]) for x in lang.to_pylist()], pa.float64())})

    scored = rows.withColumn("held_out", held).mapInArrow(
        score, "doc_id long, lang string, held_out boolean, score double, threshold double")
    return scored.select("doc_id", "lang", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         "threshold", (F.col("score") >= F.col("threshold")).alias("flagged"))


def document_toxicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """Score every document; labels of one in five by id are held out."""
    labels = spark.read.parquet(f"{tables_root.rstrip('/')}/labels.parquet")
    return score_toxicity(documents(spark, tables_root), labels, "crc32(cast(doc_id as string)) % 5 = 0")
