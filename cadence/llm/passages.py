"""Find the repeated passages of a corpus, whatever a passage is made of.

Windows go to buckets by minimiser, many at a time as one packed string, and a
function given by the caller judges whole buckets. Three steps keep the traffic
low: minimisers without a second occurrence are dropped before any text moves,
equal strings travel once, and what comes back is spans of each string.

A minimiser that very many texts share would fill one bucket, even if they share
less than a window around it. Its strings go to no bucket: their windows are
grouped one by one, by digest, which spreads them evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.columns import NO_ID, stored, texts
from cadence.llm.windows import Minimisers

#: From so many occurrences on, a minimiser's windows are grouped one by one.
HOT = 2_000
#: Bytes of packed strings judged at a time; whole buckets stay together.
CHUNK = 500_000


class Passage(NamedTuple):
    """``split`` makes units of a text in UTF-8, ``hashes`` numbers them, and
    ``join`` packs some in a row, which ``split`` undoes. A passage is ``window``
    units; ``gram`` of them, a power of two, make a minimiser."""

    window: int
    gram: int
    split: Callable[[bytes], Sequence]
    hashes: Callable[[Sequence], np.ndarray]
    join: Callable[[Sequence], bytes]

    def minimisers(self, units: Sequence) -> Minimisers:
        known = self.hashes(units) if len(units) >= self.window else np.empty(0, np.uint64)
        return Minimisers(known, self.window, self.gram)


def _sketch(batches: Iterator[pa.RecordBatch], passage: Passage) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            found = [passage.minimisers(passage.split(t.as_py().encode())).buckets() for t in part["text"]]
            sizes = [len(b) for b, _ in found]
            none = np.empty(0, np.int64)
            yield pa.record_batch({
                "doc_id": np.repeat(part["doc_id"].to_numpy(), sizes), "row": np.repeat(part["row"].to_numpy(), sizes),
                "bucket": np.concatenate([none, *(b for b, _ in found)]), "n": np.concatenate([none, *(n for _, n in found)])})


def _pack(batches: Iterator[pa.RecordBatch], passage: Passage, with_text: bool) -> Iterator[pa.RecordBatch]:
    """The runs of windows in wanted buckets with a digest: their strings, or
    their places. Strings under a hot minimiser have no bucket."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            out = []
            part = batch.slice(at, 500)
            for doc_id, row, text, wanted, hot in zip(*(part[c] for c in ("doc_id", "row", "text", "wanted", "hot"))):
                if not wanted.is_valid:
                    continue
                units = passage.split(text.as_py().encode())
                for first, many, bucket, hot_run in zip(*map(np.ndarray.tolist, passage.minimisers(units).runs(
                        wanted.values.to_numpy(), hot.values.to_numpy()))):
                    packed = passage.join(units[first:first + many + passage.window - 1])
                    digest = xxhash.xxh3_128_digest(packed)
                    out.append((doc_id.as_py(), None if hot_run else bucket, digest, packed) if with_text else (
                        doc_id.as_py(), row.as_py(), first, digest))
            kinds = ([("doc_id", pa.int64()), ("bucket", pa.int64()), ("digest", pa.binary()), ("packed", pa.binary())]
                     if with_text else
                     [("doc_id", pa.int64()), ("row", pa.int64()), ("first", pa.int64()), ("digest", pa.binary())])
            yield pa.record_batch([pa.array(c, k) for c, (_, k) in zip(list(zip(*out)) or [[]] * 4, kinds)],
                                  [n for n, _ in kinds])


_FOUND_SQL = "digest binary, found array<struct<a:long,b:long,about:long>>"
_FOUND = pa.schema([("digest", pa.binary()), ("found", pa.list_(pa.struct(
    [("a", pa.int64()), ("b", pa.int64()), ("about", pa.int64())])))])

#: Spans (first unit, end, what the judge says about them) for each string.
Judge = Callable[[list[bytes], np.ndarray], list[list[tuple[int, int, int]]]]


def _judge(batches: Iterator[pa.RecordBatch], judge: Judge) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by bucket; every bucket is judged as a whole."""
    def judged(t: pa.Table):
        found = judge(t["packed"].to_pylist(), t["about"].to_numpy())
        spans = [[dict(zip("a b about".split(), s)) for s in spans] for spans in found]
        return pa.record_batch([t["digest"].combine_chunks(), spans], schema=_FOUND)

    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            held.append(part)
            size += part["packed"].nbytes
            if size >= CHUNK:
                table = pa.Table.from_batches(held)
                bucket = table["bucket"].to_numpy()
                last = int(np.searchsorted(bucket, bucket[-1]))
                if last:
                    yield judged(table[:last])
                held = table[last:].to_batches()
                size = sum(b["packed"].nbytes for b in held)
    if sum(map(len, held)):
        yield judged(pa.Table.from_batches(held))


def _windows(batches: Iterator[pa.RecordBatch], passage: Passage) -> Iterator[pa.RecordBatch]:
    """Every window of the strings, by its own digest."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            windows, many = [], []
            for packed in part["packed"].to_pylist():
                units = passage.split(packed)
                many.append(len(units) - passage.window + 1)
                windows += [xxhash.xxh3_128_digest(passage.join(units[a:a + passage.window])) for a in range(many[-1])]
            of = pa.array(np.repeat(np.arange(len(part)), many))
            yield pa.record_batch({
                "window": pa.array(windows, pa.binary()), "digest": part["digest"].take(of),
                "a": pa.array([a for n in many for a in range(n)], pa.int64()), "about": part["about"].take(of)})


def _joined(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows in a row of which the same is said, as one span."""
    for batch in batches:
        spans = []
        for found in batch["found"].to_pylist():
            out: list[dict[str, int]] = []
            for s in sorted(found, key=lambda s: s["a"]):
                if out and out[-1]["about"] == s["about"] and s["a"] <= out[-1]["b"]:
                    out[-1]["b"] = s["a"] + window
                else:
                    out.append({"a": s["a"], "b": s["a"] + window, "about": s["about"]})
            spans.append(out)
        yield pa.record_batch([batch["digest"], spans], schema=_FOUND)


def _grouped_singly(strings: DataFrame, passage: Passage, again: Column) -> DataFrame:
    """What ``_judge`` finds, for strings without a bucket."""
    windows = strings.mapInArrow(lambda b: _windows(b, passage), "window binary, digest binary, a long, about long")
    told = windows.groupBy("window").agg(again.alias("about")).where("about is not null")
    # A window has at most one row per string, and a string few windows.
    return (windows.drop("about").join(told, "window").groupBy("digest").agg(F.collect_list(F.struct("a", "about")).alias("found"))
            .mapInArrow(lambda b: _joined(b, passage.window), _FOUND_SQL))


def cut_passages(df: DataFrame, passage: Passage, shared: Column, about: Column, judge: Judge, again: Column, applies: Column,
                 cut: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], result: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge the passages of all texts and let ``cut`` make the result from
    batches of doc_id, row, text and spans.

    ``shared`` is a condition over all (doc_id, n) of a minimiser, n its
    occurrences in a document. ``about`` aggregates what the judge gets to know
    of equal strings. ``again`` aggregates ``about`` over all strings that hold
    a window to what the judge would say of it, null for nothing. A span counts
    for a document if ``applies`` holds for doc_id and the span ``s``.
    """
    docs = texts(df, id_col, text_col).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("row"), "text")
    sketch = stored(docs.mapInArrow(lambda b: _sketch(b, passage), "doc_id long, row long, bucket long, n long"), "minimisers")
    several = (sketch.groupBy("bucket").agg(shared.alias("shared"), F.sum("n").alias("n")).where("shared")
               .select("bucket", (F.col("n") >= HOT).alias("hot")))
    wanted = sketch.join(several, "bucket").groupBy("doc_id", "row").agg(
        F.collect_set("bucket").alias("wanted"), F.collect_set(F.when(F.col("hot"), F.col("bucket"))).alias("hot"))
    # The texts are dealt out once; all three uses below read the same exchange.
    dealt = docs.repartition("doc_id", "row")
    chosen = dealt.join(stored(wanted, "wanted"), ["doc_id", "row"], "left")
    strings = (chosen.mapInArrow(lambda b: _pack(b, passage, True), "doc_id long, bucket long, digest binary, packed binary")
               # Equal strings have one bucket. As an aggregate it keeps the two filters
               # below behind this exchange, which they share.
               .groupBy("digest", "packed").agg(F.max("bucket").alias("bucket"), about.alias("about")))
    found = (strings.where("bucket is not null").repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda b: _judge(b, judge), _FOUND_SQL).where(F.size("found") > 0)
             .unionByName(_grouped_singly(strings.where("bucket is null"), passage, again)))
    places = chosen.mapInArrow(lambda b: _pack(b, passage, False), "doc_id long, row long, first long, digest binary")
    spans = (places.join(found, "digest").withColumn("s", F.explode("found")).where(applies)
             .groupBy("doc_id", "row").agg(F.collect_set(F.struct(
                 (F.col("s.a") + F.col("first")).alias("a"), (F.col("s.b") + F.col("first")).alias("b"))).alias("spans")))
    return (dealt.join(spans, ["doc_id", "row"], "left").mapInArrow(cut, result)
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def covered(size: int, spans: list[dict] | None) -> np.ndarray:
    """Which of ``size`` units lie in a span."""
    gone = np.zeros(size, bool)
    for s in spans or ():
        gone[s["a"]:s["b"]] = True
    return gone
