"""Store token ids compactly and read them back.

Ids are kept as one row of ids over all documents in ascending id order, cut
into blocks of fixed size. A block is transposed into bit or byte planes, as
the high planes of small numbers are nearly constant, and every plane is
compressed on its own with zstandard. A dataset is a folder of two tables:

* ``blocks``: shard, block, first (place in the shard), n_ids, the planes, and
  the documents in the block: their ids, starts and whether a text goes on
  from the block before or into the next;
* ``index``: the place of every block among all ids.

A shard is what one task wrote: a range of documents.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.columns import documents, texts
from cadence.llm.word_ids import WordEncoder
from cadence.session import fresh_dir

BLOCK = 65_536

_BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())),
    ("continued", pa.bool_()), ("continues", pa.bool_()), ("by_bit", pa.bool_()), ("planes", pa.list_(pa.binary()))])
_BLOCKS_DDL = ("shard int, block long, first long, n_ids int, doc_ids array<long>, starts array<int>, "
               "continued boolean, continues boolean, by_bit boolean, planes array<binary>")


def to_planes(ids: np.ndarray, by_bit: bool) -> list[bytes]:
    """The compressed planes of 32-bit ids, lowest first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if by_bit:
        planes = [np.packbits(p >> i & 1) for p in planes for i in range(8)]
    return [pack(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int, by_bit: bool) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    if by_bit:
        bits = [np.unpackbits(p, count=n) for p in rows]
        rows = [sum(bits[8 * k + i] << i for i in range(8)) for k in range(4)]
    return np.ascontiguousarray(np.stack(rows, 1).astype(np.uint8)).view("<u4").ravel()


_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.array([chr(b) in string.punctuation for b in range(256)])


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Blanks after a visible ASCII character or a two-byte letter, and ASCII
    punctuation after a Latin letter: there the tokenizer's own pattern always
    starts a new word."""
    starts = data == 32
    before, lead = data[:-1], np.append(0, data[:-2])
    starts[1:] &= (before > 32) & (before < 127) | (before >= 128) & (lead >= 0xC3) & (lead < 0xE0)
    # U+00C0 to U+024F are letters but for the signs of multiplication and division.
    latin = (before >= 128) & (lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((before == 0x97) | (before == 0xB7)))
    starts[1:] |= _MARK[data[1:]] & (_LETTER[before] | latin)
    return starts


def _byte_names() -> dict[int, int]:
    """The characters by which a byte-level vocabulary names bytes: visible ones
    of Latin-1 stand for themselves, all others follow from 256 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b != 0xAD)]
    return {b: 256 + i for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, names = tokenizer.model, _byte_names()
    blank = chr(names[32])

    def encode(words: list[str]) -> list[list[int]]:
        """A blank and Latin letters are one word to the tokenizer's pattern and
        go to its model at once; the rest is left to the pattern."""
        out: list = [None] * len(words)
        rest = []
        for i, w in enumerate(words):
            if w[:1] == " " and w[1:].isalpha() and (w.isascii() or max(w) < "\u0250"):
                named = blank + w[1:] if w.isascii() else w.encode().decode("latin-1").translate(names)
                out[i] = [t.id for t in model.tokenize(named)]
            else:
                rest.append(i)
        for i, e in zip(rest, tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            out[i] = e.ids
        return out

    return WordEncoder(encode, _word_starts)


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int):
    """Document ids, their ids in a row, and the borders between them."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            yield np.array(part["doc_id"].to_pylist(), object), *_encoder(tokenizer_file).ids(part["text"], end_id)


def _cut(encoded: Iterator[tuple], block_size: int, by_bit: bool) -> Iterator[pa.RecordBatch]:
    """Blocks of ``block_size`` ids; only the last of a shard is shorter."""
    shard, block = TaskContext.get().partitionId(), 0
    ids, docs, starts = np.empty(0, np.uint32), np.empty(0, object), np.empty(0, np.int64)

    def row(n):
        nonlocal ids, docs, starts, block
        inside = int(np.searchsorted(starts, n))
        more = inside == len(starts) and n < len(ids) or inside < len(starts) and starts[inside] > n
        out = pa.record_batch([[shard], [block], [block * block_size], [n], [docs[:inside].tolist()],
                               [np.maximum(starts[:inside], 0).astype(np.int32)], [bool(starts[0] < 0)], [bool(more)],
                               [by_bit], [to_planes(ids[:n], by_bit)]], schema=_BLOCKS)
        keep = inside - more  # a text that goes on is in the next block too
        ids, docs, starts, block = ids[n:], docs[keep:], starts[keep:] - n, block + 1
        return out

    for new_docs, new_ids, borders in encoded:
        docs = np.concatenate([docs, new_docs])
        starts = np.concatenate([starts, borders[:-1] + len(ids)])
        ids = np.concatenate([ids, new_ids.astype(np.uint32)])
        while len(ids) >= block_size:
            yield row(block_size)
    if len(ids):
        yield row(len(ids))


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", block_size: int = BLOCK, by_bit: bool = False) -> None:
    """Encode every text, put ``end_id`` after it, and write the dataset to the
    new folder ``path``. A null text is empty: its end id alone. Rows that
    share an id follow one another; an empty table gives empty tables."""
    ordered = texts(df, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda batches: _cut(_encoded(batches, tokenizer_file, end_id), block_size, by_bit),
                       _BLOCKS_DDL).write.parquet(f"{path}/blocks")
    places = df.sparkSession.read.schema(_BLOCKS_DDL).parquet(f"{path}/blocks").select("shard", "block", "first", "n_ids")
    # One row per shard, so the running total is over a short list.
    totals = places.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    places.join(before, "shard").select(
        "shard", "block", (F.col("before") + F.col("first")).alias("start"), "n_ids").write.parquet(f"{path}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = from_planes(b["planes"], b["n_ids"], b["by_bit"])
            borders = [*b["starts"], b["n_ids"]]
            last = len(b["doc_ids"]) - 1
            yield pa.record_batch({
                "doc_id": pa.array(b["doc_ids"], pa.int64()),
                "start": pa.array([b["start"] + s for s in borders[:-1]], pa.int64()),
                "ids": pa.array([ids[a:z].tobytes() for a, z in zip(borders, borders[1:])], pa.binary()),
                "head": pa.array([i > 0 or not b["continued"] for i in range(last + 1)]),
                "tail": pa.array([i < last or not b["continues"] for i in range(last + 1)])})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` as little-endian 32-bit integers. Only texts that cross the border
    of a block are moved between tasks."""
    starts = spark.read.schema("shard int, block long, start long").parquet(f"{path}/index")
    blocks = spark.read.schema(_BLOCKS_DDL).parquet(f"{path}/blocks")
    shards = starts.where("block = 0").select("shard", F.col("start").alias("before"))
    parts = blocks.join(shards, "shard").withColumn("start", F.col("before") + F.col("first")).select(
        "start", "n_ids", "doc_ids", "starts", "continued", "continues", "by_bit", "planes").mapInArrow(
        _read, "doc_id long, start long, ids binary, head boolean, tail boolean")
    # The parts of a text are in a row, each starting where the last one ended.
    crossing = parts.where("not (head and tail)")
    joined = (crossing.groupBy("doc_id")
              .agg(F.array_sort(F.collect_list(F.struct("start", "ids", "head"))).alias("parts"))
              .select("doc_id", F.explode(F.filter("parts", lambda p: p["head"])).alias("p"), "parts")
              .select("doc_id", F.col("p.start").alias("start"), F.filter("parts", lambda q: (
                  q["start"] >= F.col("p.start"))).alias("after"))
              .select("doc_id", "start", F.aggregate(
                  F.slice("after", F.lit(2), F.size("after")),
                  F.struct(F.get("after", F.lit(0))["ids"].alias("ids"), F.lit(True).alias("open")),
                  lambda a, q: F.struct(
                      F.when(a["open"] & ~q["head"], F.concat(a["ids"], q["ids"])).otherwise(a["ids"]).alias("ids"),
                      (a["open"] & ~q["head"]).alias("open")))["ids"].alias("ids")))
    return parts.where("head and tail").select("doc_id", "start", "ids").unionByName(joined)


def document_tokens(spark: SparkSession, tables_root: str, tokenizer_file: str | None = None,
                    end_id: int = 2) -> DataFrame:
    """Write all documents' ids to a new folder in the shared folder, read them
    back, and give each document's place, length and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, tables_root), path, tokenizer_file, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
