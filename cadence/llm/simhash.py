"""Near duplicates by SimHash fingerprints.

A fingerprint has one bit per majority vote of the document's shingle hashes.
To find all pairs within a few bits without comparing everything, fingerprints
are cut into two blocks more than the distance: a close pair then agrees on at
least two whole blocks. Every fingerprint goes to one bucket per pair of
blocks, and buckets are verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.columns import NO_ID, documents, stored, texts
from cadence.llm.components import components

SEED = 42
#: Fingerprints compared at a time; larger buckets are cut into tiles and every
#: pair of tiles is compared, each in a task of its own.
TILE = 20_000


def fingerprint(text: str, shingle: int = 3) -> int:
    """64 bits over the hashes of all word shingles, repeats included. Fewer
    words than a shingle hash as one; no words give zero."""
    words = text.encode().lower().split()  # both touch ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([*map(xxhash.xxh64_intdigest, grams, repeat(SEED))], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(bits)).view(">u8")[0])


def fingerprints(df: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` of the text and ``print`` (the 64 bits as a signed
    long) per row; a null text is empty."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "digest": batch["digest"], "print": prints.view(np.int64)})

    return texts(df, id_col, text_col).withColumn("digest", F.md5("text")).mapInArrow(
        run, "doc_id long, digest string, print long")


def forest(prints: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (position, positions) that connect what lies within ``distance``,
    directly or by steps. Each print is linked once, so a large group of close
    copies gives as many links as members, not as pairs."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            if near.any():
                yield at, rest[near]
                queue.extend(rest[near])
                rest = rest[~near]


def _bucket_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal buckets of rows sorted by bucket."""
    def links(bucket, node, prints):
        edges = np.flatnonzero(np.diff(bucket)) + 1
        out = []
        for a, b in zip(np.append(0, edges), np.append(edges, len(bucket))):
            if b - a > 1:
                out += [(node[a + i], n) for i, near in forest(prints[a:b].view(np.uint64), distance) for n in node[a + near]]
        return pa.record_batch([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        new = [c.to_numpy() for c in batch.columns]
        held = [np.concatenate(x) for x in zip(held, new)]
        last = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0
        yield links(*(x[:last] for x in held))
        held = [x[last:] for x in held]
    yield links(*held)


def close_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between rows of (node, print), prints distinct, that
    connect all prints within ``distance`` bits."""
    ends = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    masks = [sum(1 << b for x in pair for b in range(ends[x], ends[x + 1])) for pair in combinations(range(distance + 2), 2)]
    buckets = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))))
                        for i, m in enumerate(masks)))
    rows = prints.select("node", "print", F.explode(buckets).alias("bucket"))
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    large = rows.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > TILE)
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("tiles")).cast("int")
    tiled = (rows.join(large.select("bucket", tiles.alias("tiles")), "bucket", "left")
             .withColumn("other", F.explode(F.when(F.col("tiles") > 1, F.sequence(F.lit(0), F.col("tiles") - 1))
                                            .otherwise(F.array(F.lit(0)))))
             .select(F.when(F.col("tiles") > 1, F.xxhash64("bucket", F.least(own, "other"), F.greatest(own, "other")))
                     .otherwise(F.col("bucket")).alias("bucket"), "node", "print"))
    return (tiled.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _bucket_links(batches, distance), "a long, b long"))


def groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Every distinct ``print`` and its ``root``, the smallest print that links
    of at most ``distance`` bits reach. Ids play no part, so texts that share
    one, or have none, are not joined by it."""
    nodes = prints.select(F.col("print").alias("node"), "print").distinct()
    roots = components(close_links(nodes, distance))
    return nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("root"))


def near_duplicates(df: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``print`` and ``component_id``: the smallest id that
    links of at most ``distance`` bits reach. Null and empty texts share the
    print zero; rows that share an id each get their own result. A null id comes
    before all others."""
    prints = stored(fingerprints(df, shingle, id_col, text_col).select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "print"), "prints")
    # The smallest document of each print first, as few rows are left then.
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = stored(groups(prints, distance).join(first, "print"), "groups")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("print", "component_id"), "print").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "print",
        F.nullif("component_id", F.lit(NO_ID)).alias("component_id"))


def keep_one(df: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row of ``df`` per group, as it is: that with the smallest id and, of
    different texts under that id, the smallest digest."""
    prints = stored(fingerprints(df, shingle, id_col, text_col), "prints")
    first = prints.groupBy("print").agg(F.min(F.struct("doc_id", "digest")).alias("first"))
    chosen = groups(prints, distance).join(first, "print").groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest"))
    rows = df.select(F.struct("*").alias("row"), df[id_col].cast("long").alias("id"),
                     F.md5(F.coalesce(df[text_col].cast("string"), F.lit(""))).alias("digest"))
    return (rows.join(chosen, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left_semi")
            .dropDuplicates(["id", "digest"]).select("row.*"))


def document_near_duplicates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group."""
    return near_duplicates(documents(spark, tables_root)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
