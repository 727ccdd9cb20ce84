"""Add up large arrays of equal shape that every task works out."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of an array that travel together.
BLOCK = 1_024


def _pack(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(blocks.keys(), pa.int32()), pa.array(
        [x.astype(np.float32).tobytes() for x in blocks.values()], pa.binary())], ["block", "sums"])


def summed(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """The sum of what ``work`` makes of each partition of ``df``, an array of
    this ``shape``. Every partition sends its whole array but for blocks of zeros."""
    def run(batches):
        sums = work(batches)
        blocks = {b: sums[b * BLOCK:(b + 1) * BLOCK] for b in range(-(-len(sums) // BLOCK))}
        yield _pack({b: x for b, x in blocks.items() if x.any()})

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for b, x in zip(batch["block"].to_pylist(), batch["sums"].to_pylist()):
                total[b] = total.get(b, 0) + np.frombuffer(x, np.float32).astype(float)
        yield _pack(total)

    kind = "block int, sums binary"
    # Added in two steps, so that no task reads the sums of all others: with n
    # tasks, either step adds about as many as the root of n.
    rows = df.mapInArrow(run, kind).withColumn("part", F.floor(F.sqrt(F.spark_partition_id())))
    rows = rows.repartition("block", "part").mapInArrow(add, kind).repartition("block").mapInArrow(add, kind)
    out = np.zeros(shape)
    for r in rows.collect():
        out[r.block * BLOCK:(r.block + 1) * BLOCK] = np.frombuffer(r.sums, np.float32).reshape(-1, shape[1])
    return out
