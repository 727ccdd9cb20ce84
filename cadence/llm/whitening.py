"""Whiten embeddings: project them on their leading principal components, each
scaled to variance one.

Spark sums the covariance. Its leading eigenvalues are isolated by spectrum
slicing: the signs of the pivots of an LDL^T factorisation tell how many
eigenvalues exceed a shift. Rayleigh quotient iteration then finds each to
double precision, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
#: Embedding entries become whole numbers, exact on every machine.
SCALE, SHIFT = 1024, 100_000
#: Entries beyond this are no measured values; doubles hold all whole numbers below it.
LARGEST = 2.0 ** 40
SEED = 13


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: by
    Sylvester's law, as many as the LDL^T factorisation of the shifted matrix
    has positive pivots. The largest entry decides between pivots of size one
    and two (which have one eigenvalue of either sign), so factors stay small."""
    a = matrix - shift * np.eye(len(matrix))
    count = 0
    while len(a):
        size = np.abs(a)
        k = int(size.diagonal().argmax())
        top = size[k, k]
        np.fill_diagonal(size, 0)
        i, j = np.unravel_index(int(size.argmax()), size.shape)
        if max(top, size[i, j]) == 0:
            break
        if top >= 0.64 * size[i, j]:
            pivot = [k]
            count += int(a[k, k] > 0)
        else:
            pivot = [i, j]
            count += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return count


def _solved(matrix: np.ndarray, shift: float, v: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """A step of inverse iteration, kept at right angles to what is ``found``."""
    while True:
        try:
            v = np.linalg.solve(matrix - shift * np.eye(len(matrix)), v)
            break
        except np.linalg.LinAlgError:  # exactly an eigenvalue
            shift += 1e-15 * (abs(shift) or 1.0)
    v = v / np.abs(v).max()
    for _ in range(2):
        for f in found:
            v = v - (f @ v) * f
    return v / np.linalg.norm(v)


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance, falling, and their unit
    eigenvectors as rows; those that are zero but for rounding are left out.
    Equal eigenvalues get some orthogonal vectors of their common space."""
    scale = float(np.trace(matrix)) if len(matrix) else 0.0
    if not scale > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    a, close = matrix / scale, 1e-13
    rng = np.random.default_rng(SEED)
    values: list[float] = []
    found: list[np.ndarray] = []
    counts = {0.0: len(a), 1.0 + 1e-9: 0}  # the trace bounds them all

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(a, shift)
        return counts[shift]

    counts[1e-12] = eigenvalues_above(a, 1e-12)
    for number in range(1, min(most, counts[1e-12]) + 1):
        low = max(x for x, n in counts.items() if n >= number)
        high = min(x for x, n in counts.items() if n < number)
        while True:
            while high - low > close and not above(low) == number == above(high) + 1:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            # Nothing is nearer to the middle than the eigenvalue in the slice.
            v, value = rng.normal(size=len(a)), (low + high) / 2
            for _ in range(3):
                v = _solved(a, value, v, found)
            for _ in range(12):  # convergence is cubic
                past, value = value, float(v @ a @ v)
                if abs(value - past) <= 1e-16:
                    break
                v = _solved(a, value, v, found)
            value = float(v @ a @ v)
            if high - low <= close or (low <= value <= high and above(max(0.0, value - close)) >= number > above(value + close)):
                break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values.append(value)
        found.append(v)
    return np.array(values) * scale, np.array(found)


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(df: DataFrame, run: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of what ``run`` makes of a batch. Tasks send
    one row per entry, which Spark adds before they reach the driver."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + run(_vectors(batch["x"], width)).ravel()
        if not np.isscalar(total):
            yield pa.record_batch({"at": pa.array(np.arange(len(total))), "part": pa.array(total)})

    kind = "long" if run(np.zeros((1, width), np.int64)).dtype == np.int64 else "double"
    rows = df.select("x").mapInArrow(parts, f"at long, part {kind}").groupBy("at").agg(F.sum("part").alias("part"))
    found = rows.orderBy("at").toArrow()
    return found["part"].to_numpy()


class Whitener(NamedTuple):
    """What is known of all vectors: how many, their sums, the components, their
    eigenvalues and the sum of all eigenvalues."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components / np.sqrt(self.values)[:, None]).T

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Squared distance from the mean times ``n`` squared, exactly; null
        where a long can't hold it."""
        off = self.n * x - self.sums
        if float(np.abs(off).max(initial=0)) ** 2 * x.shape[1] < 2.0 ** 62:
            return pa.array((off ** 2).sum(1))
        exact = [sum(v * v for v in row) for row in off.tolist()]
        return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def usable(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers, of all rows whose
    vector is present and holds no null, endless or immense entry."""
    rows = df.select(df[id_col].cast("long").alias("vec_id"), df[vector_col].cast("array<double>").alias("v"))
    good = F.coalesce(F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < LARGEST)), F.lit(False))
    return rows.where(good).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * SCALE).cast("long") + SHIFT).alias("x"))


def fit_whitener(rows: DataFrame, width: int, most: int = COMPONENTS) -> Whitener:
    """Learn from all ``rows``, which have vectors of ``width`` entries."""
    n = rows.count()
    sums = _summed(rows, lambda x: x.sum(0), width)
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    covariance = _summed(rows, products, width).reshape(width, width) / n
    values, components = leading_components((covariance + covariance.T) / 2, most)
    return Whitener(n, sums, values, components, float(np.trace(covariance)))


def whiten_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   most: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: ``vec_id``, ``component`` (from
    1, by falling variance), ``n`` vectors in all, ``deviation`` (see
    ``Whitener``), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error`` (how far the covariance of all whitened
    vectors is from the identity).

    Null vectors and those with null, non-finite or immense entries are left
    out, as are those whose length is not the most common one (the greater of
    equally common ones). Repeated rows count and are told each. Vectors that
    are all alike have no component and give no row, nor does an empty table.
    """
    rows = usable(df, id_col, vector_col)
    widths = rows.where(F.size("x") > 0).groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width"))
    common = widths.first()
    kind = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return df.sparkSession.createDataFrame([], kind)
    rows = rows.where(F.size("x") == common.width)
    model = fit_whitener(rows, common.width, most)
    k = len(model.values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = model.whiten(x)
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    error = 0.0
    if k:
        first, second = np.split(_summed(rows, moments, common.width) / model.n, [k])
        error = float(np.abs(second.reshape(k, k) - np.outer(first, first) - np.eye(k)).max())

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _vectors(batch["x"], common.width)
            every = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(every), "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, model.n)), "deviation": model.deviations(x).take(every),
                "whitened": pa.array(model.whiten(x).ravel()), "explained": pa.array(np.tile(model.values / model.trace, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, error))})

    return rows.mapInArrow(told, kind)


def whitened_embeddings(spark: SparkSession, tables_root: str) -> DataFrame:
    """The leading components of the ``embeddings`` table."""
    return whiten_vectors(spark.read.parquet(f"{tables_root.rstrip('/')}/embeddings.parquet"))
