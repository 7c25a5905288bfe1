"""Whitening of embeddings: coordinates on their main directions, each of mean 0 and variance 1.

The covariance is summed up in tasks. Its leading directions are found by spectral divide and conquer: the polar
factor of the covariance less a shift tells the directions above the shift from those below it; each side is then
split again until single directions are left. The polar factor comes from the dynamically weighted Halley iteration
in its QR form (QDWH). Only matrices of the vectors' own length reach the driver and are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.vectors import matrix

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST_ENTRY = 2.0**40  # scaled entries and their sums over a table then fit 64 bits
EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitener:
    """What was learned from the vectors of one length: their number, sums and main directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one column for each component
    variances: np.ndarray
    total_variance: float

    def coordinates(self, entries: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN on directions in which the vectors do not differ."""
        floor = EPSILON * len(self.sums) * self.total_variance
        spread = np.where(self.variances > floor, self.variances, np.nan)
        return (entries - self.sums / self.n) @ self.directions / np.sqrt(spread)


def polar_factor(symmetric: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor: the matrix with each eigenvalue replaced by its sign."""
    size = len(symmetric)
    x, low = symmetric / np.linalg.norm(symmetric), EPSILON  # low: no singular value of x is smaller
    while abs(1 - low) > 4 * EPSILON:
        root = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return (x + x.T) / 2


def leading_directions(symmetric: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns."""
    size = len(symmetric)
    mean = np.trace(symmetric) / size
    spread = np.linalg.norm(symmetric - mean * np.eye(size))
    if size == 1 or spread <= EPSILON * size * np.linalg.norm(symmetric):
        return np.full(min(size, wanted), mean), np.eye(size)[:, :wanted]
    # The mean lies between the largest and the smallest eigenvalue. Should one equal it, a shift beside it will do.
    for nudge in (0, 1e-3, -1e-3, 1e-2, -1e-2):
        signs = polar_factor(symmetric - (mean + nudge * spread / size) * np.eye(size))
        above = round((np.trace(signs) + size) / 2)
        if 0 < above < size and np.abs(signs @ signs - np.eye(size)).max() < 1e-10:
            break
    projector = (signs + np.eye(size)) / 2
    basis = np.linalg.qr(projector @ np.random.default_rng(size).standard_normal((size, above)))[0]
    basis = np.linalg.qr(projector @ basis, mode="complete")[0]
    parts = []
    for side in (basis[:, :above], basis[:, above:]):
        if wanted > 0:
            inner = side.T @ symmetric @ side
            values, vectors = leading_directions((inner + inner.T) / 2, wanted)
            parts.append((values, side @ vectors))
            wanted -= len(values)
    return np.concatenate([v for v, _ in parts]), np.hstack([v for _, v in parts])


def whitenable(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vector has entries, all of them finite and below 2^40."""
    fits = f"size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < {LARGEST_ENTRY}D)"
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(fits)


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row for each component.

    Entries are first scaled to whole numbers. ``deviation`` is the exact squared distance from the mean, times the
    squared number of vectors (null beyond 64 bits); ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the coordinates' covariance is from the identity at most. Vectors that are null or
    empty, or hold null, non-finite or huge entries, are left out. Vectors of each length are whitened by themselves.
    On a component without variance ``whitened`` is null. Repeated ids keep all their rows.
    """
    vectors = whitenable(table)
    sums = _add_up(vectors, lambda x, _: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), {})
    centred = _add_up(vectors, lambda x, m: _product(x - m[0] / m[1]), sums)
    models = {}
    for length, (total, n) in sums.items():
        covariance = centred[length] / n[0]
        variances, directions = leading_directions(covariance, components)
        models[length] = Whitener(int(n[0]), total, directions, variances, float(np.trace(covariance)))
    products = _add_up(vectors, lambda x, m: _product(np.nan_to_num(m.coordinates(x))), models)
    errors = {}
    for length, model in models.items():
        has_spread = np.diag(np.isfinite(model.coordinates(model.sums[None] / model.n)[0]).astype(float))
        errors[length] = float(np.abs(products[length] / model.n - has_spread).max())
    return _coordinates(vectors, models, errors)


def _product(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def _entries(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """Length, ids and scaled entries of a batch's vectors, length by length."""
    lengths = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = batch if (lengths == length).all() else batch.filter(pa.array(lengths == length))
        scaled = np.floor(matrix(rows["embedding"]).astype(np.float64) * SCALE)
        yield int(length), rows["vec_id"], scaled.astype(np.int64) + OFFSET


def _add_up(vectors: DataFrame, measure: Callable, models: dict) -> dict[int, np.ndarray]:
    """For each vector length, the sum of ``measure(entries, model)`` over all vectors.

    Each task sends one matrix for each length; tasks then add the matrices up row by row.
    """
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(models)
    schema = "length int, line int, whole array<long>, real array<double>"

    def lines(totals: dict) -> Iterator[pa.RecordBatch]:
        for (length, line), row in totals.items():
            whole = row.dtype == np.int64
            values = [length], [line], [row if whole else None], [None if whole else row]
            types = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["length", "line", "whole", "real"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for length, _, entries in _entries(batch):
                found = measure(entries, shared.value.get(length))
                totals[length] = totals[length] + found if length in totals else found
        yield from lines({(length, i): row for length, rows in totals.items() for i, row in enumerate(rows)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for length, line, whole, real in zip(*(column.to_pylist() for column in batch.columns)):
                row = np.array(whole if real is None else real)
                key = length, line
                totals[key] = totals[key] + row if key in totals else row
        yield from lines(totals)

    partial = vectors.mapInArrow(measured, schema).repartition("length", "line")
    rows = partial.mapInArrow(added, schema).collect()
    found: dict = {}
    for row in sorted(rows, key=lambda r: r.line):
        found.setdefault(row.length, []).append(row.whole if row.real is None else row.real)
    return {length: np.array(rows) for length, rows in found.items()}


def _coordinates(vectors: DataFrame, models: dict[int, Whitener], errors: dict[int, float]) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((models, errors))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, errors = shared.value
        for batch in batches:
            for length, ids, entries in _entries(batch):
                model = models[length]
                k, rows = len(model.variances), len(entries)
                gaps = entries - model.sums / model.n
                small = model.n**2 * (gaps**2).sum(axis=1) < 2.0**62
                exact = ((model.n * entries[small] - model.sums) ** 2).sum(axis=1)
                deviation = np.zeros(rows, np.int64)
                deviation[small] = exact
                whitened = model.coordinates(entries).ravel()
                share = model.variances / model.total_variance if model.total_variance else np.full(k, np.nan)
                columns = [
                    ids.take(pa.array(np.repeat(np.arange(rows), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * k, model.n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(~small, k)),
                    pa.array(whitened, mask=np.isnan(whitened)),
                    pa.array(np.tile(share, rows), from_pandas=True),
                    pa.array(np.full(rows * k, errors[length])),
                ]
                yield pa.RecordBatch.from_arrays(columns, [name.split()[0] for name in schema.split(", ")])

    schema = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    return vectors.mapInArrow(place, schema)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of every embedding on the eight main directions of all of them."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
