"""Whitening of embeddings along their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The data is
only ever multiplied by a few columns at a time: one pass over the stored
vectors gives the covariance times a narrow basis. A polynomial of such
products damps everything below the wanted part of the spectrum; then the
basis is made orthonormal, turned to the Ritz vectors, and the residuals of the
wanted ones decide whether to go on.

Entries are quantised to whole numbers, so that equal vectors are equal exactly
and means and deviations have no rounding error.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.storage import prepare, read_corpus, stored

COMPONENTS = 16
#: Steps to one unit of an embedding's entry, and what is added to their number.
STEPS, SHIFT = 64, 1_000_000
#: Entries from here on don't fit a whole number and count as infinite.
TOO_LARGE = float(1 << 55)
#: Relative residual at which a component is certain, and where iteration may end without progress.
CERTAIN, CLOSE = 1e-14, 1e-10
#: Growth of the leading component over the damped ones in one filter; more would drown the others.
GROWTH = 1e8
MOST_CYCLES = 200

RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
          "explained double, identity_error double")


class Spectrum(NamedTuple):
    """Unit eigenvectors of a covariance in columns, by falling eigenvalue."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray


class Fit(NamedTuple):
    """Sums over the distinct vectors, and what whitens a vector."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float


def _filter(product: Callable, found: Spectrum, wanted: int) -> np.ndarray:
    """Apply a Chebyshev polynomial that is small on the spectrum below the found values."""
    half = found.values[-1] / 2
    place = found.values[0] / half - 1
    degree = max(2, int(math.acosh(GROWTH) / math.acosh(max(place, 1 + 1e-9))))
    rate = math.acosh(max(found.values[wanted - 1] / half - 1, 1 + 1e-9))
    degree = min(degree, 2 + int(-math.log(CERTAIN) / rate), 40)
    first = scale = 1 / place
    before, now = found.vectors, (found.products - half * found.vectors) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (2 * following / half * (product(now) - half * now)
                            - scale * following * before)
        scale = following
    return now


def leading_spectrum(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
                     ) -> Spectrum:
    """The ``wanted`` leading eigenpairs of a symmetric, non-negative matrix.

    ``product`` multiplies the matrix by some columns. The basis is twice as
    wide as what is wanted, so that the damped part lies well below it.
    """
    width, best = min(size, 2 * wanted), math.inf
    basis = np.random.default_rng(0).standard_normal((size, width))
    for _ in range(MOST_CYCLES):
        basis = np.linalg.qr(basis)[0]
        products = product(basis)
        values, turn = np.linalg.eigh((basis.T @ products + products.T @ basis) / 2)
        order = np.argsort(values)[::-1]
        turn = turn[:, order]
        found = Spectrum(np.maximum(values[order], 0), basis @ turn, products @ turn)
        residual = np.linalg.norm(found.products - found.vectors * found.values, axis=0)[:wanted].max()
        residual /= found.values[0] or 1
        if residual <= CERTAIN or width == size or best / 2 < residual <= CLOSE:
            return Spectrum(*(part[..., :wanted] for part in found))
        best = min(best, residual)
        # If what lies below the basis is zero, there is nothing to damp.
        damped = found.values[-1] > found.values[0] * 1e-12
        basis = _filter(product, found, wanted) if damped else found.products
    raise ArithmeticError(f"no certain components after {MOST_CYCLES} cycles")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, size)


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        steps = np.floor(entries * STEPS).astype(np.int64) + SHIFT
        rows = steps.reshape(len(batch), -1) if len(batch) else []
        yield pa.record_batch([batch["vec_id"], pa.array([row.tobytes() for row in rows], pa.binary())],
                              ["vec_id", "vector"])


def quantised(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (64-bit whole numbers as bytes) of every usable row.

    Rows are left out if the vector is null or empty, holds a null, infinite or
    too large entry, or has another length than most vectors.
    """
    prepare(embeddings.sparkSession)
    usable = embeddings.select("vec_id", "embedding").where(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda entry: entry.isNotNull() & (F.abs(entry) < TOO_LARGE)))
    size = F.size("embedding")
    lengths = usable.groupBy(size.alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    return stored(usable.where(size == (usual["size"] if usual else 0)).mapInArrow(
        _quantise, "vec_id bigint, vector binary"), "whole-vectors")


def _sum(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Exact sums of each entry, and of all squares as number ``size``."""
    sums = [0] * (size + 1)
    for batch in batches:
        rows = _matrix(batch["vector"], size) - SHIFT
        small = not len(rows) or int(np.abs(rows).max()) < 1 << 20
        whole = rows if small else rows.astype(object)
        sums = [a + int(b) for a, b in zip(sums, [*whole.sum(axis=0), (whole * whole).sum()])]
    yield pa.record_batch([pa.array(range(size + 1), pa.int32()),
                           pa.array(map(Decimal, sums), pa.decimal128(38))], ["cell", "value"])


def _multiply(batches: Iterator[pa.RecordBatch], mean: np.ndarray, basis: np.ndarray
              ) -> Iterator[pa.RecordBatch]:
    """This task's part of the centred data's XᵀXQ."""
    part = np.zeros(basis.shape)
    for batch in batches:
        centred = _matrix(batch["vector"], len(mean)) - SHIFT - mean
        part += centred.T @ (centred @ basis)
    yield pa.record_batch([pa.array(range(part.size), pa.int32()), part.ravel()], ["cell", "value"])


def _add_up(vectors: DataFrame, task: Callable, kind: str) -> list:
    """Sums per cell over all tasks; only as many numbers as there are cells reach the driver."""
    parts = vectors.mapInArrow(task, f"cell int, value {kind}")
    totals = parts.groupBy("cell").agg(F.sum("value").cast(kind).alias("value")).collect()
    return [value for _, value in sorted(totals)]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """Fit on each distinct vector once; ``None`` without any.

    Components on which the vectors don't differ are left out.
    """
    distinct = stored(vectors.select("vector").distinct(), "distinct-vectors")
    first = distinct.first()
    if first is None:
        return None
    n, size = distinct.count(), len(first["vector"]) // 8
    *sums, squares = map(int, _add_up(distinct, partial(_sum, size=size), "decimal(38,0)"))
    mean = np.array([total / n for total in sums])
    trace = (n * squares - sum(total * total for total in sums)) / n / n

    def covariance(basis: np.ndarray) -> np.ndarray:
        cells = _add_up(distinct, partial(_multiply, mean=mean, basis=basis), "double")
        return np.array(cells).reshape(basis.shape) / n

    found = leading_spectrum(covariance, size, min(components, size))
    kept = found.values > trace * 1e-12
    weights = found.vectors[:, kept] / np.sqrt(found.values[kept])
    whitened = weights.T @ (found.products[:, kept] / np.sqrt(found.values[kept]))
    error = float(np.abs(whitened - np.eye(len(whitened))).max(initial=0))
    return Fit(n, sums, weights, found.values[kept] / (trace or 1), error)


def _deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of squares of ``n * x - sum`` per row, exact; ``None`` beyond 64 bits."""
    largest = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums))
    if largest ** 2 * len(sums) >= 1 << 63:
        rows = rows.astype(object)
    apart = n * rows - np.array(sums, rows.dtype)
    return [total if total < 1 << 63 else None for total in map(int, (apart * apart).sum(axis=1))]


def _project(batches: Iterator[pa.RecordBatch], fit: Fit) -> Iterator[pa.RecordBatch]:
    mean, count = np.array([total / fit.n for total in fit.sums]), fit.weights.shape[1]
    for batch in batches:
        rows = _matrix(batch["vector"], len(mean)) - SHIFT
        row = np.repeat(np.arange(len(rows)), count)
        deviations = pa.array(_deviations(rows, fit.n, fit.sums), pa.int64())
        yield pa.record_batch([
            batch["vec_id"].take(pa.array(row)),
            pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
            pa.array(np.full(len(row), fit.n)), deviations.take(pa.array(row)),
            ((rows - mean) @ fit.weights).ravel(), np.tile(fit.explained, len(rows)),
            np.full(len(row), fit.identity_error)],
            ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's whitened coordinates, a row per component.

    ``deviation`` is the vector's squared distance from the mean times the
    square of ``n``, the number of distinct vectors, as a whole number (null if
    it exceeds 64 bits). ``explained`` is the component's share of the
    variance, and ``identity_error`` how far the whitened covariance is from
    the identity. Repeated and null ids are kept. There are no rows if no
    vectors differ.
    """
    vectors = quantised(embeddings)
    fit = fit_whitening(vectors, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    return vectors.mapInArrow(partial(_project, fit=fit), RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of the ``embeddings`` table."""
    return whiten(read_corpus(spark, data_dir, "embeddings"))
