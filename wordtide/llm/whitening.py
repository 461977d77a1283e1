"""Whiten vectors: project them on their leading principal components, each scaled to variance one.

Sums and covariances are added up over all distinct vectors by the tasks; only a matrix with one row and column
for each dimension reaches the driver. Its leading eigenvectors come from contour integration (FEAST): a circle
around an interval of eigenvalues, along which shifted systems are solved, filters random vectors down to the
space of exactly those eigenvalues, and a small Rayleigh-Ritz problem tells them apart. How many eigenvalues lie
above a bound is known beforehand from the signs of a factorization, so none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.session import Scratch


# ---------------------------------------------------------------- eigenvalues in an interval

def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed a bound, by the signs of its pivots.

    Sylvester's law: a factorization L D L' keeps the number of positive eigenvalues. Pivots of one or two rows
    are chosen so that it is stable.
    """
    rest, positive = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        i = int(diagonal.argmax())
        off = np.abs(rest - np.diag(np.diag(rest)))
        a, b = np.unravel_index(int(off.argmax()), off.shape)
        if diagonal[i] >= 0.64 * off[a, b]:
            chosen = [i]
            positive += int(rest[i, i] > 0)
            if not diagonal[i]:
                break
        else:
            # A two-row pivot with a dominant outer part has one eigenvalue of each sign.
            chosen = [a, b]
            positive += 1
        others = np.delete(np.arange(len(rest)), chosen)
        side = rest[np.ix_(others, chosen)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(chosen, chosen)], side.T)
    return positive


def eigen_interval(matrix: np.ndarray, low: float, high: float, count: int, known: np.ndarray, points: int = 8,
                   rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between two bounds, largest first, and their unit eigenvectors as columns.

    ``known`` holds eigenvectors found before, in other intervals; the new ones are orthogonal to them.
    """
    size, scale = len(matrix), max(np.abs(matrix).max(), np.finfo(float).tiny)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(points)
    # The matrix is real and symmetric: half the circle gives the other half.
    turns = np.exp(-0.5j * np.pi * (nodes - 1))
    shifted = np.stack([(middle + radius * t) * np.eye(size) - matrix for t in turns])
    space = np.random.default_rng(11).standard_normal((size, min(size - known.shape[1], count + count // 2 + 8)))
    for _ in range(rounds):
        solved = np.linalg.solve(shifted, np.broadcast_to(space.astype(complex), (points, *space.shape)))
        filtered = np.einsum("p,pij->ij", weights / 2 * radius * turns, solved).real
        basis = np.linalg.qr(filtered - known @ (known.T @ filtered))[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ inner
        inside = np.flatnonzero((values > low) & (values <= high))[::-1]
        found = space[:, inside]
        error = np.abs(matrix @ found - found * values[inside]).max(initial=0.0)
        if len(inside) == count and error <= 1e-14 * size * scale:
            break
    else:
        if len(inside) != count or error > 1e-9 * size * scale:
            raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")
    return values[inside], found


def _bound(matrix: np.ndarray, most: int, high: float, low: float) -> tuple[float, float]:
    """A narrow interval: more than ``most`` eigenvalues lie above its lower end, no more above its upper end."""
    width = 1e-3 * (high - low)
    while high - low > width or count_above(matrix, low) > most + 1 and high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) > most else (low, middle)
    return low, high


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` leading eigenvalues and eigenvectors; directions without variance are left out."""
    total = float(np.trace(covariance))
    values, vectors = np.empty(0), np.empty((len(covariance), 0))
    if not total > 0:
        return values, vectors
    none = 1e-12 * total
    all_there = count_above(covariance, none)
    wanted = min(most, all_there)
    high = _bound(covariance, 0, total * (1 + 1e-9), 0.0)[1]
    # From the top down in intervals whose ends differ fourfold at most: a wide circle parts small values badly.
    while len(values) < wanted:
        count = min(wanted, max(count_above(covariance, high / 4), len(values) + 1))
        # An interval ends in the middle of the gap below its last eigenvalue; equal ones leave none and stay together.
        last = _bound(covariance, count - 1, high, none)[0]
        following = none if count == all_there else _bound(covariance, count, high, none)[1]
        low = (last + following) / 2 if following < last else last
        high = min(high, _bound(covariance, len(values), high, none)[1])
        found = eigen_interval(covariance, low, high, count_above(covariance, low) - len(values), vectors)
        values, vectors, high = np.r_[values, found[0]], np.c_[vectors, found[1]], low
    return values[:most], vectors[:, :most]


# ---------------------------------------------------------------- over a table

def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _sums(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(0) if len(batch) else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), pa.array(total)], ["place", "total"])
    return rows


def _products(n: int, sums: np.ndarray):
    """Each task's part of the covariance's upper half, from centred vectors."""
    upper = np.triu_indices(len(sums))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if len(batch):
                centred = (_matrix(batch.column(0)) * n - sums) / n
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(upper[0].astype(np.int32)), pa.array(upper[1].astype(np.int32)),
                                          pa.array(total[upper])], ["i", "j", "total"])
    return rows


def whiten(vectors: DataFrame, *, key: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """Each vector on each component: key, component, n, deviation, whitened, explained, identity_error.

    Vectors hold whole numbers, so that sums over any number of them are exact. Means and covariances are taken over
    the ``n`` distinct vectors. ``whitened`` is the centred vector's part along the component, over that component's
    standard deviation; components count from 1 by falling variance, and ``explained`` is their share of it.
    ``deviation`` is the exact sum over the dimensions of (n * entry - sum of the entries) squared. ``identity_error``
    says how far the whitened vectors' covariance is from the identity at most.

    Rows whose vector is null, empty, holds a null or has another length than most are left out. Fewer components come back
    where the vectors vary in fewer directions, and none where all are equal. Equal keys keep their rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("vector")).where(
        (F.size("vector") > 0) & ~F.exists("vector", lambda c: c.isNull()))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 1
    rows = rows.where(F.size("vector") == length)
    fit = Scratch(rows.select("vector").distinct(), "distinct-vectors").table
    n = fit.count()
    sums, covariance = np.zeros(length, np.int64), np.zeros((length, length))
    for place, total in fit.mapInArrow(_sums(length), "place int, total long").groupBy("place").sum("total").collect():
        sums[place] = total
    for i, j, total in (fit.mapInArrow(_products(max(n, 1), sums), "i int, j int, total double")
                        .groupBy("i", "j").agg(F.sum("total")).collect()):
        covariance[i, j] = covariance[j, i] = total / max(n, 1)
    values, directions = leading_components(covariance, components)
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0))
    explained = values / max(float(np.trace(covariance)), np.finfo(float).tiny)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(values):
                continue
            apart = _matrix(batch.column(1)) * n - sums
            if float(np.abs(apart).max()) ** 2 * length < 2.0 ** 62:
                deviation = pa.array((apart ** 2).sum(1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(sum(a * a for a in row)) for row in apart.tolist()], pa.decimal128(38, 0))
            every, k = pa.array(np.repeat(np.arange(len(batch)), len(values))), len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(every), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), k)),
                 pa.array(np.full(k * len(values), n)), deviation.take(every), pa.array((apart / n @ scaled).ravel()),
                 pa.array(np.tile(explained, k)), pa.array(np.full(k * len(values), error))],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(whitened, f"key {kind}, component int, n long, deviation decimal(38,0), whitened double, "
                                     "explained double, identity_error double").withColumnRenamed("key", key)
