"""Whitening of embeddings on their leading principal components, found by contour integration.

The covariance is summed up by Spark; it has one row per dimension, so the driver holds it. Its
leading eigenvalues are enclosed by circles in the complex plane. The integral of the resolvent
``(zI - V)^-1`` along a circle, taken by quadrature, turns any vectors into ones of the enclosed
eigenspace, and the Rayleigh-Ritz procedure finds the eigenvectors there. The signs of pivots of
``V - sI`` count the eigenvalues above ``s``. That places the circles and shows that none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SCALE = 256
QUADRATURE_POINTS = 16
WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def scaled(vector: Column) -> Column:
    """Entries as integers, in units of 1 / 256, rounded down; null if an entry is null or not finite."""
    entries = vector.cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long")))


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``value``, by the signs of its pivots.

    A pivot of zero is nudged, as if ``value`` were slightly larger.
    """
    rest = matrix - value * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), 1e-300)
    count = 0
    for k in range(len(rest)):
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else -tiny
        count += pivot > 0
        column = rest[k + 1:, k]
        rest[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return count


def eigenvalue(matrix: np.ndarray, place: int, top: float) -> float:
    """The eigenvalue in ``place`` by falling size, from 1, by bisection to a part in 10 ** 10 of ``top``."""
    low, high = -0.01 * top, top
    while high - low > 1e-10 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= place else (low, middle)
    return (low + high) / 2


def enclosing_circles(matrix: np.ndarray, wanted: int) -> list[tuple[float, float]]:
    """Centres and radii of circles, each around one of the ``wanted`` largest eigenvalues and its equals.

    A circle ends halfway to the nearest eigenvalue outside. Values closer than a millionth of the
    largest possible one share a circle.
    """
    top = np.abs(matrix).sum(axis=1).max() * 1.01
    values = [eigenvalue(matrix, 1, top)]
    while len(values) < len(matrix) and (len(values) <= wanted or values[-2] - values[-1] <= 1e-6 * top):
        values.append(eigenvalue(matrix, len(values) + 1, top))
    cuts = [0, *(k for k in range(1, len(values)) if values[k - 1] - values[k] > 1e-6 * top), len(values)]
    circles = []
    for first, end in zip(cuts, cuts[1:]):
        if first < wanted:
            gaps = [values[k - 1] - values[k] for k in (first, end) if 0 < k < len(values)]
            circles.append(((values[first] + values[end - 1]) / 2, (values[first] - values[end - 1] + min(gaps, default=top)) / 2))
    return circles


def enclosed_components(matrix: np.ndarray, centre: float, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues within a circle, falling, and their unit eigenvectors, as columns."""
    size = len(matrix)
    inside = count_above(matrix, centre - radius) - count_above(matrix, centre + radius)
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    angles = np.pi / 2 * (nodes + 1)  # the lower half of the circle gives the conjugates
    basis = np.random.RandomState(13).normal(size=(size, min(size, inside + max(2, inside // 2))))
    for _ in range(50):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, weights):
            direction = radius * np.exp(1j * angle)
            solved = np.linalg.solve((centre + direction) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (direction * solved).real
        basis, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        found = np.flatnonzero((abs(values - centre) < radius) & (errors < 1e-13 * np.abs(matrix).sum(axis=1).max()))[::-1]
        if len(found) == inside:
            return values[found], basis[:, found]
    raise ArithmeticError(f"{inside} eigenvalues lie within {radius} of {centre}, but {len(found)} were found")


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance and their unit eigenvectors, as columns."""
    found = [enclosed_components(matrix, *circle) for circle in enclosing_circles(matrix, wanted)]
    return np.concatenate([v for v, _ in found])[:wanted], np.hstack([v for _, v in found])[:, :wanted]


def summed_matrix(rows: DataFrame, of_batch, size: int) -> np.ndarray:
    """The sum of ``of_batch(x)`` over all blocks of rows ``x``; a matrix of ``size`` rows."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(of_batch(np.stack(batch.x.to_numpy())) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pd.DataFrame({"i": range(len(total)), "sums": list(total)})

    parts = rows.select("x").mapInPandas(partial, "i int, sums array<double>")
    sums = parts.select("i", F.posexplode("sums").alias("j", "part")).groupBy("i", "j").agg(F.sum("part").alias("total"))
    matrix = np.zeros((size, size))
    for i, j, total in sums.collect():  # one row per pair of dimensions
        matrix[i, j] = total
    return matrix


def whiten(embeddings: DataFrame, folder: str, components: int = 4) -> DataFrame:
    """Every vector of ``embeddings`` (``vec_id, embedding``) on its leading components.

    Returned are ``vec_id, component`` (from 1), ``n`` (distinct vectors, which the covariance is
    taken over), ``deviation`` (sum over dimensions of ``(n * x - S) ** 2``), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error`` (largest entry of
    the whitened vectors' covariance less the identity).

    Vectors that are null, empty, or hold a null or an entry that is not finite are left out, and a
    component without variance has no rows. All vectors must have as many dimensions as the first;
    one that differs raises an error. An empty table has no result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", scaled(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    rows.write.parquet(f"{folder}/scaled")
    rows = spark.read.parquet(f"{folder}/scaled")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    sums = distinct.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum("c").alias("s"), F.count("*").alias("n")).orderBy("i").collect()
    empty = spark.createDataFrame([], WHITENED_SCHEMA + ", identity_error double")
    if not sums:
        return empty
    n, total = sums[0].n, np.array([r.s for r in sums])
    if any(r.n != n for r in sums):
        raise ValueError("vectors differ in their number of dimensions")
    mean = total / n
    covariance = summed_matrix(distinct, lambda x: (x - mean).T @ (x - mean), len(mean)) / n
    if not covariance.any():
        return empty
    values, vectors = leading_components(covariance, components)
    varied = values > 1e-12 * values[0]
    values, vectors = values[varied], vectors[:, varied]
    explained, project = values / np.trace(covariance), vectors / np.sqrt(values)
    centre = summed_matrix(distinct, lambda x: np.diag(((x - mean) @ project).sum(axis=0)), len(values)).diagonal() / n

    def products(x: np.ndarray) -> np.ndarray:
        whitened = (x - mean) @ project - centre
        return whitened.T @ whitened

    error = float(np.abs(summed_matrix(distinct, products, len(values)) / n - np.eye(len(values))).max())

    def on_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(values)
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch.x.to_numpy())
            # sums of 64-bit integers are exact modulo 2 ** 64, and so is the result if it fits
            deviation = ((n * x - total) ** 2).sum(axis=1)
            yield pd.DataFrame({
                "vec_id": batch.vec_id.astype("Int64").repeat(k), "component": np.tile(np.arange(1, k + 1), len(batch)), "n": n,
                "deviation": deviation.repeat(k), "whitened": ((x - mean) @ project).ravel(), "explained": np.tile(explained, len(batch))})

    return rows.mapInPandas(on_components, WHITENED_SCHEMA).withColumn("identity_error", F.lit(error))
