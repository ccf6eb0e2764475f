"""Whitening of vectors: rotated to their principal components and scaled to unit variance.

Sums and products are taken over whole numbers, so the covariance does not
depend on how Spark deals the rows, and a large common offset costs no
precision. The eigenvectors come from a tridiagonal form of the covariance:
bisection finds the leading eigenvalues, inverse iteration their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyglow.llm.vectors import finite, matrix, width_of
from skyglow.session import ship_package

COMPONENTS = 32
#: Eigenvalues closer than this share of the largest get vectors made orthogonal to each other.
CLUSTER = 1e-3
#: Rows multiplied at once; products of centred entries then stay exact in doubles.
CHUNK = 4096


def tridiagonal(matrix_: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the Householder vectors that lead to it."""
    a, mirrors = matrix_.astype(np.float64).copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.sqrt(v @ v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.sqrt(v @ v)
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
        mirrors.append((k + 1, v))
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    q = diagonal[0] - x
    below = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        q = np.where(np.abs(q) < tiny, -tiny, q)
        q = d - x - e * e / q
        below += q < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection down to neighbouring doubles."""
    reach = np.abs(np.r_[off, 0]) + np.abs(np.r_[0, off])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the sought one
    for _ in range(200):
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        under = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(under, middle, low), np.where(under, high, middle)
    return low + (high - low) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    n, tiny = len(diagonal), np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), 1e-300)
    rows = np.zeros((n, 3))
    b = right.copy()
    current = [diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0]
    for k in range(n - 1):
        following = [off[k], diagonal[k + 1] - shift, off[k + 1] if k + 2 < n else 0.0]
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            b[k], b[k + 1] = b[k + 1], b[k]
        pivot = current[0] if abs(current[0]) > tiny else tiny
        factor = following[0] / pivot
        rows[k] = pivot, current[1], current[2]
        b[k + 1] -= factor * b[k]
        current = [following[1] - factor * current[1], following[2] - factor * current[2], 0.0]
    rows[-1, 0] = current[0] if abs(current[0]) > tiny else tiny
    for k in range(n - 1, -1, -1):
        b[k] -= sum(rows[k, j] * b[k + j] for j in (1, 2) if k + j < n)
        b[k] /= rows[k, 0]
        largest = np.abs(b[k:]).max()
        if largest > 1e150:
            b /= largest
    return b


def leading_vectors(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors of close eigenvalues are made orthogonal to those found before.
    """
    diagonal, off, mirrors = tridiagonal(covariance)
    values = leading_values(diagonal, off, count)
    rng, found = np.random.default_rng(1), np.zeros((len(diagonal), count))
    gap, scale = CLUSTER * max(np.abs(values).max(initial=0), 1e-300), np.finfo(float).eps * np.abs(values).max(initial=0)
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > gap:
            first = k
        x = rng.normal(size=len(diagonal))
        for _ in range(4):
            x = _solve(diagonal, off, value - (k - first) * scale, x / np.abs(x).max())
            x /= np.sqrt(x @ x)
            for _ in range(2):
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
            x /= np.sqrt(x @ x)
        found[:, k] = x
    for start, v in reversed(mirrors):
        found[start:] -= 2 * np.outer(v, v @ found[start:])
    return values, found


def _products(centre: np.ndarray):
    """Sums of the products of entries, centred at whole numbers, as one row for each pair of dimensions."""
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            rows = _whole(batch.column("vector"), width) - centre
            for k in range(0, len(rows), CHUNK):
                part = rows[k:k + CHUNK]
                if int(np.abs(part).max(initial=0)) ** 2 * CHUNK < 1 << 53:
                    part = part.astype(np.float64)
                    total += (part.T @ part).astype(np.int64)
                else:
                    part = part.astype(object)
                    total += part.T @ part
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array([str(v) for v in total[i, j]])], names=["i", "j", "product"])
    return run


def _whole(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a column of whole-numbered lists; shorter ones are padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Row count, sums of each dimension, and the covariance with divisor n, rounded only once."""
    sums = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
    by_place, n = {r["i"]: int(r["s"]) for r in sums.collect()}, vectors.count()
    total = [by_place.get(i, 0) for i in range(width)]
    centre = [round(s / n) if n else 0 for s in total]
    products = (vectors.mapInArrow(_products(np.array(centre, np.int64)), "i int, j int, product string")
                .groupBy("i", "j").agg(F.sum(F.col("product").cast("decimal(38,0)")).alias("p")).collect())
    rest = [s - n * c for s, c in zip(total, centre)]
    out = np.zeros((width, width))
    for r in products:
        out[r["i"], r["j"]] = out[r["j"], r["i"]] = (n * int(r["p"]) - rest[r["i"]] * rest[r["j"]]) / (n * n)
    return n, total, out


def _projection(n: int, sums: list[int], axes: np.ndarray):
    """Adds the squared distance from the mean, in units of 1/n, and the whitened components to each row."""
    centre = [s // n for s in sums]
    part = np.array([(s - c * n) / n for s, c in zip(sums, centre)])
    rest = np.array([s - c * n for s, c in zip(sums, centre)], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _whole(batch.column("vector"), len(centre)) - np.array(centre, np.int64)
            whitened = (rows - part) @ axes
            if (int(np.abs(rows).max(initial=0)) + 1) ** 2 * n * n * len(centre) < 1 << 63:
                distance = ((n * rows - rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                distance = [d if d < 1 << 63 else None for d in ((n * rows.astype(object) - rest) ** 2).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(distance, pa.int64()), pa.array(list(whitened), pa.list_(pa.float64()))],
                names=["id", "deviation", "whitened"])
    return run


def _identity_error(whitened: DataFrame, n: int, count: int) -> float:
    """The largest difference between the covariance of the whitened rows and the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = np.zeros((count, count)), np.zeros(count)
        for batch in batches:
            rows, _ = matrix(batch.column("whitened"), count)
            total, sums = total + rows.T @ rows, sums + rows.sum(axis=0)
        i, j = np.indices((count + 1, count)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array(np.vstack([total, sums]).ravel())], names=["i", "j", "x"])
    found = np.zeros((count + 1, count))
    for r in whitened.mapInArrow(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect():
        found[r["i"], r["j"]] = r["x"] / n
    return float(np.abs(found[:count] - np.outer(found[count], found[count]) - np.eye(count)).max(initial=0))


def whitened(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", scale: int | None = None,
             components: int = COMPONENTS) -> DataFrame:
    """Each vector's leading components, scaled to unit variance: one row for each vector and component.

    Vectors of whole numbers are taken as they are; with ``scale``, entries
    become ``floor(scale * x)`` first. The covariance is over all rows, with
    divisor n. Columns: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation`` (squared distance of n * x from the sums of
    all rows; null where 64 bits can't hold it), ``whitened``, ``explained``
    (the component's share of the whole variance) and ``identity_error`` (how
    far the covariance of the result is from the identity).

    Vectors that are null or hold null or non-finite entries are left out; a
    shorter one counts as padded with zeros. Components without variance are
    left out too, so equal rows alone, like an empty table, give no rows.
    """
    spark = rows.sparkSession
    ship_package(spark)
    entries = F.col(f"`{vector}`")
    whole = F.transform(entries, lambda x: F.floor(x.cast("double") * scale) if scale else x.cast("long"))
    good = rows.where(finite(entries)).select(F.col(f"`{vec_id}`").alias("id"), whole.alias("vector"))
    width = width_of(good, "vector")
    n, sums, covariance = _covariance(good, width)
    values, axes = leading_vectors(covariance, min(components, width)) if covariance.any() else (np.zeros(0), np.zeros((width, 0)))
    kept = values > np.finfo(float).eps * width * max(values.max(initial=0), 1e-300)
    values, axes = values[kept], axes[:, kept] / np.sqrt(values[kept])
    schema = f"id {good.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>"
    found = good.mapInArrow(_projection(max(n, 1), sums, axes), schema)
    error = _identity_error(found, max(n, 1), len(values)) if len(values) else 0.0
    share = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]) if len(values) else F.array().cast("array<double>")
    return (found.select("id", "deviation", F.posexplode("whitened").alias("k", "value"))
            .select(F.col("id").alias("vec_id"), (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(share, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")))
