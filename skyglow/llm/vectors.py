"""Vector columns as NumPy matrices, and random bounded samples of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column | str) -> Column:
    """True for a vector that is not null and whose entries are all finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    entries = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(entries, F.lit(False))


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a list column as doubles, and which of them are usable.

    A vector is usable if it is not null and all its entries are finite; others
    become zeros. Shorter vectors are padded with zeros up to ``width``.
    """
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = entries
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)
    out[~usable] = 0
    return out, usable


def units(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; zero rows stay zero. Very large and very small entries do no harm."""
    largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows = rows / np.where(largest > 0, largest, 1)
    length = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


def width_of(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def sampled(rows: DataFrame, size: int, *identity: str) -> DataFrame:
    """About ``size`` rows, or all of a smaller table, chosen by a hash of their identity."""
    share = min(1.0, size / max(1, rows.count()))
    place = F.pmod(F.xxhash64(F.lit("sample"), *identity), F.lit(1 << 30))
    return rows.where(place < int(share * (1 << 30)) if share < 1 else F.lit(True))
