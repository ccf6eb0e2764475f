"""Distributed ranks, exact splits, batches and samples.

A global ``row_number`` puts every row into one task. Here the rows first get
an order-preserving bucket (a time bucket, or the top bits of a hash); the
bucket sizes form a small table whose running sum gives each bucket's first
position, and a ``row_number`` inside each bucket does the rest.

A split needs no rank for every row, only the keys at its boundaries. These
are found from counts, and each row is then compared with them where it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyglow.operators.timeseries import MICROS_PER_MINUTE

# Rows that a bucket of hashes holds on average when rows are ranked by a hash.
BUCKET_ROWS = 100_000
# Each pass of the search for a boundary key tells its next bits, from 2**SEARCH_BITS counts.
SEARCH_BITS = 12


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random key fixed by the seed and the row's identity."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def hash_bucket(key: Column, rows: int) -> Column:
    """Order-preserving bucket of a 64-bit hash: as many of its top bits as the number of rows calls for."""
    return F.shiftright(key, 64 - max(1, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))))


def time_bucket(time_col: str, bucket_us: int = MICROS_PER_MINUTE) -> Column:
    """Order-preserving bucket of an instant: its minute (or other width)."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)).cast("long")


def distributed_position(df: DataFrame, order: Sequence[Column], bucket: Column,
                         keys: Sequence[str] = (), out: str = "position") -> DataFrame:
    """0-based position of each row in ``order`` within each group of ``keys``.

    ``bucket`` must not decrease along ``order``. The per-bucket counts form a
    table of groups times buckets, far smaller than the rows; adaptive
    execution broadcasts it back when it is under the broadcast threshold.
    """
    keys = list(keys)
    staged = df.withColumn("_pb", bucket)
    counts = staged.groupBy(*keys, "_pb").agg(F.count(F.lit(1)).alias("_pc"))
    before = Window.partitionBy(*keys).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_po", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
               .drop("_pc"))
    inside = Window.partitionBy(*keys, "_pb").orderBy(*order)
    return (staged.join(offsets, [*keys, "_pb"])
            .withColumn(out, (F.col("_po") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_pb", "_po"))


def sort_by_time(df: DataFrame, time_col: str = "created_at", id_col: str = "entry_id",
                 out: str = "position", bucket_us: int = MICROS_PER_MINUTE) -> DataFrame:
    """Number readings from 0 by (time, id) over the whole table."""
    return distributed_position(df, [F.col(time_col), F.col(id_col)],
                                time_bucket(time_col, bucket_us), out=out)


def split_sizes(n: int, val: float = 0.1, test: float = 0.1) -> tuple[int, int, int]:
    """(train, val, test) sizes: test = ceil(t n), val = ceil(v / (1 - t) (n - test))."""
    n_test = math.ceil(test * n)
    n_val = math.ceil(val / (1 - test) * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def keys_at_ranks(df: DataFrame, key: Column, ranks: Iterable[int]) -> dict[int, tuple[int, int, int]]:
    """For each 0-based rank below the row count: the key there, the rank among rows of that key, and their number.

    ``key`` is a 64-bit integer without nulls. Each pass counts the rows by the
    next bits of the keys that agree with a boundary so far, so the rows are
    never shuffled and at most 4,096 counts for each rank reach the driver.
    """
    rows = df.select(key.alias("_key"))
    before, bins, found, shift = dict.fromkeys(ranks, 0), {}, {}, 64
    while len(found) < len(before):
        inside = rows.filter(F.shiftright("_key", shift).isin(*set(bins.values()))) if bins else rows
        known, shift = shift, max(0, shift - SEARCH_BITS)
        counts = (inside.groupBy(F.shiftright("_key", shift).alias("bin"))
                  .agg(F.count("*").alias("n"), F.min("_key").alias("low"), F.max("_key").alias("high")).collect())
        counts.sort(key=lambda c: c["bin"])
        for rank in before.keys() - found.keys():
            for c in counts:
                if rank in bins and c["bin"] >> (known - shift) != bins[rank]:
                    continue
                if before[rank] + c["n"] > rank:
                    break
                before[rank] += c["n"]
            bins[rank] = c["bin"]
            if c["low"] == c["high"]:
                found[rank] = c["low"], rank - before[rank], c["n"]
        bins = {rank: b for rank, b in bins.items() if rank not in found}
    return found


def assign_parts(df: DataFrame, key: Column, ties: Sequence[str], parts: Sequence[tuple[str, int]], out: str) -> DataFrame:
    """Name the part of each row: the first rows by (key, ties) get the first part, the next ones the second, and so on.

    ``parts`` holds names and exact sizes that add up to the row count. Only rows whose key equals
    a boundary's, where several do, are sorted; keys should therefore be nearly unique.
    Rows equal in ``ties`` are told apart by their other columns, so that each evaluation gives the same parts.
    """
    ends = list(accumulate(size for _, size in parts))
    bounds = keys_at_ranks(df, key, {end for end in ends if end < ends[-1]})
    staged = df.withColumn("_key", key).withColumn("_tie", F.lit(0))
    shared = {k for k, _, n in bounds.values() if n > 1}
    if shared:
        at_bound = F.col("_key").isin(*shared)
        order = F.row_number().over(Window.partitionBy("_key").orderBy(*ties, F.xxhash64(*df.columns))) - 1
        staged = staged.filter(~at_bound).unionByName(staged.filter(at_bound).withColumn("_tie", order))
    part = F.lit(parts[-1][0])
    for (name, _), end in reversed(list(zip(parts, ends))):
        if end in bounds:
            k, tie, _ = bounds[end]
            part = F.when((F.col("_key") < k) | ((F.col("_key") == k) & (F.col("_tie") < tie)), F.lit(name)).otherwise(part)
        else:
            part = F.lit(name)  # this part ends with the last row
    return staged.withColumn(out, part).drop("_key", "_tie")


def split_train_val_test(df: DataFrame, identity: Sequence[str], seed: int = 42,
                         val: float = 0.1, test: float = 0.1, out: str = "split") -> DataFrame:
    """Assign rows to train, val and test with exact sizes by a seeded shuffle.

    Rows are ordered by a hash of the seed and ``identity``; the first ones
    form test, the next val and the rest train. Membership depends only on the
    seed and the identity columns, not on time or partitioning.
    """
    n_train, n_val, n_test = split_sizes(df.count(), val, test)
    return assign_parts(df, seeded_key(seed, *identity), identity, [("test", n_test), ("val", n_val), ("train", n_train)], out)


def split_holdout(df: DataFrame, fraction: float = 0.2, shuffle: bool = True, seed: int = 42,
                  id_col: str = "entry_id", time_col: str = "created_at",
                  identity: Sequence[str] | None = None, out: str = "part") -> DataFrame:
    """Hold out the last ``floor(f n)`` rows, after a seeded shuffle or in time order (rows without time come first)."""
    identity = list(identity or [id_col])
    key = seeded_key(seed, *identity) if shuffle else F.coalesce(F.unix_micros(F.col(time_col)), F.lit(-2**63))
    n = df.count()
    n_val = math.floor(fraction * n)
    return assign_parts(df, key, identity, [("train", n - n_val), ("val", n_val)], out)


def sample_n(df: DataFrame, n: int = 1000, seed: int = 0,
             identity: Sequence[str] = ("entry_id",)) -> DataFrame:
    """Up to n distinct rows chosen by a seeded pseudo-random key (a top-k)."""
    key = seeded_key(seed, *identity)
    return (df.withColumn("_key", key).orderBy("_key", *identity).limit(n).drop("_key"))


def first_n(df: DataFrame, n: int = 1000, order: Sequence[str] = ("created_at", "entry_id")) -> DataFrame:
    """The first n rows in the stated order (a top-k)."""
    return df.orderBy(*order).limit(n)


def shuffle_batches(df: DataFrame, epochs: int, batch_size: int = 32, seed: int = 42,
                    split_col: str = "split", train: str = "train",
                    identity: Sequence[str] = ("entry_id",),
                    time_col: str = "created_at") -> DataFrame:
    """One row per epoch and row: position and batch in that epoch's order.

    Training rows take a fresh seeded order each epoch; the other splits keep
    the (time, id) order in every epoch. Batch is position div batch size.
    """
    ids = [F.col(c) for c in identity]
    epoch = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch")
    tr = df.filter(F.col(split_col) == train)
    rows = tr.count()
    tr = tr.select("*", epoch)
    tr = tr.withColumn("_key", seeded_key(seed, F.col("epoch"), *identity))
    tr = distributed_position(tr, [F.col("_key"), *ids], hash_bucket(F.col("_key"), rows),
                              keys=["epoch"]).drop("_key")
    rest = df.filter(F.col(split_col) != train)
    rest = distributed_position(rest, [F.col(time_col), *ids], time_bucket(time_col),
                                keys=[split_col])
    rest = rest.select("*", epoch)
    both = tr.unionByName(rest)
    return both.withColumn("batch", F.floor(F.col("position") / batch_size).cast("long"))


def _sort_sql() -> str:
    from skyglow.sources.feed import READINGS_CTE
    return (READINGS_CTE + " SELECT entry_id, created_at, row_number() OVER "
            "(ORDER BY created_at, entry_id) - 1 AS position FROM readings")


# Reference SQL (DuckDB): readings numbered from 0 by (time, id).
SORT_BY_TIME_SQL = _sort_sql()
