"""Time-window operators over per-station series: rolling means and gaps.

A window ordered by time alone would put a whole series in one task. Every
operator here partitions by the series keys plus a time bucket (a day for
rolling means, two hours for gaps). For a trailing window of length w, a reading is copied into each
later bucket whose readings can still see it, the window runs per bucket, and
only the copy in the reading's own bucket is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.operators.evaluation import running_totals
from skyglow.session import ship_package

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
# Time buckets of the per-station gaps: two hours keep one bucket of even the busiest station small.
WINDOW_BUCKET_US = 2 * MICROS_PER_HOUR


def _us(time_col: str) -> Column:
    return F.unix_micros(F.col(time_col))


def trailing_means(us: np.ndarray, values: np.ndarray, window_us: int, min_periods: int = 1) -> np.ndarray:
    """Mean of finite values over (t - w, t] for rows sorted by (time, id), in place order; NaN with too few values.

    Time is cut into spans as long as the window, so a window is the end of one
    span and the beginning of the next, and each part has a running sum. The
    work therefore grows with the rows, however dense they are. A difference of
    running totals would lose digits after one very large value.
    """
    ok = np.isfinite(values)
    v = np.where(ok, values, 0.0)
    start = np.searchsorted(us, us - window_us, side="right")
    count = np.concatenate([[0], np.cumsum(ok)])
    n = count[1:] - count[start]
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(us // window_us)) + 1, [len(us)]])
    from_first, to_last = np.zeros(len(us)), np.zeros(len(us))
    for a, b in zip(bounds[:-1], bounds[1:]):
        np.cumsum(v[a:b], out=from_first[a:b])
        np.cumsum(v[a:b][::-1], out=to_last[a:b][::-1])
    first = np.repeat(bounds[:-1], np.diff(bounds))
    total = from_first + np.where(start < first, to_last[start], 0.0)
    return np.where(n >= max(min_periods, 1), total / np.maximum(n, 1), np.nan)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy()


def rolling_mean(df: DataFrame, columns: Sequence[str] = ("temperature_c", "humidity_pct"),
                 keys: Sequence[str] = ("station_id",), time_col: str = "created_at",
                 id_col: str = "entry_id", window_minutes: float = 20,
                 bucket_us: int = MICROS_PER_DAY, prefix: str = "rolling_mean_",
                 min_periods: int = 1, dedupe_order: str | None = None, attach: DataFrame | None = None) -> DataFrame:
    """Trailing mean of each column over the window ``(t - w, t]`` per series.

    Only finite, non-null values count. A reading at the same instant counts
    only if its id is not larger, so repeated instants see the readings
    before them, not after. The mean is null with fewer than ``min_periods``
    values. The result has the input's rows and columns plus one column per
    rolled column.

    With ``dedupe_order`` the input may hold copies of a reading (same id,
    series and time); the first by that column is kept. ``attach`` is left-joined
    on the keys and the exact time; equal rows of it count once. Both happen
    where the windows are, so the readings are shuffled once, and a reading
    with two attached rows is one in every window.
    """
    w = int(round(window_minutes * MICROS_PER_MINUTE))
    # Buckets at least as long as the window keep a reading in two of them at most.
    bucket_us = max(bucket_us, w)
    keys, columns = list(keys), list(columns)
    names = df.columns
    others = [f for f in attach.schema if f.name not in (*keys, time_col)] if attach is not None else []
    schema = T.StructType([*df.schema.fields, *[T.StructField(f"{prefix}{c}", T.DoubleType()) for c in columns], *others])

    def ordered(rows: pa.Table, *by: str) -> pa.Table:
        return rows.take(pc.sort_indices(rows, [(c, "ascending") for c in dict.fromkeys(by)], null_placement="at_start"))

    def rolled(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        if dedupe_order is not None:
            rows = ordered(rows, id_col, dedupe_order)
            ids = rows[id_col].to_numpy()
            rows = rows.filter(pa.array(np.concatenate([[True], ids[1:] != ids[:-1]])[:len(ids)]))
        rows = ordered(rows, time_col, id_col)
        us = rows[time_col].cast(pa.int64()).to_numpy()
        for c in columns:
            means = trailing_means(us, _numbers(rows[c]), w, min_periods)
            rows = rows.append_column(f"{prefix}{c}", pa.array(means, mask=np.isnan(means)))
        return rows.filter(pa.array(us // bucket_us == key[-1].as_py())).select([*names, *[f"{prefix}{c}" for c in columns]])

    def rolled_and_attached(key: tuple[pa.Scalar, ...], rows: pa.Table, found: pa.Table) -> pa.Table:
        columns = [time_col, *[f.name for f in others]]
        found = found.select(columns).group_by(columns, use_threads=False).aggregate([])
        return rolled(key, rows).join(found, time_col, join_type="left outer", use_threads=False).select(schema.names)

    def bucket(us: Column) -> Column:
        return F.floor(us / F.lit(bucket_us)).cast("long")

    us = _us(time_col)
    ship_package(df.sparkSession)
    groups = df.withColumn("_bucket", F.explode(F.sequence(bucket(us), bucket(us + F.lit(w - 1))))).groupBy(*keys, "_bucket")
    if attach is None:
        return groups.applyInArrow(rolled, schema)
    # Null keys are equal in groups, but not in joins.
    attach = attach.dropna(subset=[*keys, time_col]).withColumn("_home", bucket(us))
    return groups.cogroup(attach.groupBy(*keys, "_home")).applyInArrow(rolled_and_attached, schema)


def time_deltas(df: DataFrame, keys: Sequence[str] = ("station_id",),
                time_col: str = "created_at", id_col: str = "entry_id",
                bucket_us: int = WINDOW_BUCKET_US, out: str = "delta_s") -> DataFrame:
    """Seconds since the previous reading of the same series.

    Readings are ordered by (time, id); a repeated instant gives 0 and the
    first reading null. Within a bucket the previous reading comes from
    ``lag``; a bucket's first reading takes the last time of the nearest
    earlier non-empty bucket, from a small per-bucket table.
    """
    keys = list(keys)
    staged = (df.withColumn("_us", _us(time_col))
              .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)).cast("long")))
    last = staged.groupBy(*keys, "_bucket").agg(F.max("_us").alias("_last_us"))
    prev = (last.withColumn("_prev_bucket_us", F.lag("_last_us").over(
        Window.partitionBy(*keys).orderBy("_bucket"))).drop("_last_us"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy("_us", id_col)
    prev_us = F.coalesce(F.lag("_us").over(in_bucket), F.col("_prev_bucket_us"))
    return (staged.join(prev, [*keys, "_bucket"], "left")
            .withColumn(out, (F.col("_us") - prev_us) / F.lit(float(MICROS_PER_SECOND)))
            .drop("_us", "_bucket", "_prev_bucket_us"))


def exact_median(values: DataFrame, keys: Sequence[str], value_col: str,
                 out: str = "median") -> DataFrame:
    """Exact median of a column per group, without holding a group in memory.

    Values are first counted per (group, value), a partial aggregate; a
    running count over ranges of the distinct values, each in a task of its
    own, then finds the one or two middle values. With an even count the median is the mean of the two middle ones.
    """
    keys = list(keys)
    freq = (values.filter(F.col(value_col).isNotNull())
            .groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_c")))
    size = freq.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = running_totals(freq, keys, value_col, ["_c"], descending=False).join(size, keys)

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("cum__c") > rank, F.col(value_col)))

    middle = value_at(F.floor((F.col("_n") - 1) / 2)) + value_at(F.floor(F.col("_n") / 2))
    return ranked.groupBy(*keys).agg((middle / 2).alias(out))


def gap_stats(df: DataFrame, keys: Sequence[str] = ("station_id",),
              time_col: str = "created_at", id_col: str = "entry_id",
              approx_accuracy: int | None = None) -> DataFrame:
    """Per series: count, min, max, mean, sample std and median of gaps in seconds.

    The median is exact by default. With ``approx_accuracy`` it comes from
    ``percentile_approx``, whose rank error is at most n / accuracy.
    """
    keys = list(keys)
    gaps = time_deltas(df, keys, time_col, id_col).filter(F.col("delta_s").isNotNull())
    d = F.col("delta_s")
    stats = gaps.groupBy(*keys).agg(
        F.count(d).alias("n_gaps"), F.min(d).alias("min_s"), F.max(d).alias("max_s"),
        F.avg(d).alias("mean_s"), F.stddev_samp(d).alias("std_s"),
        *([F.percentile_approx(d, 0.5, approx_accuracy).alias("approx_median_s")]
          if approx_accuracy else []))
    if approx_accuracy:
        return stats
    return stats.join(exact_median(gaps, keys, "delta_s", "median_s"), keys)


def _sql():
    from skyglow.sources.feed import READINGS_CTE
    return READINGS_CTE


_MEAN_SQL = ("CAST(coalesce(sum({v}) OVER earlier, 0) + coalesce(sum({v}) OVER same_instant, 0) AS DOUBLE) "
             "/ (CAST(nullif(count({v}) OVER earlier + count({v}) OVER same_instant, 0) AS DOUBLE))")
# Reference SQL fragment: finite values only.
_FINITE_SQL = "CASE WHEN isfinite({c}) THEN {c} END"

# Reference SQL (DuckDB): per-station 20-minute trailing means over distinct readings.
ROLLING_MEAN_SQL = (
    _sql() + ", v AS (SELECT *, " + _FINITE_SQL.format(c="temperature_c") + " AS _vt, "
    + _FINITE_SQL.format(c="humidity_pct") + " AS _vh FROM readings) "
    "SELECT entry_id, station_id, created_at, " + _MEAN_SQL.format(v="_vt") + " AS rolling_mean_temperature_c, "
    + _MEAN_SQL.format(v="_vh") + " AS rolling_mean_humidity_pct FROM v "
    "WINDOW earlier AS (PARTITION BY station_id ORDER BY created_at RANGE BETWEEN "
    "INTERVAL 1199999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECONDS PRECEDING), "
    "same_instant AS (PARTITION BY station_id, created_at ORDER BY entry_id "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

_DELTAS_CTE = (_sql() + ", deltas AS (SELECT entry_id, station_id, created_at, "
               "(epoch_us(created_at) - lag(epoch_us(created_at)) OVER (PARTITION BY station_id "
               "ORDER BY created_at, entry_id)) / 1000000.0 AS delta_s FROM readings)")

# Reference SQL: seconds since the previous reading of the station.
TIME_DELTAS_SQL = _DELTAS_CTE + " SELECT * FROM deltas"

# Reference SQL: per-station gap statistics with the exact median.
GAP_STATS_SQL = (_DELTAS_CTE + ", m AS (SELECT station_id, count(delta_s) AS n_gaps, "
                 "min(delta_s) AS min_s, max(delta_s) AS max_s, avg(delta_s) AS mean_s, "
                 "stddev_samp(delta_s) AS std_s, quantile_cont(delta_s, 0.5) AS median_s FROM deltas "
                 "WHERE delta_s IS NOT NULL GROUP BY station_id) SELECT station_id, n_gaps, min_s, max_s, "
                 "mean_s, std_s, median_s FROM m")
