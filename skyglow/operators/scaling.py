"""Scalers: fit mean and sample std, z-score, and undo z-scoring.

A scaler is a small table ``(feature, mean, std)``. It is fitted with one
aggregate over all columns, then applied as literals, so Catalyst folds the
arithmetic into the projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.functions.parsing import finite_or_null

SCALER_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and sample std of each column over its finite, non-null values.

    One aggregate computes every column; std is null with fewer than two
    values. The result has one row per column.
    """
    aggs = []
    for c in columns:
        v = finite_or_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_samp(v).alias(f"s_{c}"),
                 F.count(v).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                              F.col(f"s_{c}").alias("std"), F.col(f"n_{c}").alias("n"))
                     for c in columns])
    return wide.select(F.inline(rows))


def scaler_to_dict(scaler: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """A scaler table (one row per feature; small) as {feature: (mean, std)}."""
    return {r["feature"]: (r["mean"], r["std"]) for r in scaler.select("feature", "mean", "std").collect()}


def scaler_frame(spark: SparkSession, stats: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """{feature: (mean, std)} as a scaler table."""
    return spark.createDataFrame([(k, m, s, None) for k, (m, s) in stats.items()], SCALER_SCHEMA)


def zscore(col: str, mean: float | None, std: float | None):
    """(x - mean) / std; null for null x, a missing statistic or zero std."""
    x = F.col(col).cast("double")
    if mean is None or std is None or std == 0:
        return F.lit(None).cast("double")
    return (x - F.lit(float(mean))) / F.lit(float(std))


def normalize(df: DataFrame, stats: Mapping[str, tuple[float | None, float | None]],
              columns: Sequence[str], fit_missing: bool = True) -> DataFrame:
    """Z-score the columns with the given statistics.

    A column without statistics is fitted on ``df`` itself when
    ``fit_missing`` (mean and sample std of its non-null values), otherwise
    it becomes null.
    """
    stats = dict(stats)
    missing = [c for c in columns if c not in stats]
    if missing and fit_missing:
        stats.update(scaler_to_dict(fit_scaler(df, missing)))
    return df.withColumns({c: zscore(c, *stats.get(c, (None, None))) for c in columns})


def denormalize(df: DataFrame, stats: Mapping[str, tuple[float | None, float | None]],
                columns: Sequence[str]) -> DataFrame:
    """x * std + mean per column; a column without statistics raises ValueError."""
    missing = [c for c in columns if c not in stats or stats[c][0] is None or stats[c][1] is None]
    if missing:
        raise ValueError(f"no statistics for: {', '.join(missing)}")
    return df.withColumns({c: F.col(c) * F.lit(float(stats[c][1])) + F.lit(float(stats[c][0]))
                           for c in columns})


def zscore_array(stats: Mapping[str, tuple[float | None, float | None]],
                 columns: Sequence[str], element_type: str = "float"):
    """The z-scored columns packed as one array, nulls kept in place."""
    return F.array(*[zscore(c, *stats.get(c, (None, None))).cast(element_type) for c in columns])

