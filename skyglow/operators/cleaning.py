"""Row-level cleaning, label joins and row selection of the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyglow.functions.parsing import clip_lower
from skyglow.schema import DEFAULT_FEATURES, REQUIRED_RAW


def validate_and_drop(df: DataFrame, required: Sequence[str] = REQUIRED_RAW,
                      time_col: str = "created_at",
                      drop: Sequence[str] = ("clear_sky_value",)) -> DataFrame:
    """Check required columns and the time type, then drop unused columns.

    A missing required column raises ``ValueError`` naming it; a time column
    that is not a timestamp raises ``TypeError``. The row id is kept.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    kind = df.schema[time_col].dataType
    if not isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        raise TypeError(f"{time_col} must be a timestamp column, not {kind.simpleString()}")
    return df.drop(*[c for c in drop if c in df.columns])


def clean_readings(df: DataFrame) -> DataFrame:
    """Clip the onboard score at zero; other values pass unchanged."""
    return df.withColumn("aurora_points", clip_lower("aurora_points"))


def attach_labels(readings: DataFrame, labels: DataFrame,
                  keys: Sequence[str] = ("station_id",), time_col: str = "created_at") -> DataFrame:
    """Left join of readings to labels on series keys and the exact instant.

    Each matching label row gives one row, conflicting labels included;
    unmatched readings get nulls. The label side is usually small, so
    adaptive execution can turn this into a broadcast join.
    """
    return readings.join(labels, [*keys, time_col], "left")


def split_by_label(df: DataFrame, requirement: int | None = None,
                   label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """Rows whose label equals ``requirement`` (null when none), and the rest."""
    m = F.col(label_col).eqNullSafe(F.lit(requirement).cast("int"))
    return df.filter(m), df.filter(~m)


def label_parts(df: DataFrame, requirement: int | None = None,
                label_col: str = "label") -> DataFrame:
    """Tag each row with the part ``split_by_label`` would put it in."""
    m = F.col(label_col).eqNullSafe(F.lit(requirement).cast("int"))
    return df.withColumn("part", F.when(m, F.lit("first")).otherwise(F.lit("second")))


def night_filter(df: DataFrame, flag_col: str = "day_night") -> DataFrame:
    """Keep night readings (flag 1); without the flag column keep all rows."""
    if flag_col not in df.columns:
        return df
    return df.filter(F.col(flag_col) == 1)


def select_features(df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                    supervised: bool = False, id_col: str = "entry_id",
                    time_col: str = "created_at", label_col: str = "label") -> DataFrame:
    """Row id, time, the features in the given order and, if supervised, the label."""
    unknown = [c for c in features if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown features: {', '.join(unknown)}")
    cols = [id_col, time_col, *features] + ([label_col] if supervised else [])
    return df.select(*cols)


def feature_array(features: Sequence[str] = DEFAULT_FEATURES):
    """The feature columns packed as one float array, nulls kept in place."""
    return F.array(*[F.col(c).cast("float") for c in features])


def assemble_features(df: DataFrame, features: Sequence[str] = DEFAULT_FEATURES,
                      target_col: str | None = None, id_col: str = "entry_id") -> DataFrame:
    """Row id, the feature array and the target (null: the features themselves)."""
    target = F.col(target_col).cast("int") if target_col else F.lit(None).cast("int")
    return df.select(id_col, feature_array(features).alias("features"), target.alias("target"))


def _attach_sql() -> str:
    from skyglow.sources.feed import READINGS_CTE
    return (READINGS_CTE + " SELECT r.entry_id, r.station_id, r.created_at, l.label, l.labelled_by "
            "FROM readings r LEFT JOIN sensor_labels l ON l.station_id = r.station_id "
            "AND l.created_at = r.created_at")


def _validate_sql() -> str:
    from skyglow.sources.feed import TYPED_FEED_SQL
    return "SELECT entry_id, created_at, temperature_c, aurora_points FROM (" + TYPED_FEED_SQL + ")"


# Reference SQL (DuckDB): each distinct reading with every label row at its station and instant.
ATTACH_LABELS_SQL = _attach_sql()

# Reference SQL: the typed feed without the onboard estimate.
VALIDATE_AND_DROP_SQL = _validate_sql()
