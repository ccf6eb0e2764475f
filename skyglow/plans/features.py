"""Feature table and model input.

``build_features`` is one lazy plan: scan, parse, deduplicate, clean, the
bucketed rolling window, and the label join. ``prepare_datasets`` splits the
labelled night rows exactly, fits the scaler on train and z-scores all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.operators.cleaning import clean_readings, validate_and_drop
from skyglow.operators.ordering import split_train_val_test
from skyglow.operators.scaling import fit_scaler, scaler_to_dict, zscore_array
from skyglow.operators.timeseries import rolling_mean
from skyglow.schema import DEFAULT_FEATURES, FEATURE_TABLE_COLUMNS, ROLLING_COLUMNS
from skyglow.sources.feed import (quarantine_unreadable, read_feed_text, read_labels, type_feed,
                                  usable_labels)


def feature_rows(readings: DataFrame, labels: DataFrame,
                 rolling_columns: Sequence[str] = ROLLING_COLUMNS,
                 window_minutes: float = 20) -> DataFrame:
    """Feature table from typed readings with readable time and a label table.

    Copies of a reading (same entry_id; the earliest fetched is kept) are
    removed, and labels attached, inside the rolling window's partitions, so
    the whole feed is shuffled once. Rolling means run over the distinct
    readings; the labels come after, so a reading labelled twice is one
    reading in every window.
    """
    readings = clean_readings(validate_and_drop(readings, drop=("clear_sky_value",)))
    order = "fetched_at" if "fetched_at" in readings.columns else "entry_id"
    by_reading = "entry_id" in labels.columns
    at_instant = None if by_reading else labels.filter(F.col("label").isNotNull()).select("station_id", "created_at", "label")
    labelled = rolling_mean(readings, rolling_columns, window_minutes=window_minutes, dedupe_order=order, attach=at_instant)
    if by_reading:
        labelled = labelled.join(usable_labels(labels), "entry_id", "left")
    return labelled.select(*FEATURE_TABLE_COLUMNS)


@dataclass
class FeatureBuild:
    """The feature table and the feed rows set aside for unreadable time."""

    features: DataFrame
    quarantine: DataFrame


def build_features(spark: SparkSession, feed_path: str, labels_path: str,
                   window_minutes: float = 20, fetched_until=None) -> FeatureBuild:
    """Raw feed and labels to the cleaned, labelled feature table.

    ``fetched_until`` keeps only feed rows fetched by that instant, which is
    how an earlier state of the table is reproduced.
    """
    typed = type_feed(read_feed_text(spark, feed_path), keep_fetched=True, keep_time_text=True)
    if fetched_until is not None:
        typed = typed.filter(F.col("fetched_at") <= F.lit(fetched_until).cast("timestamp"))
    readable = typed.filter(F.col("created_at").isNotNull()).drop("created_at_text")
    features = feature_rows(readable, read_labels(spark, labels_path), window_minutes=window_minutes)
    return FeatureBuild(features, quarantine_unreadable(typed))


@dataclass
class PreparedData:
    """Model input: one row per feature row with its split, and the scaler."""

    rows: DataFrame
    scaler: DataFrame
    counts: dict
    assigned: DataFrame


def prepare_datasets(features: DataFrame, feature_cols: Sequence[str] = DEFAULT_FEATURES,
                     seed: int = 42, val: float = 0.1, test: float = 0.1,
                     night_only: bool = True, night_unlabelled: bool = False,
                     materialize=None) -> PreparedData:
    """Split labelled night rows 80/10/10, keep unlabelled rows apart, z-score all.

    A row is identified by (entry_id, label): a reading labelled both 0 and 1
    is two rows. Unlabelled rows form split 'unlabeled', without the night
    filter unless ``night_unlabelled``. The scaler is fitted on train only.
    ``materialize`` (for example ``DataFrame.checkpoint``) is applied to the
    split assignment, which the scaler fit, the counts and the output share.
    """
    feature_cols = list(feature_cols)
    night = F.col("day_night") == 1 if night_only else F.lit(True)
    labelled = features.filter(F.col("label").isNotNull() & night)
    unlabelled = features.filter(F.col("label").isNull()
                                 & (night if night_unlabelled else F.lit(True)))
    split = split_train_val_test(labelled, ["entry_id", "label"], seed, val, test)
    split = split.unionByName(unlabelled.withColumn("split", F.lit("unlabeled")))
    if materialize is not None:
        split = materialize(split)
    scaler = fit_scaler(split.filter(F.col("split") == "train"), feature_cols)
    stats = scaler_to_dict(scaler)
    rows = split.select("entry_id", "split", zscore_array(stats, feature_cols).alias("features"),
                        "label", "created_at", "day_night")
    counts = {"labelled_before_night_filter": features.filter(F.col("label").isNotNull()).count(),
              "labelled_night": split.filter(F.col("split") != "unlabeled").count()}
    return PreparedData(rows, scaler, counts, split)


def touched_days(new_rows: DataFrame, window_minutes: float = 20) -> DataFrame:
    """UTC days whose features a new reading can change: its own day and the
    day of its time plus the window."""
    later = F.col("created_at") + F.expr(f"INTERVAL {int(window_minutes * 60)} SECONDS")
    return (new_rows.select(F.explode(F.array(F.to_date("created_at"), F.to_date(later))).alias("date"))
            .distinct())


def rebuild_days(spark: SparkSession, feed_path: str, labels_path: str, table_path: str,
                 fetched_after, window_minutes: float = 20) -> DataFrame:
    """Recompute the stored feature table for the days touched by rows fetched
    after ``fetched_after`` and overwrite only those date partitions.

    The recomputation reads the readings of the touched days and of the
    window before each, so the rolling means see the same context as a full
    build. Returns the touched days.
    """
    from skyglow.sources.store import write_days
    typed = type_feed(read_feed_text(spark, feed_path), keep_fetched=True)
    readable = typed.filter(F.col("created_at").isNotNull())
    new = readable.filter(F.col("fetched_at") > F.lit(fetched_after).cast("timestamp"))
    days = touched_days(new, window_minutes).persist()
    later = F.col("created_at") + F.expr(f"INTERVAL {int(window_minutes * 60)} SECONDS")
    # A reading matters to its own day and, as context, to the day of t + w;
    # a reading kept for both days appears twice and is deduplicated below.
    near = (readable.withColumn("date", F.explode(F.array_distinct(
        F.array(F.to_date("created_at"), F.to_date(later)))))
        .join(days, "date", "left_semi").drop("date"))
    rebuilt = feature_rows(near, read_labels(spark, labels_path), window_minutes=window_minutes)
    keep = (rebuilt.withColumn("date", F.to_date("created_at")).join(days, "date", "left_semi")
            .drop("date"))
    write_days(keep, table_path)
    return days


def _feature_table_sql() -> str:
    from skyglow.operators.timeseries import _MEAN_SQL, _FINITE_SQL
    from skyglow.sources.feed import READINGS_CTE
    mean = _MEAN_SQL
    return (
        READINGS_CTE + ", "
        "clean AS (SELECT entry_id, station_id, created_at, filter_557nm, no_filter, ir, "
        "CASE WHEN aurora_points < 0 THEN 0.0 ELSE aurora_points END AS aurora_points, "
        "temperature_c, humidity_pct, sky_temperature_c, day_night, "
        + _FINITE_SQL.format(c="temperature_c") + " AS _vt, "
        + _FINITE_SQL.format(c="humidity_pct") + " AS _vh FROM readings), "
        "rolled AS (SELECT *, " + mean.format(v="_vt") + " AS rolling_mean_temperature_c, "
        + mean.format(v="_vh") + " AS rolling_mean_humidity_pct FROM clean "
        "WINDOW earlier AS (PARTITION BY station_id ORDER BY created_at RANGE BETWEEN "
        "INTERVAL 1199999999 MICROSECONDS PRECEDING AND INTERVAL 1 MICROSECONDS PRECEDING), "
        "same_instant AS (PARTITION BY station_id, created_at ORDER BY entry_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
        "labels AS (SELECT DISTINCT station_id, created_at, label FROM sensor_labels "
        "WHERE label IS NOT NULL), "
        "features AS (SELECT r.entry_id, r.station_id, r.created_at, r.filter_557nm, r.no_filter, r.ir, "
        "r.aurora_points, r.temperature_c, r.humidity_pct, r.sky_temperature_c, r.day_night, l.label, "
        "r.rolling_mean_temperature_c, r.rolling_mean_humidity_pct FROM rolled r LEFT JOIN labels l "
        "ON l.station_id = r.station_id AND l.created_at = r.created_at)")


# Reference SQL (DuckDB): CTEs ending in ``features``, the feature table.
FEATURES_CTE = _feature_table_sql()

# Reference SQL: the feature table.
FEATURE_TABLE_SQL = FEATURES_CTE + " SELECT * FROM features"

# Reference SQL: the stored copy read back with its date partition column.
WRITE_PROCESSED_SQL = (FEATURES_CTE + " SELECT entry_id, station_id, created_at, "
                       "CAST(created_at AS DATE) AS date, label, rolling_mean_temperature_c, "
                       "rolling_mean_humidity_pct FROM features")

# Reference SQL: the stored copy read back with the declared schema.
READ_PROCESSED_SQL = (FEATURES_CTE + " SELECT entry_id, station_id, created_at, label, temperature_c "
                      "FROM features")

# Reference SQL: feature rows tagged by whether their label is missing.
SPLIT_BY_LABEL_SQL = (FEATURES_CTE + " SELECT entry_id, label, CASE WHEN label IS NULL THEN 'first' "
                      "ELSE 'second' END AS part FROM features")

# Reference SQL: night feature rows.
NIGHT_FILTER_SQL = FEATURES_CTE + " SELECT entry_id, day_night, label FROM features WHERE day_night = 1"

# Reference SQL: row id, time and the default features in order.
SELECT_FEATURES_SQL = (FEATURES_CTE + " SELECT entry_id, created_at, " + ", ".join(DEFAULT_FEATURES)
                       + " FROM features")

# Reference SQL: the default features packed as a float array, label as target.
ASSEMBLE_FEATURES_SQL = (FEATURES_CTE + " SELECT entry_id, ["
                         + ", ".join(f"CAST({c} AS FLOAT)" for c in DEFAULT_FEATURES)
                         + "] AS features, label AS target FROM features")

# Reference SQL: scored rows paired with the feature rows' labels.
ALIGN_BY_ID_SQL = (FEATURES_CTE + " SELECT s.experiment_id, s.entry_id, s.score, f.label AS truth "
                   "FROM scored_rows s JOIN features f ON f.entry_id = s.entry_id")


def _denormalize_sql(model_id: str, columns) -> str:
    stats = (", st AS (SELECT feature, first(mean) AS mean, first(std) AS std FROM model_scalers "
             f"WHERE model_id = '{model_id}' GROUP BY feature)")
    z = ", ".join(f"(f.{c} - (SELECT mean FROM st WHERE feature = '{c}')) / "
                  f"nullif((SELECT std FROM st WHERE feature = '{c}'), 0) AS {c}" for c in columns)
    back = ", ".join(f"{c} * (SELECT std FROM st WHERE feature = '{c}') + "
                     f"(SELECT mean FROM st WHERE feature = '{c}') AS {c}" for c in ("temperature_c", "humidity_pct"))
    return (FEATURES_CTE + stats + f", z AS (SELECT f.entry_id, {z} FROM features f) "
            f"SELECT entry_id, {back} FROM z")


# Reference SQL (DuckDB): features z-scored with the stored scaler of exp-001 and mapped back.
DENORMALIZE_SQL = _denormalize_sql("exp-001", ("temperature_c", "humidity_pct"))


def _histograms_sql(columns, bins: int = 50) -> str:
    cols = ", ".join(columns)
    return (
        FEATURES_CTE + ", long AS (SELECT name AS \"column\", CAST(v AS DOUBLE) AS x FROM (SELECT "
        + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
        + f" FROM features) UNPIVOT (v FOR name IN ({cols}))), "
        "vals AS (SELECT * FROM long WHERE isfinite(x)), "
        "rng AS (SELECT \"column\", min(x) AS lo, max(x) AS hi FROM vals GROUP BY 1), "
        f"binned AS (SELECT v.\"column\", CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((v.x - r.lo) / "
        f"((r.hi - r.lo) / {bins})), {bins - 1}) END AS INTEGER) AS bin FROM vals v JOIN rng r USING (\"column\")), "
        "counts AS (SELECT \"column\", bin, count(*) AS n FROM binned GROUP BY 1, 2), "
        f"grid AS (SELECT \"column\", lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range({bins}) t(b)) "
        f"SELECT g.\"column\", g.bin, g.lo + g.bin * ((g.hi - g.lo) / {bins}) AS lower, "
        f"CASE WHEN g.bin = {bins - 1} THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / {bins}) END AS upper, "
        "CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM grid g LEFT JOIN counts c USING (\"column\", bin)")


# Reference SQL: fifty-bin histograms of the numeric feature-table columns.
COLUMN_HISTOGRAMS_SQL = _histograms_sql(
    ("filter_557nm", "no_filter", "ir", "aurora_points", "temperature_c", "humidity_pct",
     "sky_temperature_c", "rolling_mean_temperature_c", "rolling_mean_humidity_pct", "day_night", "label"))


# Reference SQL: split sizes of the labelled night rows from the size formula, and their shares.
SPLIT_SUMMARY_SQL = (
    FEATURES_CTE + ", c AS (SELECT count(*) FILTER (WHERE label IS NOT NULL) AS total_before, "
    "count(*) FILTER (WHERE label IS NOT NULL AND day_night = 1) AS n FROM features), "
    "t AS (SELECT *, CAST(ceil(CAST(0.1 AS DOUBLE) * n) AS BIGINT) AS n_test FROM c), "
    "v AS (SELECT *, CAST(ceil(CAST(0.1 AS DOUBLE) / (1 - CAST(0.1 AS DOUBLE)) * (n - n_test)) AS BIGINT) "
    "AS n_val FROM t) "
    "SELECT split, CAST(k AS BIGINT) AS n, k / CAST(n AS DOUBLE) AS share, CAST(total_before AS BIGINT) "
    "AS total_before FROM (SELECT 'train' AS split, n - n_test - n_val AS k, n, total_before FROM v "
    "UNION ALL SELECT 'val', n_val, n, total_before FROM v UNION ALL SELECT 'test', n_test, n, total_before FROM v)")
