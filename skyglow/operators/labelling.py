"""Labelling rules: reviewed intervals, alert candidates, a second series,
and the night flag from the sun's elevation.

Interval joins are equi-joins on (station, day) plus a range predicate:
each interval or window is copied once per UTC day it touches, so no
station's readings meet all of its intervals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyglow.operators.ordering import distributed_position, time_bucket
from skyglow.operators.timeseries import MICROS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """The UTC days from start to end, as an exploded column."""
    return F.explode(F.sequence(F.to_date(start), F.to_date(end)))


def normalized_verdict(col: str = "verdict") -> Column:
    """Verdict text trimmed, lower case, with '_' read as space."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(F.col(col), "_", " "), r"\s+", " ")))


def closed_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals with an end, with the verdict normalized and one row per day."""
    return (intervals.filter(F.col("ends_at").isNotNull())
            .select("interval_id", "station_id", "starts_at", "ends_at",
                    (normalized_verdict() == "aurora").alias("is_aurora"),
                    days_between(F.col("starts_at"), F.col("ends_at")).alias("day")))


def label_intervals(readings: DataFrame, intervals: DataFrame, threshold: float = 3.0,
                    count_col: str = "filter_557nm") -> DataFrame:
    """Label each reading covered by a closed interval of its station.

    1 where a covering aurora interval has the count >= threshold, else 0;
    overlapping intervals take the maximum. Uncovered readings are absent.
    """
    days = closed_intervals(intervals)
    r = readings.select("entry_id", "station_id", "created_at", count_col,
                        F.to_date("created_at").alias("day"))
    hit = r.join(days, ["station_id", "day"]).filter(
        (F.col("starts_at") <= F.col("created_at")) & (F.col("created_at") <= F.col("ends_at")))
    one = F.when(F.col("is_aurora") & (F.coalesce(F.col(count_col), F.lit(-math.inf)) >= threshold),
                 F.lit(1)).otherwise(F.lit(0))
    return (hit.groupBy("entry_id", "station_id", "created_at")
            .agg(F.max(one).cast("int").alias("label")))


def windowed_readings(readings: DataFrame, size: int = 30) -> DataFrame:
    """Readings with ``window_no``, their window of ``size`` consecutive readings of a station in (time, id) order."""
    # Hourly rank buckets: bounded per task, and stations x hours offsets.
    pos = distributed_position(readings, [F.col("created_at"), F.col("entry_id")],
                               time_bucket("created_at", MICROS_PER_HOUR), keys=["station_id"], out="_pos")
    return pos.withColumn("window_no", F.floor(F.col("_pos") / size).cast("long")).drop("_pos")


def review_windows(windowed: DataFrame, score_col: str = "aurora_points") -> DataFrame:
    """Times, size and largest score of each window of ``windowed_readings``."""
    return (windowed.groupBy("station_id", "window_no")
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
                 F.count(F.lit(1)).cast("int").alias("n_readings"),
                 F.max(score_col).alias("max_points")))


def alert_candidates(windowed: DataFrame, intervals: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Review windows whose onboard score reaches the threshold, outside aurora intervals."""
    windows = review_windows(windowed).filter(F.col("max_points") >= threshold)
    aurora = closed_intervals(intervals).filter("is_aurora")
    w_days = windows.select("station_id", "window_no", "first_at", "last_at",
                            days_between(F.col("first_at"), F.col("last_at")).alias("day"))
    overlapping = (w_days.join(aurora, ["station_id", "day"])
                   .filter((F.col("starts_at") <= F.col("last_at")) & (F.col("ends_at") >= F.col("first_at")))
                   .select("station_id", "window_no").distinct())
    return windows.join(overlapping, ["station_id", "window_no"], "left_anti")


def confirm_candidates(candidates: DataFrame, magnetometer: DataFrame, threshold: float = 5.0) -> DataFrame:
    """confirmed 1 if the station's magnetometer reaches the threshold in the window,
    0 if it has readings there and all are below, null without readings."""
    mag = (magnetometer.filter(F.col("activity").isNotNull()).distinct()
           .withColumn("day", F.to_date("observed_at")))
    c_days = candidates.select("station_id", "window_no", "first_at", "last_at",
                               days_between(F.col("first_at"), F.col("last_at")).alias("day"))
    inside = (c_days.join(mag, ["station_id", "day"])
              .filter((F.col("observed_at") >= F.col("first_at")) & (F.col("observed_at") <= F.col("last_at")))
              .groupBy("station_id", "window_no").agg(F.max("activity").alias("max_activity")))
    return (candidates.select("station_id", "window_no").join(inside, ["station_id", "window_no"], "left")
            .select("station_id", "window_no", "max_activity",
                    F.when(F.col("max_activity") >= threshold, F.lit(1))
                    .when(F.col("max_activity").isNotNull(), F.lit(0)).cast("int").alias("confirmed")))


def label_table(windowed: DataFrame, intervals: DataFrame, magnetometer: DataFrame, count: float = 3.0) -> DataFrame:
    """Every reading that a rule can label, with the rule that did: ``labelled_by`` is 'interval' or 'magnetometer'.

    Reviewed intervals come first (``label_intervals``). Elsewhere a reading
    takes the judgement of its own alert window: 0 if the magnetometer was
    quiet; if it was active, 1 where the green count reaches ``count``, else 0.
    Readings of windows without alert or without magnetometer values stay out.
    """
    reviewed = label_intervals(windowed, intervals, count).withColumn("labelled_by", F.lit("interval"))
    judged = confirm_candidates(alert_candidates(windowed, intervals), magnetometer).filter(F.col("confirmed").isNotNull())
    bright = F.coalesce(F.col("filter_557nm") >= count, F.lit(False))
    rest = (windowed.join(judged, ["station_id", "window_no"]).join(reviewed, "entry_id", "left_anti")
            .select("entry_id", "station_id", "created_at",
                    ((F.col("confirmed") == 1) & bright).cast("int").alias("label"),
                    F.lit("magnetometer").alias("labelled_by")))
    return reviewed.unionByName(rest)


def solar_elevation(instant: Column, latitude: Column, longitude: Column) -> Column:
    """Solar elevation in degrees at a UTC instant and place.

    Declination and equation of time follow Spencer's (1971) Fourier series;
    the hour angle comes from the true solar time at the longitude.
    """
    doy = F.dayofyear(instant).cast("double")
    hours = (F.hour(instant) + F.minute(instant) / 60.0 + F.second(instant) / 3600.0)
    g = F.lit(2 * math.pi / 365.0) * (doy - 1 + (hours - 12) / 24.0)
    decl = (0.006918 - 0.399912 * F.cos(g) + 0.070257 * F.sin(g) - 0.006758 * F.cos(2 * g)
            + 0.000907 * F.sin(2 * g) - 0.002697 * F.cos(3 * g) + 0.00148 * F.sin(3 * g))
    eqtime = 229.18 * (0.000075 + 0.001868 * F.cos(g) - 0.032077 * F.sin(g)
                       - 0.014615 * F.cos(2 * g) - 0.040849 * F.sin(2 * g))
    true_solar_minutes = hours * 60.0 + eqtime + 4.0 * longitude
    hour_angle = F.radians(true_solar_minutes / 4.0 - 180.0)
    lat = F.radians(latitude)
    cos_zenith = F.sin(lat) * F.sin(decl) + F.cos(lat) * F.cos(decl) * F.cos(hour_angle)
    clipped = F.least(F.greatest(cos_zenith, F.lit(-1.0)), F.lit(1.0))
    return F.lit(90.0) - F.degrees(F.acos(clipped))


def day_night_flag(readings: DataFrame, stations: DataFrame, limit_deg: float = -6.0) -> DataFrame:
    """Night flag per reading: 1 when the sun is below ``limit_deg``; unknown stations drop out."""
    places = stations.select("station_id", "latitude", "longitude")
    j = readings.select("entry_id", "station_id", "created_at").join(places, "station_id")
    elev = solar_elevation(F.col("created_at"), F.col("latitude"), F.col("longitude"))
    return (j.withColumn("elevation_deg", elev)
            .select("entry_id", "station_id", "created_at", "elevation_deg",
                    (F.col("elevation_deg") < limit_deg).cast("int").alias("night")))


# --- reference SQL (DuckDB, tables as views) -----------------------------------------

_VERDICT_SQL = ("lower(trim(regexp_replace(replace(verdict, '_', ' '), '\\s+', ' ', 'g'))) = 'aurora'")
_INTERVALS_SQL = ("iv AS (SELECT station_id, starts_at, ends_at, " + _VERDICT_SQL + " AS is_aurora "
                  "FROM event_intervals WHERE ends_at IS NOT NULL)")


def _readings() -> str:
    from skyglow.sources.feed import READINGS_CTE
    return READINGS_CTE


# Reference SQL: readings covered by closed intervals with their labels.
LABEL_INTERVALS_SQL = (
    _readings() + ", " + _INTERVALS_SQL + " SELECT r.entry_id, r.station_id, r.created_at, "
    "CAST(max(CASE WHEN iv.is_aurora AND coalesce(r.filter_557nm >= 3, false) THEN 1 ELSE 0 END) "
    "AS INTEGER) AS label FROM readings r JOIN iv ON iv.station_id = r.station_id "
    "AND r.created_at BETWEEN iv.starts_at AND iv.ends_at GROUP BY r.entry_id, r.station_id, r.created_at")

_CANDIDATES_CTE = (
    _readings() + ", " + _INTERVALS_SQL + ", "
    "pos AS (SELECT station_id, created_at, CASE WHEN aurora_points < 0 THEN 0.0 ELSE aurora_points END "
    "AS pts, (row_number() OVER (PARTITION BY station_id ORDER BY created_at, entry_id) - 1) // 30 "
    "AS window_no FROM readings), "
    "win AS (SELECT station_id, CAST(window_no AS BIGINT) AS window_no, min(created_at) AS first_at, "
    "max(created_at) AS last_at, CAST(count(*) AS INTEGER) AS n_readings, max(pts) AS max_points "
    "FROM pos GROUP BY station_id, window_no), "
    "cand AS (SELECT w.* FROM win w WHERE w.max_points >= 3 AND NOT EXISTS (SELECT 1 FROM iv "
    "WHERE iv.is_aurora AND iv.station_id = w.station_id AND iv.starts_at <= w.last_at "
    "AND iv.ends_at >= w.first_at))")

# Reference SQL: review windows of 30 readings reaching 3 outside aurora intervals.
ALERT_CANDIDATES_SQL = _CANDIDATES_CTE + " SELECT * FROM cand"

# Reference SQL: candidates confirmed by the magnetometer (threshold 5).
CONFIRM_CANDIDATES_SQL = (
    _CANDIDATES_CTE + ", mag AS (SELECT DISTINCT * FROM magnetometer WHERE activity IS NOT NULL), "
    "act AS (SELECT c.station_id, c.window_no, max(m.activity) AS max_activity FROM cand c JOIN mag m "
    "ON m.station_id = c.station_id AND m.observed_at BETWEEN c.first_at AND c.last_at "
    "GROUP BY c.station_id, c.window_no) "
    "SELECT c.station_id, c.window_no, a.max_activity, CAST(CASE WHEN a.max_activity >= 5 THEN 1 "
    "WHEN a.max_activity IS NOT NULL THEN 0 END AS INTEGER) AS confirmed FROM cand c LEFT JOIN act a "
    "USING (station_id, window_no)")

# Reference SQL: the label table from reviewed intervals, then judged alert windows.
LABEL_TABLE_SQL = (
    _CANDIDATES_CTE + ", mag AS (SELECT DISTINCT * FROM magnetometer WHERE activity IS NOT NULL), "
    "judged AS (SELECT c.station_id, c.window_no, max(m.activity) >= 5 AS active FROM cand c JOIN mag m "
    "ON m.station_id = c.station_id AND m.observed_at BETWEEN c.first_at AND c.last_at GROUP BY ALL), "
    "reviewed AS (SELECT r.entry_id, r.station_id, r.created_at, "
    "CAST(max(CASE WHEN iv.is_aurora AND coalesce(r.filter_557nm >= 3, false) THEN 1 ELSE 0 END) AS INTEGER) AS label "
    "FROM readings r JOIN iv ON iv.station_id = r.station_id AND r.created_at BETWEEN iv.starts_at AND iv.ends_at GROUP BY ALL), "
    "numbered AS (SELECT entry_id, station_id, created_at, filter_557nm, (row_number() OVER (PARTITION BY station_id "
    "ORDER BY created_at, entry_id) - 1) // 30 AS window_no FROM readings) "
    "SELECT *, 'interval' AS labelled_by FROM reviewed UNION ALL "
    "SELECT n.entry_id, n.station_id, n.created_at, CAST(j.active AND coalesce(n.filter_557nm >= 3, false) AS INTEGER), "
    "'magnetometer' FROM numbered n JOIN judged j USING (station_id, window_no) "
    "WHERE n.entry_id NOT IN (SELECT entry_id FROM reviewed)")
