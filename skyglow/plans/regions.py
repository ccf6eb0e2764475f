"""Merges the alerts of neighbouring stations into region-wide events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyglow.operators.graph import components
from skyglow.operators.labelling import days_between
from skyglow.operators.timeseries import MICROS_PER_SECOND
from skyglow.session import stored

EARTH_KM = 6371.0


def neighbours(stations: DataFrame, radius_km: float = 200.0) -> DataFrame:
    """Pairs ``(station_id, near_id)`` of stations within the radius along the great circle; each station is near itself.

    Only stations in the same or an adjoining band of latitude are compared.
    """
    known = stations.filter(F.col("station_id").isNotNull()).dropDuplicates(["station_id"])
    band = F.floor(F.col("latitude") / math.degrees(radius_km / EARTH_KM))
    placed = known.select("station_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"), band.alias("band"))
    other = placed.select(F.col("station_id").alias("near_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"),
                          F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    half_chord = (F.pow(F.sin((F.col("lat2") - F.col("lat")) / 2), 2)
                  + F.cos("lat") * F.cos("lat2") * F.pow(F.sin((F.col("lon2") - F.col("lon")) / 2), 2))
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))
    near = placed.join(other, "band").filter((F.col("station_id") != F.col("near_id")) & (distance <= radius_km))
    itself = known.select("station_id", F.col("station_id").alias("near_id"))
    return near.select("station_id", "near_id").unionByName(itself)


def alert_spells(alerts: DataFrame, gap_minutes: float = 20) -> DataFrame:
    """Alerts of a station with no longer gap between them, as one row; spells end at midnight.

    Because of that, no task needs more than a day of one station.
    """
    day = Window.partitionBy("station_id", "day").orderBy("us", "entry_id")
    timed = alerts.select("entry_id", "station_id", F.unix_micros("created_at").alias("us"), F.to_date("created_at").alias("day"))
    begins = F.coalesce(F.col("us") - F.lag("us").over(day) > gap_minutes * 60 * MICROS_PER_SECOND, F.lit(True))
    numbered = timed.withColumn("begins", begins).withColumn("spell_no", F.sum(F.col("begins").cast("int")).over(day))
    return numbered.groupBy("station_id", "day", "spell_no").agg(
        F.min("entry_id").alias("spell"), F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count("*").alias("n"))


def regional_events(readings: DataFrame, stations: DataFrame, onboard_limit: float = 3.0, gap_minutes: float = 20,
                    radius_km: float = 200.0) -> DataFrame:
    """One row for each event: alerts linked directly or through others by nearness in time and place.

    A night reading whose onboard score reaches the limit is an alert. Two
    alerts are linked when at most ``gap_minutes`` and ``radius_km`` lie
    between them. Spells of alerts are linked in their place: two spells hold
    a linked pair exactly when no longer gap lies between them. Alerts
    of unknown stations are left out; a lone alert is an event too.
    """
    near = neighbours(stations, radius_km)
    alerts = (readings.filter((F.col("day_night") == 1) & (F.col("aurora_points") >= onboard_limit) & ~F.isnan("aurora_points"))
              .join(near.select("station_id").distinct(), "station_id", "left_semi"))
    spells = stored(alert_spells(alerts, gap_minutes), "alert-spells")
    gap = int(gap_minutes * 60 * MICROS_PER_SECOND)
    reach = days_between(F.timestamp_micros(F.col("first_us") - gap), F.timestamp_micros(F.col("last_us") + gap))
    ours = spells.join(near, "station_id").select(
        F.col("spell").alias("a"), (F.col("first_us") - gap).alias("from_us"), (F.col("last_us") + gap).alias("to_us"),
        F.col("near_id").alias("station_id"), reach.alias("day"))
    links = (ours.join(spells, ["station_id", "day"])
             .filter((F.col("a") != F.col("spell")) & (F.col("last_us") >= F.col("from_us")) & (F.col("first_us") <= F.col("to_us")))
             .select(F.least("a", "spell").alias("a"), F.greatest("a", "spell").alias("b")))
    roots = components(links, "alert-links").withColumnRenamed("node", "spell")
    return (spells.join(roots, "spell", "left").groupBy(F.coalesce("root", "spell").alias("root"))
            .agg(F.min("spell").alias("event_id"), F.timestamp_micros(F.min("first_us")).alias("starts_at"),
                 F.timestamp_micros(F.max("last_us")).alias("ends_at"), F.sum("n").alias("n_alerts"),
                 F.array_sort(F.collect_set("station_id")).alias("station_ids")).drop("root"))
