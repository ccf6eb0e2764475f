"""Replays reviewed events against two detectors: a stored classifier and the device's own score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyglow.operators.labelling import days_between
from skyglow.operators.networks import Network, score_network
from skyglow.operators.timeseries import MICROS_PER_SECOND


def replay_events(rows: DataFrame, events: DataFrame, net: Network, cut: float = 0.5, onboard_limit: float = 3.0) -> DataFrame:
    """Alerts of both detectors in each closed event, and how long after its start the first one came.

    ``rows`` are feature rows with the classifier's input in ``features``.
    Night readings of the event's station between its bounds count, each once;
    only they are scored. Events without readings have zero counts, and a
    detector that stayed silent has no first alert.
    """
    closed = events.filter(F.col("ends_at").isNotNull())
    spans = closed.select("interval_id", "station_id", "starts_at", "ends_at",
                          days_between(F.col("starts_at"), F.col("ends_at")).alias("day"))
    night = rows.filter(F.col("day_night") == 1).select(
        "entry_id", "station_id", "created_at", "aurora_points", "features", F.to_date("created_at").alias("day"))
    inside = (night.join(spans, ["station_id", "day"])
              .filter((F.col("starts_at") <= F.col("created_at")) & (F.col("created_at") <= F.col("ends_at")))
              .select("interval_id", "entry_id", "aurora_points", "features",
                      ((F.unix_micros("created_at") - F.unix_micros("starts_at")) / MICROS_PER_SECOND).alias("after_s"))
              # A reading that was labelled twice has two feature rows.
              .dropDuplicates(["interval_id", "entry_id"]))
    scored = score_network(inside, net, ["score"])
    model, onboard = F.col("score") >= cut, F.col("aurora_points") >= onboard_limit
    found = scored.groupBy("interval_id").agg(
        F.count("*").alias("n_readings"), F.count_if(model).alias("model_alerts"), F.count_if(onboard).alias("onboard_alerts"),
        F.min(F.when(model, F.col("after_s"))).alias("model_first_s"),
        F.min(F.when(onboard, F.col("after_s"))).alias("onboard_first_s"))
    return (closed.select("interval_id", "station_id", F.lower(F.trim(F.translate("verdict", "_", " "))).alias("verdict"))
            .join(found, "interval_id", "left").fillna(0, ["n_readings", "model_alerts", "onboard_alerts"]))
