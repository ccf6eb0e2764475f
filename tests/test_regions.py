"""Region-wide events and alarms by weather, on small made-up tables."""

import datetime
import math

import numpy as np
from pyspark.sql import functions as F

from skyglow.operators.networks import Dense, Network
from skyglow.plans import regions, weather
from skyglow.schema import DEFAULT_FEATURES

START = datetime.datetime(2024, 1, 5, 12)
READINGS = "entry_id long, station_id string, created_at timestamp, day_night int, aurora_points double"
STATIONS = "station_id string, latitude double, longitude double"


def distance_km(a, b):
    """Great-circle distance by the law of cosines."""
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    cosine = math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)
    return 6371 * math.acos(min(1.0, cosine))


def merged_alerts(alerts, places):
    """Events by comparing every two alerts."""
    root = list(range(len(alerts)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (_, s, t) in enumerate(alerts):
        for j, (_, s2, t2) in enumerate(alerts[:i]):
            if abs(t - t2) <= datetime.timedelta(minutes=20) and (s == s2 or distance_km(places[s], places[s2]) <= 200):
                root[find(i)] = find(j)
    groups = {}
    for k, alert in enumerate(alerts):
        groups.setdefault(find(k), []).append(alert)
    return {(min(e for e, _, _ in g), min(t for _, _, t in g), max(t for _, _, t in g), len(g), tuple(sorted({s for _, s, _ in g})))
            for g in groups.values()}


def test_regional_events_equal_comparing_every_two_alerts(spark):
    rng = np.random.default_rng(3)
    places = {f"S{k}": (float(rng.uniform(64, 69)), float(rng.uniform(16, 24))) for k in range(9)}
    rows = [(k, f"S{rng.integers(9)}" if k % 3 else "S0", START + datetime.timedelta(seconds=int(rng.integers(5 * 86400))), 1, 3.0)
            for k in range(420)]
    # Exactly 20 minutes apart across midnight: one event. A second more: two.
    late = datetime.datetime(2024, 1, 15, 23, 50)
    rows += [(900 + k, "S1", late + datetime.timedelta(seconds=s), 1, 5.0) for k, s in enumerate((0, 1200, 2401))]
    want = merged_alerts([r[:3] for r in rows], places)
    odd = [(1001, "S1", START, 0, 9.0), (1002, "S1", START, None, 9.0), (1003, "S1", START, 1, 2.9), (1004, "S1", START, 1, None),
           (1005, "unknown", START, 1, 9.0)]
    stations = spark.createDataFrame([(k, *v) for k, v in places.items()] + [("S1", *places["S1"]), (None, 65.0, 20.0)], STATIONS)
    found = regions.regional_events(spark.createDataFrame(rows + odd, READINGS).repartition(5), stations).collect()
    assert {(r["event_id"], r["starts_at"], r["ends_at"], r["n_alerts"], tuple(r["station_ids"])) for r in found} == want
    assert len(found) == len(want) > 20 and max(r["n_alerts"] for r in found) > 5


def test_station_without_place_and_no_alerts(spark):
    stations = spark.createDataFrame([("A", None, None), ("B", 65.0, 20.0)], STATIONS)
    alerts = spark.createDataFrame([(1, "A", START, 1, 3.0), (2, "B", START, 1, 3.0), (3, "A", START, 1, 4.0)], READINGS)
    assert {(r["event_id"], r["n_alerts"]) for r in regions.regional_events(alerts, stations).collect()} == {(1, 2), (2, 1)}
    assert regions.regional_events(alerts.limit(0), stations).count() == 0


def test_alarms_by_weather(spark):
    # The classifier's score is the sigmoid of the first feature.
    first = np.zeros((8, 1))
    first[0] = 1.0
    net = Network("m", {"encoder": [Dense(np.eye(8), np.zeros(8), "linear")], "head": [Dense(first, np.zeros(1), "sigmoid")]})
    # (label, onboard score, first feature, mean temperature, mean humidity, night)
    items = [(0, 3.0, 1.0, -0.1, 89.9, 1), (0, 0.0, -1.0, -5.0, 80.0, 1), (1, 2.0, 2.0, -3.0, 85.0, 1), (1, 4.0, -2.0, -3.0, 85.0, 1),
             (1, 3.0, 0.0, 0.0, 90.0, 1), (0, None, 1.0, 0.0, 90.0, 1), (None, 3.0, 1.0, 0.0, 90.0, 1), (0, 3.0, 1.0, 0.0, 90.0, 0),
             (0, 3.0, float("inf"), 0.0, 90.0, 1), (0, 3.0, None, 0.0, 90.0, 1)]
    names = [c for c in DEFAULT_FEATURES if not c.startswith("rolling_mean")]
    rows = spark.createDataFrame(items, "label int, aurora_points double, x double, rolling_mean_temperature_c double, "
                                        "rolling_mean_humidity_pct double, day_night int")
    rows = rows.select("*", *[(F.col("x") if c == DEFAULT_FEATURES[0] else F.lit(0.0)).alias(c) for c in names])
    stats = {c: (0.0, 1.0) for c in DEFAULT_FEATURES}
    found = {tuple(r) for r in weather.false_alarms_by_weather(rows, net, stats).collect()}
    assert found == {(-5.0, 80.0, 2, 1, 1, 2, 1, 1), (0.0, 90.0, 0, 0, 0, 1, 0, 0)}
