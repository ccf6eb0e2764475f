"""Labelling rules, event replay and night folds on small tables with results worked out by hand."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow.operators import labelling
from skyglow.operators.networks import Dense, Network
from skyglow.plans import features, replay

DAY = datetime.datetime(2024, 1, 5, 20)
READINGS = "entry_id long, station_id string, created_at timestamp, filter_557nm double, aurora_points double"
EVENTS = "interval_id long, station_id string, starts_at timestamp, ends_at timestamp, verdict string, reviewed_at timestamp"


def at(minutes):
    return DAY + datetime.timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def windowed(spark):
    """Station A: one reading a minute in windows of 30. Windows 0, 2, 3 and 4 hold an onboard alert."""
    rows = [(k, "A", at(k), 5.0 if k % 2 else None if k % 4 else 1.0, 3.0 if k in (5, 65, 95, 125) else 0.0) for k in range(150)]
    rows += [(200, "A", at(0), 9.0, 0.0), (201, "B", at(0), 9.0, 9.0)]
    return labelling.windowed_readings(spark.createDataFrame(rows, READINGS).repartition(3))


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame([(1, "A", at(10), at(20), "_Aurora ", at(999)), (2, "A", at(18), at(32), "False_Alert", at(999)),
                                  (3, "A", at(60), None, "aurora", at(999)), (4, "C", at(0), at(9), "aurora", at(999))], EVENTS)


@pytest.fixture(scope="module")
def magnetometer(spark):
    rows = [("A", at(70), 5.0), ("A", at(70), 5.0), ("A", at(71), None), ("A", at(100), 4.9), ("B", at(0), None)]
    return spark.createDataFrame(rows, "station_id string, observed_at timestamp, activity double")


def test_alert_candidates(windowed, events):
    found = {(r["station_id"], r["window_no"]): r for r in labelling.alert_candidates(windowed, events).collect()}
    # Window 0 overlaps an aurora event; window 1 has no alert. The repeated instant moves later readings by one place.
    assert set(found) == {("A", 2), ("A", 3), ("A", 4), ("B", 0)}
    first = found["A", 2]
    assert (first["first_at"], first["last_at"], first["n_readings"], first["max_points"]) == (at(59), at(88), 30, 3.0)


def test_confirmed_candidates(windowed, events, magnetometer):
    found = labelling.confirm_candidates(labelling.alert_candidates(windowed, events), magnetometer).collect()
    assert {(r["station_id"], r["window_no"]): (r["max_activity"], r["confirmed"]) for r in found} == {
        ("A", 2): (5.0, 1), ("A", 3): (4.9, 0), ("A", 4): (None, None), ("B", 0): (None, None)}


def test_label_table(windowed, events, magnetometer):
    found = {r["entry_id"]: (r["label"], r["labelled_by"]) for r in labelling.label_table(windowed, events, magnetometer).collect()}
    want = {k: (int(k <= 20 and k % 2), "interval") for k in range(10, 33)}
    want |= {k: (k % 2, "magnetometer") for k in range(59, 89)} | {k: (0, "magnetometer") for k in range(89, 119)}
    assert found == want


def test_feature_build_takes_labels_of_single_readings(spark, windowed, events, magnetometer):
    labels = labelling.label_table(windowed, events, magnetometer)
    extra = {c: F.lit(1.0) for c in ("no_filter", "ir", "temperature_c", "humidity_pct", "sky_temperature_c")}
    readings = windowed.withColumns(extra | {"day_night": F.lit(1)})
    found = {r["entry_id"]: r["label"] for r in features.feature_rows(readings, labels).collect()}
    assert len(found) == 152 and found[59] == 1 and found[60] == 0
    assert found[0] is None and found[200] is None


def test_replayed_events(spark, events):
    """The classifier's score is the sigmoid of the only feature."""
    net = Network("m", {"encoder": [Dense(np.eye(1), np.zeros(1), "linear")], "head": [Dense(np.eye(1), np.zeros(1), "sigmoid")]})
    rows = [(1, "A", at(10), 1, 2.9, [-1.0]), (2, "A", at(12), 1, 3.0, [0.0]), (2, "A", at(12), 1, 3.0, [0.0]), (3, "A", at(20), 1, None, [1.0]),
            (4, "A", at(19), 0, 9.0, [9.0]), (5, "A", at(30), 1, 0.0, [None]), (6, "A", at(33), 1, 9.0, [9.0]), (7, "B", at(12), 1, 9.0, [9.0])]
    table = spark.createDataFrame(rows, "entry_id long, station_id string, created_at timestamp, day_night int, aurora_points double, "
                                        "features array<double>")
    found = {r["interval_id"]: tuple(r)[1:] for r in replay.replay_events(table, events, net).collect()}
    assert found == {1: ("A", "aurora", 3, 2, 1, 120.0, 120.0), 2: ("A", "false alert", 2, 1, 0, 120.0, None),
                     4: ("C", "aurora", 0, 0, 0, None, None)}
