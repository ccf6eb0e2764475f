"""Live rolling means equal the batch ones, across a restart, with late readings dropped."""

import datetime as dt

from pyspark.sql import functions as F

from skyglow.operators import timeseries
from skyglow.schema import FEED_SCHEMA
from skyglow.streaming import rolling

T0 = dt.datetime(2024, 1, 5, 0, 0, 0)


def _feed_rows(items):
    # Made-up feed rows: (entry_id, station, minute of reading, minute of arrival, temperature).
    out = []
    for eid, st, minute, arrival, temp in items:
        t = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
        out.append((eid, st, t, "1", "2", "3", "0", "1", None if temp is None else str(temp), "50", "-20", 1,
                    T0 + dt.timedelta(minutes=arrival)))
    return out


def test_stream_matches_batch_and_drops_late(spark, tmp_path):
    items = [(i, "A", i * 2, i * 2, float(i)) for i in range(40)]
    items += [(100 + i, "B", i * 3, i * 3 + 1, float(-i)) for i in range(30)]
    items += [(200, "A", 5, 70, 99.0)]          # arrives far too late: dropped
    items += [(7, "A", 14, 90, 7.0)]            # a re-export of a kept reading, too late as well
    items += [(300, "A", 79, 80, None)]         # a reading without temperature
    end = [(-1, "A", 10_000, 10_000, None), (-1, "B", 10_000, 10_000, None)]
    source = str(tmp_path / "source")
    rows = _feed_rows(items)
    half = sorted(rows, key=lambda r: (r[-1], r[0]))
    spark.createDataFrame(half[:40], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    rolling.run_until_done(rolling.rolling_means_stream(rolling.read_feed_stream(spark, source)), sink, ckpt)
    spark.createDataFrame(half[40:] + _feed_rows(end), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    rolling.run_until_done(rolling.rolling_means_stream(rolling.read_feed_stream(spark, source)), sink, ckpt)
    out = spark.read.parquet(sink).filter(F.col("entry_id") != -1)
    kept = rolling.kept_readings(out)
    # Reading 200 (minute 5) comes after minute 70 of its station; the re-export of reading 7 does not count.
    assert [tuple(r) for r in rolling.late_readings(out).collect()] == [("A", T0.date(), 1, 65 * 60.0)]
    ids = [r["entry_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) == 71
    batch = spark.createDataFrame([(e, s, T0 + dt.timedelta(minutes=m), t, 50.0) for e, s, m, _, t in items
                                   if e != 200 and not (e == 7 and m == 14 and t == 7.0 and _ == 90)],
                                  "entry_id long, station_id string, created_at timestamp, "
                                  "temperature_c double, humidity_pct double").dropDuplicates(["entry_id"])
    want = {r["entry_id"]: r["rolling_mean_temperature_c"] for r in timeseries.rolling_mean(batch).collect()}
    got = {r["entry_id"]: r["rolling_mean_temperature_c"] for r in kept.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert (want[k] is None and got[k] is None) or abs(want[k] - got[k]) < 1e-9
