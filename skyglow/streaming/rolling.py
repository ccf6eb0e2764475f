"""Live rolling means and alerts over the station feed with Structured Streaming.

Streaming queries do not allow ``Window`` frames, so the trailing means are
kept by a per-station stateful operator (``applyInPandasWithState``). Each
station holds the largest reading time seen so far, the readings not yet
emitted and the last few minutes of emitted ones as context:

- a reading more than ``lateness`` behind the station's largest time is
  dropped and flagged, with its distance; a repeated entry_id still held is
  ignored, and ``late_readings`` leaves out older re-exports of kept readings;
- a buffered reading is emitted once it lies more than ``lateness`` behind the
  largest time, because no reading that could still change its window can be
  accepted any more;
- context older than ``lateness + window`` behind the largest time is let go,
  so the state per station stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyglow.functions.parsing import clip_lower
from skyglow.operators.timeseries import MICROS_PER_MINUTE, trailing_means
from skyglow.schema import FEED_SCHEMA
from skyglow.session import ensure_utc, ship_package
from skyglow.sources.feed import type_feed

# Other measurements carried through the state for scoring downstream.
CARRIED = ("filter_557nm", "no_filter", "ir", "sky_temperature_c")

STATE_SCHEMA = ("max_us long, ids array<long>, us array<long>, temp array<double>, hum array<double>, "
                "night array<int>, fetched array<long>, emitted array<boolean>, "
                "extra array<array<double>>")
OUTPUT_SCHEMA = ("entry_id long, station_id string, created_at timestamp, temperature_c double, "
                 "humidity_pct double, day_night int, rolling_mean_temperature_c double, "
                 "rolling_mean_humidity_pct double, "
                 + ", ".join(f"{c} double" for c in CARRIED) + ", dropped_late boolean, behind_s double")


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed as a stream of typed readings with readable time, in arrival files."""
    ensure_utc(spark)
    raw = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
           .parquet(source_dir))
    typed = type_feed(raw, keep_fetched=True)
    return (typed.filter(F.col("created_at").isNotNull())
            .withColumn("aurora_points", clip_lower("aurora_points"))
            .select("entry_id", "station_id", "created_at", "temperature_c", "humidity_pct",
                    "day_night", "fetched_at", *CARRIED))


def rolling_state_step(window_minutes: float = 20, lateness_minutes: float = 10):
    """The per-station function for ``applyInPandasWithState``."""
    window_us = int(window_minutes * MICROS_PER_MINUTE)
    late_us = int(lateness_minutes * MICROS_PER_MINUTE)

    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        station = key[0]
        if state.exists:
            (max_us, ids, us, temp, hum, night, fetched, emitted, extra) = state.get
            held = pd.DataFrame({"entry_id": ids, "us": us, "temp": temp, "hum": hum, "night": night,
                                 "fetched": fetched, "emitted": emitted})
            for j, c in enumerate(CARRIED):
                held[c] = [e[j] for e in extra]
        else:
            max_us = None
            held = pd.DataFrame({"entry_id": pd.Series(dtype="int64"), "us": pd.Series(dtype="int64"),
                                 "temp": pd.Series(dtype="float64"), "hum": pd.Series(dtype="float64"),
                                 "night": pd.Series(dtype="float64"), "fetched": pd.Series(dtype="int64"),
                                 "emitted": pd.Series(dtype="bool"),
                                 **{c: pd.Series(dtype="float64") for c in CARRIED}})
        new = pd.concat(list(pdfs), ignore_index=True)
        new["us"] = new["created_at"].astype("datetime64[us]").astype("int64")
        new["fetched"] = new["fetched_at"].astype("datetime64[us]").astype("int64")
        new = new.sort_values(["fetched", "entry_id"], kind="stable")
        # Arrival order decides: drop ids already held and repeats in the batch,
        # then compare each reading with the largest time seen before it.
        new = new[~new["entry_id"].isin(held["entry_id"])].drop_duplicates("entry_id", keep="first")
        us_new = new["us"].to_numpy(np.int64)
        seen = np.maximum.accumulate(us_new) if len(us_new) else us_new
        before = np.concatenate([[np.iinfo(np.int64).min], seen[:-1]]) if len(us_new) else us_new
        if max_us is not None:
            before = np.maximum(before, max_us)
        late = (before > np.iinfo(np.int64).min) & (us_new < before - late_us)
        late_new, kept_new = new[late], new[~late]
        behind_s = (before[late] - us_new[late]) / 1e6
        if len(kept_new):
            add = pd.DataFrame({"entry_id": kept_new["entry_id"].to_numpy(np.int64),
                                "us": kept_new["us"].to_numpy(np.int64),
                                "temp": kept_new["temperature_c"].to_numpy(np.float64),
                                "hum": kept_new["humidity_pct"].to_numpy(np.float64),
                                "night": kept_new["day_night"].to_numpy(np.float64),
                                "fetched": kept_new["fetched"].to_numpy(np.int64), "emitted": False,
                                **{c: kept_new[c].to_numpy(np.float64) for c in CARRIED}})
            held = add if held.empty else pd.concat([held, add], ignore_index=True)
        current = max_us
        if len(us_new):
            top = int(seen[-1])
            current = top if current is None else max(current, top)
        max_us = current
        held = held.sort_values(["us", "entry_id"], kind="stable").reset_index(drop=True)
        out = []
        if max_us is not None and len(held):
            ready = (~held["emitted"].astype(bool)) & (held["us"] < max_us - late_us)
            if ready.any():
                us_arr = held["us"].to_numpy(np.int64)
                mt = trailing_means(us_arr, held["temp"].to_numpy(np.float64), window_us)
                mh = trailing_means(us_arr, held["hum"].to_numpy(np.float64), window_us)
                sel = ready.to_numpy()
                out.append(pd.DataFrame({
                    "entry_id": held["entry_id"][sel].astype("int64"), "station_id": station,
                    "created_at": pd.to_datetime(held["us"][sel], unit="us"),
                    "temperature_c": held["temp"][sel], "humidity_pct": held["hum"][sel],
                    "day_night": held["night"][sel].astype("Int32"),
                    "rolling_mean_temperature_c": mt[sel], "rolling_mean_humidity_pct": mh[sel],
                    **{c: held[c][sel].astype(float) for c in CARRIED}, "dropped_late": False,
                    "behind_s": np.nan}))
                held.loc[sel, "emitted"] = True
            keep = (~held["emitted"].astype(bool)) | (held["us"] >= max_us - late_us - window_us)
            held = held[keep]
        if len(late_new):
            out.append(pd.DataFrame({
                "entry_id": late_new["entry_id"].to_numpy(np.int64), "station_id": station,
                "created_at": pd.to_datetime(late_new["us"].to_numpy(np.int64), unit="us"),
                "temperature_c": late_new["temperature_c"].to_numpy(np.float64),
                "humidity_pct": late_new["humidity_pct"].to_numpy(np.float64),
                "day_night": pd.array(late_new["day_night"].to_numpy(np.float64), dtype="Int32"),
                "rolling_mean_temperature_c": np.nan, "rolling_mean_humidity_pct": np.nan,
                **{c: late_new[c].to_numpy(np.float64) for c in CARRIED}, "dropped_late": True,
                "behind_s": behind_s}))
        state.update((int(max_us) if max_us is not None else None,
                      held["entry_id"].astype("int64").tolist(), held["us"].astype("int64").tolist(),
                      held["temp"].astype(float).tolist(), held["hum"].astype(float).tolist(),
                      [None if pd.isna(x) else int(x) for x in held["night"].tolist()],
                      held["fetched"].astype("int64").tolist(), held["emitted"].astype(bool).tolist(),
                      [[None if pd.isna(x) else float(x) for x in row]
                       for row in held[list(CARRIED)].itertuples(index=False)]))
        for o in out:
            yield o

    return step


def rolling_means_stream(readings: DataFrame, window_minutes: float = 20,
                         lateness_minutes: float = 10) -> DataFrame:
    """Each accepted reading with its trailing means, emitted once final; late readings
    come out flagged ``dropped_late`` so they can be counted."""
    ship_package(readings.sparkSession)
    return (readings.groupBy("station_id").applyInPandasWithState(
        rolling_state_step(window_minutes, lateness_minutes), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout))


def start_to_table(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append a stream to a Parquet table with a checkpoint; returns the running query."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(stream: DataFrame, sink_dir: str, checkpoint_dir: str) -> None:
    """Process everything available now, then stop (a later run resumes from the checkpoint)."""
    start_to_table(stream, sink_dir, checkpoint_dir).awaitTermination()


def alerts_stream(rolled: DataFrame, score_fn, cut: float) -> DataFrame:
    """Night readings scored by ``score_fn`` (a DataFrame -> DataFrame with ``score``),
    kept when the score reaches the cut."""
    night = rolled.filter(~F.col("dropped_late") & (F.col("day_night") == 1))
    scored = score_fn(night)
    return scored.filter(F.col("score") >= F.lit(cut)).select("entry_id", "station_id", "created_at", "score")


def kept_readings(sink: DataFrame) -> DataFrame:
    """The emitted readings of a rolling-means sink."""
    return sink.filter(~F.col("dropped_late")).drop("dropped_late", "behind_s")


def late_readings(sink: DataFrame) -> DataFrame:
    """Readings dropped as too late per station and UTC date, and how far behind the furthest came.

    A reading counts once, at its first arrival; re-exports of kept readings do not count.
    """
    kept = sink.filter(~F.col("dropped_late")).select("entry_id")
    # The station's largest time only grows, so the first arrival is the one least far behind.
    late = (sink.filter("dropped_late").join(kept, "entry_id", "left_anti")
            .groupBy("entry_id", "station_id").agg(F.min_by(F.struct("created_at", "behind_s"), "behind_s").alias("first")))
    return (late.groupBy("station_id", F.to_date("first.created_at").alias("date"))
            .agg(F.count("*").alias("n_late"), F.max("first.behind_s").alias("max_behind_s")))
