"""Known values on small tables: time text, very large and small readings, storage and evaluation edge cases."""

import datetime
import os
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyglow import jobs
from skyglow.functions.parsing import parse_instant
from skyglow.operators import evaluation, timeseries
from skyglow.streaming.rolling import trailing_means


def test_time_text_layouts(spark):
    same = ["2024-01-05 03:30:00+01:00", "2024-01-05T03:30:00+0100", "2024-01-05T02:30:00Z", "2024-01-05 02:30", " 2024-01-05T02:30:00 "]
    bad = ["", "N/A", "2024", "2024-02-30 01:00:00", "noon", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(same + bad)], "k int, t string")
    got = [r[0] for r in rows.orderBy("k").select(F.unix_micros(parse_instant("t"))).collect()]
    instant = int(datetime.datetime(2024, 1, 5, 2, 30, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    assert got == [instant] * len(same) + [None] * len(bad)
    half = spark.sql("SELECT '2024-01-05T02:30:00.5' t").select(F.unix_micros(parse_instant("t"))).first()[0]
    assert half == instant + 500_000


@pytest.mark.parametrize("values,means", [([1e13, 3.0], [1e13, (1e13 + 3) / 2]), ([1e-7, 3e-7], [1e-7, 2e-7])])
def test_rolling_means_of_extreme_values(spark, values, means):
    rows = [(k, "s", datetime.datetime(2024, 1, 1, 0, k), v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "entry_id long, station_id string, created_at timestamp, temperature_c double")
    out = timeseries.rolling_mean(df, ["temperature_c"]).orderBy("entry_id").collect()
    assert [r["rolling_mean_temperature_c"] for r in out] == pytest.approx(means, rel=1e-12)


def test_stream_means_keep_digits_after_a_large_value():
    minute = 60_000_000
    got = trailing_means(np.array([0, 30, 31, 32]) * minute, np.array([1e17, 1.0, np.nan, 2.0]), 20 * minute)
    assert got.tolist() == [1e17, 1.0, 1.0, 1.5]


def test_groups_without_validation_or_test_rows(spark):
    rows = [("no val", "test", 0.9, 1), ("no val", "test", 0.1, 0), ("no negatives", "val", 0.9, 1),
            ("no negatives", "test", 0.9, 1), ("no negatives", "test", 0.2, 0), ("no test", "val", 0.5, 0), ("no test", "val", 0.5, 1)]
    out = {r["experiment_id"]: r for r in evaluation.evaluate_holdout(
        spark.createDataFrame(rows, "experiment_id string, split string, score double, label int")).collect()}
    assert set(out) == {"no val", "no negatives", "no test"}
    assert out["no negatives"]["cut"] is None and out["no negatives"]["tpr_at_fpr"] is None
    last = out["no test"]
    assert (last["cut"], last["tpr_at_fpr"], last["precision"], last["recall"], last["f1"]) == (float("inf"), 0, 0, 0, 0)


def test_features_follow_a_grown_feed(spark, sf0001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf0001, "sensor_feed.parquet"))
    spark.read.parquet(os.path.join(sf0001, "sensor_labels.parquet")).write.parquet(str(tmp_path / "sensor_labels.parquet"))
    path = str(tmp_path / "sensor_feed.parquet")
    feed.where("entry_id % 2 = 0").write.parquet(path)
    before = jobs.feature_table(spark, str(tmp_path)).count()
    feed.where("entry_id % 2 = 1").write.mode("append").parquet(path)
    assert jobs.feature_table(spark, str(tmp_path)).count() > before


def test_approximate_auc_keeps_its_bounds_on_uneven_scores(spark):
    from skyglow.operators import evaluation
    # 2,000 small scores and one large one, then many ties.
    uneven = [("uneven", i / 1e6, int(i % 3 == 0)) for i in range(2000)] + [("uneven", 1e6, 0)]
    ties = [("ties", float(i % 4), int(i % 5 < i % 4)) for i in range(1000)]
    one_class = [("one class", 0.5, 0)]
    df = spark.createDataFrame(uneven + ties + one_class, "experiment_id string, score double, label int")
    exact = {r["experiment_id"]: r["auc"] for r in evaluation.roc_auc(df, ["experiment_id"]).collect()}
    found = {r["experiment_id"]: r for r in evaluation.approx_auc(df).collect()}
    assert found["one class"]["auc_estimate"] is None
    for name in ("uneven", "ties"):
        r = found[name]
        assert r["auc_low"] - 1e-12 <= exact[name] <= r["auc_high"] + 1e-12
        assert r["auc_high"] - r["auc_low"] <= 0.004 and abs(r["auc_estimate"] - exact[name]) <= 0.002


def test_gap_spread_of_large_and_nearly_equal_gaps(spark):
    import datetime as dt

    from skyglow.operators import timeseries
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    times = [start, start + day, start + 2 * day + dt.timedelta(microseconds=100), start + 3 * day]
    df = spark.createDataFrame([(i, "A", t) for i, t in enumerate(times)],
                               "entry_id long, station_id string, created_at timestamp")
    r = timeseries.gap_stats(df).first()
    # Gaps of one day, one day and 100 microseconds, and one day less 100 microseconds.
    assert abs(r["std_s"] - 1e-4) < 1e-8 and r["median_s"] == 86400.0 and r["n_gaps"] == 3


def test_experiment_files_parse_exactly(spark):
    from skyglow.sources import experiments
    texts = {"a": '{"latent_size": 8.0, "cut_threshold": Infinity}', "b": '{"roc_auc": "n/a",\n "model_name": "m"}',
             "c": '{"latent_size": 8} trailing', "d": '{"latent_size": ', "e": '{"cut_threshold": "infinity"}',
             "f": '{"latent_size": 1}, {"latent_size": 2}', "g": None}
    files = spark.createDataFrame([(f"{k}/meta_data.json", v) for k, v in texts.items()],
                                  "file_path string, content string")
    good, bad = experiments.scan_experiments(files)
    found = {r["file_path"][0]: r for r in good.collect()}
    assert sorted(found) == ["a", "b", "e"]
    assert found["a"]["latent_size"] == 8 and found["a"]["cut_threshold"] == float("inf")
    assert found["b"]["roc_auc"] is None and found["b"]["model_name"] == "m"
    assert found["e"]["cut_threshold"] == float("inf")
    assert sorted(r["file_path"][0] for r in bad.collect()) == ["c", "d", "f", "g"]


def test_shared_tables_follow_replaced_labels(spark, sf0001, tmp_path):
    for name in ("sensor_feed", "sensor_labels"):
        shutil.copyfile(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = jobs.feature_table(spark, str(tmp_path)).where("label = 1").count()
    labels = pq.read_table(tmp_path / "sensor_labels.parquet")
    turned = pc.subtract(1, labels["label"]).cast(labels.schema.field("label").type)
    pq.write_table(labels.set_column(labels.schema.get_field_index("label"), "label", turned), tmp_path / "sensor_labels.parquet")
    after = jobs.feature_table(spark, str(tmp_path))
    assert after.where("label = 0").count() == before < after.where("label = 1").count()
