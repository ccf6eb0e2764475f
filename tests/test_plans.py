"""Physical plans: row-level work is never gathered into one partition."""

import re

import pytest

from skyglow import jobs
from skyglow.plans import features


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_plan(spark, sf0001):
    fb = features.build_features(spark, f"{sf0001}/sensor_feed.parquet", f"{sf0001}/sensor_labels.parquet")
    plan = _plan(fb.features)
    assert "SinglePartition" not in plan
    # The feed is shuffled once, on station and time bucket (the other exchange
    # is the small label table's).
    assert len(re.findall(r"Exchange hashpartitioning\(station_id#\d+, _bucket", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_large_label_table_costs_no_shuffle_of_the_feed(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(features.build_features(spark, f"{sf0001}/sensor_feed.parquet", f"{sf0001}/sensor_labels.parquet").features)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) == 2 and "SortMergeJoin" not in plan


def test_scaler_is_fitted_without_a_join(spark, sf0001):
    assert "Join" not in _plan(jobs.fit_scaler(spark, sf0001))


@pytest.mark.parametrize("job", ["split_train_val_test", "reconstruction_mse", "mahalanobis", "anomaly_roc", "residual_histograms", "residuals"])
def test_only_the_feature_table_is_stored(spark, sf0001, monkeypatch, job):
    jobs.feature_table(spark, sf0001)
    monkeypatch.setattr(jobs, "_cache", {k: v for k, v in jobs._cache.items() if "features" in k})
    monkeypatch.setattr(jobs, "_stored", None)
    assert getattr(jobs, job)(spark, sf0001).columns


def test_window_jobs_have_no_global_window(spark, sf0001):
    for job in (jobs.rolling_mean, jobs.time_deltas, jobs.gap_stats, jobs.label_intervals):
        assert "SinglePartition" not in _plan(job(spark, sf0001)), job.__name__


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(jobs.coerce_int(spark, sf0001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "temperature_c" not in scan and "filter_557nm" in scan
