"""Table jobs on the small tables with odd rows (nulls, repeats, repeated keys)."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow import jobs
from skyglow.operators import networks


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


FAST_JOBS = [
    "read_raw_csv", "read_labels", "validate_and_drop", "split_by_label", "night_filter",
    "select_features", "assemble_features", "apply_cut", "attach_labels", "align_by_id",
    "parse_time", "coerce_float", "coerce_int", "clip_lower_job", "normalize", "denormalize",
    "rolling_mean", "time_deltas", "gap_stats", "approx_gap_stats", "sort_by_time",
    "split_train_val_test", "split_holdout", "split_holdout_by_time", "sample_n", "first_n",
    "fit_scaler", "class_counts", "class_weights", "balanced_weights", "split_summary",
    "sanity_check", "column_histograms", "roc_curve", "roc_auc", "cut_at_fpr", "confusion_matrix",
    "precision_recall_f1", "evaluate_in_sample", "evaluate_holdout", "tpr_at_nearest_cut",
    "approx_roc_auc", "label_intervals", "alert_candidates", "confirm_candidates", "day_night_flag",
    "predict_proba", "predict_logit", "encode", "reconstruct", "score_experiment", "residuals",
    "reconstruction_mse", "residual_histograms", "anomaly_roc", "latent_moments", "loss_and_metric",
    "model_cost_counts", "calibrate_ranges", "quantize_int8", "dequantize", "predict_int8",
    "scan_experiments", "scan_experiments_report", "write_processed", "read_processed",
    "read_processed_parquet", "split_store", "prediction_store", "prepare_datasets", "training_history",
]


@pytest.mark.parametrize("name", FAST_JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))


def test_feature_rows_one_per_reading_and_label(spark, odd):
    f = jobs.feature_table(spark, odd)
    assert f.count() == f.select("entry_id", "label").distinct().count()
    raw = jobs.read_raw_csv(spark, odd).filter(F.col("created_at").isNotNull())
    assert f.select("entry_id").distinct().count() == raw.select("entry_id").distinct().count()


def test_prepared_splits_are_exact_and_disjoint(spark, odd):
    rows = jobs.prepared(spark, odd).rows
    labelled = rows.filter(F.col("split") != "unlabeled")
    n = labelled.count()
    from skyglow.operators.ordering import split_sizes
    got = {r["split"]: r["count"] for r in labelled.groupBy("split").count().collect()}
    assert got == dict(zip(("train", "val", "test"), split_sizes(n)))
    assert labelled.select("entry_id", "label").distinct().count() == n


def test_scan_reads_infinity_and_reports_bad_files(spark, odd):
    good = jobs.scan_experiments(spark, odd)
    bad = jobs.scan_experiments_report(spark, odd)
    files = spark.read.parquet(os.path.join(odd, "experiment_files.parquet"))
    meta = files.filter(F.col("file_path").endswith("meta_data.json")).count()
    assert good.count() + bad.count() == meta
    cuts = [r["cut_threshold"] for r in good.collect()]
    assert any(c == math.inf for c in cuts) or all(c is None or math.isfinite(c) for c in cuts)
    assert good.filter(~F.col("file_path").endswith("meta_data.json")).count() == 0


def test_prediction_store_round_trip(spark, odd):
    back = jobs.prediction_store(spark, odd)
    src = spark.read.parquet(os.path.join(odd, "scored_rows.parquet")).select(
        "experiment_id", "split", "entry_id", "score", "label")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_rebuild_equals_full_build(spark, odd):
    rebuilt = jobs.rebuild_feature_days(spark, odd)
    full = jobs.feature_table(spark, odd)
    assert rebuilt.exceptAll(full).count() == 0 and full.exceptAll(rebuilt).count() == 0


def test_mahalanobis_matches_numpy(spark, odd):
    scored = jobs._scored(spark, odd, jobs.AUTOENCODER)
    pool = np.array([r["latent"] for r in scored.filter("split = 'unlabeled' AND latent IS NOT NULL")
                     .select("latent").collect()])
    mu, cov = pool.mean(axis=0), np.cov(pool, rowvar=False)
    inv = np.linalg.inv(cov)
    d = {(r["entry_id"], r["label"]): r["distance"] for r in jobs.mahalanobis(spark, odd).collect()}
    rows = scored.filter("split IN ('train', 'val', 'test') AND latent IS NOT NULL").collect()
    for r in rows[:200]:
        z = np.array(r["latent"]) - mu
        assert abs(d[(r["entry_id"], r["label"])] - math.sqrt(z @ inv @ z)) < 1e-6
    n, mean, c = networks.latent_moments(scored.filter("split = 'unlabeled'"), len(mu))
    assert n == len(pool) and np.allclose(mean, mu) and np.allclose(c, cov)


def test_day_night_flag_is_plausible(spark, odd):
    out = jobs.day_night_flag(spark, odd)
    r = out.agg(F.min("elevation_deg"), F.max("elevation_deg")).first()
    assert -90 <= r[0] <= r[1] <= 90
    assert out.filter((F.col("elevation_deg") < -6) != (F.col("night") == 1)).count() == 0
