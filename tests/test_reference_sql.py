"""Queries against their DuckDB reference SQL on the sf0.01 tables."""

import datetime
import math
import os

import duckdb
import pytest

from skyglow import jobs
from skyglow.operators import cleaning, evaluation, labelling, networks, ordering, timeseries
from skyglow.plans import features
from skyglow.sources import feed

TABLES = ["sensor_feed", "sensor_labels", "event_intervals", "magnetometer", "scored_rows",
          "stations", "experiment_files", "model_layers", "model_scalers"]

CASES = [
    (jobs.build_features, features.FEATURE_TABLE_SQL),
    (jobs.read_processed, features.READ_PROCESSED_SQL),
    (jobs.write_processed, features.WRITE_PROCESSED_SQL),
    (jobs.split_by_label, features.SPLIT_BY_LABEL_SQL),
    (jobs.night_filter, features.NIGHT_FILTER_SQL),
    (jobs.select_features, features.SELECT_FEATURES_SQL),
    (jobs.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (jobs.align_by_id, features.ALIGN_BY_ID_SQL),
    (jobs.read_raw_csv, feed.RAW_FEED_SQL),
    (jobs.validate_and_drop, cleaning.VALIDATE_AND_DROP_SQL),
    (jobs.attach_labels, cleaning.ATTACH_LABELS_SQL),
    (jobs.rolling_mean, timeseries.ROLLING_MEAN_SQL),
    (jobs.time_deltas, timeseries.TIME_DELTAS_SQL),
    (jobs.gap_stats, timeseries.GAP_STATS_SQL),
    (jobs.sort_by_time, ordering.SORT_BY_TIME_SQL),
    (jobs.roc_curve, evaluation.ROC_CURVE_SQL),
    (jobs.roc_auc, evaluation.ROC_AUC_SQL),
    (jobs.cut_at_fpr, evaluation.CUT_AT_FPR_SQL),
    (jobs.evaluate_in_sample, evaluation.EVALUATE_IN_SAMPLE_SQL),
    (jobs.evaluate_holdout, evaluation.EVALUATE_HOLDOUT_SQL),
    (jobs.tpr_at_nearest_cut, evaluation.TPR_AT_NEAREST_CUT_SQL),
    (jobs.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (jobs.precision_recall_f1, evaluation.PRECISION_RECALL_F1_SQL),
    (jobs.apply_cut, evaluation.APPLY_CUT_SQL),
    (jobs.label_intervals, labelling.LABEL_INTERVALS_SQL),
    (jobs.alert_candidates, labelling.ALERT_CANDIDATES_SQL),
    (jobs.build_label_table, labelling.LABEL_TABLE_SQL),
    (jobs.confirm_candidates, labelling.CONFIRM_CANDIDATES_SQL),
    (jobs.model_cost_counts, networks.MODEL_COST_COUNTS_SQL),
    (jobs.parse_time, feed.PARSE_TIME_SQL),
    (jobs.coerce_float, feed.COERCE_FLOAT_SQL),
    (jobs.coerce_int, feed.COERCE_INT_SQL),
    (jobs.clip_lower_job, feed.CLIP_LOWER_SQL),
    (jobs.denormalize, features.DENORMALIZE_SQL),
    (jobs.column_histograms, features.COLUMN_HISTOGRAMS_SQL),
    (jobs.split_summary, features.SPLIT_SUMMARY_SQL),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return con


def _key(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else (str(v) if math.isinf(v) else round(v, 3))
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _row_key(row):
    exact = tuple(repr(x) for x in row if not isinstance(x, (float, list, tuple)))
    return exact, repr(tuple(_key(x) for x in row))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    rel = duck.sql(sql)
    assert df.columns == rel.columns
    got = sorted((tuple(r) for r in df.collect()), key=_row_key)
    want = sorted((tuple(r) for r in rel.fetchall()), key=_row_key)
    assert len(got) == len(want)
    # Rows are aligned by their exact non-float values, then compared with a tolerance.
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad[:3]
