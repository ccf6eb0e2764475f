"""Operators on small tables built here, including odd rows, with known results.

All readings, labels, scores and model weights in this file are made up for the tests.
"""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow.functions.parsing import clip_lower, parse_instant, to_double
from skyglow.operators import cleaning, evaluation, labelling, networks, ordering
from skyglow.operators import quantization, scaling, timeseries
from skyglow.operators.ordering import split_sizes

T0 = dt.datetime(2024, 1, 5, 0, 0, 0)


def test_number_text(spark):
    texts = ["3", "3.0", " 4 ", "1e3", "inf", "-inf", "", "nan", "NaN", "null", "-", "12,5", "1d", "2f",
             "abc", None, "-0.5", ".5"]
    want = [3.0, 3.0, 4.0, 1000.0, math.inf, -math.inf, None, None, None, None, None, None, None, None,
            None, None, -0.5, 0.5]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(to_double("t")).collect()]
    assert got == want


def test_time_text(spark):
    texts = ["2024-01-05T03:30:00+01:00", "2024-01-05T02:30:00Z", "2024-01-05 02:30:00",
             "2024-02-30T25:61:00+01:00", "N/A", "", "yesterday", "0000-00-00 00:00:00",
             "2025-10-26T02:30:00+02:00", "2025-10-26T02:30:00+01:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(parse_instant("t")).collect()]
    u = dt.datetime(2024, 1, 5, 2, 30)
    assert got[:3] == [u, u, u]
    assert got[3:8] == [None] * 5
    assert got[8] == dt.datetime(2025, 10, 26, 0, 30) and got[9] == dt.datetime(2025, 10, 26, 1, 30)


def test_clip_lower(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 2.5), (4, None), (5, math.inf)], "i int, x double")
    assert [r[0] for r in df.orderBy("i").select(clip_lower("x")).collect()] == [0.0, 0.0, 2.5, None, math.inf]


def _series(spark, minutes, values, ids=None, station="A"):
    ids = ids or list(range(1, len(minutes) + 1))
    rows = [(i, station, T0 + dt.timedelta(minutes=m), v, v) for i, m, v in zip(ids, minutes, values)]
    return spark.createDataFrame(rows, "entry_id long, station_id string, created_at timestamp, "
                                       "temperature_c double, humidity_pct double")


def test_rolling_mean_example(spark):
    df = _series(spark, [0, 10, 20, 20, 30, 60, 61], [1.0, 3.0, 5.0, 7.0, None, None, 9.0])
    out = timeseries.rolling_mean(df).orderBy("entry_id").collect()
    assert [r["rolling_mean_temperature_c"] for r in out] == [1.0, 2.0, 4.0, 5.0, 6.0, None, 9.0]


def test_rolling_mean_skips_infinity_and_crosses_days(spark):
    # Readings either side of midnight must see each other; infinities do not count.
    base = dt.datetime(2024, 1, 5, 23, 55)
    rows = [(1, "A", base, 1.0, 1.0), (2, "A", base + dt.timedelta(minutes=10), math.inf, 2.0),
            (3, "A", base + dt.timedelta(minutes=12), 4.0, 4.0)]
    df = spark.createDataFrame(rows, "entry_id long, station_id string, created_at timestamp, "
                                     "temperature_c double, humidity_pct double")
    out = timeseries.rolling_mean(df, bucket_us=timeseries.MICROS_PER_DAY).orderBy("entry_id").collect()
    assert [r["rolling_mean_temperature_c"] for r in out] == [1.0, 1.0, 2.5]
    assert [r["rolling_mean_humidity_pct"] for r in out] == [1.0, 1.5, 7.0 / 3]


def test_rolling_mean_independent_of_bucket_and_partitions(spark):
    rng = np.random.default_rng(3)
    minutes = np.sort(rng.integers(0, 3 * 24 * 60, 400)).tolist()
    values = [None if rng.random() < 0.1 else float(v) for v in rng.normal(size=400)]
    df = _series(spark, minutes, values).repartition(7)
    a = {r["entry_id"]: r["rolling_mean_temperature_c"] for r in timeseries.rolling_mean(df).collect()}
    b = {r["entry_id"]: r["rolling_mean_temperature_c"]
         for r in timeseries.rolling_mean(df.coalesce(1), bucket_us=3_600_000_000).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-12
    # Brute force over the same rows.
    rows = sorted(zip(range(1, 401), minutes, values), key=lambda r: (r[1], r[0]))
    for i, m, _ in rows:
        seen = [v for j, mm, v in rows if v is not None and m - 20 < mm <= m and (mm < m or j <= i)]
        want = sum(seen) / len(seen) if seen else None
        assert (want is None and a[i] is None) or abs(want - a[i]) < 1e-12


def test_time_deltas_and_exact_median(spark):
    df = _series(spark, [0, 1, 1, 3, 24 * 60 + 3], [1.0] * 5)
    out = timeseries.time_deltas(df).orderBy("entry_id").collect()
    assert [r["delta_s"] for r in out] == [None, 60.0, 0.0, 120.0, 86400.0]
    stats = timeseries.gap_stats(df).first()
    assert stats["n_gaps"] == 4 and stats["median_s"] == 90.0 and stats["min_s"] == 0.0


def test_split_sizes():
    assert split_sizes(11) == (8, 1, 2)
    assert split_sizes(10_000) == (7_999, 1_001, 1_000)


def test_split_is_exact_disjoint_and_stable(spark):
    df = spark.range(1000).select(F.col("id").alias("entry_id"), (F.col("id") % 2).cast("int").alias("label"))
    a = ordering.split_train_val_test(df, ["entry_id", "label"]).collect()
    b = ordering.split_train_val_test(df.repartition(5), ["entry_id", "label"]).collect()
    count = {s: sum(1 for r in a if r["split"] == s) for s in ("train", "val", "test")}
    assert count == dict(zip(("train", "val", "test"), split_sizes(1000)))
    assert {(r["entry_id"], r["split"]) for r in a} == {(r["entry_id"], r["split"]) for r in b}


def test_split_parts_are_exact_with_shared_keys(spark):
    # Keys at both ends of the range, many of them shared by several rows.
    keys = [-2**63, 2**63 - 1, -1, 0, 1, 5, 5 << 40]
    rows = [(i, keys[i * i % 7]) for i in range(200)]
    df = spark.createDataFrame(rows, "entry_id long, k long").repartition(3)
    ordered = [i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))]
    for sizes in ((0, 0, 200), (1, 0, 199), (60, 61, 79), (200, 0, 0), (0, 200, 0), (50, 150, 0)):
        got = ordering.assign_parts(df, F.col("k"), ["entry_id"], list(zip("abc", sizes)), "part").collect()
        part = {r["entry_id"]: r["part"] for r in got}
        assert len(got) == 200 and "".join(part[i] for i in ordered) == "".join(p * n for p, n in zip("abc", sizes))
    empty = ordering.split_train_val_test(df.limit(0), ["entry_id"])
    assert empty.columns == ["entry_id", "k", "split"] and empty.count() == 0


def test_holdout_in_time_order(spark):
    df = spark.sql("SELECT id AS entry_id, timestamp_seconds(1700000000 + id DIV 4) AS created_at FROM range(103)")
    got = ordering.split_holdout(df, 0.2, shuffle=False).collect()
    assert sorted(r["entry_id"] for r in got if r["part"] == "val") == list(range(83, 103))


def test_running_totals_over_several_ranges(spark):
    rows = [(g, float(v), v % 5) for g, n in (("a", 900), ("b", 3), ("c", 400)) for v in range(n)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    for descending in (True, False):
        got = evaluation.running_totals(df, ["g"], "v", ["c"], descending, keep_bucket=True).collect()
        total, rank = {}, {}
        for r in sorted(got, key=lambda r: -r["v"] if descending else r["v"]):
            g = r["g"]
            total[g] = total.get(g, 0) + r["c"]
            rank[g] = rank.get(g, -1) + 1
            assert (r["cum_c"], r["rank"]) == (total[g], rank[g])
        assert len(got) == len(rows)


def test_distributed_position_is_a_permutation(spark):
    df = spark.range(5000).select(F.col("id").alias("entry_id"), ((F.col("id") * 7919) % 101).alias("t"))
    pos = ordering.distributed_position(df, [F.col("t"), F.col("entry_id")], F.floor(F.col("t") / 10),
                                        out="position").collect()
    assert sorted(r["position"] for r in pos) == list(range(5000))
    order = sorted(pos, key=lambda r: (r["t"], r["entry_id"]))
    assert [r["position"] for r in order] == list(range(5000))


SCORES = [.9, .8, .7, .6, .6, .4, .3, .1]
LABELS = [1, 1, 0, 1, 0, 0, 1, 0]


def _scored(spark, scores, labels):
    return spark.createDataFrame([("e", "test", i, s, y) for i, (s, y) in enumerate(zip(scores, labels))],
                                 "experiment_id string, split string, entry_id long, score double, label int")


def test_roc_auc_example(spark):
    auc = evaluation.roc_auc(_scored(spark, SCORES, LABELS), ["experiment_id"]).first()
    assert auc["auc"] == 0.71875 and auc["p"] == 4 and auc["n"] == 4


def test_auc_equals_pair_count(spark):
    rng = np.random.default_rng(1)
    s = np.round(rng.random(300), 2).tolist()
    y = (rng.random(300) < 0.3).astype(int).tolist()
    got = evaluation.roc_auc(_scored(spark, s, y), ["experiment_id"]).first()["auc"]
    pos = [a for a, b in zip(s, y) if b == 1]
    neg = [a for a, b in zip(s, y) if b == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(got - want) < 1e-12
    approx = evaluation.approx_auc(_scored(spark, s, y), ["experiment_id"]).first()
    assert approx["auc_low"] <= want <= approx["auc_high"]
    assert abs(approx["auc_estimate"] - want) <= 0.002


def test_roc_drops_equal_steps(spark):
    pts = evaluation.roc_points(_scored(spark, [.9, .9, .8, .8, .7, .7], [1, 0, 1, 0, 1, 0]),
                                ["experiment_id"]).orderBy("point").collect()
    assert [r["threshold"] for r in pts] == [math.inf, .9, .7]
    assert [r["point"] for r in pts] == [0, 1, 2]


def test_cut_at_fpr_examples(spark):
    pts = evaluation.roc_points(_scored(spark, SCORES, LABELS), ["experiment_id"])
    assert evaluation.cut_at_fpr(pts, ["experiment_id"], 1e-4).first()["cut"] == 0.8
    assert evaluation.cut_at_fpr(pts, ["experiment_id"], 0.25).first()["cut"] == 0.7


def test_precision_recall_f1_example(spark):
    counts = evaluation.confusion_counts(_scored(spark, SCORES, LABELS), ["experiment_id"], F.lit(0.8))
    r = evaluation.precision_recall_f1(counts).first()
    assert (r["precision"], r["recall"]) == (1.0, 0.5) and abs(r["f1"] - 2 / 3) < 1e-12
    cells = evaluation.confusion_cells(counts, ["experiment_id"]).collect()
    assert len(cells) == 4 and sum(c["n"] for c in cells) == 8


def test_single_class_split(spark):
    df = _scored(spark, [.2, .4, .4], [0, 0, 0])
    out = evaluation.evaluate_in_sample(df, ["experiment_id", "split"]).first()
    assert out["roc_auc"] is None and out["tn"] + out["fp"] == 3 and out["precision"] == 0.0


def test_normalize_inverts(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (2, 3.0, None), (3, 5.0, 30.0)], "entry_id long, a double, b double")
    z = scaling.normalize(df, {"a": (3.0, 2.0)}, ["a", "b"])
    rows = z.orderBy("entry_id").collect()
    assert [r["a"] for r in rows] == [-1.0, 0.0, 1.0]
    assert rows[1]["b"] is None and abs(rows[0]["b"] + 1 / math.sqrt(2)) < 1e-12
    back = scaling.denormalize(scaling.normalize(df, {"a": (3.0, 2.0), "b": (1.0, 4.0)}, ["a", "b"]),
                               {"a": (3.0, 2.0), "b": (1.0, 4.0)}, ["a", "b"])
    assert [tuple(r)[1:] for r in back.orderBy("entry_id").collect()] == [(1.0, 10.0), (3.0, None), (5.0, 30.0)]
    with pytest.raises(ValueError):
        scaling.denormalize(df, {"a": (3.0, 2.0)}, ["a", "b"])
    zero = scaling.normalize(df, {"a": (3.0, 0.0), "b": (1.0, 1.0)}, ["a", "b"])
    assert all(r["a"] is None for r in zero.collect())


def test_quantize_example(spark):
    df = spark.createDataFrame([([1.9, -1.9, 127.9, 130.0, -130.0, None],)], "x array<double>")
    q = df.select(quantization.quantize_array("x", 1.0, 0).alias("q")).first()["q"]
    assert q == [1, -1, 127, 127, -128, None]
    x = df.select(quantization.quantize_array("x", 1.0, 0).alias("q")).select(
        quantization.dequantize_array("q", 0.5, -128).alias("x")).first()["x"]
    assert x[:2] == [64.5, 63.5] and x[-1] is None


def test_model_cost_example(spark):
    widths = [8, 32, 16, 4, 16, 1]
    rows = [("m", "encoder" if i < 3 else "head", i if i < 3 else i - 3, "relu",
             [[0.0] * o for _ in range(w)], [0.0] * o) for i, (w, o) in enumerate(zip(widths, widths[1:]))]
    df = spark.createDataFrame(rows, "model_id string, block string, layer int, activation string, "
                                     "kernel array<array<float>>, bias array<float>")
    r = networks.layer_cost_counts(df.unionByName(df)).first()
    assert (r["multiplications"], r["additions"], r["macs"], r["parameters"]) == (912, 843, 1755, 981)


def test_network_scores_match_numpy(spark):
    rng = np.random.default_rng(0)
    sizes = [(8, 5, "leaky_relu"), (5, 2, "linear"), (2, 3, "relu"), (3, 1, "sigmoid")]
    rows = []
    for i, (a, b, act) in enumerate(sizes):
        rows.append(("m", "encoder" if i < 2 else "head", i if i < 2 else i - 2, act,
                     rng.normal(size=(a, b)).tolist(), rng.normal(size=b).tolist()))
    layers = spark.createDataFrame(rows, "model_id string, block string, layer int, activation string, "
                                         "kernel array<array<float>>, bias array<float>")
    net = networks.load_network(layers, "m")
    x = rng.normal(size=(20, 8))
    feats = [(i, x[i].tolist()) for i in range(20)] + [(20, [1.0] * 7 + [None]), (21, None)]
    df = spark.createDataFrame(feats, "entry_id long, features array<double>")
    out = {r["entry_id"]: r for r in networks.score_network(df, net, ["latent", "score"]).collect()}

    def lrelu(v):
        return np.where(v >= 0, v, 0.2 * v)
    k = [np.array(r[4], dtype=np.float32).astype(float) for r in rows]
    b = [np.array(r[5], dtype=np.float32).astype(float) for r in rows]
    z = lrelu(x @ k[0] + b[0]) @ k[1] + b[1]
    s = 1 / (1 + np.exp(-(np.maximum(z @ k[2] + b[2], 0) @ k[3] + b[3])))
    for i in range(20):
        assert np.allclose(out[i]["latent"], z[i]) and abs(out[i]["score"] - s[i, 0]) < 1e-9
    assert out[20]["score"] is None and out[21]["latent"] is None


def test_label_intervals_rules(spark):
    readings = spark.createDataFrame(
        [(1, "A", T0, 5.0), (2, "A", T0 + dt.timedelta(hours=1), 1.0), (3, "A", T0 + dt.timedelta(hours=5), 9.0),
         (4, "B", T0, 9.0), (5, "A", T0 + dt.timedelta(hours=2), None)],
        "entry_id long, station_id string, created_at timestamp, filter_557nm double")
    intervals = spark.createDataFrame(
        [(1, "A", T0, T0 + dt.timedelta(hours=2), " Aurora "), (2, "A", T0, T0 + dt.timedelta(hours=3), "false_alert"),
         (3, "A", T0 + dt.timedelta(hours=4), None, "aurora")],
        "interval_id long, station_id string, starts_at timestamp, ends_at timestamp, verdict string")
    got = {r["entry_id"]: r["label"] for r in labelling.label_intervals(readings, intervals).collect()}
    assert got == {1: 1, 2: 0, 5: 0}


def test_attach_labels_keeps_conflicts(spark):
    r = spark.createDataFrame([(1, "A", T0), (2, "A", T0 + dt.timedelta(seconds=15))],
                              "entry_id long, station_id string, created_at timestamp")
    lab = spark.createDataFrame([("A", T0, 0, "x"), ("A", T0, 1, None), ("A", T0 + dt.timedelta(seconds=1), 1, None)],
                                "station_id string, created_at timestamp, label int, labelled_by string")
    out = cleaning.attach_labels(r, lab).collect()
    assert sorted((x["entry_id"], x["label"]) for x in out if x["entry_id"] == 1) == [(1, 0), (1, 1)]
    assert [x["label"] for x in out if x["entry_id"] == 2] == [None]


def test_validate_and_drop_errors(spark):
    df = spark.createDataFrame([(1, "x", 1.0, 1.0, 1.0)], "entry_id long, created_at string, temperature_c double, "
                                                           "humidity_pct double, aurora_points double")
    with pytest.raises(TypeError):
        cleaning.validate_and_drop(df)
    with pytest.raises(ValueError, match="aurora_points"):
        cleaning.validate_and_drop(df.drop("aurora_points"))


def test_training_histories(spark):
    from skyglow.sources.experiments import training_histories
    # Made-up history files.
    files = spark.createDataFrame([
        ("runs/a/exp-1/history.json", '{"loss": [0.5, 0.25], "accuracy": [0.6, 0.7]}'),
        ("runs/a/exp-2/history.json", '{"loss": [0.9'),
        ("runs/a/exp-1/meta_data.json", '{"loss": "mse"}'),
    ], "file_path string, content string")
    rows = sorted((r["experiment"], r["metric"], r["epoch"], r["value"]) for r in training_histories(files).collect())
    assert rows == [("exp-1", "accuracy", 0, 0.6), ("exp-1", "accuracy", 1, 0.7),
                    ("exp-1", "loss", 0, 0.5), ("exp-1", "loss", 1, 0.25)]
