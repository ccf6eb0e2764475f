"""Table-level jobs: each takes a session and a folder of Parquet tables.

The folder holds the tables ``sensor_feed``, ``sensor_labels``,
``event_intervals``, ``magnetometer``, ``scored_rows``, ``stations``,
``experiment_files``, ``model_layers`` and ``model_scalers``, one
``<name>.parquet`` each. Jobs that write output use a new folder below the
session's shared checkpoint directory.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyglow.functions.parsing import clip_lower, local_wall_time, parse_instant, to_double
from skyglow.operators import cleaning, evaluation, labelling, networks, ordering, profiling, scaling
from skyglow.operators import quantization, timeseries, training, trees
from skyglow.plans import features as feature_plan
from skyglow.plans import nights, regions, replay, study, weather
from skyglow.plans import scoring as scoring_plan
from skyglow.schema import DEFAULT_FEATURES, LIGHT_COUNTS, MEASUREMENTS, NUMERIC_FEATURE_COLUMNS
from skyglow.session import new_work_dir, stored, table_path
from skyglow.sources import experiments as experiment_source
from skyglow.sources import feed, store

# Models used by the single-model jobs: the first stored classifier and
# autoencoder with a complete scaler, and one whose scaler lacks a feature.
CLASSIFIER = "exp-001"
AUTOENCODER = "exp-000"
PARTIAL_SCALER_MODEL = "exp-004"
FPR_LIMIT = 1e-4

_cache: dict = {}


def _t(base: str, name: str) -> str:
    return table_path(base, name)


def _memo(spark: SparkSession, key: tuple, build):
    """Keep one materialized copy of a shared intermediate per session."""
    full = (id(spark),) + key
    if full not in _cache:
        _cache[full] = build()
    return _cache[full]


def _stored(df: DataFrame) -> DataFrame:
    return stored(df, "shared")


def _version(spark: SparkSession, base: str, *tables: str) -> tuple:
    """A fingerprint of the files of each table: it changes when a file is added, removed or written anew."""
    def one(table: str) -> int:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_t(base, table))
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        return int(files.agg(F.sum(mark)).first()[0] or 0)
    return tuple(one(t) for t in ("sensor_feed", "sensor_labels", *tables))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The feature table of a folder of tables, built once per session and again after a table has changed."""
    def build():
        fb = feature_plan.build_features(spark, _t(base, "sensor_feed"), _t(base, "sensor_labels"))
        return _stored(fb.features)
    return _memo(spark, ("features", base, *_version(spark, base)), build)


def prepared(spark: SparkSession, base: str) -> feature_plan.PreparedData:
    """Prepared model input (splits, z-scored features, scaler), once per session."""
    # A row's split follows from its key, so it is found again in each scan of the feature table and not stored.
    return _memo(spark, ("prepared", base, *_version(spark, base)),
                 lambda: feature_plan.prepare_datasets(feature_table(spark, base)))


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct readings with readable time."""
    return feed.read_readings(spark, _t(base, "sensor_feed"))


def _layers(spark, base):
    return spark.read.parquet(_t(base, "model_layers"))


def _scalers(spark, base):
    return spark.read.parquet(_t(base, "model_scalers"))


def _scored_rows(spark, base):
    return spark.read.parquet(_t(base, "scored_rows"))


# --- sources and sinks ---------------------------------------------------------------

def read_raw_csv(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row typed by column name; repeats kept, unreadable time null."""
    return feed.read_raw(spark, _t(base, "sensor_feed")).select(
        "entry_id", "station_id", "created_at", *MEASUREMENTS, "day_night")


def unreadable_times(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows and those whose reading time cannot be read, per station."""
    raw = feed.read_raw(spark, _t(base, "sensor_feed"))
    return raw.groupBy("station_id").agg(F.count("*").alias("n_rows"),
                                         F.count_if(F.col("created_at").isNull()).alias("n_unreadable"))


def read_labels(spark: SparkSession, base: str) -> DataFrame:
    """The label table as given, instants as UTC."""
    return feed.read_labels(spark, _t(base, "sensor_labels"))


def build_features(spark: SparkSession, base: str) -> DataFrame:
    """The feature table, written as date-partitioned Parquet plus a CSV copy.

    Feed rows with unreadable time are written to a quarantine table with the
    reason. The result is the typed copy read back.
    """
    fb = feature_plan.build_features(spark, _t(base, "sensor_feed"), _t(base, "sensor_labels"))
    out = new_work_dir(spark, "features")
    store.write_processed(fb.features, f"{out}/parquet", f"{out}/csv")
    fb.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return store.read_processed(spark, f"{out}/parquet")


def write_processed(spark: SparkSession, base: str) -> DataFrame:
    """Write the feature table twice (the second replaces the first) and read it back."""
    out = new_work_dir(spark, "processed")
    f = feature_table(spark, base)
    for _ in range(2):
        store.write_processed(f, f"{out}/parquet", f"{out}/csv")
    return (store.read_processed(spark, f"{out}/parquet", with_date_col=True)
            .select("entry_id", "station_id", "created_at", "date", "label",
                    "rolling_mean_temperature_c", "rolling_mean_humidity_pct"))


def _read_processed(spark: SparkSession, base: str, fmt: str) -> DataFrame:
    out = new_work_dir(spark, "processed")
    store.write_processed(feature_table(spark, base), f"{out}/parquet", f"{out}/csv")
    path = f"{out}/{fmt}"
    return store.read_processed(spark, path, fmt).select(
        "entry_id", "station_id", "created_at", "label", "temperature_c")


def read_processed(spark: SparkSession, base: str) -> DataFrame:
    """The stored feature table read back from its CSV copy with the declared schema."""
    return _read_processed(spark, base, "csv")


def read_processed_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The stored feature table read back from its typed copy."""
    return _read_processed(spark, base, "parquet")


def split_store(spark: SparkSession, base: str) -> DataFrame:
    """Save the prepared splits once and load train, val and test back."""
    p = prepared(spark, base)
    out = new_work_dir(spark, "splits")
    store.save_splits(p.rows.drop("created_at"), out, p.scaler)
    return store.load_splits(spark, out, ["train", "val", "test", "unlabeled"])


def prediction_store(spark: SparkSession, base: str) -> DataFrame:
    """Save scored rows by experiment and split, re-save one experiment, load all back."""
    scored = _scored_rows(spark, base)
    out = new_work_dir(spark, "predictions")
    store.save_predictions(scored, out)
    first = scored.agg(F.min("experiment_id")).first()[0]
    store.save_predictions(scored, out, [first])
    return store.load_predictions(spark, out).select(
        "experiment_id", "split", "entry_id", "score", "label")


def scan_experiments(spark: SparkSession, base: str) -> DataFrame:
    """One row per parsed experiment metadata file with the wanted keys."""
    files = spark.read.parquet(_t(base, "experiment_files"))
    good, _ = experiment_source.scan_experiments(files)
    return good


def training_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch metric values from the experiments' training-history files."""
    files = spark.read.parquet(_t(base, "experiment_files"))
    return experiment_source.training_histories(files)


def scan_experiments_report(spark: SparkSession, base: str) -> DataFrame:
    """Metadata files that do not parse."""
    files = spark.read.parquet(_t(base, "experiment_files"))
    _, bad = experiment_source.scan_experiments(files)
    return bad


# --- projections, filters and joins ----------------------------------------------------

def validate_and_drop(spark: SparkSession, base: str) -> DataFrame:
    """Raw typed feed checked for required columns, without the onboard estimate."""
    raw = feed.read_raw(spark, _t(base, "sensor_feed"))
    return cleaning.validate_and_drop(raw).select("entry_id", "created_at", "temperature_c",
                                                  "aurora_points")


def split_by_label(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows tagged 'first' (null label) or 'second' (all others)."""
    return cleaning.label_parts(feature_table(spark, base)).select("entry_id", "label", "part")


def night_filter(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows of night readings."""
    return cleaning.night_filter(feature_table(spark, base)).select("entry_id", "day_night", "label")


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """Row id, time and the eight default features in order."""
    return cleaning.select_features(feature_table(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature arrays with the label as target."""
    return cleaning.assemble_features(feature_table(spark, base), target_col="label")


def apply_cut(spark: SparkSession, base: str, cut: float = 0.5) -> DataFrame:
    """Predicted class of every scored row at an inclusive cut."""
    s = _scored_rows(spark, base)
    return s.select("experiment_id", "entry_id", "score",
                    evaluation.predicted("score", F.lit(cut)).alias("predicted"))


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct reading with each label row recorded at its station and instant."""
    r = readings(spark, base).select("entry_id", "station_id", "created_at")
    labels = feed.read_labels(spark, _t(base, "sensor_labels"))
    return cleaning.attach_labels(r, labels).select("entry_id", "station_id", "created_at",
                                                    "label", "labelled_by")


def align_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Scored rows paired with the truth of the same feature rows."""
    f = feature_table(spark, base).select("entry_id", F.col("label").alias("truth"))
    return _scored_rows(spark, base).join(f, "entry_id").select("experiment_id", "entry_id",
                                                                "score", "truth")


# --- scalar functions --------------------------------------------------------------------

def parse_time(spark: SparkSession, base: str) -> DataFrame:
    """Reading-time text as an instant, with the wall time in the station's zone."""
    raw = feed.read_feed_text(spark, _t(base, "sensor_feed")).select("entry_id", "station_id",
                                                                     F.col("created_at").alias("raw"))
    zones = spark.read.parquet(_t(base, "stations")).select("station_id", "tz_name")
    t = parse_instant("raw")
    return (raw.join(zones, "station_id", "left")
            .select("entry_id", "raw", t.alias("instant"),
                    local_wall_time(t, F.coalesce(F.col("tz_name"), F.lit("UTC"))).alias("local_time"),
                    t.isNotNull().alias("ok")))


def coerce_float(spark: SparkSession, base: str) -> DataFrame:
    """Each feed row's measurement texts as doubles, one row per column."""
    raw = feed.read_feed_text(spark, _t(base, "sensor_feed"))
    cols = list(MEASUREMENTS) + ["day_night"]
    long = raw.select("entry_id", *[F.col(c).cast("string") for c in cols]).unpivot(
        ["entry_id"], cols, "column", "raw")
    return long.select("entry_id", "column", "raw", to_double("raw").alias("value"))


def coerce_int(spark: SparkSession, base: str) -> DataFrame:
    """Light counts as doubles (fractions kept) and the night flag as a whole int."""
    from skyglow.functions.parsing import whole_int
    raw = feed.read_feed_text(spark, _t(base, "sensor_feed"))
    return raw.select("entry_id", *[to_double(c).alias(c) for c in LIGHT_COUNTS],
                      whole_int("day_night", "day_night").alias("day_night"))


def clip_lower_job(spark: SparkSession, base: str) -> DataFrame:
    """Onboard scores with negatives raised to zero."""
    raw = feed.read_feed_text(spark, _t(base, "sensor_feed"))
    return raw.select("entry_id", clip_lower(to_double("aurora_points")).alias("aurora_points"))


def normalize(spark: SparkSession, base: str, model_id: str = PARTIAL_SCALER_MODEL) -> DataFrame:
    """Feature rows z-scored with a model's stored scaler; missing features fitted on the rows."""
    stats = networks.model_scaler(_scalers(spark, base), model_id)
    f = feature_table(spark, base).select("entry_id", *DEFAULT_FEATURES)
    return scaling.normalize(f, stats, DEFAULT_FEATURES)


def denormalize(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """z-scored rows mapped back with the same stored scaler."""
    stats = networks.model_scaler(_scalers(spark, base), model_id)
    z = normalize(spark, base, model_id)
    return scaling.denormalize(z, stats, DEFAULT_FEATURES).select("entry_id", "temperature_c",
                                                                   "humidity_pct")


# --- windows, sorts and splits -------------------------------------------------------------

def rolling_mean(spark: SparkSession, base: str) -> DataFrame:
    """Per-station 20-minute trailing means of temperature and humidity."""
    # Copies are removed inside the window's partitions: one shuffle of the feed.
    typed = feed.type_feed(feed.read_feed_text(spark, _t(base, "sensor_feed")), keep_fetched=True)
    r = cleaning.clean_readings(typed.filter(F.col("created_at").isNotNull()))
    return timeseries.rolling_mean(r, dedupe_order="fetched_at").select("entry_id", "station_id", "created_at",
                                             "rolling_mean_temperature_c", "rolling_mean_humidity_pct")


def time_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Seconds since the previous reading of the same station."""
    r = readings(spark, base).select("entry_id", "station_id", "created_at")
    return timeseries.time_deltas(r).select("entry_id", "station_id", "created_at", "delta_s")


def gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-station gap statistics with an exact median."""
    r = readings(spark, base).select("entry_id", "station_id", "created_at")
    return timeseries.gap_stats(r).select("station_id", "n_gaps", "min_s", "max_s", "mean_s",
                                          "std_s", "median_s")


def approx_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-station gap statistics with a median within 0.01% of the middle rank."""
    r = readings(spark, base).select("entry_id", "station_id", "created_at")
    return timeseries.gap_stats(r, approx_accuracy=10_000).select(
        "station_id", "n_gaps", "min_s", "max_s", "mean_s", "std_s", "approx_median_s")


def sort_by_time(spark: SparkSession, base: str) -> DataFrame:
    """All readings numbered from 0 by (time, id)."""
    r = readings(spark, base).select("entry_id", "created_at")
    return ordering.sort_by_time(r)


def split_train_val_test(spark: SparkSession, base: str) -> DataFrame:
    """Labelled night feature rows assigned to train, val and test."""
    return prepared(spark, base).rows.filter(F.col("split") != "unlabeled").select("entry_id", "split")


def prepare_datasets(spark: SparkSession, base: str) -> DataFrame:
    """Model input: split, z-scored features and label; splits and scaler written."""
    p = prepared(spark, base)
    out = new_work_dir(spark, "prepared")
    store.save_splits(p.rows.drop("created_at"), out, p.scaler)
    return store.load_splits(spark, out, ["train", "val", "test", "unlabeled"])


def split_holdout(spark: SparkSession, base: str, shuffle: bool = True) -> DataFrame:
    """Training rows with the last 20% in a seeded order held out as 'val'."""
    tr = prepared(spark, base).rows.filter(F.col("split") == "train")
    return ordering.split_holdout(tr, 0.2, shuffle, identity=["entry_id", "label"]).select("entry_id", "part")


def split_holdout_by_time(spark: SparkSession, base: str) -> DataFrame:
    """Training rows with the latest 20% held out as 'val'."""
    return split_holdout(spark, base, shuffle=False)


def sample_n(spark: SparkSession, base: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Up to 1,000 random test rows."""
    te = prepared(spark, base).rows.filter(F.col("split") == "test")
    return ordering.sample_n(te, n, seed, identity=["entry_id", "label"]).select("entry_id", "features", "label")


def first_n(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The first 1,000 training rows by (time, id)."""
    tr = prepared(spark, base).rows.filter(F.col("split") == "train")
    return ordering.first_n(tr, n).select("entry_id", "created_at", "features")


def shuffle_batches(spark: SparkSession, base: str, epochs: int = 3) -> DataFrame:
    """Batches of 32 per epoch: training rows reshuffled each epoch, others in time order."""
    rows = prepared(spark, base).rows.filter(F.col("split") != "unlabeled")
    return ordering.shuffle_batches(rows, epochs, identity=["entry_id", "label"]).select(
        F.col("epoch").cast("int"), "split", "entry_id", "position", "batch")


# --- aggregates ------------------------------------------------------------------------------

def fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Mean and sample std of each numeric feature over the training rows."""
    train = prepared(spark, base).assigned.filter(F.col("split") == "train")
    return scaling.fit_scaler(train, NUMERIC_FEATURE_COLUMNS)


def class_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per split and label."""
    return profiling.class_counts(prepared(spark, base).rows)


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Integer class weights from the training counts."""
    tr = prepared(spark, base).rows.filter(F.col("split") == "train")
    return profiling.class_weights(tr)


def balanced_weights(spark: SparkSession, base: str) -> DataFrame:
    """Each training row with its balanced class weight."""
    tr = prepared(spark, base).rows.filter(F.col("split") == "train")
    return profiling.balanced_weights(tr).select("entry_id", "label", "weight")


def split_summary(spark: SparkSession, base: str) -> DataFrame:
    """Labelled rows before the night filter, and each split's share after it."""
    p = prepared(spark, base)
    before = p.counts["labelled_before_night_filter"]
    night = p.counts["labelled_night"]
    return (p.rows.filter(F.col("split") != "unlabeled").groupBy("split")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("split", "n", (F.col("n") / F.lit(float(night))).alias("share"),
                    F.lit(before).cast("long").alias("total_before")))


def sanity_check(spark: SparkSession, base: str) -> DataFrame:
    """Standardization check of every split's feature arrays."""
    return profiling.sanity_check(prepared(spark, base).rows)


def column_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Fifty-bin histograms of every numeric feature-table column."""
    cols = [c for c in NUMERIC_FEATURE_COLUMNS] + ["day_night", "label"]
    return profiling.column_histograms(feature_table(spark, base), cols)


# --- evaluation ------------------------------------------------------------------------------

def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC points per experiment and split."""
    pts = evaluation.roc_points(_scored_rows(spark, base), ["experiment_id", "split"])
    return pts.select("experiment_id", "split", "point", "threshold", "fp", "tp", "fpr", "tpr")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Exact ROC AUC per experiment and split."""
    return evaluation.roc_auc(_scored_rows(spark, base), ["experiment_id", "split"])


def cut_at_fpr(spark: SparkSession, base: str, limit: float = FPR_LIMIT) -> DataFrame:
    """The cut at the FPR budget per experiment and split with both classes."""
    s = _scored_rows(spark, base)
    keys = ["experiment_id", "split"]
    pts = evaluation.roc_points(s, keys)
    auc = evaluation.roc_auc(s, keys).filter((F.col("p") > 0) & (F.col("n") > 0))
    cut = evaluation.cut_at_fpr(pts, keys, limit)
    return (auc.join(cut, keys)
            .select(*keys, F.lit(limit).alias("limit"), "cut", "tpr", "fpr", "auc"))


def confusion_matrix(spark: SparkSession, base: str, cut: float = 0.5) -> DataFrame:
    """Four cells of counts and rates per experiment and split at a cut."""
    keys = ["experiment_id", "split"]
    counts = evaluation.confusion_counts(_scored_rows(spark, base), keys, F.lit(cut))
    return evaluation.confusion_cells(counts, keys)


def precision_recall_f1(spark: SparkSession, base: str, cut: float = 0.5) -> DataFrame:
    """Precision, recall and F1 per experiment and split at a cut."""
    keys = ["experiment_id", "split"]
    counts = evaluation.confusion_counts(_scored_rows(spark, base), keys, F.lit(cut))
    return evaluation.precision_recall_f1(counts).select(*keys, "precision", "recall", "f1")


def evaluate_in_sample(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment and split: cut on the same rows, metrics at that cut."""
    return evaluation.evaluate_in_sample(_scored_rows(spark, base), limit=FPR_LIMIT)


def evaluate_holdout(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment: cut on validation, metrics on test."""
    return evaluation.evaluate_holdout(_scored_rows(spark, base), limit=FPR_LIMIT)


def tpr_at_nearest_cut(spark: SparkSession, base: str) -> DataFrame:
    """Per experiment: test TPR at the threshold nearest the validation cut."""
    s = _scored_rows(spark, base)
    keys = ["experiment_id"]
    val = s.filter(F.col("split") == "val")
    test = s.filter(F.col("split") == "test")
    found = evaluation.cut_at_fpr(evaluation.roc_points(val, keys), keys, FPR_LIMIT)
    cuts = s.select(*keys).distinct().join(found, keys, "left")
    return evaluation.nearest_threshold_tpr(evaluation.roc_points(test, keys), cuts, keys)


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """Test AUC per experiment from at most 800 score buckets, with bounds on the exact value."""
    scored = _scored_rows(spark, base)
    found = evaluation.approx_auc(scored.filter(F.col("split") == "test"), ["experiment_id"])
    return scored.select("experiment_id").distinct().join(found, "experiment_id", "left")


# --- labelling ------------------------------------------------------------------------------

def _night_scores(spark: SparkSession, base: str) -> DataFrame:
    return _memo(spark, ("nights", base, *_version(spark, base)),
                 lambda: nights.cross_validate_nights(feature_table(spark, base), _stored))


def cross_validate_nights(spark: SparkSession, base: str) -> DataFrame:
    """Labelled night readings, each scored by boosted trees that never saw its night."""
    return _night_scores(spark, base)


def night_fold_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of the scores of each fold of nights."""
    return evaluation.roc_auc(_night_scores(spark, base), ["fold"])


def replay_events(spark: SparkSession, base: str, model_id: str = CLASSIFIER, cut: float = 0.5) -> DataFrame:
    """Whether and how soon a stored classifier and the onboard score would have raised an alert in each event."""
    net = networks.load_network(_layers(spark, base), model_id)
    stats = networks.model_scaler(_scalers(spark, base), model_id)
    rows = feature_table(spark, base).withColumn("features", scaling.zscore_array(stats, DEFAULT_FEATURES, "double"))
    return replay.replay_events(rows, feed.read_table(spark, _t(base, "event_intervals")), net, cut)


def regional_events(spark: SparkSession, base: str) -> DataFrame:
    """Onboard alerts of neighbouring stations merged into region-wide events, so that one aurora gives one message."""
    found = cleaning.clean_readings(readings(spark, base))
    return regions.regional_events(found, feed.read_table(spark, _t(base, "stations")))


def false_alarms_by_weather(spark: SparkSession, base: str, model_id: str = CLASSIFIER, cut: float = 0.5) -> DataFrame:
    """In which weather a stored classifier and the onboard score raise false alarms or miss aurora."""
    net = networks.load_network(_layers(spark, base), model_id)
    stats = networks.model_scaler(_scalers(spark, base), model_id)
    return weather.false_alarms_by_weather(feature_table(spark, base), net, stats, cut)


def label_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Readings covered by reviewed intervals, labelled by the green count."""
    iv = feed.read_table(spark, _t(base, "event_intervals"))
    return labelling.label_intervals(readings(spark, base), iv)


def _windowed(spark: SparkSession, base: str) -> DataFrame:
    r = cleaning.clean_readings(readings(spark, base)).select("entry_id", "station_id", "created_at", "filter_557nm", "aurora_points")
    return labelling.windowed_readings(r)


def _candidates(spark: SparkSession, base: str) -> DataFrame:
    return labelling.alert_candidates(_windowed(spark, base), feed.read_table(spark, _t(base, "event_intervals")))


def alert_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Windows of 30 readings reaching an onboard score of 3 outside aurora intervals."""
    return _candidates(spark, base).select("station_id", "window_no", "first_at", "last_at",
                                           "n_readings", "max_points")


def confirm_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Alert candidates confirmed or rejected by the nearby magnetometer."""
    mag = feed.read_table(spark, _t(base, "magnetometer"))
    return labelling.confirm_candidates(_candidates(spark, base), mag)


def build_label_table(spark: SparkSession, base: str) -> DataFrame:
    """Labels from reviewed intervals and judged alerts, written as a table that the feature build can read."""
    found = labelling.label_table(_stored(_windowed(spark, base)), feed.read_table(spark, _t(base, "event_intervals")),
                                  feed.read_table(spark, _t(base, "magnetometer")))
    path = new_work_dir(spark, "labels") + "/sensor_labels.parquet"
    found.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")).write.parquet(path)
    return feed.read_labels(spark, path).select("entry_id", "station_id", "created_at", "label", "labelled_by")


def day_night_flag(spark: SparkSession, base: str) -> DataFrame:
    """Night flag of every reading from the sun's elevation."""
    st = feed.read_table(spark, _t(base, "stations"))
    return labelling.day_night_flag(readings(spark, base), st)


# --- networks ---------------------------------------------------------------------------------

def _model_input(spark: SparkSession, base: str, model_id: str, fit_missing: bool = True) -> DataFrame:
    """Feature rows with the features z-scored by a model's stored scaler, as one array."""
    stats = networks.model_scaler(_scalers(spark, base), model_id)
    f = feature_table(spark, base)
    if fit_missing:
        missing = [c for c in DEFAULT_FEATURES if c not in stats]
        if missing:
            stats.update(scaling.scaler_to_dict(scaling.fit_scaler(f, missing)))
    return f.select("entry_id", scaling.zscore_array(stats, DEFAULT_FEATURES, "double").alias("features"))


def predict_proba(spark: SparkSession, base: str, model_id: str = CLASSIFIER,
                  logits: bool = False) -> DataFrame:
    """Classifier probability of every feature row."""
    net = networks.load_network(_layers(spark, base), model_id)
    x = _model_input(spark, base, model_id)
    return networks.score_network(x, net, ["score"], logits=logits).select("entry_id", "score")


def predict_logit(spark: SparkSession, base: str) -> DataFrame:
    """Classifier logit (last activation removed) of every feature row."""
    return predict_proba(spark, base, logits=True)


def encode(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Latent vectors of every feature row and their first two coordinates."""
    net = networks.load_network(_layers(spark, base), model_id)
    out = networks.score_network(_model_input(spark, base, model_id), net, ["latent"])
    return out.select("entry_id", "latent", F.col("latent")[0].alias("z1"), F.col("latent")[1].alias("z2"))


def reconstruct(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Autoencoder reconstruction of every feature row, in z-score units."""
    net = networks.load_network(_layers(spark, base), model_id)
    out = networks.score_network(_model_input(spark, base, model_id), net, ["reconstruction"])
    return out.select("entry_id", "reconstruction")


def decode(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Latent vectors of every feature row decoded on their own, without the rows they came from."""
    net = networks.load_network(_layers(spark, base), model_id)
    decoder = networks.Network(model_id, {"encoder": net.layers("decoder")})
    latent = encode(spark, base, model_id).select("entry_id", F.col("latent").alias("features"))
    return networks.score_network(latent, decoder, ["latent"]).select("entry_id", F.col("latent").alias("reconstruction"))


def score_experiment(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Every prepared row scored with one stored network; predictions written."""
    p = prepared(spark, base)
    scored = scoring_plan.score_prepared(spark, p.rows, feature_table(spark, base), _layers(spark, base),
                                         _scalers(spark, base), model_id, assigned=p.assigned)
    out = new_work_dir(spark, "scores")
    store.save_predictions(scored.withColumn("experiment_id", F.lit(model_id)), out)
    return (store.load_predictions(spark, out, [model_id])
            .select("entry_id", "split", "label", "latent", "score", "reconstruction", "mse"))


def _scored(spark, base, model_id, splits=("train", "val", "test", "unlabeled")):
    """Prepared rows of the given splits with all that a stored network makes of them.

    The arrays are several times as large as the features, so each use scores the rows anew.
    """
    p = prepared(spark, base)
    rows = p.assigned.filter(F.col("split").isin(*splits))
    return scoring_plan.score_prepared(spark, p.rows, feature_table(spark, base), _layers(spark, base),
                                       _scalers(spark, base), model_id, assigned=rows)


def residuals(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Reconstruction minus input per row and feature position."""
    s = _scored(spark, base, model_id)
    return scoring_plan.residuals(s).select("entry_id", "split", "position", "residual")


def reconstruction_mse(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Mean squared reconstruction error per row."""
    return _scored(spark, base, model_id).select("entry_id", "split", "label", "mse")


def residual_histograms(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Fifty-bin histograms of test residuals per feature position."""
    s = _scored(spark, base, model_id, ["test"])
    r = scoring_plan.residuals(s)
    return profiling.equal_width_histograms(r, ["position"], "residual")


def anomaly_roc(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """ROC and AUC of reconstruction error on the test rows."""
    s = (_scored(spark, base, model_id, ["test"]).filter(F.col("mse").isNotNull())
         .select(F.col("mse").alias("score"), "label"))
    pts = evaluation.roc_points(s)
    found = evaluation.roc_auc(s).select("auc").first()  # no row, and no points, without scored test rows
    return pts.select("point", "threshold", "fpr", "tpr", F.lit(found and found["auc"]).cast("double").alias("auc"))


def latent_moments(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Mean and sample covariance of the encoded unlabelled pool."""
    net = networks.load_network(_layers(spark, base), model_id)
    pool = _scored(spark, base, model_id, ["unlabeled"])
    n, mean, cov = networks.latent_moments(pool, net.latent_width)
    return spark.createDataFrame([(model_id, n, mean, cov)],
                                 "model_id string, n bigint, mean array<double>, cov array<array<double>>")


def mahalanobis(spark: SparkSession, base: str, model_id: str = AUTOENCODER) -> DataFrame:
    """Mahalanobis distance of each labelled row's latent vector from the unlabelled pool."""
    net = networks.load_network(_layers(spark, base), model_id)
    n, mean, cov = networks.latent_moments(_scored(spark, base, model_id, ["unlabeled"]), net.latent_width)
    if mean is None:
        raise ValueError("the unlabelled pool has fewer than two encoded rows")
    precision = networks.invert_covariance(cov)
    return (_scored(spark, base, model_id, ["train", "val", "test"])
            .select("entry_id", "split", "label",
                    networks.mahalanobis_column("latent", mean, precision).alias("distance")))


def loss_and_metric(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """Mean squared error and accuracy of a classifier per split."""
    s = (_scored(spark, base, model_id, ["train", "val", "test"])
         .filter(F.col("score").isNotNull() & F.col("label").isNotNull()))
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("score") - F.col("label")) ** 2).alias("loss"),
        F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double")).alias("metric"))


def model_cost_counts(spark: SparkSession, base: str) -> DataFrame:
    """Multiplications, additions, MACs and parameters of every stored network."""
    return networks.layer_cost_counts(_layers(spark, base))


def _calibration(spark: SparkSession, base: str, model_id: str) -> DataFrame:
    net = networks.load_network(_layers(spark, base), model_id)
    rows = scoring_plan.rescaled_rows(prepared(spark, base).assigned,
                                      networks.model_scaler(_scalers(spark, base), model_id))
    return quantization.calibrate_ranges(rows.filter(F.col("split") == "train"), net)


def calibrate_ranges(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """8-bit range, scale and zero point of the input and every layer's output."""
    return _calibration(spark, base, model_id)


def _input_range(spark, base, model_id):
    r = _calibration(spark, base, model_id).filter(F.col("tensor") == -1).first()
    return r["scale"], r["zero_point"]


def quantize_int8(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """Test rows' features as 8-bit integers with the input tensor's scale and zero point."""
    scale, zp = _input_range(spark, base, model_id)
    test = prepared(spark, base).rows.filter(F.col("split") == "test")
    return test.select("entry_id", quantization.quantize_array("features", scale, zp).alias("q"))


def dequantize(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """8-bit test features turned back into real numbers."""
    scale, zp = _input_range(spark, base, model_id)
    q = quantize_int8(spark, base, model_id)
    return q.select("entry_id", quantization.dequantize_array("q", scale, zp).alias("x"))


def predict_int8(spark: SparkSession, base: str, model_id: str = CLASSIFIER) -> DataFrame:
    """Every feature row scored by the 8-bit classifier, with the float logit beside it."""
    net = networks.load_network(_layers(spark, base), model_id)
    ranges = [(r["tensor"], r["scale"], r["zero_point"])
              for r in _calibration(spark, base, model_id).collect()]
    x = _model_input(spark, base, model_id, fit_missing=False)
    return quantization.int8_logits(x, net, ranges, with_float=True).select(
        "entry_id", "logit_int8", "logit_float")


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Holdout metrics of every stored classifier, float and 8-bit, beside its costs."""
    return scoring_plan.compare_models(spark, prepared(spark, base).assigned,
                                       _layers(spark, base), _scalers(spark, base),
                                       spark.read.parquet(_t(base, "experiment_files")), FPR_LIMIT)


# --- incremental rebuild ----------------------------------------------------------------------

def rebuild_feature_days(spark: SparkSession, base: str, cutoff_quantile: float = 0.9) -> DataFrame:
    """Rebuild only the days touched by feed rows fetched after a cut-off.

    The stored table is first built from rows fetched by the cut-off (the 90th
    percentile of fetch times); the rebuild then replaces the touched days.
    """
    feed_path, labels_path = _t(base, "sensor_feed"), _t(base, "sensor_labels")
    typed = feed.type_feed(feed.read_feed_text(spark, feed_path), keep_fetched=True)
    cutoff = typed.agg(F.percentile_approx("fetched_at", cutoff_quantile, 10_000)).first()[0]
    out = new_work_dir(spark, "rebuild")
    stored = feature_plan.build_features(spark, feed_path, labels_path, fetched_until=cutoff).features
    store.write_processed(stored, f"{out}/parquet")
    feature_plan.rebuild_days(spark, feed_path, labels_path, f"{out}/parquet", cutoff)
    return store.read_processed(spark, f"{out}/parquet")


# --- model fitting ----------------------------------------------------------------------------

def _stored_trees(spark: SparkSession, base: str) -> str:
    """Folder of the boosted trees fitted on this data, once per session."""
    def build():
        path = new_work_dir(spark, "trees")
        p = prepared(spark, base)
        trees.train_gbt(p.rows, path, FPR_LIMIT, scaler=p.scaler)
        return path
    return _memo(spark, ("trees", base, *_version(spark, base)), build)


def train_gbt(spark: SparkSession, base: str) -> DataFrame:
    """Boosted trees on labelled night features: holdout metrics, and the folder that holds the model."""
    path = _stored_trees(spark, base)
    model, _ = trees.load_gbt(spark, path)
    return trees.evaluate_gbt(model, prepared(spark, base).rows, FPR_LIMIT).withColumn("model_path", F.lit(path))


def predict_gbt(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Every feature row scored by stored trees: probability, and class at the validation cut.

    Without ``model_path`` the trees that ``train_gbt`` fits on this data are used.
    The class is null where validation gave no cut.
    """
    path = model_path or _stored_trees(spark, base)
    model, cut = trees.load_gbt(spark, path)
    stats = scaling.scaler_to_dict(spark.read.parquet(f"{path}/scaler"))
    rows = feature_table(spark, base).select("entry_id", "label",
                                             scaling.zscore_array(stats, DEFAULT_FEATURES).alias("features"))
    cut_value = F.lit(cut).cast("double")
    return trees.predict_gbt(model, rows).select(
        "entry_id", "label", "score", F.when(cut_value.isNotNull(), evaluation.predicted("score", cut_value)).alias("predicted"),
        cut_value.alias("cut"))


def _train(spark: SparkSession, base: str, kind: str, checkpoint_dir: str | None, pretrained=None) -> DataFrame:
    p = prepared(spark, base)
    return training.train_job(spark, p.rows, kind, pretrained=pretrained, checkpoint_dir=checkpoint_dir, scaler=p.scaler)


def train_autoencoder(spark: SparkSession, base: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Fit an autoencoder to unlabelled night rows; returns the history and where the model and its scaler are stored."""
    return _train(spark, base, "autoencoder", checkpoint_dir)


def train_classifier(spark: SparkSession, base: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Fit a weighted classifier to labelled night rows; returns the history and where the model and its scaler are stored."""
    return _train(spark, base, "classifier", checkpoint_dir)


def transfer_finetune(spark: SparkSession, base: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Classifier from a stored autoencoder's encoder: frozen, then fine-tuned."""
    return _train(spark, base, "classifier", checkpoint_dir, networks.load_network(_layers(spark, base), AUTOENCODER))


def architecture_study(spark: SparkSession, base: str) -> DataFrame:
    """Holdout metrics and cost of classifiers of six sizes, from scratch and from a pretrained encoder."""
    p = prepared(spark, base)
    return study.architecture_study(p.rows, p.scaler, new_work_dir(spark, "study"), limit=FPR_LIMIT)
